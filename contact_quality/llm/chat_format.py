"""Chat conversations as training examples, one per assistant turn.

Every assistant turn becomes an example of its own: all turns before it are
the context, and only its reply is trainable.  If other turns follow the last
assistant turn, one more example holds the whole conversation with nothing to
learn, so that no turn is lost.

Turns are written as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break.  Any ``<|`` inside a role or text gets a ``~``
between its characters, and one that has such signs already gets one more, so
texts can't forge a turn and are restored exactly.

Everything is built of Spark's own functions, and the rows of a conversation
are shuffled once.

Defined results: a null role or text counts as empty; rows without a turn
number come first; rows of equal turn number are put in order by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", r"<~$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<~(~*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    """A role stands on one line: its own line breaks are percent-encoded."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    role = F.replace(unescape(role), F.lit("%0A"), F.lit("\n"))
    return F.replace(role, F.lit("%25"), F.lit("%"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """conv_id, example, prompt, target, rest and whether it is the last example.

    ``prompt || target || rest`` is the formatted text of an example, and only
    ``target`` is trainable.  Examples are numbered by the turn they end with.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct(F.col("turn"), role.alias("role"), text.alias("text")))
        ).alias("turns")
    )
    written = conversations.select(
        "conv_id",
        F.size("turns").alias("n"),
        F.transform("turns", lambda t: t.role == TRAINED).alias("trained"),
        F.transform(
            "turns", lambda t: F.concat(F.lit(START), escape_role(t.role), F.lit("\n"))
        ).alias("heads"),
        F.transform("turns", lambda t: escape(t.text)).alias("texts"),
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.col("n")),
        lambda at: F.element_at("trained", at) | (at == F.col("n")),
    )
    example = F.col("example")
    trained = F.element_at("trained", example)
    head, reply = F.element_at("heads", example), F.element_at("texts", example)
    context = F.array_join(
        F.zip_with(
            F.slice("heads", F.lit(1), example - 1),
            F.slice("texts", F.lit(1), example - 1),
            lambda head, text: F.concat(head, text, F.lit(END)),
        ),
        "",
    )
    return written.withColumn("example", F.explode(ends)).select(
        "conv_id",
        "example",
        F.concat(context, head, F.when(trained, "").otherwise(reply)).alias("prompt"),
        F.when(trained, reply).otherwise("").alias("target"),
        F.lit(END).alias("rest"),
        (example == F.col("n")).alias("last"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(turns, F.lit(1), F.size(turns) - 1),
        lambda turn: F.struct(
            unescape_role(
                F.substr(F.substring_index(turn, "\n", 1), F.lit(len(START) + 1))
            ).alias("role"),
            unescape(F.substr(turn, F.instr(turn, "\n") + 1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the formatted examples of each conversation hold, read back from them."""
    formatted = F.concat("prompt", "target", "rest")
    turns = read_turns(formatted)
    content = F.array_join(
        F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""
    )
    read = examples.select(
        "conv_id",
        "example",
        unescape(F.col("target")).alias("learnt"),
        F.length(formatted).cast("long").alias("chars"),
        F.when(F.col("last"), F.size(turns).cast("long")).alias("n_turns"),
        F.when(F.col("last"), F.sha2(content, 256)).alias("turns_sha256"),
    )
    learnt = F.array_join(F.transform(F.sort_array("learnt"), lambda x: x.learnt), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.collect_list(F.struct("example", "learnt")).alias("learnt"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length(learnt).cast("long").alias("loss_chars"),
            F.sha2(learnt, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
