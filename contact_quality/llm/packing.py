"""Packing of tokenised documents into sequences of fixed length.

1. Every document is tokenised once and its ids are saved.  Documents longer
   than a sequence are cut into full sequences and a shorter end.
2. The ends are counted by length: a histogram of fixed size, however many
   documents there are.
3. Combinations of up to three lengths that fill a sequence exactly are
   enumerated from the histogram.  Non-negative least squares finds how often
   to repeat each, so that together they use up the histogram.
4. The rounded-down counts become sequences without padding.  What remains is
   laid end to end and cut at sequence borders, which leaves at most one
   sequence partly filled.
5. Each end finds its place by its number among the ends of its length: one
   lookup in a plan of fixed size.  Ends are numbered by the task that encodes
   them, so token ids are not shuffled.

Only the last sequence can be padded.
Defined results: a null or empty text is only its end-of-document id; an empty
table gives no sequences; repeated ids are packed as often as they come.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contact_quality.llm.tokens import text_encoder
from contact_quality.session import new_run_dir

LENGTH, END_ID = 2048, 1
VOCABULARY = "byte_bpe_50k.json"
#: Documents whose ids are held at a time.
AT_ONCE = 500
#: Distinct first lengths of combinations of three, and steps of the solver.
SPREAD, STEPS = 48, 300


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``AT_ONCE`` rows."""
    return (x.slice(at, AT_ONCE) for x in batches for at in range(0, x.num_rows, AT_ONCE))


def tokenise(
    docs: DataFrame, vocabulary: str, length: int = LENGTH, end_id: int = END_ID
) -> DataFrame:
    """Ids of every document, closed by the end-of-document id, and its numbers.

    ``task`` is the task that encoded the document, ``number`` its number there
    among ends of its ``size``, and ``fulls`` the full sequences before it there.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(vocabulary)
        task, seen, fulls = TaskContext.get().partitionId(), np.zeros(length, np.int64), 0
        for batch in slices(batches):
            rows = []
            for ids in encoder.encode_column(batch.column(1)):
                full, size = divmod(len(ids) + 1, length)
                rows.append((ids.astype("<u4").tobytes() + end, size, int(seen[size]), fulls))
                seen[size] += 1
                fulls += full
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.binary(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([task] * len(rows), pa.int32()),
                    *[pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)],
                ],
                ["doc_id", "task", "ids", "size", "number", "fulls"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, task int, ids binary, size int, number long, fulls long"
    )


def exact_fills(counts: np.ndarray, length: int) -> np.ndarray:
    """Rows of three lengths, 0 for none, that sum up to ``length``."""
    present = counts > 0
    here = np.flatnonzero(present)
    pairs = here[(here <= length - here) & present[length - here]]
    fills = [np.stack([pairs, length - pairs, np.zeros_like(pairs)], 1)]
    if len(here):
        # First lengths spread over all that occur, by how many documents have them.
        shares = np.cumsum(counts[here]) / counts[here].sum()
        for first in np.unique(here[np.searchsorted(shares, (np.arange(SPREAD) + 0.5) / SPREAD)]):
            second = here[here < length - first]
            third = length - first - second
            fits = (second <= third) & present[third]
            second, third = second[fits], third[fits]
            fills.append(np.stack([np.full_like(second, first), second, third], 1))
    return np.unique(np.sort(np.concatenate(fills), 1), axis=0)


def solve_repeats(fills: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats of the fills that come nearest to the counts.

    Multiplicative updates keep the repeats non-negative; at the end they are
    scaled down and rounded so that no length is used more often than it occurs.
    """
    size = len(counts)
    used = fills > 0

    def demand(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(fills[used], np.repeat(repeats, used.sum(1)), minlength=size)

    def gather(values: np.ndarray) -> np.ndarray:
        return np.where(used, values[fills], 0).sum(1)

    repeats = np.full(len(fills), counts.sum() / max(used.sum(), 1), float)
    target = gather(counts.astype(float))
    for _ in range(STEPS):
        repeats *= target / np.maximum(gather(demand(repeats)), 1e-12)
    over = demand(repeats) / np.maximum(counts, 1e-12)
    over[counts == 0] = 0
    worst = np.where(used, over[fills], 0).max(1, initial=1)
    return np.floor(repeats / worst + 1e-9).astype(np.int64)


@dataclass(frozen=True)
class Plan:
    """Where the n-th end of each length goes.

    Entries are sorted by length and first number: from that number on, ends go
    to ``sequence`` and the following ones, at ``offset``.  From ``rest[length]``
    on they are laid end to end from ``rest_at[length]`` tokens on.
    """

    key: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    rest: np.ndarray
    rest_at: np.ndarray
    rest_sequence: int


def plan_sequences(counts: np.ndarray, length: int = LENGTH) -> Plan:
    """``counts[n]`` is the number of ends of n tokens, for n below ``length``."""
    counts = np.append(counts, np.zeros(length + 1 - len(counts), np.int64))
    fills = exact_fills(counts, length)
    repeats = solve_repeats(fills, counts) if len(fills) else np.zeros(0, np.int64)
    fills, repeats = fills[repeats > 0], repeats[repeats > 0]
    base = np.concatenate([[0], np.cumsum(repeats)])
    begin = np.cumsum(fills, 1) - fills
    key, offset = fills.ravel(), begin.ravel()
    sequence, often = np.repeat(base[:-1], 3), np.repeat(repeats, 3)
    keep = key > 0
    key, offset, sequence, often = key[keep], offset[keep], sequence[keep], often[keep]
    order = np.argsort(key, kind="stable")
    key, offset, sequence, often = key[order], offset[order], sequence[order], often[order]
    before = np.cumsum(often) - often
    taken = np.bincount(key, often, minlength=length + 1).astype(np.int64)
    starts = np.searchsorted(key, key)
    rest = counts - taken
    tokens = rest * np.arange(length + 1)
    return Plan(
        key,
        before - before[starts] if len(key) else before,
        sequence,
        offset,
        taken,
        np.cumsum(tokens) - tokens,
        int(base[-1]),
    )


def place_end(plan: Plan, size: int, number: int, length: int) -> list[tuple[int, int, int]]:
    """(sequence, offset, tokens) of the pieces of the ``number``-th end of a length."""
    if number < plan.rest[size]:
        low, high = np.searchsorted(plan.key, [size, size + 1])
        at = low + int(np.searchsorted(plan.first[low:high], number, "right")) - 1
        return [(int(plan.sequence[at] + number - plan.first[at]), int(plan.offset[at]), size)]
    position = int(plan.rest_at[size] + (number - plan.rest[size]) * size)
    pieces = []
    while size:
        tokens = min(size, length - position % length)
        pieces.append((plan.rest_sequence + position // length, position % length, tokens))
        position, size = position + tokens, size - tokens
    return pieces


def pack(docs: DataFrame, vocabulary: str, length: int = LENGTH) -> DataFrame:
    """doc_id, start, length, ids, doc_tokens, sequence_id and offset of every piece."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "document-tokens")
    tokenise(docs, vocabulary, length).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)

    # How many ends and full sequences the tasks before each one have.
    total = F.floor(F.octet_length("ids") / (4 * length))
    by_task = tokens.groupBy("task", "size").agg(
        F.count(F.lit(1)).alias("ends"), F.sum(total).alias("full")
    )
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    full_before = (
        by_task.groupBy("task")
        .agg(F.sum("full").alias("full"))
        .select("task", F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("task_full"))
    )
    of_size = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before_path = new_run_dir(spark, "ends-before")
    by_task.join(full_before, "task").select(
        "task",
        "size",
        "ends",
        "task_full",
        F.coalesce(F.sum("ends").over(of_size), F.lit(0)).alias("task_ends"),
    ).write.parquet(before_path)
    before = spark.read.parquet(before_path)

    counts = np.zeros(length, np.int64)
    for row in before.groupBy("size").agg(F.sum("ends").alias("ends")).collect():
        counts[row["size"]] = row.ends
    counts[0] = 0
    plan = plan_sequences(counts, length)
    rest_tokens = int(((counts - plan.rest[:length]) * np.arange(length)).sum())
    first_full = plan.rest_sequence + -(-rest_tokens // length)
    shared = spark.sparkContext.broadcast(plan)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        for batch in slices(batches):
            rows: list[tuple] = []
            numbers = zip(*[column.to_pylist() for column in batch.columns[:4]], strict=True)
            for (doc, size, number, fulls), ids in zip(numbers, batch.column(4), strict=True):
                body = memoryview(ids.as_buffer())
                total = len(body) // 4
                pieces = [(first_full + fulls + at, 0, length) for at in range(total // length)]
                if size:
                    pieces += place_end(plan, size, number, length)
                start = 0
                for sequence, offset, count in pieces:
                    piece = bytes(body[4 * start : 4 * (start + count)])
                    rows.append((doc, start, count, piece, total, sequence, offset))
                    start += count
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, kinds.values(), strict=True)],
                list(kinds),
            )

    kinds = dict.fromkeys(
        ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"), pa.int64()
    ) | {"ids": pa.binary()}
    return (
        tokens.join(before, ["task", "size"])
        .select(
            "doc_id",
            "size",
            (F.col("task_ends") + F.col("number")).alias("number"),
            (F.col("task_full") + F.col("fulls")).alias("fulls"),
            "ids",
        )
        .mapInArrow(
            cut,
            "doc_id long, start long, length long, ids binary, doc_tokens long, "
            "sequence_id long, offset long",
        )
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def packed_documents(
    spark: SparkSession, tables_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return piece_digests(pack(docs, vocabulary))
