"""Benchmark questions in documents, also with other numbers and names.

1. Texts become templates: numbers, names and units after a number are
   replaced by a placeholder of their type.
2. Every window of template words is hashed.  Windows of documents are joined
   with those of the benchmark by hash; a fixed-size table of benchmark hashes
   drops nearly all others before the join.
3. Where the values in the placeholders differ, a re-used question still
   replaces each value by the same other value throughout.  Matches without
   that consistency are chance and are dropped.  Questions repeat their own
   phrases, and a document can hold several versions of one; so each alignment
   of item and document is judged by itself, besides the document as a whole.

A document is contaminated by an item when enough of the item's windows match.
Names are told by their capital letter, so texts in capitals or in small letters
alone have none.  For those, each item also has templates that keep its names.

An item without a usable window, because it is short or mostly numbers and
names, is found where all its words stand in the same order, in any case.  Few words
prove little: those of fewer than ``IN_SENTENCE`` words must be whole sentences of
the document, and those of fewer than ``IN_LINE`` words whole lines.

Defined results: null and empty texts match nothing; repeated items each get
their matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from contact_quality.llm.text_bytes import (
    byte_weights,
    mix,
    text_runs,
    window_hashes,
    word_hashes,
    word_starts,
)
from contact_quality.session import shared_dir

#: Words in a window, and how many of them must not be placeholders.
WORDS, LITERALS = 8, 5
#: An item counts as found from this share of its windows, or this many in all.
SHARE, ENOUGH = 0.5, 12
#: Share of an item's values that must be replaced consistently, or else of its
#: found windows that must be verbatim.
CONSISTENT = 0.8
#: Words by which an alignment may move, where words were put in or left out.
DRIFT = 64
#: Items of so many words are found anywhere in a sentence, or anywhere in a line.
IN_SENTENCE, IN_LINE = 5, 3
#: Cells of the table of benchmark hashes.
CELLS = 1 << 20

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons ounce "
    "ounces pound pounds ml l liter liters litre litres gallon gallons second seconds minute "
    "minutes hour hours day days week weeks month months year years dollar dollars cent cents "
    "euro euros percent degree degrees mph kmh"
).split()

_BREAK, _WORD, _DIGIT = 0, 1, 2
_KIND = np.full(256, _BREAK, np.int8)
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _WORD
_KIND[48:58] = _DIGIT
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?:;\n\"")] = True
_LINES = np.zeros(256, bool)
_LINES[10] = True
_WEIGHTS = byte_weights(lower=True)
_WEIGHTS[_KIND == _BREAK] = 0
#: An odd factor, and the one that undoes it in 64 bits.
_FACTOR = 0x9E3779B97F4A7C15
_UNDO = np.uint64(pow(_FACTOR, -1, 1 << 64))
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    return word_hashes(data, word_starts(data == 32, np.array([0, len(data)])), _WEIGHTS)


_UNITS = _unit_hashes()


def fold_accents(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capitals from À to Þ made small."""
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    folded = data.copy()
    folded[after] += 0x20
    return folded


def title_case(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether the words at ``starts`` are a capital letter followed by a small one."""
    padded = np.append(data, np.zeros(3, np.uint8))
    accented = padded[starts] == 0xC3
    second = padded[starts + 1]
    capital = ((padded[starts] >= 65) & (padded[starts] <= 90)) | (
        accented & (second >= 0x80) & (second <= 0x9E)
    )
    after = starts + 1 + accented
    small = ((padded[after] >= 97) & (padded[after] <= 122)) | (
        (padded[after] == 0xC3) & (padded[after + 1] >= 0x9F)
    )
    return capital & small


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash, in any case, and byte position of every run of letters or of digits."""
    kind = _KIND[data]
    begins = kind != _BREAK
    begins[1:] &= kind[1:] != kind[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    begins[rows] = kind[rows] != _BREAK
    starts = np.flatnonzero(begins)
    return word_hashes(fold_accents(data), starts, _WEIGHTS), starts


def bounds_of_parts(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Whether one of the bytes ``ends``, or the bound of a text, is before each word.

    A last entry stands for the end of the last word.
    """
    part = np.concatenate([[0], np.cumsum(ends[data])])[starts] + np.searchsorted(offsets, starts, "right")
    return np.diff(part, prepend=-1, append=-1) != 0


def template_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template code, value and byte position of every template word.

    The code of a plain word is its hash; neighbouring numbers, such as the parts
    of 1,250.75, and neighbouring names share one placeholder.
    """
    values, starts = plain_words(data, offsets)
    if not len(starts):
        return values, values, starts
    stops = np.concatenate([[0], np.cumsum(_STOPS[data])])[starts]
    owner = np.searchsorted(offsets, starts, "right")
    opens = np.ones(len(starts), bool)  # the first word of a sentence
    opens[1:] = (stops[1:] != stops[:-1]) | (owner[1:] != owner[:-1])
    number = _KIND[data[starts]] == _DIGIT
    unit = np.isin(values, _UNITS)
    unit[1:] &= number[:-1] & ~opens[1:]
    unit[0] = False
    codes = np.where(title_case(data, starts) & ~opens, _NAME, values)
    codes = np.where(number, _NUMBER, np.where(unit, _UNIT, codes))
    again = np.zeros(len(codes), bool)
    again[1:] = (codes[1:] == codes[:-1]) & (codes[1:] <= _NAME) & (owner[1:] == owner[:-1])
    # The value of a merged placeholder is that of all its parts.
    heads = np.flatnonzero(~again)
    return codes[heads], np.add.reduceat(values, heads), starts[heads]


def template_windows(rows: DataFrame, words: int = WORDS, known: DataFrame | None = None) -> DataFrame:
    """(id, place, template, slots) of windows of (id, text).

    ``slots`` holds the values in the placeholders.  With ``known``, only windows
    whose template may be among its templates are returned.
    """
    cells = None
    if known is not None:
        cell = F.pmod("template", F.lit(CELLS)).alias("cell")
        table = np.zeros(CELLS, bool)
        table[known.select(cell).distinct().toArrow().column(0).to_numpy()] = True
        cells = rows.sparkSession.sparkContext.broadcast(np.packbits(table))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None if cells is None else np.unpackbits(cells.value).astype(bool)
        for batch in batches:
            for row, offsets, data in text_runs(batch.column(1)):
                codes, values, starts = template_words(data, offsets)
                templates = window_hashes(codes, words).view(np.int64)
                if not len(templates):
                    continue
                slot = codes <= _UNIT
                filled = np.concatenate([[0], np.cumsum(slot)])
                text = np.searchsorted(offsets, starts, "right") - 1
                last = np.arange(words - 1, len(codes))
                keep = (text[last] == text[: len(templates)]) & (
                    filled[words:] - filled[:-words] <= words - LITERALS
                )
                if table is not None:
                    keep &= table[templates & (CELLS - 1)]
                found = np.flatnonzero(keep)
                first_word = np.searchsorted(text, text[found])
                slots = [values[a : a + words][slot[a : a + words]].view(np.int64) for a in found]
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": batch.column(0).take(pa.array(row + text[found])),
                        "place": found - first_word,
                        "template": templates[found],
                        "slots": pa.array(slots, pa.list_(pa.int64())),
                    }
                )

    return rows.mapInArrow(cut, "id long, place long, template long, slots array<long>")


def word_sequences(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(id, words, sequence): how many words each (id, text) has, and a hash of them all.

    With ``known``, the same of every run of words in the texts that may be among
    its sequences.
    """
    wanted = None
    if known is not None:
        lengths = [row.words for row in known.select("words").distinct().collect()]
        table = np.zeros(CELLS, bool)
        cell = F.pmod("sequence", F.lit(CELLS)).alias("cell")
        table[known.select(cell).distinct().toArrow().column(0).to_numpy()] = True
        wanted = rows.sparkSession.sparkContext.broadcast((lengths, np.packbits(table)))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, table = (None, None) if wanted is None else wanted.value
        table = None if table is None else np.unpackbits(table).astype(bool)
        for batch in batches:
            for row, offsets, data in text_runs(batch.column(1)):
                words, starts = plain_words(data, offsets)
                bounds = np.searchsorted(starts, offsets)
                # Sums of words times powers; a run of any length is a difference of two.
                powers = np.cumprod(np.full(len(words), _FACTOR, np.uint64))
                undo = np.cumprod(np.full(len(words), _UNDO, np.uint64))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])

                def hashes(first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
                    total = (sums[first + size] - sums[first]) * undo[first]
                    return mix(total + np.asarray(size).astype(np.uint64)).view(np.int64)

                found = []
                if table is None:
                    text = np.flatnonzero(np.diff(bounds))
                    size = np.diff(bounds)[text]
                    found.append((text, size, hashes(bounds[text], size)))
                else:
                    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
                    lines, sentences = (
                        bounds_of_parts(data, offsets, starts, ends) for ends in (_LINES, _STOPS)
                    )
                    for size in lengths:
                        last = owner[size - 1 :]
                        fits = last == owner[: len(last)]
                        if size < IN_SENTENCE and len(last):
                            whole = lines if size < IN_LINE else sentences
                            fits &= whole[: len(last)] & whole[size:]
                        first = np.flatnonzero(fits)
                        sequence = hashes(first, size)
                        hit = table[sequence & (CELLS - 1)]
                        once = np.unique(np.stack([owner[first[hit]], sequence[hit]]), axis=1)
                        found.append((once[0], np.full(once.shape[1], size), once[1]))
                for text, size, sequence in found:
                    yield pa.RecordBatch.from_pydict(
                        {
                            "id": batch.column(0).take(pa.array(row + text)),
                            "words": size,
                            "sequence": sequence,
                        }
                    )

    return rows.mapInArrow(cut, "id long, words long, sequence long")


def find_items(docs: DataFrame, items: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per contaminated document and item.

    doc_id, item_id, matched and all windows of the item, and whether values were
    replaced (``reworded``).  An item found by all its words counts as one window.
    """
    shared_dir(docs.sparkSession)

    def item_templates(text: Column, named: bool) -> DataFrame:
        texts = items.select(F.col("item_id").cast("long").alias("id"), text.alias("text"))
        return template_windows(texts, words).select(
            F.col("id").alias("item_id"), F.lit(named).alias("named"), "place", "template", "slots"
        )

    asked = item_templates(F.col("text"), True)
    asked = asked.unionByName(item_templates(F.lower("text"), False)).checkpoint()
    sizes = asked.groupBy("item_id", "named").agg(F.countDistinct("place").alias("item_windows"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    found = template_windows(texts, words, asked)
    pair = ["doc_id", "item_id", "named"]
    matches = (
        found.select(
            F.col("id").alias("doc_id"),
            F.col("place").alias("doc_place"),
            "template",
            F.col("slots").alias("doc_slots"),
        )
        .join(asked, "template")
        .select(
            *pair,
            "place",
            "doc_place",
            (F.col("slots") == F.col("doc_slots")).alias("verbatim"),
            F.arrays_zip("slots", "doc_slots").alias("values"),
        )
        .checkpoint()
    )
    group = [*pair, "scope"]
    scoped = alignments(matches, pair)
    values = (
        scoped.select(*group, F.explode("values").alias("pair"))
        .groupBy(*group, "pair.slots")
        .agg(F.countDistinct("pair.doc_slots").alias("others"))
        .groupBy(*group)
        .agg(F.avg((F.col("others") == 1).cast("int")).alias("consistent"))
    )
    enough = F.least(F.ceil(SHARE * F.col("item_windows")), F.lit(ENOUGH))
    same = F.col("verbatim_windows") / F.col("matched_windows")
    best = F.struct(
        (F.col("matched_windows") / F.col("item_windows")).alias("share"),
        "matched_windows",
        "item_windows",
        "verbatim",
    )
    similar = (
        scoped.groupBy(*group)
        .agg(
            F.countDistinct("place").alias("matched_windows"),
            F.countDistinct(F.when(F.col("verbatim"), F.col("place"))).alias("verbatim_windows"),
            F.min("verbatim").alias("verbatim"),
        )
        .join(sizes, ["item_id", "named"])
        .where(F.col("matched_windows") >= enough)
        .join(values, group, "left")
        .where(F.greatest(F.coalesce("consistent", F.lit(1.0)), same) >= CONSISTENT)
        .select("doc_id", "item_id", best.alias("best"))
    )
    # Windows with names as placeholders are those that find texts in usual case.
    rest = items.select(F.col("item_id").cast("long").alias("id"), "text").join(
        asked.where("named").select(F.col("item_id").alias("id")), "id", "left_anti"
    )
    rest = word_sequences(rest).checkpoint()
    if not rest.isEmpty():
        whole = F.struct(
            F.lit(1.0).alias("share"),
            F.lit(1).cast("long").alias("matched_windows"),
            F.lit(1).cast("long").alias("item_windows"),
            F.lit(True).alias("verbatim"),
        )
        rest_ids = rest.withColumnRenamed("id", "item_id")
        equal = word_sequences(texts, rest).join(rest_ids, ["words", "sequence"])
        similar = similar.unionByName(
            equal.select(F.col("id").alias("doc_id"), "item_id", whole.alias("best"))
        )
    return (
        similar.groupBy("doc_id", "item_id")
        .agg(F.max("best").alias("best"))
        .select(
            "doc_id",
            "item_id",
            "best.matched_windows",
            "best.item_windows",
            (~F.col("best.verbatim")).alias("reworded"),
        )
    )


def alignments(matches: DataFrame, pair: list[str]) -> DataFrame:
    """The matches once for each ``scope`` in which their values are compared.

    These are the whole document, the exact alignment (document place minus item
    place), and two overlapping ranges of alignments.  In the whole document, a
    window found verbatim isn't also taken for a reworded one elsewhere.
    """
    shift = F.col("doc_place") - F.col("place")
    in_item = F.max("verbatim").over(Window.partitionBy(*pair, "place"))
    scopes = F.array(
        F.when(F.col("verbatim") | ~in_item, F.lit("document")),
        F.concat(F.lit("at "), shift),
        F.concat(F.lit("from "), F.floor(shift / DRIFT) * DRIFT),
        F.concat(F.lit("around "), F.round(shift / DRIFT).cast("long") * DRIFT),
    )
    return matches.select("*", scopes.alias("scopes")).select(
        *pair, "place", "verbatim", "values", F.explode(F.array_compact("scopes")).alias("scope")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, with the items."""
    return find_items(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        spark.read.parquet(f"{tables_dir}/benchmark.parquet"),
    )
