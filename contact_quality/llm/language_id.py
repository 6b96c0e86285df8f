"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a binary classifier over
byte trigrams tells the languages whose codeword has the bit set from the
others; a text gets the language whose codeword loses least against all the
classifiers' margins.  One wrong classifier is outvoted by the others, and
two codewords that lose about the same mark the text as ambiguous.

The classifiers are log ratios of smoothed trigram frequencies, so they are
fitted on all labelled rows in one aggregation of fixed size.

Defined results: a null text, or one without any letter, is ``und`` with score
0; without labelled rows every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contact_quality.llm.text_bytes import text_runs

UNKNOWN = "und"
#: Hash cells for byte trigrams.
CELLS = 1 << 15
#: Up to so many languages get one bit for each way to part them in two.
EXHAUSTIVE = 5
#: A text is ambiguous if the second codeword loses less than so many times the best.
AMBIGUOUS = 2.0
#: Bits whose weights are gathered together: memory doesn't grow with the languages.
BITS_AT_ONCE = 8

# Bytes of letters keep their value, in lower case; all others become a space.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # +1 or -1, a row per language and a column per bit
    weights: np.ndarray  # a row per hash cell and a column per bit


def codewords(count: int) -> np.ndarray:
    """A row of +1 and -1 per language; rows differ in half of the bits or so."""
    if count <= EXHAUSTIVE:
        parts = np.arange(1, 2 ** max(count - 1, 1))
        return 1 - 2 * ((parts[None, :] >> np.arange(count)[:, None]) & 1)
    bits = int(np.ceil(10 * np.log2(count)))
    return np.random.default_rng(count).choice([-1, 1], (count, bits))


def trigram_cells(data: np.ndarray) -> np.ndarray:
    """The hash cell of the trigram that starts at each byte but the last two."""
    letters = _LETTER[data]
    joined = (letters[:-2] * np.uint32(0x9E3779B1)) ^ (letters[1:-1] * np.uint32(0x85EBCA77))
    joined = (joined ^ (letters[2:] * np.uint32(0xC2B2AE3D))) * np.uint32(0x27D4EB2F)
    return (joined >> np.uint32(17)).astype(np.int64)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit the classifiers on all rows of (text, lang); rows without either are left out."""
    labelled = labelled.select("text", "lang").dropna()
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())
    place = {language: at for at, language in enumerate(languages)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), CELLS), np.int64)
        for batch in batches:
            language = np.array([place[x] for x in batch.column(1).to_pylist()])
            for row, offsets, data in text_runs(batch.column(0)):
                cells = trigram_cells(data) if len(data) > 2 else np.zeros(0, np.int64)
                owner = np.repeat(language[row : row + len(offsets) - 1], np.diff(offsets))
                found = np.bincount(owner[:-2] * CELLS + cells, minlength=totals.size)
                totals += found.reshape(totals.shape)
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array(range(len(languages)), pa.int32()),
                "counts": pa.array([x.tobytes() for x in totals], pa.binary()),
            }
        )

    def add(
        key: tuple[pa.Scalar, ...], rows: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in rows:
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([key[0].as_py()], pa.int32()), "counts": [total.tobytes()]}
        )

    schema = "lang int, counts binary"
    counts = np.zeros((len(languages), CELLS))
    if languages:
        for row in labelled.mapInArrow(count, schema).groupBy("lang").applyInArrow(add, schema).collect():
            counts[row.lang] = np.frombuffer(row.counts, np.int64)
    shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * CELLS)
    code = codewords(len(languages))
    weights = np.zeros((CELLS, code.shape[1]), np.float32)
    for bit, signs in enumerate(code.T):
        if len(set(signs)) == 2:
            weights[:, bit] = np.log(shares[signs > 0].mean(0) / shares[signs < 0].mean(0))
    return LanguageModel(languages, code, weights)


def codeword_losses(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """The exponential loss of every codeword, a row per text."""
    return np.exp(np.clip(-4 * margins[:, None, :] * model.codewords[None], -30, 30)).sum(axis=2)


def ambiguous(model: LanguageModel, margins: np.ndarray) -> np.ndarray:
    """Whether the two codewords that lose least are close, per row.

    Margins shrink as languages are added, so each text's are first brought to a mean of 1.
    """
    if len(model.languages) < 2:
        return np.zeros(len(margins), bool)
    scale = np.abs(margins).mean(axis=1, keepdims=True)
    losses = codeword_losses(model, margins / np.where(scale > 0, scale, 1))
    least = np.partition(losses, 1, axis=1)
    return least[:, 1] < AMBIGUOUS * least[:, 0]


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and score of the codeword with the least exponential loss, per row."""
    losses = codeword_losses(model, margins)
    best = losses.argmin(axis=1)
    chance = 1 / np.maximum(losses, 1e-12)
    return best, chance[np.arange(len(best)), best] / chance.sum(axis=1)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and whether the two best languages are close."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNKNOWN], object)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            margins = np.zeros((batch.num_rows, fitted.weights.shape[1]))
            for row, offsets, data in text_runs(batch.column(1)):
                cells = trigram_cells(data) if len(data) > 2 else np.zeros(0, np.int64)
                filled = np.flatnonzero(np.diff(offsets) > 2)
                if len(filled):
                    # Trigrams over the border of two texts are cut off by the second bound.
                    bounds = np.stack([offsets[filled], offsets[filled + 1] - 2], 1).ravel()
                    length = np.diff(offsets)[filled, None] - 2
                    for bit in range(0, margins.shape[1], BITS_AT_ONCE):
                        bits = slice(bit, bit + BITS_AT_ONCE)
                        weights = np.zeros((len(cells) + 1, len(fitted.weights[0, bits])), np.float32)
                        weights[:-1] = fitted.weights[cells, bits]
                        sums = np.add.reduceat(weights, bounds, axis=0)[::2]
                        margins[row + filled, bits] = sums / length
            known = np.asarray(batch.column(2)) & bool(fitted.languages)
            best, chance = (
                decode(fitted, margins)
                if fitted.languages
                else (np.zeros(len(known), int), np.zeros(len(known)))
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column(0),
                    "lang_pred": pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                    "score": np.where(known, chance, 0.0),
                    "ambiguous": known & ambiguous(fitted, margins),
                }
            )

    return docs.select(
        F.col("doc_id").cast("long"), "text", has_letter(F.col("text")).alias("letters")
    ).mapInArrow(score, "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two of three folds."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out(3, 1)))
    return identify(docs, model).select(
        "doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score", "ambiguous"
    )
