"""A corpus from raw documents to packed token sequences.

Each stage works on what the one before it kept.  All but the last return the
columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contact_quality.llm import decontamination, exact_dedup, language_id, near_dedup, packing
from contact_quality.session import new_run_dir


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with the number of their row as doc_id.

    Ids can be missing, or shared by several texts; stages drop rows.  A row has the same
    number whenever the saved table of a stage is read.
    """
    return docs.select(F.monotonically_increasing_id().alias("doc_id"), "text")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but for the rows whose numbers are in ``dropped``.

    The numbers are saved first: Spark then knows their size and joins accordingly.
    """
    path = new_run_dir(docs.sparkSession, "dropped-documents")
    dropped.select(F.col("doc_id").alias("row")).distinct().write.parquet(path)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    return rows.join(docs.sparkSession.read.parquet(path), "row", "left_anti").select("document.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that could be of several languages."""
    judged = language_id.identify(numbered(docs), language_id.fit_languages(docs))
    return without(docs, judged.where((F.col("lang_pred") == language_id.UNKNOWN) | F.col("ambiguous")))


def one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = exact_dedup.open_index(spark, new_run_dir(spark, "text-digests"))
    return without(docs, exact_dedup.deduplicate(numbered(docs), index).where(~F.col("kept")))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each component of near-duplicates.

    Texts link from four fifths of their 5-word shingles on.
    """
    found = near_dedup.near_duplicates(numbered(docs), words=5, percent=80)
    return without(docs, found.where(F.col("doc_id") != F.col("component_id")))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, decontamination.find_items(numbered(docs), items))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all pieces, and where they lie in the training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.pack(docs, vocabulary)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_equal),
    ("near copies", one_of_similar),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
