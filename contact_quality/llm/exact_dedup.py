"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by SHA-256 digest at a path
that later sessions can open again.  A new batch of documents is reduced to
one row per digest, sort-merge anti-joined with the index, and only digests
that the index lacks are appended.  The join reads the index bucket by
bucket, so the index is not shuffled however large it has grown.  Texts are read and
hashed once; everything after that works on their saved digests.

Defined results: a null text counts as empty; equal texts in one batch keep
the largest ``doc_id``; a text that an earlier batch kept is dropped in later
ones; a document without id stays only if no other has its text; rows equal in id and
text are all kept or all dropped; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contact_quality.session import new_run_dir

BUCKETS = 64


def open_index(spark: SparkSession, path: str, buckets: int = BUCKETS) -> str:
    """Register the digest index at ``path``, empty or filled, and name its table."""
    table = f"text_digests_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {int(buckets)} BUCKETS "
        f"LOCATION '{path}'"
    )
    return table


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest and length of every text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(text, 256).alias("text_sha256"),
        F.octet_length(text).alias("text_bytes"),
    )


def deduplicate(docs: DataFrame, index: str, buckets: int = BUCKETS) -> DataFrame:
    """Add a batch to the index; return what became of each of its documents.

    ``keep_id`` is the document that stays for the text, ``group_size`` the
    number of documents of this batch with the text.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "batch-digests")
    text_digests(docs).write.parquet(path)
    digests = spark.read.parquet(path)
    groups = digests.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.first("text_bytes").alias("text_bytes"),
    )
    known = spark.table(index).select("text_sha256")
    fresh = groups.join(known.hint("merge"), "text_sha256", "left_anti")
    (
        fresh.select("text_sha256", "keep_id")
        .repartition(buckets, "text_sha256")
        .write.insertInto(index)
    )
    kept = groups.drop("keep_id").join(spark.table(index).hint("merge"), "text_sha256")
    # The length as a second key makes Spark shuffle both sides, so that it can
    # split the rows of a text that very many documents share.
    return digests.join(kept, ["text_sha256", "text_bytes"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    index = open_index(spark, new_run_dir(spark, "text-digests"))
    return deduplicate(docs, index)
