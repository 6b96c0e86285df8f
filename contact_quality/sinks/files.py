"""File sinks: Parquet stages and headed CSV outputs.

CSV outputs keep every value exactly: outer spaces are not trimmed, quotes
are doubled inside quoted values, a NULL is written as an empty field and an
empty string as ``""``, so reading back with :func:`read_headed_csv` keeps
NULL and '' apart.

Outputs that a rerun replaces are never deleted: an earlier output at the
path is renamed to ``<path>.previous-<id>`` (kept for the operator to archive)
and the new one is written in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contact_quality.sinks.fs import move_aside, path_exists

# Marker the reader treats as NULL.  Writers never emit it: a NULL is an
# empty unquoted field, which Spark reads as NULL whatever this marker is,
# while a quoted empty field stays ''.
_READ_NULL_MARKER = "\u0000"


def _csv_writer(df: DataFrame):
    return (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )


def write_stage(df: DataFrame, path: str) -> None:
    """Save a stage as Parquet; fail, leaving the path untouched, if it exists."""
    df.write.mode("errorifexists").parquet(path)


def _make_room(df: DataFrame, path: str, replace: bool) -> None:
    if replace and path_exists(df.sparkSession, path):
        move_aside(df.sparkSession, path, "previous")


def write_headed_csv(df: DataFrame, path: str, replace: bool = True) -> None:
    """Write a headed CSV folder in parallel, one part file per partition.

    With ``replace`` an earlier output at ``path`` is moved aside first;
    otherwise the write fails if ``path`` exists.
    """
    _make_room(df, path, replace)
    _csv_writer(df).csv(path)


def write_single_csv(
    df: DataFrame, path: str, order_by: list[str] | None = None, replace: bool = True
) -> None:
    """Write one headed CSV file (one part in the ``path`` folder).

    Upstream work stays parallel; only the final write runs as one task, so
    use it for outputs that must be one file.  ``order_by`` sorts the rows
    inside that file.
    """
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    _make_room(df, path, replace)
    _csv_writer(single).csv(path)


def read_headed_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a headed CSV written by this module, keeping NULL and '' apart."""
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _READ_NULL_MARKER)
        .option("encoding", "UTF-8")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
