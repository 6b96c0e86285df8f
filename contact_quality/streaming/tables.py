"""Versioned result tables written from micro-batches.

A result is either written whole as a new version, or kept as a state to which
each batch adds only its own rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contact_quality.sinks import write_stage
from contact_quality.sinks.fs import fs_path, is_complete, move_aside, path_exists


def version_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/v{batch_id:012d}"


def committed_versions(spark: SparkSession, table_dir: str, before: int | None = None) -> list[int]:
    """Numbers of the committed versions in order (optionally older than ``before``)."""
    fs, p = fs_path(spark, table_dir)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    numbers = sorted(int(name[1:]) for name in names if name.startswith("v") and name[1:].isdigit())
    return [
        n
        for n in numbers
        if (before is None or n < before) and is_complete(spark, version_path(table_dir, n))
    ]


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """Path of the newest committed version (optionally older than ``before``)."""
    numbers = committed_versions(spark, table_dir, before)
    return version_path(table_dir, numbers[-1]) if numbers else None


def read_latest(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    path = latest_version(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def commit_version(
    spark: SparkSession, table_dir: str, batch_id: int, build: Callable[[], DataFrame]
) -> None:
    """Write version ``batch_id`` of a table unless it is already committed.

    A replayed micro-batch finds its version committed and writes nothing; a
    version left half-written by a failure is moved aside and written again.
    """
    target = version_path(table_dir, batch_id)
    if is_complete(spark, target):
        return
    if path_exists(spark, target):
        move_aside(spark, target, "partial")
    write_stage(build(), target)


# Every so many batches a state is written whole again, so that few versions are read.
WHOLE_EVERY = 64

Combine = Callable[[DataFrame], DataFrame]


def read_state(
    spark: SparkSession, table_dir: str, schema: StructType | str, combine: Combine, before: int | None = None
) -> DataFrame:
    """The state that all committed batches add up to."""
    numbers = committed_versions(spark, table_dir, before)
    if not numbers:
        return spark.createDataFrame([], schema)
    # The first version of each run of WHOLE_EVERY batches holds all before it.
    since = numbers[-1] - numbers[-1] % WHOLE_EVERY
    paths = [version_path(table_dir, n) for n in numbers if n >= since]
    return combine(spark.read.schema(schema).parquet(*paths))


def commit_changes(
    spark: SparkSession,
    table_dir: str,
    batch_id: int,
    changes: DataFrame,
    schema: StructType | str,
    combine: Combine,
) -> None:
    """Add a batch's own rows to a state; ``combine`` merges rows of several batches."""
    numbers = committed_versions(spark, table_dir, before=batch_id)

    def build() -> DataFrame:
        if not numbers or numbers[-1] >= batch_id - batch_id % WHOLE_EVERY:
            return changes
        return combine(read_state(spark, table_dir, schema, combine, batch_id).unionByName(changes))

    commit_version(spark, table_dir, batch_id, build)
