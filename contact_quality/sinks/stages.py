"""Saved stages that a rerun can reuse.

A stage is a Parquet folder.  Spark writes ``_SUCCESS`` into it only when the
write job commits, so a folder without that marker was left by a stopped run
and is never taken as complete.  Such a folder is moved aside (renamed with a
``.partial-`` suffix, never deleted) and the stage is rebuilt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contact_quality.sinks.files import write_stage
from contact_quality.sinks.fs import is_complete, move_aside, path_exists


def set_aside(spark: SparkSession, path: str) -> str:
    """Rename an incomplete stage out of the way; return its new name."""
    return move_aside(spark, path, "partial")


class StageStore:
    """Builds a stage once and reuses it on later runs.

    ``reuse=True``: a complete stage is read; a partly written one is set
    aside and rebuilt; a missing one is built.  ``reuse=False``: the stage is
    always built, and the write fails if anything is already at the path.
    Built stages are written and then read back, so later steps read the
    saved rows instead of recomputing their lineage.
    """

    def __init__(self, spark: SparkSession, reuse: bool = True):
        self.spark = spark
        self.reuse = reuse
        self.events: list[tuple[str, str]] = []

    def get(self, path: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.reuse and is_complete(self.spark, path):
            self.events.append(("reused", path))
        else:
            if self.reuse and path_exists(self.spark, path):
                moved = set_aside(self.spark, path)
                self.events.append(("set_aside", moved))
            write_stage(build(), path)
            self.events.append(("built", path))
        return self.spark.read.parquet(path)
