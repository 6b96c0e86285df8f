"""Phone changes per change day, kept current as versions stream in.

The state is one row per (day, person) with its number of versions; each
micro-batch adds its own counts, which are summed up when the state is read.
Late versions simply add to the day they belong to -- nothing is dropped
for lateness, because the counts are exact per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contact_quality.functions import change_day
from contact_quality.streaming.tables import commit_changes, read_state

PAIR_SCHEMA = "day string, person_id string, versions bigint"


def _pair_counts(batch: DataFrame) -> DataFrame:
    return (
        batch.select(change_day("changed_at").alias("day"), "person_id")
        .where(F.col("day").isNotNull())
        .groupBy("day", "person_id")
        .agg(F.count(F.lit(1)).cast("long").alias("versions"))
    )


def _sum_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("day", "person_id").agg(F.sum("versions").alias("versions"))


def _add_into(state_dir: str):
    def add(batch: DataFrame, batch_id: int) -> None:
        own = _pair_counts(batch)
        commit_changes(batch.sparkSession, state_dir, batch_id, own, PAIR_SCHEMA, _sum_counts)

    return add


def daily_totals(pairs: DataFrame) -> DataFrame:
    """Per day: versions and distinct persons, from (day, person, versions)."""
    return pairs.groupBy("day").agg(
        F.sum("versions").cast("long").alias("versions"),
        F.count(F.lit(1)).cast("long").alias("persons"),
    )


def run_daily_changes_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Process every history file now in ``landing_dir``; return per-day totals."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_add_into(state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return daily_totals(read_state(spark, state_dir, PAIR_SCHEMA, _sum_counts))
