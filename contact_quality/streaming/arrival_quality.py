"""Quality of phone versions per arrival day, as they stream in.

The state holds every version once.  Resent copies are equal in every column, so
they fall together whenever the state is combined, whichever batches they came in.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contact_quality.functions import phone_text
from contact_quality.operators.rules import row_rules
from contact_quality.streaming.tables import commit_changes, read_state


def arrival_quality(versions: DataFrame) -> DataFrame:
    """Per arrival day: versions, and those that fail each phone rule or any."""
    rules = [rule for rule in row_rules() if rule.name.startswith("phone")]
    return (
        versions.select(
            F.to_date("loaded_at").alias("arrival_day"), phone_text("prefix", "line").alias("phone")
        )
        .groupBy("arrival_day")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            *[F.count_if(rule.flag).alias(rule.name) for rule in rules],
            F.count_if(reduce(or_, [rule.flag for rule in rules])).alias("any_failure"),
        )
    )


def run_arrival_quality_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Process every history file now in ``landing_dir``; return the days' quality."""

    def add(batch: DataFrame, batch_id: int) -> None:
        own = batch.distinct()
        commit_changes(batch.sparkSession, state_dir, batch_id, own, schema, DataFrame.distinct)

    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return arrival_quality(read_state(spark, state_dir, schema, DataFrame.distinct))
