"""Current phones kept up to date while phone versions stream in.

Each micro-batch adds the latest versions among its own rows to the state, and
the state's latest versions are the current phones.  So late versions on an older
day change nothing and versions on the latest day may add a tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from contact_quality.operators import history as hist
from contact_quality.streaming.tables import commit_changes, read_state


def _merge_into(state_dir: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        own = hist.merge_current_phone_state(None, batch)
        commit_changes(
            batch.sparkSession, state_dir, batch_id, own, hist.STATE_SCHEMA, hist.latest_state
        )

    return merge


def run_current_phone_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    state_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Process every history file now in ``landing_dir``; return the current phones.

    Files are taken oldest first; the stream stops when none is left.
    Restarting with the same ``checkpoint_dir`` and ``state_dir`` continues
    from the last committed batch.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_merge_into(state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    state = read_state(spark, state_dir, hist.STATE_SCHEMA, hist.latest_state)
    return hist.current_phone_from_state(state)
