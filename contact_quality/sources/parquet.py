"""Parquet inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def scan_parquet(spark: SparkSession, path: str, zoned_timestamps: bool = True) -> DataFrame:
    """Read a Parquet file or a folder of Parquet files with its own schema.

    Timestamps written without a time zone are read as Spark session
    timestamps (``timestamp``), the type every report and stage of the job
    uses; their wall-clock values are unchanged in the session's zone.  Pass
    ``zoned_timestamps=False`` to keep them as stored (``timestamp_ntz``).
    Filters and projections applied later are pushed into the scan.
    """
    df = spark.read.parquet(path)
    if not zoned_timestamps:
        return df
    if not any(isinstance(f.dataType, TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(
        *[
            F.col(f.name).cast("timestamp").alias(f.name)
            if isinstance(f.dataType, TimestampNTZType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return scan_parquet(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
