"""How far the delay of phone versions shifts from month to month.

Each month is summed up once, by a thousand delays that a quantile sketch gives.  Later runs
read these and the versions of new months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contact_quality.operators.monitoring import change_time
from contact_quality.sinks.fs import path_exists

#: Accuracy of the sketches: ranks are off by about 0.1%.
SKETCH_K = 3000
#: Delays that are kept of each month; they part its versions evenly.
POINTS = 1000

SUMMARY = "month string, versions long, points array<double>"


def summarise_months(history: DataFrame) -> DataFrame:
    """month, versions and evenly ranked delays in seconds."""
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    lag = F.timestamp_diff("MICROSECOND", change_time("changed_at"), loaded) / F.lit(1e6)
    sketch = F.kll_sketch_agg_double("lag", F.lit(SKETCH_K))
    ranks = F.array(*[F.lit((at + 0.5) / POINTS) for at in range(POINTS)])
    return (
        history.select(F.date_format(loaded, "yyyy-MM").alias("month"), lag.alias("lag"))
        .where("lag IS NOT NULL")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("versions"), sketch.alias("lags"))
        .select("month", "versions", F.kll_sketch_get_quantile_double("lags", ranks).alias("points"))
    )


def add_months(spark: SparkSession, history: DataFrame, path: str) -> DataFrame:
    """Save the summaries of months after the last saved one; return all summaries."""
    if path_exists(spark, path):
        last = spark.read.schema(SUMMARY).parquet(path).agg(F.max("month")).first()[0]
        if last:
            after = F.add_months(F.lit(f"{last}-01").cast("date"), 1).cast("timestamp_ntz")
            history = history.where(F.col("loaded_at").cast("timestamp_ntz") >= after)
    summarise_months(history).write.mode("append").parquet(path)
    return spark.read.schema(SUMMARY).parquet(path)


def monthly_drift(summaries: DataFrame) -> DataFrame:
    """month, versions and drift: the largest difference in the shares of delays up to any length.

    It lies between 0 for equal distributions and 1; the first month has none.
    """
    before = Window.orderBy("month")
    months = summaries.withColumn("old", F.lag("points").over(before))
    point = F.explode(
        F.concat(
            F.transform("points", lambda x: F.struct(x.alias("lag"), F.lit(1).alias("side"))),
            F.transform(F.coalesce("old", F.array()), lambda x: F.struct(x.alias("lag"), F.lit(-1).alias("side"))),
        )
    )
    up_to = Window.partitionBy("month").orderBy("point.lag").rangeBetween(Window.unboundedPreceding, 0)
    return (
        months.select("month", "versions", F.col("old").isNull().alias("first"), point.alias("point"))
        .withColumn("apart", F.abs(F.sum("point.side").over(up_to)) / POINTS)
        .groupBy("month", "versions", "first")
        .agg(F.max("apart").alias("apart"))
        .select("month", "versions", F.when(~F.col("first"), F.col("apart")).alias("drift"))
    )
