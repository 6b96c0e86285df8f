"""A weighted sample of failing customers that still estimates the report's totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contact_quality.operators.rules import PHONE_SHARED, row_rules, shared_phone_counts

SAMPLE_SIZE = 1000


def flags_per_person(universe: DataFrame) -> DataFrame:
    """person_id and flags: how often the report's rules flag the person's rows."""
    own = sum((rule.flag.cast("long") for rule in row_rules()), F.lit(0))
    flags = universe.select("person_id", own.alias("flags"), "phone").groupBy("person_id", "phone").agg(
        F.sum("flags").alias("flags"), F.count(F.lit(1)).alias("rows")
    )
    # The length as a second key lets Spark split the rows of a phone that very many carry.
    shared = shared_phone_counts(universe).select("phone", F.length("phone").alias("size"), F.lit(1).alias(PHONE_SHARED))
    return (
        flags.withColumn("size", F.length("phone"))
        .join(shared, ["phone", "size"], "left")
        .groupBy("person_id")
        .agg(F.sum(F.col("flags") + F.when(F.col(PHONE_SHARED) == 1, F.col("rows")).otherwise(0)).alias("flags"))
        .where("flags > 0")
    )


def audit_sample(weighted: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """A priority sample of (person_id, flags), with what each person stands for.

    Everybody draws a random number, which depends on the person and ``seed`` alone, and
    is ranked by flags over that number.  The first person left out sets the least
    estimate; with it, the sum of all estimates is unbiased.
    """
    chance = (F.pmod(F.xxhash64("person_id", F.lit(seed)), F.lit(1 << 52)) + 1) / (1 << 52)
    first = weighted.withColumn("priority", F.col("flags") / chance)
    first = first.orderBy(F.desc("priority"), "person_id").limit(size + 1)
    order = Window.orderBy(F.desc("priority"), "person_id")
    ranked = first.withColumn("rank", F.row_number().over(order)).withColumn(
        "least", F.max(F.when(F.col("rank") > size, F.col("priority"))).over(Window.partitionBy())
    )
    return ranked.where(F.col("rank") <= size).select(
        "person_id", "flags", F.greatest(F.col("flags").cast("double"), "least").alias("estimate")
    )
