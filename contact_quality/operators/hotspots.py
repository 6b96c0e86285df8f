"""Groups of customers that fail unusually often, by any combination of attributes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Customers that a group needs, and how many times the overall failing share.
MIN_CUSTOMERS, TIMES_AS_OFTEN = 30, 1.5


def failure_hotspots(
    customers: DataFrame, attributes: list[str], least: int = MIN_CUSTOMERS, times: float = TIMES_AS_OFTEN
) -> DataFrame:
    """Groups of at least ``least`` customers that fail ``times`` as often as all.

    ``customers`` has the attributes and a boolean ``failed``.  A group is given by values of one or
    more attributes; the others are NULL in the result.  Values that too few customers
    have can't define a group, alone or with others: they are left out before any
    combinations are counted, which keeps these few.
    """
    counted = customers.groupBy(*attributes).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("failed").alias("failing")
    )
    overall = counted.select(F.sum("failing") / F.sum("customers")).scalar()
    single = F.explode(
        F.array(*[F.struct(F.lit(name).alias("attribute"), F.col(name).alias("value")) for name in attributes])
    )
    common = (
        counted.select("customers", single.alias("single"))
        .where("single.value IS NOT NULL")
        .groupBy("single.attribute", "single.value")
        .agg(F.sum("customers").alias("n"))
        .where(F.col("n") >= least)
    )

    def keep_common(rows: DataFrame, name: str) -> DataFrame:
        values = common.where(F.col("attribute") == name).select(F.col("value").alias(name), F.col("value").alias("_kept"))
        return rows.join(values, name, "left").withColumn(name, F.col("_kept")).drop("_kept")

    rows = reduce(keep_common, attributes, counted)
    groups = rows.cube(*attributes).agg(
        F.sum("customers").alias("customers"),
        F.sum("failing").alias("failing"),
        *[F.grouping(name).alias(f"_any_{name}") for name in attributes],
    )

    def defined(name: str) -> Column:
        """A NULL must stand for "any value", not for a missing one."""
        return F.col(name).isNotNull() | (F.col(f"_any_{name}") == 1)

    whole = reduce(Column.__and__, map(defined, attributes))
    some = reduce(Column.__or__, [F.col(name).isNotNull() for name in attributes])
    often = F.col("failing") >= times * overall * F.col("customers")
    return groups.where(whole & some & (F.col("customers") >= least) & (F.col("failing") > 0) & often).select(
        *attributes, "customers", "failing"
    )
