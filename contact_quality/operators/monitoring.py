"""Fast monitoring figures: distinct counts, heavy phones and arrival lags.

All three are single aggregations whose partial states are small (fixed-size
HyperLogLog sketches, per-phone counts combined map-side, quantile
sketches), so they scale with the data without gathering it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the HyperLogLog sketches: 2^16 registers, about 0.4% standard
# error at large counts and nearly exact counts at small ones.  The sketch is
# a fixed 32 KiB binary buffer, merged map-side and then once per query.
SKETCH_LG_K = 16

# A phone is heavy when it carries at least this share of universe rows.
HEAVY_SHARE = 0.001

# Accuracy of the quantile sketch: rank error about 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
LAG_QUANTILES = (0.5, 0.9, 0.99)

# Layouts of the change time: the mainframe form and the plain SQL form.
CHANGE_TIME_PATTERNS = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}[.][0-9]{2}[.][0-9]{2}[.][0-9]{6}\z",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
)
# Parts of either layout: year, month, day, hour, minute, seconds[.fraction].
_PARTS = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[- ]([0-9]{2})[.:]([0-9]{2})[.:]([0-9]{2}([.][0-9]+)?)"


def approx_distinct_counts(universe: DataFrame) -> DataFrame:
    """Estimated distinct persons and distinct non-NULL phones of the universe."""
    return universe.agg(
        F.hll_sketch_agg("person_id", SKETCH_LG_K).alias("p"),
        F.hll_sketch_agg("phone", SKETCH_LG_K).alias("t"),
    ).select(
        F.hll_sketch_estimate("p").cast("long").alias("persons_est"),
        F.hll_sketch_estimate("t").cast("long").alias("phones_est"),
    )


def heavy_phones(universe: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Phones carried by at least ``share`` of all universe rows, with counts.

    Counts are exact: per-phone totals are combined map-side before the
    shuffle, so even a phone on a third of all rows costs one small record
    per task.  The row total is a scalar subquery over the same totals.
    """
    per_phone = universe.groupBy("phone").agg(F.count(F.lit(1)).alias("est_rows"))
    total = per_phone.select(F.sum("est_rows")).scalar()
    return per_phone.where(
        F.col("phone").isNotNull() & (F.col("est_rows") >= total * F.lit(share))
    ).select("phone", F.col("est_rows").cast("long").alias("est_rows"))


def change_time(changed_at: Column | str) -> Column:
    """The change time as a wall-clock ``timestamp_ntz``; NULL for other layouts.

    The placeholder year 0001 counts as no time.  Impossible dates give
    NULL instead of failing under ANSI mode.
    """
    c = F.col(changed_at) if isinstance(changed_at, str) else changed_at
    known = c.rlike(CHANGE_TIME_PATTERNS[0]) | c.rlike(CHANGE_TIME_PATTERNS[1])

    def part(i: int, kind: str) -> Column:
        return F.regexp_extract(c, _PARTS, i).try_cast(kind)

    stamp = F.try_make_timestamp_ntz(
        part(1, "int"), part(2, "int"), part(3, "int"),
        part(4, "int"), part(5, "int"), part(6, "decimal(16,6)"),
    )
    return F.when(known & ~c.startswith("0001-"), stamp)


def change_lag_quantiles(history: DataFrame) -> DataFrame:
    """Approximate quantiles of ``loaded_at - changed_at`` in seconds."""
    changed = change_time("changed_at")
    loaded = F.col("loaded_at").cast("timestamp_ntz")
    lag = F.timestamp_diff("MICROSECOND", changed, loaded) / F.lit(1e6)
    lags = history.select(lag.alias("lag")).where(F.col("lag").isNotNull())
    qs = F.array(*[F.lit(q) for q in LAG_QUANTILES])
    sketch = lags.agg(F.percentile_approx("lag", qs, QUANTILE_ACCURACY).alias("v"))
    return sketch.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("lag_seconds")))
    ).select(F.col("q").cast("double"), F.col("lag_seconds").cast("double"))
