"""How phones are used over time: shared or passed on, how long, and with which prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contact_quality.functions.phones import change_day, valid_day
from contact_quality.operators.history import phone_normalize, phone_periods

#: Months after which the share of phones still in use is reported, and days in each.
LIFETIME_MONTHS, MONTH_DAYS = (1, 3, 6, 12, 24, 48, 96), 30
#: Characters of an area code, and the share of persons below which a prefix is rare.
PREFIX_LENGTH, RARE_SHARE = 3, 0.001


def phone_handover(history: DataFrame) -> DataFrame:
    """Phones that several persons have held: at the same time, or one after the other.

    Most phones only ever have one person, so those of several are found first.  Every
    period of these adds a holder on its first day and takes one away on the day it ends.
    The changes are summed up per phone and day, so persons never meet in pairs, and
    a phone has no more rows to put in order than there are days.
    """
    # With the length as another key Spark can split the rows of a hot phone in the join.
    periods = phone_periods(history, "period").where("phone <> ''").withColumn("length", F.length("phone"))
    persons = (
        periods.where("period = 1")
        .groupBy("phone")
        .agg(F.count(F.lit(1)).alias("persons"))
        .where("persons >= 2")
        .withColumn("length", F.length("phone"))
    )
    change = F.inline(
        F.array(
            F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("more")),
            F.struct(F.col("valid_to").alias("day"), F.lit(-1).alias("more")),
        )
    )
    so_far = Window.partitionBy("phone").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    kind = F.when(F.col("most_at_once") >= 2, "shared").otherwise("passed_on")
    return (
        periods.join(persons, ["phone", "length"])
        .select("phone", "persons", change)
        .where("day IS NOT NULL")
        .groupBy("phone", "persons", "day")
        .agg(F.sum("more").alias("more"))
        .withColumn("holders", F.sum("more").over(so_far))
        .groupBy("phone", "persons")
        .agg(
            F.max("holders").alias("most_at_once"),
            F.min_by("day", F.struct(-F.col("holders"), "day")).alias("peak_day"),
        )
        .withColumn("kind", kind)
    )


def period_kinds(history: DataFrame) -> DataFrame:
    """(person_id, phone, valid_from, phone_kind): the kind of the versions that decide each day."""
    latest = Window.partitionBy("person_id", "day").orderBy(F.col("seq").desc_nulls_last())
    return (
        phone_normalize(history, "phone_kind")
        .where("day IS NOT NULL")
        .withColumn("_rank", F.rank().over(latest))
        .where("_rank = 1 AND seq IS NOT NULL AND phone IS NOT NULL")
        .groupBy("person_id", "phone", F.col("day").alias("valid_from"))
        .agg(F.min("phone_kind").alias("phone_kind"))
    )


def phone_lifetime(history: DataFrame) -> DataFrame:
    """The share of phones still in use after so many months, by kind of phone.

    A product-limit estimate: phones in use today count as long as they have been watched.
    """
    started, ended = valid_day("valid_from"), valid_day("valid_to")
    last = history.select(F.max(valid_day(change_day("changed_at")))).scalar()
    lengths = (
        phone_periods(history)
        .where(F.col("phone").isNotNull() & started.isNotNull() & (F.col("valid_to").isNull() | ended.isNotNull()))
        .join(period_kinds(history), ["person_id", "phone", "valid_from"], "left")
        .groupBy("phone_kind", F.datediff(F.coalesce(ended, last), started).alias("days"))
        .agg(F.count(F.lit(1)).alias("periods"), F.count("valid_to").alias("ended"))
    )
    longer = Window.partitionBy("phone_kind").orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    stay = lengths.select(
        "phone_kind",
        "days",
        "periods",
        (1 - F.col("ended") / F.sum("periods").over(longer)).alias("stay"),
    ).select("*", F.explode(F.array(*map(F.lit, LIFETIME_MONTHS))).alias("months"))
    within = F.when(F.col("days") <= MONTH_DAYS * F.col("months"), F.col("stay")).otherwise(1.0)
    return stay.groupBy("phone_kind", "months").agg(
        F.sum("periods").alias("periods"), F.product(within).alias("share_current")
    )


def prefix_anomalies(history: DataFrame, share: float = RARE_SHARE) -> DataFrame:
    """The shortest prefixes of phones that fewer than ``share`` of all persons have."""
    starts = (
        phone_normalize(history)
        .where("phone <> ''")
        .select("person_id", F.left("phone", F.lit(PREFIX_LENGTH)).alias("start"))
        .distinct()
    )
    lengths = F.sequence(F.lit(0), F.length("start"))
    prefix = F.explode(F.transform(lengths, lambda length: F.left("start", length)))
    counts = starts.select("person_id", prefix.alias("prefix")).distinct().groupBy("prefix")
    counts = counts.agg(F.count(F.lit(1)).alias("persons"))
    # Everybody has the empty prefix.  A prefix has no more persons than a shorter one of it.
    everybody = counts.where("prefix = ''").select("persons").scalar()
    shorter = counts.where(F.col("persons") >= share * everybody).select(F.col("prefix").alias("shorter"))
    rare = counts.where((F.col("persons") < share * everybody) & (F.col("prefix") != ""))
    parent = F.left("prefix", F.length("prefix") - 1)
    return rare.join(shorter, parent == F.col("shorter"), "left_semi").select("prefix", "persons")
