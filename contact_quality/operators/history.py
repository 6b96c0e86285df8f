"""Phone history: versions, change days and each person's current phone.

A phone version is one row of the history.  Its *day* is the first ten
characters of the change time, compared as text, so the time of day never
breaks ties.  A person's current phone is the phone of the versions on the
person's latest day carrying that day's highest sequence number; ties with
different numbers all survive and exact repeats collapse.

Current phones come from a rank window over one scan and one shuffle of the
history.  Spark trims every person to the top-ranked rows inside each map task
first, so of a person holding a large share of the history (a placeholder id)
only each task's latest versions meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contact_quality.functions import change_day, phone_text

VERSION_KEY = ("person_id", "day", "seq")


def phone_version_keys(history: DataFrame) -> DataFrame:
    """Person, change day and sequence of every version, repeats kept."""
    return history.select("person_id", change_day("changed_at").alias("day"), "seq")


def phone_normalize(history: DataFrame, *others: str) -> DataFrame:
    """Person, change day, sequence and phone text of every version, and ``others`` as stored."""
    return history.select(
        *others,
        "person_id",
        change_day("changed_at").alias("day"),
        "seq",
        phone_text("prefix", "line").alias("phone"),
    )


def latest_phone_day(history: DataFrame) -> DataFrame:
    """Latest non-NULL change day per person (NULL when the person has none)."""
    return (
        phone_version_keys(history)
        .groupBy("person_id")
        .agg(F.max("day").alias("latest_day"))
    )


def phone_change_days(history: DataFrame) -> DataFrame:
    """Distinct (person, day) pairs; a NULL day is a value of its own."""
    return phone_version_keys(history).select("person_id", "day").distinct()


def _latest_keys(versions: DataFrame) -> DataFrame:
    """Per person, the greatest (day, seq) among versions with a day.

    Struct ordering compares the day first; a NULL seq sorts below any
    number, so seq is NULL only when every version of that day lacks one.
    """
    return (
        versions.where(F.col("day").isNotNull())
        .groupBy("person_id")
        .agg(F.max(F.struct("day", "seq")).alias("k"))
        .select("person_id", F.col("k.day").alias("day"), F.col("k.seq").alias("seq"))
    )


def latest_phone_version(history: DataFrame) -> DataFrame:
    """Per person with a dated version: the latest day and its highest seq."""
    return _latest_keys(phone_version_keys(history))


def current_phone_from_versions(versions: DataFrame, *within: str) -> DataFrame:
    """Current phones from normalized versions ``(person_id, day, seq, phone)``.

    ``within`` names columns, such as the kind of phone, for each value of which a
    person has current phones of their own.
    """
    latest = Window.partitionBy("person_id", *within).orderBy(
        F.col("day").desc(), F.col("seq").desc_nulls_last()
    )
    return (
        versions.where(F.col("day").isNotNull())
        .withColumn("_rank", F.rank().over(latest))
        .where((F.col("_rank") == 1) & F.col("seq").isNotNull())
        .select("person_id", *within, "phone")
        .distinct()
    )


def current_phone(history: DataFrame) -> DataFrame:
    """One row per distinct (person_id, phone) of each person's current versions."""
    return current_phone_from_versions(phone_normalize(history))


def current_phone_as_of(history: DataFrame, cutoff_day: str) -> DataFrame:
    """Current phones as they stood on ``cutoff_day`` ('YYYY-MM-DD', inclusive)."""
    versions = phone_normalize(history).where(F.col("day") <= F.lit(cutoff_day))
    return current_phone_from_versions(versions)


def deciding_versions(versions: DataFrame, period: str = "day") -> DataFrame:
    """(person_id, period, phone): the phones in force at the end of each period.

    They are those of the period's latest day with its highest sequence.  Where
    that day has no sequence at all, the phone is NULL.
    """
    latest = Window.partitionBy("person_id", period).orderBy(
        F.col("day").desc(), F.col("seq").desc_nulls_last()
    )
    return (
        versions.withColumn("_rank", F.rank().over(latest))
        .where(F.col("_rank") == 1)
        .select(
            "person_id",
            period,
            F.when(F.col("seq").isNotNull(), F.col("phone")).alias("phone"),
            F.col("seq").isNotNull().alias("has_phone"),
        )
        .distinct()
    )


def with_next(rows: DataFrame, period: str) -> DataFrame:
    """Adds each period's number and the following period of the same person.

    Only distinct periods are put in order, so a person of very many rows takes
    no more than one row per calendar day there.
    """
    order = Window.partitionBy("_person").orderBy("_period")
    periods = (
        rows.select(F.col("person_id").alias("_person"), F.col(period).alias("_period"))
        .distinct()
        .withColumn("number", F.row_number().over(order))
        .withColumn("next", F.lead("_period").over(order))
    )
    same = F.col("person_id").eqNullSafe(F.col("_person")) & (F.col(period) == F.col("_period"))
    return rows.join(periods, same).drop("_person", "_period")


def phone_periods(history: DataFrame, *numbers: str) -> DataFrame:
    """Unbroken periods in which a person had a phone, from day to day.

    ``valid_to`` is the first change day without the phone, NULL while it is current.
    ``numbers`` may name a column for the number of the period among those in which
    the person had that phone, from 1 on.
    """
    versions = phone_normalize(history).where(F.col("day").isNotNull())
    rows = with_next(deciding_versions(versions), "day").where("has_phone")
    order = Window.partitionBy("person_id", "phone").orderBy("day")
    goes_on = F.lag("next").over(order) == F.col("day")
    return (
        rows.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("_run", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("person_id", "phone", "_run")
        .agg(F.min("day").alias("valid_from"), F.max_by("next", "day").alias("valid_to"))
        .select("person_id", "phone", "valid_from", "valid_to", *[F.col("_run").alias(n) for n in numbers])
    )


def phone_history_lookup(history: DataFrame, person_id: str) -> DataFrame:
    """Every version of one person, as stored; the filter reaches the scan."""
    return history.where(F.col("person_id") == F.lit(person_id))


# --- incremental maintenance ------------------------------------------------
#
# A current-phone *state* holds, per person, the rows that decide the current
# phone: ``(person_id, day, seq, phone, has_phone)``.  Rows at the person's
# latest key carry ``has_phone = true``; a person whose latest key has a NULL
# seq keeps one marker row with ``has_phone = false`` so that older versions
# arriving later cannot take over.  Merging a batch into a state gives the
# state of all rows seen so far, and merging the same batch twice changes
# nothing.

STATE_COLUMNS = ("person_id", "day", "seq", "phone", "has_phone")
STATE_SCHEMA = "person_id string, day string, seq int, phone string, has_phone boolean"


def latest_state(candidates: DataFrame) -> DataFrame:
    """Keep each person's rows at the greatest (day, seq), as state rows.

    The rows may come from several states.  Spark trims each person to the
    top-ranked rows inside every map task before the one shuffle, and the
    distinct that follows reuses that partitioning.  Rows at a key with a
    NULL seq collapse into the person's marker row.
    """
    order = Window.partitionBy("person_id").orderBy(
        F.col("day").desc(), F.col("seq").desc_nulls_last()
    )
    usable = F.col("has_phone") & F.col("seq").isNotNull()
    return (
        candidates.withColumn("_rank", F.rank().over(order))
        .where(F.col("_rank") == 1)
        .select(
            "person_id",
            "day",
            "seq",
            F.when(usable, F.col("phone")).alias("phone"),
            usable.alias("has_phone"),
        )
        .distinct()
    )


def state_candidates(history: DataFrame) -> DataFrame:
    """History rows as state candidates (only dated versions can be current)."""
    return (
        phone_normalize(history)
        .where(F.col("day").isNotNull())
        .withColumn("has_phone", F.lit(True))
        .select(*STATE_COLUMNS)
    )


def merge_current_phone_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge raw history rows ``batch`` into a current-phone ``state``.

    The state holds at most the deciding rows per person, so merging is one
    aggregation over the state and the batch, and one join back to the keys.
    """
    fresh = state_candidates(batch)
    candidates = fresh if state is None else state.select(*STATE_COLUMNS).unionByName(fresh)
    return latest_state(candidates)


def current_phone_from_state(state: DataFrame) -> DataFrame:
    """The current-phone table ``(person_id, phone)`` held by a state."""
    return state.where(F.col("has_phone")).select("person_id", "phone")


# Distinct phones in one calendar year from which a person counts as churning.
CHURN_MIN_PHONES = 3


def phone_change_churn(history: DataFrame, min_phones: int = CHURN_MIN_PHONES) -> DataFrame:
    """Persons whose phone changed to many different numbers within one year.

    Per person and change year (first four characters of the change day):
    the number of versions and of distinct non-NULL phones; rows with at
    least ``min_phones`` distinct phones are returned.  Unstable contact
    records and placeholder persons stand out.  Both counts are computed by
    aggregating (person, year, phone) first, so a person holding a large share
    of the history is combined map-side.
    """
    versions = phone_normalize(history).where(F.col("day").isNotNull())
    per_phone = versions.groupBy(
        "person_id", F.substring("day", 1, 4).alias("year"), "phone"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_phone.groupBy("person_id", "year")
        .agg(
            F.sum("n").cast("long").alias("versions"),
            F.count("phone").cast("long").alias("distinct_phones"),
        )
        .where(F.col("distinct_phones") >= min_phones)
    )
