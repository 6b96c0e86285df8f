"""The customer universe: persons matched to members, with current phones.

* current universe -- every pair of a person row and a member row whose
  customer id equals the person id read as an integer.  Repeats multiply on
  purpose: the job counts rows, and a customer in two portfolios is two rows.
* universe with phone -- the current universe left-joined to the current
  phones on the person id text, so customers without a phone stay (phone
  NULL) and a person with tied current phones gets one row per phone.

Both are plain equi-joins; Catalyst drops NULL keys before the shuffle,
broadcasts a side that is small at run time and AQE splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contact_quality.functions import id_to_int

ACTIVE = 1


def is_active(flag: str = "active_flag"):
    """Active means a flag equal to 1 exactly (10, -1 and NULL are not)."""
    return F.col(flag) == F.lit(ACTIVE)


def current_universe(persons: DataFrame, members: DataFrame) -> DataFrame:
    """Person rows joined to member rows on ``int(person_id) = customer_id``.

    Columns: every person column as stored, then customer_id, portfolio and
    active_flag.
    """
    keyed = persons.withColumn("_person_key", id_to_int("person_id"))
    joined = keyed.join(
        members.select("customer_id", "portfolio", "active_flag"),
        F.col("_person_key") == F.col("customer_id"),
        "inner",
    )
    return joined.select(*persons.columns, "customer_id", "portfolio", "active_flag")


def active_universe(universe: DataFrame) -> DataFrame:
    """Rows whose flag, written as a decimal integer, contains the digit 1.

    This loose test (1, 10, -1, 21 all qualify) is kept for the one report
    that used it; every rule uses :func:`is_active`.
    """
    return universe.where(F.col("active_flag").cast("string").contains("1"))


def universe_with_phone(current: DataFrame, phones: DataFrame) -> DataFrame:
    """Attach ``phones`` (person_id, phone) to the current universe."""
    return current.join(phones.select("person_id", "phone"), "person_id", "left").select(
        *current.columns, "phone"
    )


def active_filter(df: DataFrame) -> DataFrame:
    """Active rows of any universe-shaped frame."""
    return df.where(is_active())


def orphan_members(members: DataFrame, persons: DataFrame) -> DataFrame:
    """Member rows that match no person, with the reason.

    ``bad_id`` for an id that failed conversion, ``unknown_person`` for an id
    no person row has.  NULL ids never enter the anti-join, so they cannot
    pile up in one shuffle partition.
    """
    bad = members.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("bad_id"))
    known = persons.select(id_to_int("person_id").alias("customer_id")).where(
        F.col("customer_id").isNotNull()
    )
    unknown = (
        members.where(F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_anti")
        .withColumn("reason", F.lit("unknown_person"))
    )
    cols = ["customer_id", "portfolio", "active_flag", "reason"]
    return bad.select(*cols).unionByName(unknown.select(*cols))
