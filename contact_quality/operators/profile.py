"""Profiles that expose repeated keys and overlaps in the inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contact_quality.functions import id_to_int
from contact_quality.operators.history import latest_phone_day


def _key_counts(df: DataFrame, subject: str, keys: list[str]) -> DataFrame:
    """Total rows against distinct keys; a NULL key counts as one value."""
    return df.agg(
        F.lit(subject).alias("subject"),
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_distinct(F.struct(*keys)).cast("long").alias("distinct_keys"),
    )


def key_uniqueness(members: DataFrame, persons: DataFrame, history: DataFrame) -> DataFrame:
    """Members by customer id, persons by person id, latest days by pair."""
    return (
        _key_counts(members, "members", ["customer_id"])
        .unionByName(_key_counts(persons, "persons", ["person_id"]))
        .unionByName(_key_counts(latest_phone_day(history), "latest_days", ["person_id", "latest_day"]))
    )


def distinct_portfolios(members: DataFrame) -> DataFrame:
    return members.select("portfolio").distinct()


def portfolio_overlap(members: DataFrame) -> DataFrame:
    """Customers listed under two or more portfolio labels."""
    return (
        members.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("portfolio").cast("long").alias("portfolio_count"),
            F.count(F.lit(1)).cast("long").alias("member_rows"),
        )
        .where(F.col("portfolio_count") >= 2)
    )


def person_email_conflicts(persons: DataFrame) -> DataFrame:
    """Persons whose master rows disagree on the e-mail address.

    One row per person with two or more distinct full addresses
    (``local@domain`` as stored, both parts non-NULL) among its rows:
    ``versions`` = its rows, ``addresses`` = distinct addresses, and
    ``latest_address`` = the address of its latest row by ``created_at``
    (the greater address on a tie).  Addresses are grouped per (person,
    address) first, so a person with many rows is combined map-side.
    """
    address = F.when(
        F.col("email_local").isNotNull() & F.col("email_domain").isNotNull(),
        F.concat("email_local", F.lit("@"), "email_domain"),
    )
    per_address = persons.groupBy("person_id", address.alias("address")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("created_at").alias("last_seen"),
    )
    return (
        per_address.groupBy("person_id")
        .agg(
            F.sum("n").cast("long").alias("versions"),
            F.count("address").cast("long").alias("addresses"),
            F.max(
                F.when(F.col("address").isNotNull(), F.struct("last_seen", "address"))
            ).getField("address").alias("latest_address"),
        )
        .where(F.col("addresses") >= 2)
    )


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """How filled and how varied each column of a table is.

    Equal values of a column are counted together before anything else, so an exact distinct
    count needs one shuffle of distinct values.  Each column is read by itself: a task then
    holds the values of one column, however many the table has.
    """
    return reduce(DataFrame.unionByName, [_value_profile(table, column) for column in table.columns]).select(
        F.lit(name).alias("table_name"), "*"
    )


def _value_profile(table: DataFrame, column: str) -> DataFrame:
    kind = table.schema[column].dataType.typeName()
    # Local times repeat when clocks go back; microseconds don't.
    stored = F.unix_micros(column) if kind == "timestamp" else F.col(column)
    value = F.col("value")

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count")).otherwise(0)), F.lit(0))

    def text_rows(condition: Column) -> Column:
        return rows(condition) if kind == "string" else F.lit(None).cast("long")

    return table.select(stored.cast("string").alias("value")).groupBy("value").count().agg(
        F.lit(column).alias("column_name"),
        rows(F.lit(True)).alias("row_count"),
        rows(value.isNull()).alias("null_count"),
        text_rows(F.trim(value) == "").alias("blank_count"),
        text_rows(id_to_int(value).isNotNull()).alias("integer_count"),
        F.count("value").alias("distinct_count"),
    )
