"""Plans over the phone history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contact_quality.operators import history as hist
from contact_quality.plans import inputs
from contact_quality.sources import scan_parquet as read_parquet

# The placeholder person that holds unassigned phones.
PLACEHOLDER_PERSON = "00000000"


def phone_version_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person, change day and sequence of every phone version."""
    return hist.phone_version_keys(inputs.phone_history(spark, tables_dir))


def phone_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every phone version with its trimmed, joined phone text."""
    return hist.phone_normalize(inputs.phone_history(spark, tables_dir))


def latest_phone_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest change day per person."""
    return hist.latest_phone_day(inputs.phone_history(spark, tables_dir))


def phone_change_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (person, change day) pairs."""
    return hist.phone_change_days(inputs.phone_history(spark, tables_dir))


def latest_phone_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, the latest day and that day's highest sequence."""
    return hist.latest_phone_version(inputs.phone_history(spark, tables_dir))


def current_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's current phones, ties kept."""
    return inputs.current_phone(spark, tables_dir)


def phone_history_lookup(
    spark: SparkSession, tables_dir: str, person_id: str = PLACEHOLDER_PERSON
) -> DataFrame:
    """Every stored version of one person (the placeholder person by default)."""
    return hist.phone_history_lookup(inputs.phone_history(spark, tables_dir), person_id)


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phone history read with the schema its Parquet file carries.

    Arrival times have no zone and keep their wall-clock value in every session.
    """
    return read_parquet(spark, f"{tables_dir.rstrip('/')}/phone_history.parquet", zoned_timestamps=False)


def phone_change_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with three or more distinct phones changed in one year."""
    return hist.phone_change_churn(inputs.phone_history(spark, tables_dir))


def current_phone_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phone history as dated periods, to join the phone of any past day."""
    return hist.phone_periods(inputs.phone_history(spark, tables_dir))
