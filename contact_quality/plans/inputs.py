"""The job's inputs, read from a folder of Parquet tables.

* ``corporate_feed``, ``sme_feed``, ``retail_feed``, ``global_feed`` -- the four
  portfolio feeds, conformed and unioned into the member table;
* ``person_master`` -- one row per person version;
* ``phone_history`` -- one row per phone version;
* ``email_domains`` -- accepted e-mail domain suffixes;
* ``seller_ledger`` -- the sales file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contact_quality.operators import conform, history, universe
from contact_quality.sources import read_table


def conformed_feeds(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    """Corporate, small-business, retail and global member rows, in that order."""
    return [
        conform.conform_corporate(read_table(spark, tables_dir, "corporate_feed")),
        conform.conform_sme(read_table(spark, tables_dir, "sme_feed")),
        conform.conform_retail(conform.retail_fields(read_table(spark, tables_dir, "retail_feed"))),
        conform.conform_global(read_table(spark, tables_dir, "global_feed")),
    ]


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.portfolio_union(*conformed_feeds(spark, tables_dir))


def persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "person_master")


def phone_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "phone_history")


def domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "email_domains")


def current_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe.current_universe(persons(spark, tables_dir), members(spark, tables_dir))


def current_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.current_phone(phone_history(spark, tables_dir))


def universe_with_phone(
    spark: SparkSession, tables_dir: str, cutoff_day: str | None = None
) -> DataFrame:
    """The universe every rule reads; ``cutoff_day`` limits the phone history."""
    phones = phone_history(spark, tables_dir)
    current = (
        history.current_phone(phones)
        if cutoff_day is None
        else history.current_phone_as_of(phones, cutoff_day)
    )
    return universe.universe_with_phone(current_universe(spark, tables_dir), current)
