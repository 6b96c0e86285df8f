"""Plans for the member table, the universe and their profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contact_quality.operators import conform, corrections, profile, report
from contact_quality.operators import universe as uv
from contact_quality.plans import inputs
from contact_quality.session import new_run_dir
from contact_quality.sources import read_table


def conform_corporate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corporate feed as member rows (portfolio BEI)."""
    return conform.conform_corporate(read_table(spark, tables_dir, "corporate_feed"))


def conform_sme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small-business feed as member rows (portfolio PYMES)."""
    return conform.conform_sme(read_table(spark, tables_dir, "sme_feed"))


def conform_retail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw retail lines as member rows (portfolio PARTICULARES)."""
    records = read_table(spark, tables_dir, "retail_feed")
    return conform.conform_retail(conform.retail_fields(records))


def conform_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global workbook rows as member rows (portfolio BMG, all active)."""
    return conform.conform_global(read_table(spark, tables_dir, "global_feed"))


def portfolio_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member table: all four conformed feeds, repeats kept."""
    return inputs.members(spark, tables_dir)


def distinct_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio labels present among member rows."""
    return profile.distinct_portfolios(inputs.members(spark, tables_dir))


def portfolio_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers listed under two or more portfolios, with their row counts."""
    return profile.portfolio_overlap(inputs.members(spark, tables_dir))


def feed_intake_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose id or flag is not a usable integer, one row per problem.

    They are saved as ``quarantine`` beside the conformed ``members`` in a new
    folder for this run, and read back from there.
    """
    folder = new_run_dir(spark, "feed-intake")
    inputs.members(spark, tables_dir).write.parquet(f"{folder}/members")
    intake_problems(spark, tables_dir).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def intake_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The problems of all four feeds."""
    corporate = read_table(spark, tables_dir, "corporate_feed")
    sme = read_table(spark, tables_dir, "sme_feed")
    retail = conform.retail_fields(read_table(spark, tables_dir, "retail_feed"))
    world = read_table(spark, tables_dir, "global_feed")
    return (
        conform.intake_problems(corporate, conform.CORPORATE, F.col("customer_id"), F.col("active_flag"))
        .unionByName(conform.intake_problems(sme, conform.SME, F.col("customer_id"), F.col("active_flag")))
        .unionByName(conform.intake_problems(retail, conform.RETAIL, F.col("_c0"), F.col("_c12")))
        .unionByName(conform.intake_problems(world, conform.GLOBAL, F.col("buc_mx"), None))
    )


def current_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person rows matched to member rows by integer id."""
    return inputs.current_universe(spark, tables_dir)


def active_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current universe rows whose flag, as text, contains the digit 1."""
    return uv.active_universe(inputs.current_universe(spark, tables_dir))


def universe_with_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The universe every rule reads: current universe plus current phones."""
    return inputs.universe_with_phone(spark, tables_dir)


def active_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows with active flag 1."""
    return uv.active_filter(inputs.universe_with_phone(spark, tables_dir))


def orphan_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member rows that match no person, with the reason."""
    return uv.orphan_members(inputs.members(spark, tables_dir), inputs.persons(spark, tables_dir))


def count_current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the current universe."""
    return report.count_rows(inputs.current_universe(spark, tables_dir), "current_rows")


def count_active_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active denominator: universe rows with active flag 1."""
    return report.count_active_rows(inputs.universe_with_phone(spark, tables_dir))


def count_current_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current denominator: distinct persons of the universe."""
    return report.count_current_persons(inputs.universe_with_phone(spark, tables_dir))


def key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total against distinct keys for members, persons and latest change days."""
    return profile.key_uniqueness(
        inputs.members(spark, tables_dir),
        inputs.persons(spark, tables_dir),
        inputs.phone_history(spark, tables_dir),
    )


def person_email_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose master rows carry two or more different e-mail addresses."""
    return profile.person_email_conflicts(inputs.persons(spark, tables_dir))


PROFILED_TABLES = (
    "corporate_feed",
    "sme_feed",
    "global_feed",
    "person_master",
    "phone_history",
    "email_domains",
    "seller_ledger",
)


def input_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How filled and varied every column of every input is, to spot shifted ones.

    The headerless retail lines are profiled by field, up to the longest line.
    """
    records = read_table(spark, tables_dir, "retail_feed")
    width = conform.widest_record(records)
    fields = conform.retail_fields(records, width=width)
    fields = fields.toDF(*[f"field_{at}" for at in range(width)])
    profiles = [profile.column_profile(fields, "retail_feed")]
    for name in PROFILED_TABLES:
        profiles.append(profile.column_profile(read_table(spark, tables_dir, name), name))
    return reduce(DataFrame.unionByName, profiles)


def email_domain_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intended domain for e-mail domains that look like typing errors."""
    return corrections.domain_corrections(inputs.persons(spark, tables_dir))
