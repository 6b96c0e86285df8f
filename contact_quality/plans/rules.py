"""Plans for the rules, their counts, evidence and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contact_quality.operators import report
from contact_quality.operators import rules as rl
from contact_quality.plans import inputs

# Default cut-off day of the as-of report.
DEFAULT_CUTOFF_DAY = "2023-12-31"


def _universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.universe_with_phone(spark, tables_dir)


def _dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.domain_dictionary(inputs.domains(spark, tables_dir))


def kpi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-rule KPI report over current and active customers."""
    return report.kpi_report(_universe(spark, tables_dir))


def kpi_report_as_of(
    spark: SparkSession, tables_dir: str, cutoff_day: str = DEFAULT_CUTOFF_DAY
) -> DataFrame:
    """The KPI report from phone versions changed on or before ``cutoff_day``."""
    return report.kpi_report(inputs.universe_with_phone(spark, tables_dir, cutoff_day))


def report_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI report as of the end of every month of the phone history."""
    return report.report_by_month(
        inputs.current_universe(spark, tables_dir), inputs.phone_history(spark, tables_dir)
    )


def report_by_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KPI report per portfolio, sharing judged over the whole universe."""
    return report.report_by_portfolio(_universe(spark, tables_dir))


def phone_missing_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active universe rows without a phone."""
    return rl.flagged_rows(_universe(spark, tables_dir), "phone_missing", active_only=True)


def phone_bad_length_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active universe rows whose phone is not ten characters long."""
    return rl.flagged_rows(_universe(spark, tables_dir), "phone_bad_length", active_only=True)


def phone_digit_run_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active universe rows with five or more equal digits in a row, with the run."""
    return rl.phone_digit_run_rows(_universe(spark, tables_dir), active_only=True)


def phone_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows with an ascending seven-digit run followed by a digit, with the run."""
    return rl.phone_sequence_rows(_universe(spark, tables_dir))


def phone_sequence_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rows of :func:`phone_sequence`."""
    return rl.phone_sequence_rows(_universe(spark, tables_dir), active_only=True)


def count_phone_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows without a phone."""
    return rl.count_rule(_universe(spark, tables_dir), "phone_missing", "missing_rows")


def count_phone_bad_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows whose phone is not ten characters long."""
    return rl.count_rule(_universe(spark, tables_dir), "phone_bad_length", "bad_length_rows")


def count_phone_digit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows with five or more equal digits in a row."""
    return rl.count_rule(_universe(spark, tables_dir), "phone_digit_run", "digit_run_rows")


def phone_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows per phone, the NULL phone counted as 0."""
    return rl.phone_frequency(_universe(spark, tables_dir))


def phone_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows whose phone two or more rows carry, with the count."""
    return rl.phone_shared(_universe(spark, tables_dir))


def phone_shared_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active shared-phone evidence in phone, then person order."""
    return rl.phone_shared_detail(_universe(spark, tables_dir))


def placeholder_phone_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose current phone is a placeholder, per portfolio."""
    return rl.placeholder_phone_owners(_universe(spark, tables_dir))


def multi_phone_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons with more than one universe row carrying a phone."""
    return rl.multi_phone_persons(_universe(spark, tables_dir))


def domain_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted domain suffixes without dots."""
    return _dictionary(spark, tables_dir)


def email_domain_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe e-mail domains split into their first four labels."""
    return rl.email_domain_labels(_universe(spark, tables_dir))


def email_bad_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows whose domain's second label is not accepted."""
    labels = rl.email_domain_labels(_universe(spark, tables_dir))
    return rl.email_bad_domain(labels, _dictionary(spark, tables_dir))


def email_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows with a NULL e-mail local part or domain."""
    return rl.email_missing(_universe(spark, tables_dir))


def count_email_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and active counts of rows with a missing e-mail part."""
    return rl.count_email_missing(_universe(spark, tables_dir))


def email_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person and e-mail parts of every universe row."""
    return rl.email_evidence(_universe(spark, tables_dir))


def email_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows per person and concatenated address."""
    return rl.email_frequency(_universe(spark, tables_dir))


def email_repeated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person and address groups found on two or more universe rows."""
    return rl.email_repeated(_universe(spark, tables_dir))


def email_shared_across_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses used by two or more persons."""
    return rl.email_shared_across_persons(_universe(spark, tables_dir))


def person_rule_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per universe row with a boolean per rule."""
    flags = rl.rule_flags(
        _universe(spark, tables_dir), _dictionary(spark, tables_dir), repeated=False
    )
    return flags.select(
        "person_id",
        "portfolio",
        "active_flag",
        "phone",
        "phone_missing",
        "phone_bad_length",
        "phone_digit_run",
        "phone_sequence",
        rl.PHONE_SHARED,
        "email_missing",
        rl.EMAIL_BAD_DOMAIN,
    )


def rule_evidence_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing universe row of all eight rules, tagged by rule."""
    flags = rl.rule_flags(_universe(spark, tables_dir), _dictionary(spark, tables_dir))
    return rl.evidence_by_rule(flags)


def rule_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each pair of the eight rules, over all and active rows."""
    flags = rl.rule_flags(_universe(spark, tables_dir), _dictionary(spark, tables_dir))
    return rl.rule_overlap(flags)


def rule_threshold_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Universe rows that the phone rules would flag at other thresholds."""
    return rl.threshold_effects(_universe(spark, tables_dir))


def rule_outcome_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign outcomes on phones that each phone rule flags and on others."""
    return rl.rule_outcomes(inputs.phone_history(spark, tables_dir))
