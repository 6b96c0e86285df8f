"""Phone and e-mail rules over the universe.

A rule is declared once -- its KPI code and the flag that marks a failing
universe row -- and counts, evidence and reports all derive from it.  Row
rules look at one row; the shared-phone rule counts rows per phone over the
whole universe (active or not) and the domain rule consults the dictionary
of accepted domain suffixes.

Counting never needs a row-level join: per-phone totals are aggregated
map-side first, so placeholder phones shared by millions of rows, and the
NULL phone group, never gather in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contact_quality.functions import (
    address_key,
    concatenated_address,
    digit_run,
    domain_label,
    dotless_suffix,
    has_digit_run,
    has_sequence,
    normalized_label,
    phone_text,
    sequence_run,
)
from contact_quality.functions.phones import PHONE_LENGTH, RUN_LENGTH, has_bad_length
from contact_quality.operators.universe import is_active


@dataclass(frozen=True)
class RowRule:
    """A rule decided by one universe row."""

    name: str
    kpi: str
    flag: Column


def _flag(c: Column) -> Column:
    """A rule flag is never NULL: an undecidable test does not fail the row."""
    return F.coalesce(c, F.lit(False))


PHONE_SHARED = "phone_shared"
EMAIL_BAD_DOMAIN = "email_bad_domain"
EMAIL_REPEATED = "email_repeated"

# Every rule and its KPI code.  The first six make up the KPI report, in its order.
KPI_CODES = {
    "phone_missing": "K.BMX.PE.00005.O.002",
    "phone_bad_length": "K.BMX.PE.00005.O.003",
    "phone_digit_run": "K.BMX.PE.00005.O.004",
    "phone_sequence": "K.BMX.PE.00005.O.006",
    PHONE_SHARED: "K.BMX.PE.00005.O.007",
    "email_missing": "K.BMX.PE.00006.O.002",
    EMAIL_BAD_DOMAIN: "K.BMX.PE.00006.O.003",
    EMAIL_REPEATED: "K.BMX.PE.00006.O.004",
}
ALL_RULES = tuple(KPI_CODES.items())
REPORT_RULES = ALL_RULES[:6]


def row_rules(phone_length: int = PHONE_LENGTH, run_length: int = RUN_LENGTH) -> list[RowRule]:
    """The row rules of the KPI report, in report order.

    ``phone_length`` is the length of a well-formed phone, ``run_length`` the
    number of equal digits in a row that make one suspect.
    """
    phone = F.col("phone")
    flags = {
        "phone_missing": phone.isNull(),
        "phone_bad_length": _flag(has_bad_length(phone, phone_length)),
        "phone_digit_run": _flag(has_digit_run(phone, run_length)),
        "phone_sequence": _flag(has_sequence(phone)),
        "email_missing": F.col("email_local").isNull() | F.col("email_domain").isNull(),
    }
    return [RowRule(name, KPI_CODES[name], flag) for name, flag in flags.items()]


# Minimum number of universe rows carrying a phone for it to count as shared.
SHARED_MIN_ROWS = 2


def rule_by_name(name: str) -> RowRule:
    for r in row_rules():
        if r.name == name:
            return r
    raise KeyError(name)


# --- row rules --------------------------------------------------------------


def flagged_rows(universe: DataFrame, rule: str, active_only: bool = False) -> DataFrame:
    """Universe rows failing a row rule, repeats kept, all columns."""
    cond = rule_by_name(rule).flag
    if active_only:
        cond = cond & is_active()
    return universe.where(cond)


def phone_digit_run_rows(universe: DataFrame, active_only: bool = False) -> DataFrame:
    """Rows whose phone has a run of five or more equal digits, with the run."""
    return flagged_rows(universe, "phone_digit_run", active_only).withColumn(
        "matched_run", digit_run("phone")
    )


def phone_sequence_rows(universe: DataFrame, active_only: bool = False) -> DataFrame:
    """Rows whose phone has an ascending seven-digit run and a digit after it."""
    return flagged_rows(universe, "phone_sequence", active_only).withColumn(
        "matched_run", sequence_run("phone")
    )


def phone_evidence(rows: DataFrame) -> DataFrame:
    """Evidence columns of a phone rule: the person and the phone."""
    return rows.select("person_id", "phone")


def count_rule(universe: DataFrame, rule: str, column: str) -> DataFrame:
    """One row: the number of universe rows failing ``rule``."""
    return universe.agg(F.count_if(rule_by_name(rule).flag).cast("long").alias(column))


# --- shared phones ----------------------------------------------------------


def phone_frequency(universe: DataFrame) -> DataFrame:
    """Universe rows per phone; the NULL phone is one group with count 0."""
    return universe.groupBy("phone").agg(F.count("phone").alias("phone_count"))


def shared_phone_counts(universe: DataFrame) -> DataFrame:
    """Per shared phone: all rows carrying it and the active ones among them."""
    return (
        universe.where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(
            F.count(F.lit(1)).alias("phone_count"),
            F.count_if(is_active()).alias("active_count"),
        )
        .where(F.col("phone_count") >= SHARED_MIN_ROWS)
    )


def _with_length(rows: DataFrame) -> DataFrame:
    """Adds the phone's length as a second join key.

    Totals are already partitioned by phone.  With another key Spark shuffles
    them for the join, and only then can it split the rows of a hot phone.
    """
    return rows.withColumn("_length", F.length("phone"))


def phone_shared(universe: DataFrame) -> DataFrame:
    """Universe rows whose phone is carried by two or more rows, with the count."""
    counts = _with_length(shared_phone_counts(universe).select("phone", "phone_count"))
    return (
        _with_length(universe)
        .join(counts, ["phone", "_length"], "inner")
        .select(*universe.columns, "phone_count")
    )


def phone_shared_detail(universe: DataFrame) -> DataFrame:
    """Active shared-phone evidence, ordered by phone then person id."""
    return (
        phone_shared(universe)
        .where(is_active())
        .select("person_id", "phone", "phone_count")
        .orderBy("phone", "person_id")
    )


def placeholder_phone_owners(universe: DataFrame, min_persons: int = 10) -> DataFrame:
    """Persons whose phone is a placeholder, per portfolio.

    A phone is a placeholder when at least ``min_persons`` persons carry it or it
    holds a run of one digit.
    """
    carried = universe.where(F.col("phone").isNotNull())
    owners = carried.select("portfolio", "person_id", "phone").distinct()
    persons = _with_length(
        owners.select("person_id", "phone")
        .distinct()
        .groupBy("phone")
        .agg(F.count(F.lit(1)).alias("phone_persons"))
    )
    return (
        _with_length(owners)
        .join(persons, ["phone", "_length"])
        .withColumn("has_digit_run", has_digit_run("phone"))
        .where((F.col("phone_persons") >= min_persons) | F.col("has_digit_run"))
        .select("portfolio", "person_id", "phone", "phone_persons", "has_digit_run")
    )


def multi_phone_persons(universe: DataFrame) -> DataFrame:
    """Persons with more than one universe row carrying a phone."""
    return (
        universe.groupBy("person_id")
        .agg(F.count("phone").alias("phone_rows"))
        .where(F.col("phone_rows") > 1)
    )


# --- e-mail rules -----------------------------------------------------------

LABEL_COLUMNS = ("label1", "label2", "label3", "label4")


def domain_dictionary(domains: DataFrame, column: str = "suffix") -> DataFrame:
    """Accepted suffixes with every '.' removed, one row per input row."""
    return domains.select(dotless_suffix(column).alias("dominio"))


def email_domain_labels(universe: DataFrame) -> DataFrame:
    """Person, address parts, flag and the first four labels of the domain."""
    return universe.select(
        "person_id",
        "email_local",
        "email_domain",
        "active_flag",
        *[domain_label("email_domain", i + 1).alias(n) for i, n in enumerate(LABEL_COLUMNS)],
    )


def accepted_labels(dictionary: DataFrame) -> DataFrame:
    """Distinct normalized dictionary entries; repeats never repeat output rows."""
    return (
        dictionary.select(normalized_label("dominio").alias("_accepted"))
        .where(F.col("_accepted").isNotNull())
        .distinct()
    )


def email_bad_domain(labels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Label rows whose second label is no accepted dictionary entry.

    Only the second label is tested.  A NULL second label (NULL domain or a
    domain without a dot) matches nothing, so the row is flagged.  The
    dictionary side is tiny, so the planner broadcasts it.
    """
    accepted = accepted_labels(dictionary)
    return labels.join(
        accepted, normalized_label("label2") == F.col("_accepted"), "left_anti"
    )


def email_missing(universe: DataFrame) -> DataFrame:
    """Universe rows whose local part or domain is NULL (empty is not missing)."""
    return flagged_rows(universe, "email_missing")


def email_evidence(universe: DataFrame) -> DataFrame:
    return universe.select("person_id", "email_local", "email_domain")


def email_frequency(universe: DataFrame) -> DataFrame:
    """Universe rows per (person, local part + domain) group, NULL a group too."""
    return universe.groupBy(
        "person_id", concatenated_address("email_local", "email_domain").alias("address")
    ).agg(F.count(F.lit(1)).alias("Contador"))


def email_repeated(universe: DataFrame) -> DataFrame:
    """Person and address groups found on two or more universe rows."""
    return email_frequency(universe).where(F.col("Contador") >= 2)


def email_shared_across_persons(universe: DataFrame) -> DataFrame:
    """Addresses (case and outer spaces ignored) used by two or more persons."""
    return (
        universe.select("person_id", address_key("email_local", "email_domain").alias("address"))
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(
            F.count_distinct("person_id").alias("persons"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("persons") >= 2)
    )


def count_email_missing(universe: DataFrame) -> DataFrame:
    flag = rule_by_name("email_missing").flag
    return universe.agg(
        F.count_if(flag).cast("long").alias("missing_current"),
        F.count_if(flag & is_active()).cast("long").alias("missing_active"),
    )


# --- every rule as a flag ---------------------------------------------------


def rule_flags(universe: DataFrame, dictionary: DataFrame, repeated: bool = True) -> DataFrame:
    """Every universe row with one never-NULL boolean per rule.

    Adds ``phone_shared``, ``email_bad_domain`` and, with ``repeated``,
    ``email_repeated`` through left joins to small per-key tables (shared phones,
    accepted labels, repeated address groups), next to the row-rule flags.
    """
    shared = _with_length(
        shared_phone_counts(universe).select("phone", F.lit(True).alias("_shared"))
    )
    accepted = accepted_labels(dictionary)
    flagged = (
        _with_length(universe)
        .withColumn("_label2", normalized_label(domain_label("email_domain", 2)))
        .join(shared, ["phone", "_length"], "left")
        .join(accepted, F.col("_label2") == F.col("_accepted"), "left")
    )
    flags = [r.flag.alias(r.name) for r in row_rules()]
    flags += [
        F.coalesce(F.col("_shared"), F.lit(False)).alias(PHONE_SHARED),
        F.col("_accepted").isNull().alias(EMAIL_BAD_DOMAIN),
    ]
    if repeated:
        groups = email_repeated(universe).select(
            F.col("person_id").alias("_rp"), F.col("address").alias("_ra"), F.lit(True).alias("_rep")
        )
        address = concatenated_address("email_local", "email_domain")
        flagged = flagged.withColumn("_address", address).join(
            groups,
            (F.col("person_id") == F.col("_rp")) & F.col("_address").eqNullSafe(F.col("_ra")),
            "left",
        )
        flags.append(F.coalesce(F.col("_rep"), F.lit(False)).alias(EMAIL_REPEATED))
    return flagged.select(*universe.columns, *flags)


def evidence_by_rule(flags: DataFrame) -> DataFrame:
    """One row per (rule, failing row) from :func:`rule_flags` output.

    The rule codes a row fails are collected into an array and exploded, so
    the flags are computed once and the universe is read once.
    """
    failing = F.filter(
        F.array(*[F.when(F.col(name), F.lit(kpi)) for name, kpi in ALL_RULES]),
        lambda k: k.isNotNull(),
    )
    return flags.select(
        F.explode(failing).alias("KPI_Name"),
        "person_id",
        "portfolio",
        "active_flag",
        "phone",
        "email_local",
        "email_domain",
    )


def rule_overlap(flags: DataFrame) -> DataFrame:
    """Rows failing both rules of every pair of rules, over all and active rows.

    One aggregation with a conditional count per pair over the flags of
    :func:`rule_flags`, reshaped to one row per pair (a rule paired with
    itself gives its own numerator).  Shows which failures come together,
    such as a missing phone with a missing e-mail.
    """
    names = [name for name, _ in ALL_RULES]
    kpis = dict(ALL_RULES)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    aggs = []
    for n, (a, b) in enumerate(pairs):
        both = F.col(a) & F.col(b)
        aggs.append(F.count_if(both).alias(f"v{n}"))
        aggs.append(F.count_if(both & is_active()).alias(f"a{n}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(kpis[a]).alias("rule_a"),
                F.lit(kpis[b]).alias("rule_b"),
                F.col(f"v{n}").cast("long").alias("rows"),
                F.col(f"a{n}").cast("long").alias("active_rows"),
            )
            for n, (a, b) in enumerate(pairs)
        ]
    )
    return flags.agg(*aggs).select(F.inline(rows))


# --- choosing and checking the rules ------------------------------------------


def threshold_effects(
    universe: DataFrame,
    lengths: Sequence[int] = range(7, 14),
    runs: Sequence[int] = range(3, 11),
    shares: Sequence[int] = (2, 3, 5, 10, 100),
) -> DataFrame:
    """Universe rows that the phone rules would flag at other thresholds.

    The universe is first counted per phone, so each pattern is tried once per
    phone and a phone on very many rows is combined before the shuffle.
    """
    phones = (
        universe.where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(F.count(F.lit(1)).alias("all_rows"), F.count_if(is_active()).alias("active_rows"))
    )
    phone = F.col("phone")
    tests = [
        *[("phone_bad_length", n, has_bad_length(phone, n)) for n in lengths],
        *[("phone_digit_run", n, has_digit_run(phone, n)) for n in runs],
        *[(PHONE_SHARED, n, F.col("all_rows") >= n) for n in shares],
    ]
    totals = phones.agg(
        *[
            F.coalesce(F.sum(F.when(flag, F.col(rows))), F.lit(0)).alias(f"{rows}_{at}")
            for at, (_, _, flag) in enumerate(tests)
            for rows in ("all_rows", "active_rows")
        ]
    )
    rows = [
        F.struct(
            F.lit(KPI_CODES[rule]).alias("KPI_Name"),
            F.lit(threshold).alias("threshold"),
            F.col(f"all_rows_{at}").alias("Numerador_Vig"),
            F.col(f"active_rows_{at}").alias("Numerador_Act"),
        )
        for at, (rule, threshold, _) in enumerate(tests)
    ]
    return totals.select(F.inline(F.array(*rows)))


OUTCOMES = ("reached", "wrong_number", "no_answer")


def rule_outcomes(history: DataFrame) -> DataFrame:
    """How campaign calls ended on phones that each phone rule flags and on others.

    Versions without an outcome are left out and exact repeats count once.
    """
    versions = (
        history.where(F.col("contact_outcome").isNotNull())
        .distinct()
        .select("contact_outcome", phone_text("prefix", "line").alias("phone"))
    )
    rules = [rule for rule in row_rules() if rule.name.startswith("phone")]
    cases = [
        (rule, flagged, rule.flag if flagged else ~rule.flag)
        for rule in rules
        for flagged in (True, False)
    ]
    totals = versions.agg(
        *[F.count_if(case).alias(f"versions_{at}") for at, (_, _, case) in enumerate(cases)],
        *[
            F.count_if(case & (F.col("contact_outcome") == outcome)).alias(f"{outcome}_{at}")
            for at, (_, _, case) in enumerate(cases)
            for outcome in OUTCOMES
        ],
    )
    rows = [
        F.struct(
            F.lit(rule.kpi).alias("KPI_Name"),
            F.lit(flagged).alias("flagged"),
            *[F.col(f"{name}_{at}").alias(name) for name in ("versions", *OUTCOMES)],
        )
        for at, (rule, flagged, _) in enumerate(cases)
    ]
    return totals.select(F.inline(F.array(*rows))).withColumn(
        "reached_share", F.try_divide(F.col("reached").cast("double"), F.col("versions"))
    )
