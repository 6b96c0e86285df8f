"""The KPI report: numerators and denominators per rule and scope.

For each rule the report counts failing universe rows over current (all)
and active customers.  The current denominator counts distinct persons, the
active one counts active rows, and both are shared by every rule.

All row-rule counts come out of one aggregation over the universe, with a
flag per rule; the shared-phone counts come out of the per-phone totals
(aggregated map-side, then summed).  The two results are one-row
aggregates; the second is read as a scalar subquery of the first, and the
row is reshaped into one report row per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contact_quality.operators.history import deciding_versions, phone_normalize, with_next
from contact_quality.operators.rules import (
    EMAIL_BAD_DOMAIN,
    KPI_CODES,
    PHONE_SHARED,
    REPORT_RULES,
    SHARED_MIN_ROWS,
    row_rules,
    rule_by_name,
    shared_phone_counts,
)
from contact_quality.operators.universe import is_active

REPORT_COLUMNS = (
    "KPI_Name",
    "Numerador_Vig",
    "Denominador_Vig",
    "Numerador_Act",
    "Denominador_Act",
)
REPORT_SCHEMA = (
    "KPI_Name string, Numerador_Vig bigint, Denominador_Vig bigint, "
    "Numerador_Act bigint, Denominador_Act bigint"
)


# A calendar month as text.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def _zero(c):
    return F.coalesce(c, F.lit(0)).cast("long")


def _row_rule_aggregates() -> list:
    aggs = [
        F.count_distinct(F.struct("person_id")).alias("den_vig"),
        F.count_if(is_active()).alias("den_act"),
    ]
    for r in row_rules():
        aggs.append(F.count_if(r.flag).alias(f"{r.name}__vig"))
        aggs.append(F.count_if(r.flag & is_active()).alias(f"{r.name}__act"))
    return aggs


def _reshape(totals: DataFrame, keys: list[str]) -> DataFrame:
    """One row per rule from a row of ``<rule>__vig`` / ``<rule>__act`` totals."""
    rows = F.array(
        *[
            F.struct(
                F.lit(kpi).alias("KPI_Name"),
                _zero(F.col(f"{name}__vig")).alias("Numerador_Vig"),
                _zero(F.col("den_vig")).alias("Denominador_Vig"),
                _zero(F.col(f"{name}__act")).alias("Numerador_Act"),
                _zero(F.col("den_act")).alias("Denominador_Act"),
            )
            for name, kpi in REPORT_RULES
        ]
    )
    return totals.select(*keys, F.inline(rows)).select(*REPORT_COLUMNS, *keys)


def kpi_report(universe: DataFrame) -> DataFrame:
    """Six rows, one per report rule: the KPI report over the universe."""
    shared = shared_phone_counts(universe).agg(
        F.struct(
            F.sum("phone_count").alias("vig"), F.sum("active_count").alias("act")
        ).alias("s")
    )
    shared_totals = shared.select("s").scalar()
    totals = universe.agg(*_row_rule_aggregates()).select(
        "*",
        shared_totals.getField("vig").alias(f"{PHONE_SHARED}__vig"),
        shared_totals.getField("act").alias(f"{PHONE_SHARED}__act"),
    )
    return _reshape(totals, [])


def report_by_portfolio(universe: DataFrame) -> DataFrame:
    """The KPI report per portfolio present in the universe, zeros included.

    Sharing is still judged over the whole universe: rows are first counted per phone
    and portfolio, and then summed up per phone, over at most a few rows each.
    """
    totals = universe.groupBy("portfolio").agg(*_row_rule_aggregates())
    shared = (
        universe.where(F.col("phone").isNotNull())
        .groupBy("phone", "portfolio")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_active()).alias("active_rows"),
        )
        .withColumn("phone_count", F.sum("rows").over(Window.partitionBy("phone")))
        .where(F.col("phone_count") >= SHARED_MIN_ROWS)
        .groupBy("portfolio")
        .agg(
            F.sum("rows").alias(f"{PHONE_SHARED}__vig"),
            F.sum("active_rows").alias(f"{PHONE_SHARED}__act"),
        )
    )
    joined = totals.join(shared, "portfolio", "left")
    return _reshape(joined, ["portfolio"])


def _month_of(day: Column, months: Column) -> Column:
    """The first of the sorted ``months`` whose last day is not before ``day``."""
    own = F.substring(day, 1, 7)
    regular = own.rlike(MONTH_PATTERN) & (F.substring(day, 8, 3) <= "-31")
    later = F.filter(months, lambda month: F.concat(month, F.lit("-31")) >= day)
    return F.when(regular, own).otherwise(F.get(later, F.lit(0)))


def report_by_month(current: DataFrame, history: DataFrame) -> DataFrame:
    """The KPI report as of the end of every month with a change in the history.

    ``current`` is the universe without phones.  Only changes are counted: when a
    person's phones change, the person's rows leave the old phones and join the
    new ones.  Summed up per phone and month, and then over the months, these
    changes give each month's totals; no month's universe is built.
    """
    versions = phone_normalize(history).where(F.col("day").isNotNull())
    months = (
        versions.select(F.substring("day", 1, 7).alias("month"))
        .where(F.col("month").rlike(MONTH_PATTERN))
        .distinct()
    )
    calendar = months.agg(F.array_sort(F.collect_list("month")).alias("m")).select("m").scalar()
    versions = (
        versions.withColumn("_months", calendar)
        .withColumn("month", _month_of(F.col("day"), F.col("_months")))
        .where(F.col("month").isNotNull())
    )
    no_address = rule_by_name("email_missing").flag
    persons = current.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(is_active()).alias("active_rows"),
        F.count_if(no_address).alias("no_address"),
        F.count_if(no_address & is_active()).alias("active_no_address"),
    )
    # Before the first change, a person has no phone.
    start = persons.select("person_id", F.lit("").alias("month"), F.lit(None).cast("string").alias("phone"))
    held = deciding_versions(versions, "month").select("person_id", "month", "phone").distinct()
    held = with_next(held.join(persons, "person_id", "left_semi").unionByName(start), "month")
    counts = ("all_rows", "active_rows", "no_address", "active_no_address")
    changes = (
        held.join(persons, "person_id")
        .select(
            "phone",
            *counts,
            F.inline(
                F.array(
                    F.struct(F.col("month"), F.lit(1).alias("sign")),
                    F.struct(F.col("next").alias("month"), F.lit(-1).alias("sign")),
                )
            ),
        )
        .where(F.col("month").isNotNull())
        .groupBy("phone", "month")
        .agg(*[F.sum(F.col(name) * F.col("sign")).alias(name) for name in counts])
    )
    by_month = Window.partitionBy("phone").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)

    def shared(rows: str) -> Column:
        """How the number of rows on shared phones changes."""
        return sum(
            sign * F.when(F.sum("all_rows").over(w) >= SHARED_MIN_ROWS, F.sum(rows).over(w)).otherwise(0)
            for sign, w in ((1, so_far), (-1, before))
        )

    totals = [F.sum("active_rows").alias("den_act")]
    for rule in row_rules():
        names = counts[2:] if rule.name == "email_missing" else counts[:2]
        flag = F.lit(True) if rule.name == "email_missing" else rule.flag
        for name, scope in zip(names, ("vig", "act"), strict=True):
            totals.append(F.sum(F.when(flag, F.col(name))).alias(f"{rule.name}__{scope}"))
    for name, scope in zip(counts[:2], ("vig", "act"), strict=True):
        value = F.when(F.col("phone").isNotNull(), F.col(f"shared_{scope}"))
        totals.append(F.sum(value).alias(f"{PHONE_SHARED}__{scope}"))
    monthly = (
        changes.withColumn("shared_vig", shared("all_rows"))
        .withColumn("shared_act", shared("active_rows"))
        .groupBy("month")
        .agg(*totals)
    )
    # A row per month and a running sum: as small as the calendar.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(c).over(running).alias(c) for c in monthly.columns if c != "month"]
    people = persons.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    series = (
        monthly.unionByName(months, allowMissingColumns=True)
        .groupBy("month")
        .agg(*[F.sum(c).alias(c) for c in monthly.columns if c != "month"])
        .select("month", *sums)
        .where(F.col("month") != "")
        .withColumn("den_vig", people)
    )
    return _reshape(series, ["month"]).select("month", *REPORT_COLUMNS)


def email_report(universe: DataFrame, bad_domain: DataFrame) -> DataFrame:
    """Report rows for the missing-part and bad-domain e-mail rules."""
    missing = rule_by_name("email_missing")
    base = universe.agg(
        F.count_distinct(F.struct("person_id")).alias("den_vig"),
        F.count_if(is_active()).alias("den_act"),
        F.count_if(missing.flag).alias("m_vig"),
        F.count_if(missing.flag & is_active()).alias("m_act"),
    )
    bad = bad_domain.agg(
        F.struct(
            F.count(F.lit(1)).alias("vig"), F.count_if(is_active()).alias("act")
        ).alias("s")
    ).select("s").scalar()
    row = base.select("*", bad.getField("vig").alias("b_vig"), bad.getField("act").alias("b_act"))
    rows = F.array(
        F.struct(
            F.lit(missing.kpi).alias("KPI_Name"),
            _zero(F.col("m_vig")).alias("Numerador_Vig"),
            _zero(F.col("den_vig")).alias("Denominador_Vig"),
            _zero(F.col("m_act")).alias("Numerador_Act"),
            _zero(F.col("den_act")).alias("Denominador_Act"),
        ),
        F.struct(
            F.lit(KPI_CODES[EMAIL_BAD_DOMAIN]).alias("KPI_Name"),
            _zero(F.col("b_vig")).alias("Numerador_Vig"),
            _zero(F.col("den_vig")).alias("Denominador_Vig"),
            _zero(F.col("b_act")).alias("Numerador_Act"),
            _zero(F.col("den_act")).alias("Denominador_Act"),
        ),
    )
    return row.select(F.inline(rows))


def count_active_rows(universe: DataFrame) -> DataFrame:
    return universe.agg(F.count_if(is_active()).cast("long").alias("active_rows"))


def count_current_persons(universe: DataFrame) -> DataFrame:
    """Distinct person ids of the universe; a NULL id would count as one."""
    return universe.agg(
        F.count_distinct(F.struct("person_id")).cast("long").alias("current_persons")
    )


def count_rows(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(column))
