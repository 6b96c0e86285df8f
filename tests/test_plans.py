"""Physical plans: no Python evaluation, no cartesian product, pushed-down scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from contact_quality.plans import history, rules, universe


def _plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize(
    "fn",
    [rules.kpi_report, rules.report_by_portfolio, rules.person_rule_flags, rules.rule_evidence_all,
     universe.universe_with_phone, universe.feed_intake_validation, history.current_phone],
)
def test_plans_stay_in_the_jvm(spark, small_tables, fn):
    text = _plan_text(fn(spark, small_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_lookup_filter_reaches_scan(spark, small_tables):
    text = _plan_text(history.phone_history_lookup(spark, small_tables))
    assert "PushedFilters: [IsNotNull(person_id), EqualTo(person_id,00000000)]" in text


def test_projection_is_pruned(spark, small_tables):
    text = _plan_text(history.latest_phone_day(spark, small_tables))
    assert "ReadSchema: struct<person_id:string,changed_at:string>" in text


def _scan_count(df) -> int:
    return _plan_text(df).count("FileScan parquet")


def test_adding_a_row_rule_adds_no_scan(spark, small_tables):
    from pyspark.sql import functions as F

    from contact_quality.operators import rules as rule_ops
    from contact_quality.plans import inputs

    universe = inputs.universe_with_phone(spark, small_tables)
    flags = [F.count_if(r.flag).alias(r.name) for r in rule_ops.row_rules()]
    extra = F.count_if(F.col("phone").startswith("0")).alias("phone_starts_with_zero")
    plain = universe.agg(F.count(F.lit(1)))
    assert _scan_count(universe.agg(*flags)) == _scan_count(plain)
    assert _scan_count(universe.agg(*flags, extra)) == _scan_count(plain)


def test_universe_scans_and_shuffles_the_history_once(spark, small_tables):
    text = _plan_text(history.current_phone(spark, small_tables))
    assert text.count("FileScan parquet") == 1
    assert text.count("Exchange hashpartitioning") == 1


def test_rows_of_a_hot_phone_are_split(spark):
    from pyspark.sql import functions as F

    from contact_quality.operators import rules as rule_ops

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(0, 200_000, 1, 8).select(
            F.sha2(F.col("id").cast("string"), 256).alias("person_id"),
            F.lit(1).alias("active_flag"),
            F.when(F.col("id") % 3 == 0, "5500000000").otherwise((F.col("id") % 50_000).cast("string")).alias("phone"),
        )
        shared = rule_ops.phone_shared(rows)
        shared.collect()
        assert "skew=true" in _plan_text(shared)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_handover_counts_days_only_for_phones_of_several_persons(spark):
    """Persons without an id are one person, and versions that come twice count once."""
    from contact_quality.operators.phone_use import phone_handover

    rows = [
        ("1", "2020-01-01", 1, "55", "1"),
        ("1", "2020-01-01", 1, "55", "1"),
        ("1", "2020-02-01", 1, "55", "2"),
        ("1", "2020-03-01", 1, "55", "1"),
        ("1", "2020-04-01", 1, "55", "1"),
        ("1", None, 1, "55", "3"),
        (None, "2020-02-01", 1, "55", "1"),
        (None, "2020-03-01", None, "55", "9"),
        (None, "2020-04-01", 1, "55", "3"),
        ("2", "2020-04-01", 1, "55", "3"),
        ("3", "2020-01-01", 1, "", ""),
        ("4", "2020-01-01", 1, "", ""),
        ("5", "2020-01-01", 1, None, "7"),
    ]
    history = spark.createDataFrame(rows, "person_id string, changed_at string, seq int, prefix string, line string")
    found = phone_handover(history)
    assert sorted(map(tuple, found.select("phone", "persons", "most_at_once", "peak_day", "kind").collect())) == [
        ("551", 2, 1, "2020-01-01", "passed_on"),
        ("553", 2, 2, "2020-04-01", "shared"),
    ]
    # The days of phones are put in order above the join that leaves out phones of one person.
    text = _plan_text(found)
    assert text.index("sum(more") < text.index("Join [phone")
    assert text.count("Join [phone") == 1
