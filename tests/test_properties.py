"""Properties that hold whatever the session settings or the tables."""

from __future__ import annotations

from collections import Counter

import pytest

from contact_quality.plans import rules, universe


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def restore_conf(spark):
    keys = ("spark.sql.ansi.enabled", "spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("fn", [rules.kpi_report, rules.person_rule_flags, universe.feed_intake_validation])
def test_results_do_not_depend_on_ansi_or_partitioning(spark, odd_tables, restore_conf, fn):
    baseline = _bag(fn(spark, odd_tables))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    assert _bag(fn(spark, odd_tables)) == baseline
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    assert _bag(fn(spark, odd_tables)) == baseline
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    assert _bag(fn(spark, odd_tables)) == baseline


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_invariants(spark, data_root, scale):
    tables = str(data_root / scale)
    report = rules.kpi_report(spark, tables).collect()
    assert [r.KPI_Name for r in report] == [
        "K.BMX.PE.00005.O.002", "K.BMX.PE.00005.O.003", "K.BMX.PE.00005.O.004",
        "K.BMX.PE.00005.O.006", "K.BMX.PE.00005.O.007", "K.BMX.PE.00006.O.002",
    ]
    assert len({r.Denominador_Vig for r in report}) == 1
    assert len({r.Denominador_Act for r in report}) == 1
    for r in report:
        assert None not in tuple(r)
        assert 0 <= r.Numerador_Act <= r.Numerador_Vig
    # Evidence rows per rule equal the current numerators.
    evidence = Counter(r.KPI_Name for r in rules.rule_evidence_all(spark, tables).collect())
    for r in report:
        assert evidence.get(r.KPI_Name, 0) == r.Numerador_Vig
    # Splitting by portfolio only regroups the counts.
    by = Counter()
    for r in rules.report_by_portfolio(spark, tables).collect():
        by[(r.KPI_Name, "vig")] += r.Numerador_Vig
        by[(r.KPI_Name, "act")] += r.Numerador_Act
        by[("den", "act")] += r.Denominador_Act
    for r in report:
        assert by[(r.KPI_Name, "vig")] == r.Numerador_Vig
        assert by[(r.KPI_Name, "act")] == r.Numerador_Act
    assert by[("den", "act")] == 6 * report[0].Denominador_Act


def test_as_of_after_last_day_equals_report(spark, small_tables):
    latest = rules.kpi_report_as_of(spark, small_tables, cutoff_day="9999-12-31")
    assert _bag(latest) == _bag(rules.kpi_report(spark, small_tables))
