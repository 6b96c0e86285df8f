"""Queries over phones and customers against plain Python on two sets of tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import plain
from contact_quality.operators import drift
from contact_quality.operators.audit import audit_sample
from contact_quality.plans import history, inputs, outputs, rules


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def known(folder):
    return plain.tables(folder)


def _same(rows, expected):
    found = [tuple(row) for row in rows.collect()]
    assert Counter(found) == Counter(expected)
    assert found


def test_phone_periods(spark, folder, known):
    _same(history.current_phone_periods(spark, folder).select("person_id", "phone", "valid_from", "valid_to"), known.periods)


def _lags(known):
    lags = defaultdict(list)
    for row in known.history:
        for layout in ("%Y-%m-%d-%H.%M.%S.%f", "%Y-%m-%d %H:%M:%S"):
            try:
                changed = datetime.strptime(row["changed_at"] or "", layout)
            except ValueError:
                continue
            if changed.year > 1:
                lags[row["loaded_at"].strftime("%Y-%m")].append((row["loaded_at"] - changed).total_seconds())
    return lags


def test_arrival_drift_month_by_month(spark, folder, known, tmp_path):
    lags = _lags(known)
    months = sorted(lags)
    path = f"{tmp_path}/summaries"
    rows = inputs.phone_history(spark, folder)
    early = drift.monthly_drift(drift.add_months(spark, rows.where(F.col("loaded_at") < "2019-01-01"), path)).collect()
    found = {r.month: r for r in drift.monthly_drift(drift.add_months(spark, rows, path)).collect()}
    assert {r.month: r for r in early}.items() <= found.items()
    assert {x: found[x].versions for x in found} == {x: len(lags[x]) for x in months}
    assert found[months[0]].drift is None
    for before, month in zip(months, months[1:], strict=False):
        old, new = lags[before], lags[month]
        apart = max(abs(sum(x <= at for x in old) / len(old) - sum(x <= at for x in new) / len(new)) for at in {*old, *new})
        assert found[month].drift == pytest.approx(apart, abs=0.01)


def test_estimates_are_unbiased_and_repeatable(spark):
    weighted = spark.range(4000).select(F.col("id").cast("string").alias("person_id"), (F.col("id") % 7 + 1).alias("flags"))
    total = weighted.agg(F.sum("flags")).first()[0]
    sums = []
    for seed in range(12):
        rows = audit_sample(weighted.repartition(seed + 1), 400, seed).collect()
        assert len(rows) == 400 and all(r.estimate >= r.flags for r in rows)
        sums.append(sum(r.estimate for r in rows))
        assert sums[-1] == pytest.approx(total, rel=0.1)
    assert sum(sums) / len(sums) == pytest.approx(total, rel=0.02)
    assert sorted(rows) == sorted(audit_sample(weighted, 400, seed).collect())


def test_placeholder_phone_owners(spark, folder, known):
    universe = known.universe()
    owners = defaultdict(set)
    for row in universe:
        owners[row.phone].add(row.person_id)
    expected = {
        (x.portfolio, x.person_id, x.phone, len(owners[x.phone]), plain.longest_run(x.phone) >= 5)
        for x in universe
        if x.phone is not None and (len(owners[x.phone]) >= 10 or plain.longest_run(x.phone) >= 5)
    }
    _same(rules.placeholder_phone_owners(spark, folder), expected)


def test_rule_thresholds(spark, folder, known):
    universe = known.universe()
    carried = Counter(row.phone for row in universe)
    tests = {("3", t): lambda x, t=t: x.phone is not None and len(x.phone) != t for t in range(7, 14)}
    tests |= {("4", t): lambda x, t=t: plain.longest_run(x.phone) >= t for t in range(3, 11)}
    tests |= {("7", t): lambda x, t=t: x.phone is not None and carried[x.phone] >= t for t in (2, 3, 5, 10, 100)}
    expected = [
        (f"K.BMX.PE.00005.O.00{rule}", t, sum(map(fails, universe)), sum(fails(x) and x.active for x in universe))
        for (rule, t), fails in tests.items()
    ]
    _same(rules.rule_threshold_effects(spark, folder), expected)


def test_rules_against_outcomes(spark, folder, known):
    distinct = {tuple(sorted(row.items())): row for row in known.history if row["contact_outcome"] is not None}
    versions = [known.version(row) for row in distinct.values()]
    tests = {
        "2": lambda x: x is None, "3": lambda x: x is not None and len(x) != 10,
        "4": lambda x: plain.longest_run(x) >= 5, "6": plain.has_sequence,
    }
    expected = []
    for rule, fails in tests.items():
        for flagged in (True, False):
            own = Counter(x.outcome for x in versions if bool(fails(x.phone)) == flagged)
            count = sum(own.values())
            parts = [own[x] for x in ("reached", "wrong_number", "no_answer")]
            expected.append((f"K.BMX.PE.00005.O.00{rule}", flagged, count, *parts, parts[0] / count if count else None))
    _same(rules.rule_outcome_check(spark, folder), expected)


def test_report_trend(spark, folder, known):
    found = defaultdict(dict)
    for r in rules.report_trend_by_month(spark, folder).collect():
        found[r.month][r.KPI_Name[-7:]] = (r.Numerador_Vig, r.Numerador_Act)
    for month in sorted(found)[:: max(len(found) // 8, 1)]:
        assert found[month] == plain.report(known.universe(f"{month}-31"))


def test_contact_repair(spark, folder, known):
    reached = defaultdict(bool)
    for row in known.universe():
        reached[row.person_id] |= plain.usable(row.phone)
    wrong = {(x.person_id, x.phone) for x in known.versions if x.outcome == "wrong_number"}
    older, listed = defaultdict(list), defaultdict(list)
    for x in known.versions:
        if plain.usable(x.phone) and x.day is not None and x.seq is not None and (x.person_id, x.phone) not in wrong:
            older[x.person_id].append(x)
    for fields in known.retail:
        listed[plain.integer(fields[0])].append((fields[6] or "").strip(" "))
    expected = []
    for person, fine in reached.items():
        if not fine:
            past = sorted(older[person], key=lambda x: x.phone)
            past.sort(key=lambda x: (x.day, x.seq), reverse=True)
            feed = [x for x in listed[plain.integer(person)] if plain.usable(x) and (person, x) not in wrong]
            if past:
                expected.append((person, past[0].phone, "history"))
            else:
                expected.append((person, min(feed, default=None), "retail" if feed else "none"))
    _same(outputs.contact_repair_job(spark, folder), expected)
