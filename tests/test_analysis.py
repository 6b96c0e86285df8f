"""Monitoring figures, clusters and the validity model against exact answers."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from contact_quality.operators import clusters, model, monitoring
from contact_quality.plans import inputs


def test_approx_distinct_counts_within_two_percent(spark, data_root):
    tables = str(data_root / "sf0.01")
    u = inputs.universe_with_phone(spark, tables)
    est = monitoring.approx_distinct_counts(u).collect()[0]
    persons = u.select("person_id").distinct().count()
    phones = u.where("phone IS NOT NULL").select("phone").distinct().count()
    assert abs(est.persons_est - persons) <= 0.02 * persons
    assert abs(est.phones_est - phones) <= 0.02 * phones


def test_heavy_phones_exact(spark, small_tables):
    u = inputs.universe_with_phone(spark, small_tables)
    n = u.count()
    counts = Counter(r.phone for r in u.collect() if r.phone is not None)
    got = {r.phone: r.est_rows for r in monitoring.heavy_phones(u).collect()}
    assert got == {p: c for p, c in counts.items() if c >= 0.001 * n}


def test_change_lag_quantiles_rank_error(spark, small_tables):
    h = spark.read.parquet(f"{small_tables}/phone_history.parquet")
    got = {r.q: r.lag_seconds for r in monitoring.change_lag_quantiles(h).collect()}
    lags = np.array(
        [
            r.lag
            for r in h.select(
                F.timestamp_diff("MICROSECOND", monitoring.change_time("changed_at"), F.col("loaded_at")).alias("lag")
            ).collect()
            if r.lag is not None
        ],
        dtype=float,
    ) / 1e6
    lags.sort()
    n = len(lags)
    for q in (0.5, 0.9, 0.99):
        lo = np.searchsorted(lags, got[q], side="left")
        hi = np.searchsorted(lags, got[q], side="right")
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_change_time_layouts(spark):
    rows = [("2019-03-01-23.10.05.123456",), ("2019-03-01 08:00:00",), ("0001-01-01-00.00.00.000000",),
            ("2019-02-30 08:00:00",), ("garbage",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(
        monitoring.change_time("c").cast("string")).collect()]
    assert got == ["2019-03-01 23:10:05.123456", "2019-03-01 08:00:00", None, None, None, None]


def _brute_force_clusters(persons, phones):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    ids = {r.person_id for r in persons}
    for p in ids:
        parent[p] = p
    by_key = defaultdict(list)
    for r in phones:
        if r.phone is not None and r.person_id in ids:
            by_key["T" + r.phone].append(r.person_id)
    for r in persons:
        if r.key is not None:
            by_key["E" + r.key].append(r.person_id)
    for members in by_key.values():
        for other in members[1:]:
            union(members[0], other)
    roots = {p: find(p) for p in ids}
    sizes = Counter(roots.values())
    return {p: (root, sizes[root]) for p, root in roots.items()}


def test_contact_clusters_on_a_chain(spark):
    # Made-up persons chained through alternating phones and addresses.
    n = 12
    persons = spark.createDataFrame(
        [(f"{i:08d}", f"u{i // 2}", "x.com") for i in range(n)],
        "person_id string, email_local string, email_domain string",
    )
    phones = spark.createDataFrame(
        [(f"{i:08d}", f"55{(i + 1) // 2:08d}") for i in range(n)], "person_id string, phone string"
    )
    got = {r.person_id: (r.cluster_id, r.cluster_size) for r in clusters.contact_clusters(persons, phones).collect()}
    assert set(got.values()) == {("00000000", n)}


def test_validity_model_auc(spark, data_root):
    h = spark.read.parquet(f"{data_root / 'sf0.01'}/phone_history.parquet")
    fitted = model.fit(h)
    scored = model.score(fitted, model.held_out_rows(h))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_reached", labelCol="label").evaluate(scored)
    assert auc >= 0.68
    out = model.phone_validity(h)
    assert out.columns == ["person_id", "changed_at", "seq", "prefix", "line", "p_reached"]
    held = model.held_out_rows(h).count()
    rows = out.collect()
    assert len(rows) == held
    assert all(0.0 <= r.p_reached <= 1.0 for r in rows)
