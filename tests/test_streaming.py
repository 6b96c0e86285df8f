"""Streaming jobs: results equal the batch answers, restarts lose and repeat nothing."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from contact_quality.functions import change_day
from contact_quality.operators import history
from contact_quality.streaming import tables
from contact_quality.streaming.arrival_quality import arrival_quality, run_arrival_quality_stream
from contact_quality.streaming.current_phone import run_current_phone_stream
from contact_quality.streaming.daily_changes import run_daily_changes_stream
from contact_quality.streaming.member_counts import run_member_counts_stream
from test_sources_sinks import _workbook

HISTORY_SCHEMA = (
    "person_id string, changed_at string, seq int, prefix string, line string, "
    "phone_kind string, loaded_at timestamp_ntz, contact_outcome string"
)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cq-stream-")


def _arrivals(spark, tables, folder, files):
    """Split the history into files in arrival order; returns the part paths."""
    h = spark.read.parquet(f"{tables}/phone_history.parquet")
    h.repartitionByRange(files, "loaded_at").sortWithinPartitions("loaded_at").write.parquet(folder)
    return sorted(p for p in os.listdir(folder) if p.startswith("part-"))


def _move_half(folder, parts, hold):
    os.makedirs(hold)
    for p in parts[len(parts) // 2:]:
        os.rename(f"{folder}/{p}", f"{hold}/{p}")


def _move_back(folder, hold):
    for p in sorted(os.listdir(hold)):
        os.rename(f"{hold}/{p}", f"{folder}/{p}")


def test_current_phone_stream_with_restart(spark, small_tables, scratch):
    parts = _arrivals(spark, small_tables, f"{scratch}/landing", 6)
    _move_half(f"{scratch}/landing", parts, f"{scratch}/hold")
    args = (f"{scratch}/landing", HISTORY_SCHEMA, f"{scratch}/state", f"{scratch}/ck")
    first = Counter(tuple(r) for r in run_current_phone_stream(spark, *args, files_per_batch=1).collect())
    _move_back(f"{scratch}/landing", f"{scratch}/hold")
    got = Counter(tuple(r) for r in run_current_phone_stream(spark, *args, files_per_batch=2).collect())
    h = spark.read.parquet(f"{small_tables}/phone_history.parquet")
    expected = Counter(tuple(r) for r in history.current_phone(h).collect())
    assert got == expected
    assert first != expected
    rerun = Counter(tuple(r) for r in run_current_phone_stream(spark, *args).collect())
    assert rerun == expected


def test_arrival_quality_counts_copies_once(spark, small_tables, scratch, monkeypatch):
    # States are written whole after every second batch here.
    monkeypatch.setattr(tables, "WHOLE_EVERY", 2)
    h = spark.read.parquet(f"{small_tables}/phone_history.parquet")
    for part in range(5):  # every version arrives twice, in different batches
        h.where(F.pmod(F.xxhash64("person_id"), F.lit(4)).isin(part, part - 1)).coalesce(1).write.mode(
            "append"
        ).parquet(f"{scratch}/landing")
    parts = sorted(p for p in os.listdir(f"{scratch}/landing") if p.startswith("part-"))
    _move_half(f"{scratch}/landing", parts, f"{scratch}/hold")
    args = (f"{scratch}/landing", HISTORY_SCHEMA, f"{scratch}/state", f"{scratch}/ck", 1)
    run_arrival_quality_stream(spark, *args).collect()
    _move_back(f"{scratch}/landing", f"{scratch}/hold")
    got = run_arrival_quality_stream(spark, *args)
    assert Counter(got.collect()) == Counter(arrival_quality(h.distinct()).collect())
    assert got.agg(F.sum("versions")).first()[0] == h.distinct().count()


def test_daily_changes_stream(spark, small_tables, scratch):
    parts = _arrivals(spark, small_tables, f"{scratch}/landing", 5)
    _move_half(f"{scratch}/landing", parts, f"{scratch}/hold")
    args = (f"{scratch}/landing", HISTORY_SCHEMA, f"{scratch}/state", f"{scratch}/ck")
    run_daily_changes_stream(spark, *args, files_per_batch=1).collect()
    _move_back(f"{scratch}/landing", f"{scratch}/hold")
    got = {r.day: (r.versions, r.persons) for r in run_daily_changes_stream(spark, *args).collect()}
    h = spark.read.parquet(f"{small_tables}/phone_history.parquet")
    expected = {
        r.day: (r.versions, r.persons)
        for r in h.select(change_day("changed_at").alias("day"), "person_id")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("person_id").alias("persons"))
        .collect()
    }
    assert got == expected


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_member_counts_stream_counts_each_file_once(spark, scratch):
    # Made-up feed files in the four formats.
    head = "customer_id|active_flag|customer_name|branch_code|segment|load_date\n"
    _write(f"{scratch}/corp/a.txt", head + "1|1|A|0001|S|2024-01-05\nN/D|0|B|0002|S|2024-01-05\n")
    sme_head = "customer_id\tactive_flag\tcompany_name\tsector\tannual_revenue\tload_date\n"
    _write(f"{scratch}/sme/a.txt", sme_head + "3\t10\tC\tagro\t\t2024-01-05\n")
    _write(f"{scratch}/retail/a.txt", "4|n|s|c|st|z|p|e|b|g|20200101|WEB|1\n5|n|s|c\n")
    os.makedirs(f"{scratch}/world")
    with open(f"{scratch}/world/b1.xlsx", "wb") as fh:
        fh.write(_workbook([(1, '<c r="A1" t="s"><v>0</v></c>'), (2, '<c r="A2"><v>6</v></c>')],
                           ["BUC (MX)"]))
    args = (f"{scratch}/corp", f"{scratch}/sme", f"{scratch}/retail", f"{scratch}/world",
            {"BUC (MX)": "buc_mx"}, f"{scratch}/result", f"{scratch}/ck")
    first = {r.portfolio: tuple(r)[1:] for r in run_member_counts_stream(spark, *args).collect()}
    assert first == {"BEI": (2, 1, 1), "PYMES": (1, 1, 0), "PARTICULARES": (2, 2, 1), "BMG": (1, 1, 1)}
    _write(f"{scratch}/corp/b.txt", head + "7|1|C|0003|S|2024-02-05\n")
    second = {r.portfolio: tuple(r)[1:] for r in run_member_counts_stream(spark, *args).collect()}
    assert second["BEI"] == (3, 2, 2)
    assert second["PYMES"] == (1, 1, 0)
    third = {r.portfolio: tuple(r)[1:] for r in run_member_counts_stream(spark, *args).collect()}
    assert third == second


def test_commit_version_skips_committed_and_redoes_partial(spark, scratch):
    from contact_quality.streaming.tables import commit_version, latest_version, version_path

    df = spark.createDataFrame([("a", 1)], "k string, v int")
    # A version folder without the commit marker stands for a failed write.
    os.makedirs(version_path(f"{scratch}/t", 5))
    _write(version_path(f"{scratch}/t", 5) + "/part-00000.parquet", "half written")
    commit_version(spark, f"{scratch}/t", 5, lambda: df)
    assert latest_version(spark, f"{scratch}/t") == version_path(f"{scratch}/t", 5)
    calls = []
    commit_version(spark, f"{scratch}/t", 5, lambda: calls.append(1) or df)
    assert calls == []
    assert [tuple(r) for r in spark.read.parquet(version_path(f"{scratch}/t", 5)).collect()] == [("a", 1)]
    assert any(".partial-" in p for p in os.listdir(f"{scratch}/t"))


def test_monthly_merge_resumes_after_a_stop(spark, small_tables, scratch):
    from pyspark.sql import functions as F

    from contact_quality.plans.outputs import merge_by_month
    from contact_quality.sources import read_table

    h = read_table(spark, small_tables, "phone_history")
    early = h.where(F.col("loaded_at") < F.lit("2013-01-01 00:00:00").cast("timestamp"))
    merge_by_month(spark, early, f"{scratch}/table").collect()
    done = sorted(p for p in os.listdir(f"{scratch}/table") if p.startswith("state-"))
    assert done and all(p < "state-2013" for p in done)
    stamps = {p: os.path.getmtime(f"{scratch}/table/{p}/_SUCCESS") for p in done}
    # A state folder without the commit marker stands for a stop during a write.
    os.makedirs(f"{scratch}/table/state-2013-01")
    got = Counter(tuple(r) for r in merge_by_month(spark, h, f"{scratch}/table").collect())
    expected = Counter(tuple(r) for r in history.current_phone(h).collect())
    assert got == expected
    assert {p: os.path.getmtime(f"{scratch}/table/{p}/_SUCCESS") for p in done} == stamps
    assert any(p.startswith("state-2013-01.partial-") for p in os.listdir(f"{scratch}/table"))
