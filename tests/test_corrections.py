"""Proposed domains and column profiles against plain Python."""

from __future__ import annotations

from collections import defaultdict

import duckdb

from contact_quality.operators import conform
from contact_quality.operators.profile import column_profile
from contact_quality.plans import universe


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def _corrections(rows) -> dict:
    persons = defaultdict(set)
    for person, domain in rows:
        name = (domain or "").strip(" ").lower()
        if name and person is not None:
            persons[name].add(person)
    found = {}
    for a, of_a in persons.items():
        near = [
            (_distance(a, b), -len(of_b), b)
            for b, of_b in persons.items()
            if len(of_b) >= 10 * len(of_a) and _distance(a, b) in (1, 2)
        ]
        if near:
            distance, rarity, best = min(near)
            found[a] = (len(of_a), best, -rarity, distance)
    return found


def test_columns_are_profiled_one_by_one(spark):
    """No task turns a row into one value per column, which it would have to hold together."""
    table = spark.createDataFrame([("a", 1, "x"), ("b", 1, None)], "a string, b int, c string")
    profile = column_profile(table, "t")
    assert "Generate" not in profile._jdf.queryExecution().toString()
    assert {r.column_name: r.distinct_count for r in profile.collect()} == {"a": 2, "b": 1, "c": 1}


def test_column_profile(spark):
    rows = [("7", 1, None), (" ", None, None), ("", 1, None), (None, 2, None), ("7.0", 2, None), ("7", 2, None)]
    table = spark.createDataFrame(rows, "id string, n int, empty string")
    got = {r.column_name: tuple(r)[2:] for r in column_profile(table, "t").collect()}
    assert got == {"id": (6, 1, 2, 3, 4), "n": (6, 1, None, None, 2), "empty": (6, 6, 0, 0, 0)}
    none = column_profile(table.limit(0), "t").collect()
    assert {r.column_name: tuple(r)[2:] for r in none}["id"] == (0, 0, 0, 0, 0)


def test_profile_of_all_inputs(spark, odd_tables):
    rows = universe.input_profile_job(spark, odd_tables).collect()
    got = {(r.table_name, r.column_name): r for r in rows}
    assert len(got) == len(rows)
    for (table, column), row in got.items():
        source = f"'{odd_tables}/{table}.parquet'"
        name = "record" if table == "retail_feed" else column
        total, null, distinct = duckdb.sql(
            f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM {source}"
        ).fetchall()[0]
        assert row.row_count == total
        if table != "retail_feed":
            assert (row.null_count, row.distinct_count) == (null, distinct)


def test_widest_record(spark):
    lines = [("a|b",), ('"x|y"|b|',), (None,), ("",)]
    assert conform.widest_record(spark.createDataFrame(lines, "record string")) == 3
