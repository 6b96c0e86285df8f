"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "person_master",
    "phone_history",
    "corporate_feed",
    "sme_feed",
    "retail_feed",
    "global_feed",
    "email_domains",
    "seller_ledger",
)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_bag(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert equal column names and equal multisets (or sequences) of rows."""
    names, expected = duckdb_rows(tables_dir, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in names]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [
            tuple(_norm(v) for v in r) for r in expected
        ]
    else:
        g, e = normalize(got), normalize(expected)
        if g != e:
            missing = list((e - g).items())[:5]
            extra = list((g - e).items())[:5]
            raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
    return len(got)
