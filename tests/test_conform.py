"""Feed conforming and intake validation on made-up feed rows."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from contact_quality.operators import conform


def test_conform_and_intake_problems(spark):
    # Made-up feed rows: padded, suffixed, spaced, placeholder and overflowing ids.
    corporate = spark.createDataFrame(
        [("0001000123", "1"), ("1000123.0", "10"), (" 1000124", " 1"), ("N/D", "-1"),
         ("", "2"), (None, None), ("99999999999", "0")],
        "customer_id string, active_flag string",
    )
    members = [tuple(r) for r in conform.conform_corporate(corporate).collect()]
    assert members == [
        (1000123, "BEI", 1), (1000123, "BEI", 10), (None, "BEI", None), (None, "BEI", -1),
        (None, "BEI", 2), (None, "BEI", None), (None, "BEI", 0),
    ]
    problems = Counter(
        (r.raw_id, r.reason)
        for r in conform.intake_problems(corporate, "BEI", F.col("customer_id"), F.col("active_flag")).collect()
    )
    assert problems == Counter({
        (" 1000124", "bad_id"): 1, (" 1000124", "bad_flag"): 1, ("N/D", "bad_id"): 1,
        ("", "bad_id"): 1, (None, "bad_id"): 1, (None, "bad_flag"): 1, ("99999999999", "bad_id"): 1,
    })
    world = spark.createDataFrame([("1.0001230E+06",), ("",), (None,), ("1045339",)], "buc_mx string")
    assert [tuple(r) for r in conform.conform_global(world).collect()] == [
        (None, "BMG", 1), (None, "BMG", 1), (None, "BMG", 1), (1045339, "BMG", 1),
    ]
    world_problems = conform.intake_problems(world, "BMG", F.col("buc_mx"), None).collect()
    assert {r.reason for r in world_problems} == {"bad_id"} and len(world_problems) == 3
    assert all(r.raw_flag is None for r in world_problems)


def test_retail_lines_parse_like_files(spark):
    # Made-up retail lines: a quoted street holding '|', a short line, extra fields.
    lines = spark.createDataFrame(
        [('7|Ana|"Calle 1 | Int 2"|c|s|z|p|e|b|g|20200101|WEB|1',), ("8|Luis|calle|c",),
         ("9|n|s|c|s|z|p|e|b|g|20200101|WEB|0|EXTRA|",), ("|n|s|c|s|z|p|e|b|g|20200101|WEB|",)],
        "record string",
    )
    fields = conform.retail_fields(lines).collect()
    assert fields[0]._c2 == "Calle 1 | Int 2"
    assert fields[1]._c12 is None
    assert [tuple(r) for r in conform.conform_retail(conform.retail_fields(lines)).collect()] == [
        (7, "PARTICULARES", 1), (8, "PARTICULARES", None), (9, "PARTICULARES", 0),
        (None, "PARTICULARES", None),
    ]
