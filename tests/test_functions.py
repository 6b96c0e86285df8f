"""Column expressions on small made-up rows, odd values included."""

from __future__ import annotations

from contact_quality.functions import (
    change_day,
    digit_run,
    has_digit_run,
    has_sequence,
    id_to_int,
    phone_text,
    sequence_run,
)
from contact_quality.functions.phones import has_bad_length
from contact_quality.operators.rules import row_rules


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_id_rule(spark):
    texts = [
        "1000123", "0001000123", "1000123.0", "1000123.", "+12", "-1", "10", "2",
        " 1000123", "1000123 ", " 1", "N/D", "SIN-ID", "#N/A", "", None,
        "99999999999", "2147483647", "2147483648", "1.0001230E+06", "12.7", "１２", "12\n",
    ]
    got = _one(spark, [(t,) for t in texts], "t string", id_to_int("t"))
    assert got == [
        1000123, 1000123, 1000123, 1000123, 12, -1, 10, 2,
        None, None, None, None, None, None, None, None,
        None, 2147483647, None, None, 12, None, None,
    ]


def test_change_day_and_phone_text(spark):
    rows = [
        ("2019-03-01-23.00.00.000000", " 55", "20481632 "),
        ("2019-03-01 08:00:00", "+52 55", "1234"),
        ("0001-01-01-00.00.00.000000", " ", " "),
        (None, None, "1"),
        ("2019", "\t33", "1 2"),
    ]
    schema = "c string, p string, l string"
    assert _one(spark, rows, schema, change_day("c")) == [
        "2019-03-01", "2019-03-01", "0001-01-01", None, "2019",
    ]
    assert _one(spark, rows, schema, phone_text("p", "l")) == [
        "5520481632", "+52 551234", "", None, "\t331 2",
    ]


def test_phone_patterns(spark):
    phones = ["5577777123", "5512345670", "5591234567", "0123456789", "7777ABCD",
              "55５５５５５123", "9876543210", "5500000000", None, "", "1111"]
    rows = [(p,) for p in phones]
    assert _one(spark, rows, "p string", has_digit_run("p")) == [
        True, False, False, False, False, False, False, True, None, False, False,
    ]
    assert _one(spark, rows, "p string", digit_run("p"))[:2] == ["77777", ""]
    assert _one(spark, rows, "p string", digit_run("p"))[7] == "00000000"
    assert _one(spark, rows, "p string", has_sequence("p")) == [
        False, True, False, True, False, False, False, False, None, False, False,
    ]
    assert _one(spark, rows, "p string", sequence_run("p"))[1] == "1234567"
    assert _one(spark, rows, "p string", sequence_run("p"))[3] == "0123456"
    # Ten letters pass the length rule; '' fails it; NULL is not a bad length.
    lengths = _one(spark, [("ABCDEFGHIJ",), ("",), (None,), ("ñandúñandú",)], "p string",
                   has_bad_length("p"))
    assert lengths == [False, True, False, False]


def test_rules_take_other_thresholds(spark):
    phones = spark.createDataFrame([("55511234",), ("5512345678",), (None,)], "phone string")
    rules = {rule.name: rule.flag for rule in row_rules(phone_length=8, run_length=3)}
    rows = phones.select(rules["phone_bad_length"].alias("a"), rules["phone_digit_run"].alias("b"))
    assert [tuple(r) for r in rows.collect()] == [(False, True), (True, False), (False, False)]
