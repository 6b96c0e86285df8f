"""Column rules against plain-Python versions on generated texts."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from contact_quality.functions import digit_run, has_digit_run, has_sequence, id_to_int, sequence_run

ID_ALPHABET = "0123456789+-. ,xN/\n１"
PHONE_ALPHABET = "0123456789 A５"


def python_id(text):
    """The id rule spelled out: signed digits, optional fraction, 32 bits."""
    if text is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text)
    if m is None or "\n" in text:
        return None
    value = int(m.group(1))
    return value if -(2**31) <= value < 2**31 else None


def python_digit_run(phone):
    best = None
    i = 0
    while i < len(phone):
        j = i
        while j < len(phone) and phone[j] == phone[i]:
            j += 1
        if phone[i] in "0123456789" and j - i >= 5:
            best = phone[i:j]
            break
        i = j if j > i else i + 1
    return best


def python_sequence(phone):
    runs = ("0123456", "1234567", "2345678", "3456789", "4567890")
    for i in range(len(phone)):
        for r in runs:
            if phone.startswith(r, i) and i + 7 < len(phone) and phone[i + 7] in "0123456789":
                return r
    return None


texts = st.lists(st.one_of(st.none(), st.text(alphabet=ID_ALPHABET, max_size=14)), min_size=1, max_size=60)
phones = st.lists(st.text(alphabet=PHONE_ALPHABET, max_size=16), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_id_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(id_to_int("t")).collect()]
    assert got == [python_id(v) for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=phones)
def test_phone_patterns_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    rows = df.select(has_digit_run("p"), digit_run("p"), has_sequence("p"), sequence_run("p")).collect()
    for v, (has_run, run, has_seq, seq) in zip(values, rows):
        expected_run = python_digit_run(v)
        assert has_run == (expected_run is not None)
        assert run == (expected_run or "")
        expected_seq = python_sequence(v)
        assert has_seq == (expected_seq is not None)
        assert seq == (expected_seq or "")
