"""Profiles and counts on a few rows made up for the test, with results worked out by hand."""

from __future__ import annotations

import pytest

from contact_quality.operators import history, profile, rules, sales

VERSIONS = [
    ("a", "2019-03-01 08:00:00", 2, "55", "1"),
    ("a", "2019-03-01 23:00:00", 1, "55", "2"),  # later hour, lower number
    ("a", "2019-02-01 08:00:00", 9, "55", "3"),  # earlier day, higher number
    ("a", "2018-12-31 08:00:00", 1, "55", "4"),  # another year
    ("b", "2019-03-01 08:00:00", 1, "55", "1"),
    ("b", "2019-04-01 08:00:00", 1, "55", "1"),  # the same phone again
    ("b", "2019-05-01 08:00:00", 1, "55", "2"),
    ("c", None, 4, "55", "9"),                   # never dated
]

UNIVERSE = [
    ("a", "ana", "X.com ", 1, "10"), ("a", "ana", "x.com", 1, "10"), ("b", " Ana", "x.com", 0, "10"),
    ("b", "bo", "x.com", 0, None), ("c", "bo", None, 1, "20"), ("d", "di", "x.com", 1, None),
]


@pytest.fixture(scope="module")
def versions(spark):
    return spark.createDataFrame(
        VERSIONS, "person_id string, changed_at string, seq int, prefix string, line string"
    )


@pytest.fixture(scope="module")
def universe(spark):
    return spark.createDataFrame(
        UNIVERSE,
        "person_id string, email_local string, email_domain string, active_flag int, phone string",
    )


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_latest_version_takes_day_before_number(versions):
    assert _rows(history.latest_phone_version(versions)) == {("a", "2019-03-01", 2), ("b", "2019-05-01", 1)}


def test_phones_as_of_a_day(versions):
    assert _rows(history.current_phone_as_of(versions, "2019-02-28")) == {("a", "553")}
    assert _rows(history.current_phone_as_of(versions, "2019-04-30")) == {("a", "551"), ("b", "551")}
    assert _rows(history.current_phone_as_of(versions, "2019-05-01")) == {("a", "551"), ("b", "552")}


def test_churn_counts_phones_of_one_year(versions):
    found = {(r.person_id, r.year) for r in history.phone_change_churn(versions).collect()}
    assert found == {("a", "2019")}
    found = {(r.person_id, r.year) for r in history.phone_change_churn(versions, 2).collect()}
    assert found == {("a", "2019"), ("b", "2019")}


def test_phones_by_row_and_by_person(universe):
    assert _rows(rules.phone_frequency(universe)) == {("10", 3), ("20", 1), (None, 0)}
    assert _rows(rules.multi_phone_persons(universe)) == {("a", 2)}


def test_addresses_shared_across_persons(universe):
    assert {(r.persons, r.rows) for r in rules.email_shared_across_persons(universe).collect()} == {(2, 3)}


def test_rules_that_fail_together(spark, universe):
    domains = rules.domain_dictionary(spark.createDataFrame([(".com",)], "suffix string"))
    pairs = {
        (r.rule_a, r.rule_b): (r.rows, r.active_rows)
        for r in rules.rule_overlap(rules.rule_flags(universe, domains)).collect()
    }
    missing, length, shared = (
        rules.KPI_CODES[name] for name in ("phone_missing", "phone_bad_length", "phone_shared")
    )
    assert pairs[missing, missing] == (2, 1)
    assert pairs[missing, length] == (0, 0)
    assert pairs[length, length] == (4, 3)
    assert pairs[length, shared] == (3, 2)


def test_members_and_keys(spark, versions):
    members = spark.createDataFrame(
        [(1, "BEI"), (1, "BEI"), (2, "BEI"), (2, "BMG"), (2, "BMG"), (None, "BEI"), (None, "BMG")],
        "customer_id int, portfolio string",
    )
    assert _rows(profile.portfolio_overlap(members)) == {(2, 2, 3)}
    persons = spark.createDataFrame([("a",), ("a",), ("b",)], "person_id string")
    assert _rows(profile.key_uniqueness(members, persons, versions)) == {
        ("members", 7, 3), ("persons", 3, 2), ("latest_days", 3, 3),
    }


def test_latest_address_of_a_conflict(spark):
    persons = spark.createDataFrame(
        [("a", "2020-01-02", "new", "x.com"), ("a", "2020-01-01", "old", "x.com"),
         ("a", "2020-01-03", None, "x.com"), ("b", "2020-01-01", "b", "x.com"),
         ("b", "2020-01-02", "b", "x.com")],
        "person_id string, created_at string, email_local string, email_domain string",
    )
    assert _rows(profile.person_email_conflicts(persons)) == {("a", 3, 2, "new@x.com")}


def test_sales_leave_out_what_is_no_number(spark):
    sold = spark.createDataFrame(
        [("a", "b", "1.5"), ("a", "b", "2"), ("a", "b", "1,200"), ("a", None, "3"), ("c", "d", "x")],
        "first_name string, second_name string, total_sales string",
    )
    assert _rows(sales.sales_kpi(sold)) == {("a", "b", 3.5), ("a", None, 3.0), ("c", "d", None)}
