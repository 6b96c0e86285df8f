"""The universe, current phones and every rule on a small hand-made fixture.

Each row is made up for the test and targets one quirk of the job: repeated
portfolio membership, loose active flags, ties on the latest day, NULL and
blank phone parts, shared phones and the e-mail dictionary rules.
"""

from __future__ import annotations

from collections import Counter

import pytest

from contact_quality.operators import history, report, rules, universe

MEMBERS = [
    (1, "BEI", 1), (2, "BEI", 1), (3, "PYMES", 0), (4, "PYMES", 1),
    (5, "PARTICULARES", 1), (6, "PARTICULARES", 1), (7, "PARTICULARES", 0),
    (8, "BMG", 1), (8, "BEI", 1),          # in two portfolios
    (9, "PYMES", 10),                       # contains "1" but is not 1
    (10, "PARTICULARES", 1), (11, "BEI", 1), (12, "PYMES", 0), (13, "BEI", 1),
    (14, "PARTICULARES", None),
    (99, "BEI", 1),                         # no such person
    (None, "BEI", 1),                       # id failed its conversion
]

PERSONS = [
    ("00000001", "aa", "example.com"),
    ("00000002", None, "example.com"),
    ("00000003", "cc", None),               # missing and bad domain
    ("00000004", "dd", "EXAMPLE.COM "),     # passes after trim and lower
    ("00000005", "ee", "example.com.mx"),
    ("00000006", "ff", "mail.example.com"), # second label is "example"
    ("00000007", "gg", "localhost"),        # no second label
    ("00000008", "hh", "example.org"),
    ("00000009", "ii", "example.invalid"),
    ("00000010", "aa", "example.com"),      # same address as person 1
    ("00000011", "kk", "example.com.zzz"),  # third label is ignored
    ("00000012", "", "example."),           # empty is not missing
    ("00000013", "mm", "example.gob.mx"),   # dictionary holds "gobmx"
    ("00000014", None, None),
    ("00000015", "oo", "example.com"),      # in no portfolio
]

PHONES = [
    ("00000001", "2019-01-01 10:00:00", 9, "55", "00000000"),    # older day loses
    ("00000001", "2019-03-01 23:00:00", 1, "55", "11111111"),    # later hour, lower seq
    ("00000001", "2019-03-01 08:00:00", 2, " 55", "20481632 "),  # wins, trimmed
    ("00000002", None, 1, "55", "20481633"),                     # no day: no phone
    ("00000003", "2019-03-01 08:00:00", 1, None, "20481634"),    # NULL part
    ("00000004", "2019-03-01 08:00:00", 1, "55", "2048"),
    ("00000005", "2019-03-01 08:00:00", 1, "55", "77777123"),    # exactly five
    ("00000006", "2019-03-01 08:00:00", 1, "55", "12345670"),
    ("00000007", "2019-03-01 08:00:00", 1, "55", "91234567"),    # run at the end passes
    ("00000008", "2019-03-01 08:00:00", 1, "81", "30507090"),    # shared with itself
    ("00000009", "2019-03-01 08:00:00", 1, "33", "7777ABCD"),    # letters pass length
    ("00000010", "2019-03-01 08:00:00", 1, "33", "10203040"),
    ("00000010", "2019-03-01 08:00:00", 1, "33", "10203040"),    # exact copy collapses
    ("00000010", "2019-03-01 09:00:00", 1, "33", "10203041"),    # tie survives
    ("00000011", "2019-03-01 08:00:00", 1, "22", "40608010"),
    ("00000012", "2019-03-01 08:00:00", 1, "22", "40608010"),    # inactive sharer
    ("00000013", "2019-03-01 08:00:00", 1, " ", " "),            # empty, not NULL
    ("00000014", "2019-01-01 08:00:00", 1, "55", "20481635"),
    ("00000014", "2019-03-01 08:00:00", None, "55", "20481636"), # no fallback to older day
]

DOMAINS = [(".com",), ("com",), (" .ORG ",), (".gob.mx",), (None,)]


@pytest.fixture(scope="module")
def frames(spark):
    members = spark.createDataFrame(MEMBERS, "customer_id int, portfolio string, active_flag int")
    persons = spark.createDataFrame(PERSONS, "person_id string, email_local string, email_domain string")
    phones = spark.createDataFrame(
        PHONES, "person_id string, changed_at string, seq int, prefix string, line string"
    )
    domains = spark.createDataFrame(DOMAINS, "suffix string")
    current = universe.current_universe(persons, members)
    cur_phone = history.current_phone(phones)
    uni = universe.universe_with_phone(current, cur_phone)
    return {
        "members": members, "persons": persons, "phones": phones, "domains": domains,
        "current": current, "current_phone": cur_phone, "universe": uni,
    }


def test_row_counts(frames):
    assert frames["current"].count() == 15
    assert universe.active_universe(frames["current"]).count() == 11
    assert frames["current_phone"].count() == 13
    assert frames["universe"].count() == 16
    assert rules.email_frequency(frames["universe"]).count() == 14
    repeated = {r.person_id for r in rules.email_repeated(frames["universe"]).collect()}
    assert repeated == {"00000008", "00000010"}


def test_current_phone_ties_and_days(frames):
    got = Counter((r.person_id, r.phone) for r in frames["current_phone"].collect())
    assert got[("00000001", "5520481632")] == 1
    assert ("00000001", "5511111111") not in got
    assert got[("00000010", "3310203040")] == 1 and got[("00000010", "3310203041")] == 1
    assert ("00000003", None) in got
    assert ("00000013", "") in got
    persons = {p for p, _ in got}
    assert "00000002" not in persons and "00000014" not in persons


def _flagged(df):
    return sorted(int(r.person_id) for r in df.collect())


def test_rules_flag_the_expected_persons(frames, spark):
    u = frames["universe"]
    assert _flagged(rules.flagged_rows(u, "phone_missing")) == [2, 3, 14]
    assert _flagged(rules.flagged_rows(u, "phone_bad_length")) == [4, 13]
    assert _flagged(rules.flagged_rows(u, "phone_digit_run")) == [5]
    assert _flagged(rules.flagged_rows(u, "phone_sequence")) == [6]
    assert _flagged(rules.phone_shared(u)) == [8, 8, 11, 12]
    assert _flagged(rules.email_missing(u)) == [2, 3, 14]
    dictionary = rules.domain_dictionary(frames["domains"])
    bad = rules.email_bad_domain(rules.email_domain_labels(u), dictionary)
    assert _flagged(bad) == [3, 6, 7, 9, 12, 13, 14]


def test_report(frames):
    got = {r.KPI_Name: tuple(r)[1:] for r in report.kpi_report(frames["universe"]).collect()}
    assert got == {
        "K.BMX.PE.00005.O.002": (3, 14, 1, 11),
        "K.BMX.PE.00005.O.003": (2, 14, 2, 11),
        "K.BMX.PE.00005.O.004": (1, 14, 1, 11),
        "K.BMX.PE.00005.O.006": (1, 14, 1, 11),
        "K.BMX.PE.00005.O.007": (4, 14, 3, 11),
        "K.BMX.PE.00006.O.002": (3, 14, 1, 11),
    }


def test_report_by_portfolio_sums_to_report(frames):
    total = {r.KPI_Name: r.Numerador_Vig for r in report.kpi_report(frames["universe"]).collect()}
    by = Counter()
    for r in report.report_by_portfolio(frames["universe"]).collect():
        by[r.KPI_Name] += r.Numerador_Vig
        assert r.Numerador_Act <= r.Numerador_Vig
    assert dict(by) == total


def test_rule_flags_match_rule_rows(frames):
    u = frames["universe"]
    flags = rules.rule_flags(u, rules.domain_dictionary(frames["domains"]))
    evidence = Counter(r.KPI_Name for r in rules.evidence_by_rule(flags).collect())
    assert evidence["K.BMX.PE.00005.O.007"] == 4
    assert evidence["K.BMX.PE.00006.O.003"] == 7
    assert evidence["K.BMX.PE.00006.O.004"] == 4
    for row in flags.collect():
        for name in ("phone_missing", "phone_shared", "email_bad_domain", "email_repeated"):
            assert row[name] in (True, False)


def test_empty_universe_gives_zeros(spark, frames):
    empty = frames["universe"].limit(0)
    rows = report.kpi_report(empty).collect()
    assert len(rows) == 6
    assert all(tuple(r)[1:] == (0, 0, 0, 0) for r in rows)


def test_orphans_and_overlap(frames):
    orphans = Counter(
        (r.customer_id, r.reason)
        for r in universe.orphan_members(frames["members"], frames["persons"]).collect()
    )
    assert orphans == Counter({(99, "unknown_person"): 1, (None, "bad_id"): 1})


def test_incremental_merge_equals_batch(spark, frames):
    phones = frames["phones"]
    first = phones.where("person_id <= '00000007'")
    second = phones.where("person_id > '00000007'")
    state = history.merge_current_phone_state(None, first)
    state = history.merge_current_phone_state(state, second)
    again = history.merge_current_phone_state(state, second)
    expected = Counter(tuple(r) for r in frames["current_phone"].collect())
    assert Counter(tuple(r) for r in history.current_phone_from_state(state).collect()) == expected
    assert Counter(tuple(r) for r in history.current_phone_from_state(again).collect()) == expected
    # A late version on an older day changes nothing; one on the latest day ties.
    late = spark.createDataFrame(
        [("00000001", "2018-12-31 00:00:00", 5, "55", "99999999"),
         ("00000001", "2019-03-01 12:00:00", 2, "55", "12121212")],
        "person_id string, changed_at string, seq int, prefix string, line string",
    )
    after = history.current_phone_from_state(history.merge_current_phone_state(state, late))
    mine = sorted(r.phone for r in after.where("person_id = '00000001'").collect())
    assert mine == ["5512121212", "5520481632"]
