"""Truth discovery against a plain version that goes claim by claim."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from contact_quality.operators.trust import trusted_values

SCHEMA = "person_id string, field string, source string, value string"


def _expected(claims):
    """(person, field): (value, confidence), each field by itself."""
    found = {}
    for field in {x[1] for x in claims}:
        own = {(person, source, value) for person, name, source, value in claims if name == field}
        trust = dict.fromkeys({source for _, source, _ in own}, 1.0)
        moved = 1
        while moved > 1e-9:
            weights = defaultdict(lambda: defaultdict(float))
            for person, source, value in own:
                weights[person][value] += trust[source]
            sure = {p: {v: w / sum(x.values()) for v, w in x.items()} for p, x in weights.items()}
            shares = defaultdict(list)
            for person, source, value in own:
                shares[source].append(sure[person][value])
            settled = {source: sum(x) / len(x) for source, x in shares.items()}
            moved = max(abs(settled[x] - trust[x]) for x in trust)
            trust = settled
        weights = defaultdict(lambda: defaultdict(float))
        for person, source, value in own:
            weights[person][value] += trust[source]
        for person, values in weights.items():
            total = sum(values.values())
            best = max(values.values()) / total
            value = min(v for v, w in values.items() if w / total >= best - 1e-6)
            found[person, field] = (value, values[value] / total)
    return found


def _same(rows, expected):
    found = {(r.person_id, r.field): (r.value, r.confidence) for r in rows}
    assert len(found) == len(rows)
    assert {x: v[0] for x, v in found.items()} == {x: v[0] for x, v in expected.items()}
    assert all(v[1] == pytest.approx(expected[x][1], abs=1e-7) for x, v in found.items())


def test_values_equal_a_plain_version(spark):
    chance = random.Random(8)
    # Source d is wrong most of the time; one person has very many values.
    claims = [
        (f"p{person}", field, source, f"v{person if chance.random() < right else chance.randint(0, 5)}")
        for person in range(300)
        for field in ("phone", "email")
        for source, right in (("a", 0.9), ("b", 0.8), ("c", 0.7), ("d", 0.1))
        if chance.random() < 0.7
    ]
    claims += [("many", "phone", chance.choice("ab"), f"v{i}") for i in range(500)] + claims[:50]
    _same(trusted_values(spark.createDataFrame(claims, SCHEMA)).collect(), _expected(claims))


def test_a_lone_liar_is_outvoted_and_ties_go_to_the_smallest(spark):
    claims = [(f"p{i}", "phone", source, "1" if source != "c" else "2") for i in range(5) for source in "abc"]
    claims += [(x, "phone", *claim) for x, a in (("x", "a"), ("z", "b")) for claim in ((a, "9"), ("c", "0"))]
    claims += [("y", "phone", "a", "8"), ("y", "phone", "b", "7")]
    found = {r.person_id: r.value for r in trusted_values(spark.createDataFrame(claims, SCHEMA)).collect()}
    assert (found["p0"], found["x"], found["y"]) == ("1", "9", "7")


def test_no_claims(spark):
    assert trusted_values(spark.createDataFrame([], SCHEMA)).count() == 0
