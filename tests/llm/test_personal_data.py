"""Personal data against plain searches for the patterns, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from contact_quality.llm.personal_data import BASE, document_spans, find_spans, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = [int(x) for x in re.findall("[0-9]", text)]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if kind == "card":
        twice = [x if at % 2 == 0 else sum(divmod(2 * x, 10)) for at, x in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(twice) % 10 == 0
    return True


def _expected(text):
    return [
        (kind, match.start(), match.end())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if _valid(kind, match[0])
    ]


def _base(text):
    return [span for span in find_spans(text) if span[0] in BASE]


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="0123a.@+- ()%é:\n", max_size=60))
def test_spans_equal_plain_searches(text):
    assert _base(text) == _expected(text)


def test_numbers_equal_plain_searches():
    chance = random.Random(6)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "0" * 18, "1.2.3.4", "255.1.001.256", "+1 (900) 555-2077",
              "a.b@c-d.example.org", "x@y", ".", "-", " ", "9", "é", "@", "+", "7.7"]
    for _ in range(5000):
        text = "".join(chance.choices(pieces, k=chance.randint(1, 8)))
        assert _base(text) == _expected(text), text


def test_cues():
    # All of these credentials are invented.
    def cued(text):
        return [(kind, text[a:b]) for kind, a, b in find_spans(text) if kind not in BASE]

    assert cued("pay to IBAN: GB82 WEST 1234 5698 7654 32, thanks") == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert cued("IBAN GB82 WEST 1234 5698 7654 33.") == []
    assert cued("see ftp://ann:s3cret@host.example/x") == [("login", "ann:s3cret")]
    assert cued("see https://host.example/a:b@c") == []
    assert cued('token = "e7fbfec6a804" and Account number: 99887766.') == [
        ("account", "e7fbfec6a804"), ("account", "99887766")
    ]
    assert cued("on account of: nothing, a token gesture, password: required") == []


def test_whole_and_odd_texts(spark):
    long = "a" * 300_000 + "@x " + "1" * 100_000 + "+1" + "." * 100_000 + " 日本😀 me@x.example 1.2.3.4"
    rows = [(1, None), (2, ""), (3, "nothing"), (4, long), (5, "me@x.example"), (5, "me@x.example"), (None, "1.1.1.1")]
    docs = spark.createDataFrame([(*x, "a") for x in rows], "doc_id long, text string, spans string")
    found = [(r.doc_id, [(x.kind, x.start, x.end, x.value) for x in r.spans]) for r in personal_data(docs).collect()]
    end = len(long)
    assert sorted(found, key=str) == sorted([
        (1, []), (2, []), (3, []), (5, [("email", 0, 12, "me@x.example")]), (5, [("email", 0, 12, "me@x.example")]),
        (4, [("email", end - 20, end - 8, "me@x.example"), ("ip", end - 7, end, "1.2.3.4")]),
        (None, [("ip", 0, 7, "1.1.1.1")]),
    ], key=str)
    assert personal_data(docs.limit(0)).count() == 0


def test_every_document(spark, odd_tables):
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in docs:
        spans = _expected(text or "")
        joined = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        counts = [sum(x[0] == kind for x in spans) for kind in BASE]
        expected.append((doc_id, *counts, hashlib.sha256(joined.encode()).hexdigest(), joined))
    found = [tuple(r) for r in document_spans(spark, odd_tables).collect()]
    assert sorted(x[:6] for x in found) == sorted(x[:6] for x in expected)
    assert sum(x[1] + x[2] + x[3] + x[4] for x in found) > 10
    assert all(a[6].startswith(b[6]) for a, b in zip(sorted(found), sorted(expected), strict=True))
