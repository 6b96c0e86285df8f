"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from contact_quality.llm import lexical_search
from contact_quality.llm.lexical_search import search, share_sums

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda x: x[0].lower(), term) for term in TERM.findall(text or "")]


def _ranked(docs, items, best):
    """(item, rank, document, score) by the plain formula."""
    counts = {doc: Counter(_terms(text)) for doc, text in docs}
    counts = {doc: terms for doc, terms in counts.items() if terms}
    number, total = len(counts), sum(sum(terms.values()) for terms in counts.values())
    having = Counter(term for terms in counts.values() for term in terms)
    asked = defaultdict(list)
    for item, text in dict.fromkeys(items):
        asked[item] += _terms(text)
    found = set()
    for item, terms in asked.items():
        scores = []
        for doc, own in counts.items():
            norm = 25 + 75 * sum(own.values()) * number // total
            score = 0
            for term in terms:
                if term in own:
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * having[term] + 1)))
                    score += weight * (10**9 * own[term] // (1000 * own[term] + 8 * norm))
            if score > 0:
                scores.append((-score, doc))
        found |= {(item, at + 1, doc, -score) for at, (score, doc) in enumerate(sorted(scores)[:best])}
    return found


def _search(spark, docs, items, best):
    # Names that could clash with columns made on the way.
    docs = spark.createDataFrame([(*x, 1, "a") for x in docs], "doc_id long, text string, id int, term string")
    items = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, score int")
    return {tuple(row) for row in search(docs.repartition(3), items, best).collect()}


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 300)  # several blocks of queries
    chance = random.Random(2)
    words = ["The", "of", "Éa", "éa", "x1", "don't", "a-b", " ", "日本"] + [f"w{i}" for i in range(150)]
    shares = [1 / (1 + i) for i in range(len(words))]
    docs = [(i, " ".join(chance.choices(words, shares, k=chance.randint(1, 60)))) for i in range(700)]
    docs += [(1000, None), (1001, ""), (1002, " .\n"), (1003, "w3 " * 100_000), (1004, "THE the w9")]
    docs += [(2000 + i, docs[5][1]) for i in range(30)]  # equal texts, equal scores
    items = [(i, " ".join(chance.choices(words, shares, k=20))) for i in range(60)]
    items += [items[3], (4, "w7 w7"), (100, None), (101, "?"), (102, "unheard"), (103, "w1 W1 w1"), (104, docs[5][1])]
    assert _search(spark, docs, items, 10) == _ranked(docs, items, 10)


def test_no_rows(spark):
    assert _search(spark, [], [(1, "a")], 5) == _search(spark, [(1, "a")], [], 5) == set()
    assert _search(spark, [(1, None)], [(1, "a")], 5) == set()


def test_documents_without_id_come_last(spark):
    docs = [(None, "a b"), (7, "a b"), (8, "c")]
    assert [row[1:3] for row in sorted(_search(spark, docs, [(1, "a")], 5))] == [(1, 7), (2, None)]


def test_shared_sums_keep_every_query_whole():
    chance = random.Random(4)
    queries = [np.array(sorted(chance.sample(range(40), 15))) for _ in range(30)]
    layers, rest = share_sums(queries, 40)
    parts = [{node} for node in range(40)]
    for left, right in layers:
        new = [parts[a] | parts[b] for a, b in zip(left, right, strict=True)]
        assert all(len(x) == len(parts[a]) + len(parts[b]) for x, a, b in zip(new, left, right, strict=True))
        parts += new
    for query, nodes in zip(queries, rest, strict=True):
        terms = [term for node in nodes for term in parts[node]]
        assert sorted(terms) == query.tolist()
    assert sum(map(len, rest)) + sum(len(x) for x, _ in layers) < 30 * 15 / 1.5
