"""Text operators against plain-Python versions on small made-up rows, and on none."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from contact_quality.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    language_id,
    link_filter,
    quality_rules,
    token_scan,
    warc,
)
from contact_quality.llm.quality_rules import Condition, RuleModel
from contact_quality.session import new_run_dir


def test_exact_copies(spark):
    chance = random.Random(1)
    docs = [(i, chance.choice([None, "", "a", "A", "a ", "é", "b" * 9000])) for i in chance.sample(range(10**6), 300)]
    copies = defaultdict(list)
    for doc_id, text in docs:
        copies[text or ""].append(doc_id)
    expected = {
        (i, max(copies[text or ""]), len(copies[text or ""]), i == max(copies[text or ""]), hashlib.sha256((text or "").encode()).hexdigest())
        for i, text in docs
    }
    index = exact_dedup.open_index(spark, new_run_dir(spark, "index"))
    rows = exact_dedup.deduplicate(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), index)
    assert {tuple(r) for r in rows.collect()} == expected


def test_documents_of_random_token_files(spark, tmp_path):
    chance = random.Random(2)
    expected = []
    for name in "abcde":
        ids = chance.choices([9, *range(1, 40)], k=chance.randint(0, 400))
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
        start = 0
        for number, end in enumerate([*(at for at, x in enumerate(ids) if x == 9), len(ids)]):
            if end < len(ids) or start < end:
                expected.append((name, number, start, end - start))
            start = end + 1
    for block in (1, 7, 10_000):
        rows = token_scan.scan_documents(spark, str(tmp_path), end_id=9, block=block).collect()
        assert sorted((r.file[-1], r.number, r.start, r.n_tokens) for r in rows) == expected


def _pagerank(seeds, edges, against):
    """(1 - d) seed + d times what flows in, by 300 plain rounds."""
    out = Counter()
    for a, b, n in edges:
        out[b if against else a] += n
    ranks = dict(seeds)
    for _ in range(300):
        flow = Counter()
        for a, b, n in edges:
            a, b = (b, a) if against else (a, b)
            flow[b] += ranks.get(a, 0) * n / out[a]
        ranks = {host: 0.15 * seeds.get(host, 0) + 0.85 * flow[host] for host in {*seeds, *flow}}
    return ranks


def test_trust_spreads_as_a_plain_pagerank(spark):
    chance = random.Random(3)
    hosts = [f"h{i}" for i in range(25)]
    edges = {(a, b): chance.randint(1, 4) for a, b in (chance.sample(hosts, 2) for _ in range(60))}
    edges = [(a, b, n) for (a, b), n in edges.items()]
    trust, distrust = dict.fromkeys(hosts, 0.0), dict.fromkeys(hosts, 0.0)
    trust |= dict.fromkeys(hosts[:3], 1.0)
    distrust |= dict.fromkeys(hosts[3:5], 1.0)
    seeds = spark.createDataFrame([(x, trust[x], distrust[x]) for x in hosts], "host string, trust double, distrust double")
    found = link_filter.spread(seeds, spark.createDataFrame(edges, "source string, target string, links long")).collect()
    forward, backward = _pagerank(trust, edges, False), _pagerank(distrust, edges, True)
    assert len(found) == len(hosts)
    for r in found:
        assert (r.trust, r.distrust) == pytest.approx((forward[r.host], backward[r.host]), abs=6e-4)


def test_distrust_reaches_thirty_links_back(spark):
    link = '<a href="http://h{}.org/">'.format
    pages = [(i, f"http://h{i}.org/", link(i + 1)) for i in range(30)] + [(30, "http://h30.org/", ""), (31, "http://x.org/", "")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = link_filter.judge_urls(rows, (("block", "h30.org", "/"),)).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == set(range(31))


def test_scores_of_rules(spark):
    model = RuleModel(0.5, [((Condition("digits", True, 0.5),), 2.0), ((Condition("digits", False, 0.9), Condition("bars", True, 0.0)), -1.0)])
    rows = spark.createDataFrame([(0.4, 0.0), (0.5, 0.1), (0.6, 0.1), (0.95, 0.1)], "digits double, bars double")
    found = [r[0] for r in rows.select(model.score()).collect()]
    assert found == pytest.approx([1 / (1 + math.exp(-x)) for x in (0.5, -0.5, 1.5, 2.5)])


def test_verbatim_passages_are_found(spark):
    chance = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in "lmnr"]
    items = [" ".join(chance.choices(words, k=25)) for _ in range(20)]
    docs, expected = [], set()
    for i in range(120):
        text = chance.choices(words, k=80)
        for item in chance.sample(range(20), chance.choice([0, 0, 1, 2])):
            text += [items[item], *chance.choices(words, k=10)]
            expected.add((i, item))
        docs.append((i, " ".join(text)))
    found = decontamination.find_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_decoded_languages():
    """The language whose codeword agrees with the margins wins; a wrong bit is outvoted."""
    code = language_id.codewords(4)
    model = language_id.LanguageModel(list("abcd"), code, np.zeros((1, code.shape[1])))
    for language in range(4):
        margins = np.tile(code[language] * 0.5, (code.shape[1] + 1, 1))
        np.fill_diagonal(margins, -np.diag(margins) / 2)  # each row but the last has one wrong bit
        best, score = language_id.decode(model, margins)
        assert (best == language).all()
        assert score[-1] == score.max()


def test_scores_of_many_languages_in_parts(spark, monkeypatch):
    rows = [(i, f"{chr(97 + i % 12) * 3} {chr(98 + i % 12) * 2} x", f"l{i % 12}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    found = []
    for bits in (3, 1000):
        monkeypatch.setattr(language_id, "BITS_AT_ONCE", bits)
        found.append(sorted(map(tuple, language_id.identify(docs, model).collect())))
    assert found[0] == found[1]


def test_formatted_conversations(spark):
    chance = random.Random(5)
    # Made-up turns with pieces of the template's control strings.
    pieces = ["<|im_end|>", "<|im_start|>", "\n", "assistant", "<|", "~", "a", "é😀", ""]
    turns = [
        (conv, turn, chance.choice(["user", "assistant", "system", None]), "".join(chance.choices(pieces, k=4)) or None)
        for conv in range(60)
        for turn in range(chance.randint(1, 5))
    ]
    talks = defaultdict(list)
    for conv, _, role, text in turns:
        talks[conv].append((role or "", text or ""))
    expected = {}
    for conv, said in talks.items():
        learnt = "".join(text for role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in said)
        expected[conv] = (len(said), hashlib.sha256(whole.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    found = chat_format.conversation_digests(chat_format.chat_examples(rows)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in found} == expected


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    path = new_run_dir(spark, "archives")
    warc.write_archives(pages, path)
    assert warc.read_archives(spark, path).count() == 0
    assert link_filter.judge_urls(pages).count() == 0
    assert quality_rules.text_statistics(docs).count() == 0
    assert language_id.identify(docs, language_id.fit_languages(docs)).count() == 0
    assert chat_format.conversation_digests(chat_format.chat_examples(turns)).count() == 0
