"""Stages of the corpus pipeline, and the whole of it, on small texts made for the tests."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contact_quality.llm import packing
from contact_quality.llm.tokens import text_encoder

SCHEMA = "doc_id long, text string, lang string, row long, document string"  # clashing names
ENGLISH = "the of and that with this from have which they were been their would there about".split()
GERMAN = "der die und nicht eine von dass sich auch werden nach wird einer haben wurde über".split()
QUESTION = "How many of the wooden boats that left the old harbour at dawn came back before the storm began?"


def _texts(chance, count, words):
    return [" ".join(chance.choices(words, k=60)) for _ in range(count)]


def _docs(spark, rows, **columns):
    lang = columns.get("lang", "en")
    return spark.createDataFrame([(x, text, lang, 0, "") for x, text in rows], SCHEMA)


def _kept(rows):
    assert rows.columns == ["doc_id", "text", "lang", "row", "document"]
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a benchmark of one question."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_language_stage_drops_rows(spark, tables):
    chance = random.Random(1)
    learnt = [(i, text) for i, text in enumerate(_texts(chance, 30, ENGLISH))]
    german = _docs(spark, [(100 + i, text) for i, text in enumerate(_texts(chance, 30, GERMAN))], lang="de")
    good, other = _texts(chance, 2, ENGLISH)
    odd = [(5, "12 !?"), (5, good), (None, ""), (None, other), (None, None)]
    docs = _docs(spark, learnt + odd).unionByName(german)
    kept = _kept(corpus_pipeline.known_language(spark, docs, tables))
    assert kept == sorted([*learnt, (5, good), (None, other), *((r.doc_id, r.text) for r in german.collect())], key=str)


def test_exact_stage_keeps_one_row_of_each_text(spark, tables):
    rows = [(7, "a"), (7, "a"), (8, "b"), (9, "b"), (5, "c"), (5, "b"), (None, "c"), (None, "d"), (None, "d"), (1, None), (2, "")]
    kept = _kept(corpus_pipeline.one_of_equal(spark, _docs(spark, rows), tables))
    assert sorted(text or "" for _, text in kept) == ["", "a", "b", "c", "d"]
    assert set(kept) <= set(rows)


def test_near_stage_keeps_one_of_similar_texts(spark, tables):
    words = [f"w{i}" for i in range(150)]
    # The first two share 96 of 116 shingles of 5 words, but 97 of 117 of 4 words.
    texts = [" ".join(words[:100]), " ".join(words[:120]), " ".join(words[25:150])]
    rows = [(3, texts[0]), (4, texts[1]), (4, texts[2]), (None, texts[0] + " x"), (None, "alone"), (None, None)]
    kept = _kept(corpus_pipeline.one_of_similar(spark, _docs(spark, rows), tables))
    assert len(kept) == 4
    assert {(4, texts[2]), (None, "alone"), (None, None)} < set(kept)


def test_benchmark_stage_drops_rows(spark, tables):
    clean = "Nothing to see here, but for the weather of the day before."
    rows = [(1, f"Quiz. {QUESTION} Nine."), (1, clean), (None, QUESTION), (None, clean), (2, None)]
    kept = _kept(corpus_pipeline.without_benchmarks(spark, _docs(spark, rows), tables))
    assert kept == sorted([(1, clean), (None, clean), (2, None)], key=str)


def test_whole_pipeline_packs_what_stays(spark, tables, tmp_path):
    chance = random.Random(2)
    clean = _texts(chance, 40, [*ENGLISH, *(f"{a}{b}" for a in ENGLISH for b in ENGLISH)])
    near = clean[0] + " indeed"
    rows = [(i % 30, text) for i, text in enumerate(clean)]
    rows += [(50, clean[1]), (None, clean[1]), (None, near), (3, f"{clean[2]} {QUESTION}"), (4, "..."), (None, None)]
    _docs(spark, rows).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encoding = text_encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))._encoding
    ids = [memoryview(bytes(x.ids)).cast("I").tolist() for x in pieces]
    assert sum(piece.count(packing.END_ID) for piece in ids) == len(clean)
    # Few texts are cut at the end of a sequence.
    whole = [encoding.decode(x[:-1]) for x, piece in zip(ids, pieces, strict=True) if len(x) == piece.doc_tokens]
    assert len(whole) == len(set(whole)) > len(clean) / 2
    assert set(whole) <= {*clean, near}


def test_stages_take_no_documents(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, _docs(spark, []), tables).count() == 0
