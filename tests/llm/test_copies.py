"""Exact and near deduplication against brute force on small texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from contact_quality.llm import near_dedup
from contact_quality.llm.exact_dedup import deduplicate, open_index
from contact_quality.llm.near_dedup import near_duplicates
from contact_quality.session import new_run_dir

SCHEMA = "doc_id long, text string, set_id string, kept string"  # names that could clash


def _docs(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def test_index_keeps_one_text_over_batches(spark):
    index = open_index(spark, new_run_dir(spark, "index"), buckets=4)
    rows = deduplicate(_docs(spark, ["a", None, "", "a", "A", "a"]), index, 4).collect()
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert found == {
        0: (5, 3, False), 3: (5, 3, False), 5: (5, 3, True),
        1: (2, 2, False), 2: (2, 2, True), 4: (4, 1, True),
    }
    assert {r.text_sha256 for r in rows if r.doc_id == 4} == {hashlib.sha256(b"A").hexdigest()}
    later = deduplicate(_docs(spark, ["a", "b"], first=10), index, 4).collect()
    assert {r.doc_id: (r.keep_id, r.kept) for r in later} == {10: (5, False), 11: (11, True)}
    assert deduplicate(_docs(spark, []), index, 4).count() == 0


def _components(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        size = min(4, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1) if size})
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if x == high else x for x in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark):
    chance = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(chance.choices(words, k=30))
    texts = [None, "", " \n", "one", "One", "one two three", "one two three four", "é\u00a0x y"]
    for size in (8, 30, 60, 200):
        for _ in range(3):
            base = chance.choices(words, k=size)
            texts.append(" ".join(base))
            # A family of copies with a few changed words, larger than the pairwise limit.
            for _ in range(25):
                copy = list(base)
                for at in chance.sample(range(size), chance.randint(0, max(1, size // 30))):
                    copy[at] = chance.choice(words)
                texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(chance.choices(words, k=20)) for _ in range(40)]
    found = {
        r.doc_id: (r.n_shingles, r.component_id)
        for r in near_duplicates(_docs(spark, texts)).collect()
    }
    assert found == _components(texts)


def test_copies_of_a_text_count_once(spark, tmp_path, monkeypatch):
    """Also copies whose doc_id falls into the same cell as that of the first one."""
    cell = F.pmod(F.xxhash64("id"), F.lit(near_dedup.CELLS))
    first = spark.range(1).select(cell).first()[0]
    ids = [r.id for r in spark.range(1 << 23).where(cell == first).collect()]
    assert len(ids) > 3
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words)) for i in [*ids, 0]] + [(1 << 40, " ".join(words[:95]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(len(rows))
    monkeypatch.setattr(near_dedup, "new_run_dir", lambda *_: str(tmp_path))
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}
    assert spark.read.parquet(f"{tmp_path}/pairs").count() == 2


def test_sets_of_a_very_common_shingle_are_not_gathered(spark):
    sets = spark.range(6000).select(
        F.col("id").alias("set_id"), F.lit(50).cast("long").alias("n_shingles"),
        F.array(F.lit(-1).cast("long"), "id").alias("rare"),
    )
    near_dedup.shared_dir(spark)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"  # small tasks would be put together
    spark.conf.set(merged, "false")
    try:
        ends = near_dedup.dealt_ends(sets).where("shingle = -1")
        tasks = [r["count"] for r in ends.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(merged)
    assert sum(tasks) == 6000 and max(tasks) < 2000
    shared = near_dedup.shared_ends(sets, 85)
    assert shared.where("many and tile = -1").count() == shared.count() == 6000


def test_shingles_shared_by_chance_bring_no_texts_together(spark):
    """Random texts of few words share hundreds of shingles each, but no two are similar."""
    chance = random.Random(5)
    words = [f"w{i}" for i in range(15)]
    texts = [" ".join(chance.choices(words, k=300)) for _ in range(1500)]
    near_dedup.shared_dir(spark)
    sets = near_dedup.document_sets(_docs(spark, texts), 4, 85)
    assert near_dedup.shared_ends(sets, 85).count() < len(texts) / 10


def test_parts_of_equal_texts_are_named_once_a_task(spark):
    near_dedup.shared_dir(spark)
    text = " ".join(f"word{i}" for i in range(60))
    one, copies = _docs(spark, [text]), _docs(spark, [text] * 40)
    names = [
        near_dedup.document_sets(docs.coalesce(1), 4, 85).select(F.sum(F.size("rare"))).first()[0]
        for docs in (one, copies)
    ]
    assert names[0] == names[1] > 0
    # Four tasks name the set; it still doesn't meet itself.
    assert near_dedup.shared_ends(near_dedup.document_sets(copies.repartition(4), 4, 85), 85).isEmpty()


def test_no_documents(spark):
    assert near_duplicates(_docs(spark, [])).count() == 0


def test_patterned_long_words_differ(spark):
    """Words of two letters in a pattern whose sums of powers agree."""
    def patterned(length, letters):
        return "".join(letters[i.bit_count() % 2] for i in range(length))

    texts = [patterned(n, x) for n in (1024, 1 << 17) for x in ("ab", "ba")]
    found = near_duplicates(_docs(spark, texts)).collect()
    assert all(r.component_id == r.doc_id for r in found)
