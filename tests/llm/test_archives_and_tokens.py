"""Round trips of archives, token ids, packed sequences and token files."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from contact_quality.llm import packing, token_scan, warc
from contact_quality.llm.tokens import TextEncoder
from contact_quality.session import new_run_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with odd white space and the strings of control tokens.
TEXTS = [
    "", None, " ", "a  b", " a\n\n b ", "x \n y", "<|endoftext|> a<|endoftext|>b", "don't  12 é z",
    "\t\tq", "a \u0085 b", "end ", "à la\u00a0x \u3000y", "b", "word " * 5000, '"quoted" words, here.',
]


def _ids(plain):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = plain
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("plain", [False, True])
def test_encoder_gives_the_ids_of_the_tokenizer(plain):
    encoder = TextEncoder(VOCABULARY, plain)
    for _ in range(2):  # the second time from its memory
        assert [x.tolist() for x in encoder.encode_column(pa.array(TEXTS))] == _ids(plain)


def test_packed_pieces_restore_every_document(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS * 20)), "doc_id long, text string")
    rows = packing.pack(docs, VOCABULARY, length=64).collect()
    expected = _ids(False) * 20
    places = {}
    for doc, ids in enumerate(expected):
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == [*ids, 1]
        for r in pieces:
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    fills = []
    for spans in places.values():
        spans.sort()
        assert [a for a, _ in spans] == np.cumsum([0, *[n for _, n in spans]])[:-1].tolist()
        fills.append(sum(n for _, n in spans))
    assert max(fills) == 64 and sum(x < 64 for x in fills) <= 1
    assert packing.pack(docs.limit(0), VOCABULARY).count() == 0


@pytest.mark.parametrize("counts", [[0] * 2048, [0] * 1500 + [1000] + [0] * 547, [7] * 2048])
def test_plan_uses_no_length_more_often_than_it_occurs(counts):
    counts = np.array(counts)
    counts[0] = 0
    plan = packing.plan_sequences(counts)
    assert (plan.rest[:2048] <= counts).all()


def test_archives_restore_pages(spark):
    long = "<p>é " + "x" * 200
    pages = [(5, "http://a/ b", long), (3, None, long), (9, "u", long), (1, "u", "short"),
             (2, "u", "short"), (4, "u\n", None), (6, "u", "y" * (17 << 20))]
    path = new_run_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = {r.page_id: tuple(r)[1:] for r in warc.read_archives(spark, path).collect()}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        referred = 3 if page_id in (5, 9) else None
        kind = "revisit" if referred else "response"
        assert found[page_id] == (len(payload), hashlib.sha256(payload).hexdigest(), kind, referred)
    # Any gzip reader can read the files.
    content = b"".join(bytes(r.content) for r in spark.read.format("binaryFile").load(path).collect())
    assert gzip.decompress(content).count(b"WARC/1.1\r\n") == len(pages)


def test_pages_without_id_are_responses(spark):
    html = "<p>" + "x" * 200
    path = new_run_dir(spark, "archives")
    pages = [(None, "u", html), (7, "u", html), (8, "u", html), (None, None, None)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = [(r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect()]
    assert sorted(found, key=str) == [
        (7, "response", None), (8, "revisit", 7), (None, "response", None), (None, "response", None)
    ]


def test_damaged_archive_is_noticed():
    page = warc.record(1, "u", b"hello", hashlib.sha256(b"other").hexdigest(), 5, None, "d")
    with pytest.raises(ValueError, match="damaged"):
        [warc.read_record(x) for x in warc.inflate(memoryview(warc.member(page)))]
    with pytest.raises(EOFError):
        [warc.read_record(x) for x in warc.inflate(memoryview(warc.member(page)[:40]))]


def test_scan_finds_documents_over_block_borders(spark, tmp_path):
    files = {"a": [1, 2, 9, 9, 3, 4, 5, 6, 7, 8, 1, 9], "b": [1, 2, 3], "c": [], "d": [9]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, "<u2").tobytes())
    rows = token_scan.scan_documents(spark, str(tmp_path), end_id=9, block=3).collect()
    found = sorted((r.file[-1], r.number, r.start, r.n_tokens) for r in rows)
    assert found == [("a", 0, 0, 2), ("a", 1, 3, 0), ("a", 2, 4, 7), ("b", 0, 0, 3), ("d", 0, 0, 0)]
