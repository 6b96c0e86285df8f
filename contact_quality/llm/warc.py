"""WARC archives of web pages: one gzip member per record.

**Writing.** Each page is a record of its own gzip member.  Of pages with equal
payloads the one with the smallest id is stored as a response and the others
as revisits that refer to it; short payloads are always stored.  Members end
in a zero byte -- the high byte of their length -- so Spark's text writer can
put that byte as its line end and so writes plain concatenated members
through the file system and commit protocol of any other output.

**Reading.** Each archive is read once from front to back.  Members are inflated
piece by piece; a record's headers give the length of its block, and the
payload's digest is computed on the way and compared with the one stored.

Defined results: a null page counts as empty; a null or odd url is written
percent-encoded; a revisit reports the length and digest of the page it repeats;
pages without an id are always stored as responses; repeated page ids each get a record; an
empty table gives no archive.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contact_quality.session import new_run_dir

#: Payloads of fewer bytes are never replaced by a revisit.
LEAST_REVISITED = 100
#: Readers get an archive whole, so it must not grow with the crawl: payload bytes in one, by
#: the mean size of a page.
ARCHIVE_BYTES = 256 << 20
#: Compressed bytes that are inflated at a time, and at most given out at a time.
PIECE, INFLATED = 1 << 16, 1 << 20

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ID, _NO_ID = "urn:x-page:", "none"


def plan_records(pages: DataFrame) -> tuple[DataFrame, int]:
    """page_id, url, html, digest, bytes and the page that each revisit refers to; and the mean size.

    Copies are found by their digests alone.  Pages are only moved if very many are revisits.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit(""))
    columns = [
        F.col("page_id").cast("long").alias("page_id"),
        F.sha2(html, 256).alias("digest"),
        F.octet_length(html).cast("long").alias("bytes"),
    ]
    folder = new_run_dir(spark, "page-digests")
    pages.select(*columns).write.parquet(f"{folder}/digests")
    rows = spark.read.parquet(f"{folder}/digests")
    size = rows.agg(F.avg("bytes")).first()[0] or 0
    rows = rows.where(F.col("bytes") >= LEAST_REVISITED)
    repeated = rows.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.first("bytes").alias("bytes"), F.count(F.lit(1)).alias("copies")
    )
    # The size as a second key makes Spark shuffle both sides, so that it can split hot payloads.
    repeated = repeated.where("copies > 1").drop("copies")
    revisits = rows.join(repeated, ["digest", "bytes"]).where("page_id <> refers_to")
    revisits.select("page_id", "digest", "refers_to").distinct().write.parquet(f"{folder}/revisits")
    revisits = spark.read.parquet(f"{folder}/revisits")
    records = pages.select(*columns, "url", html.cast("binary").alias("html"))
    return records.join(revisits, ["page_id", "digest"], "left").select(
        "page_id", "url", "html", "digest", "bytes", "refers_to"
    ), int(size)


def record(page_id, url, html: bytes, digest, size, refers_to, date: str) -> bytes:
    """One WARC record, not yet compressed."""
    revisit = refers_to is not None
    block = _HTTP % size + (b"" if revisit else html)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_ID}{_NO_ID if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers["WARC-Refers-To"] = f"<{_ID}{refers_to}>"
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def member(content: bytes) -> bytes:
    """A gzip member; one that doesn't end in a zero byte is followed by an empty one."""
    packed = zlib.compress(content, 6, wbits=31)
    return packed if packed[-1] == 0 else packed + zlib.compress(b"", wbits=31)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write every page as a record into archives below ``path``."""
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = []
            ids, urls, pages, digests, sizes, referred = batch.columns
            for row in zip(ids, urls, digests, sizes, referred, pages, strict=True):
                page_id, url, digest, size, refers_to = (x.as_py() for x in row[:5])
                html = row[5].as_buffer().to_pybytes()
                content = record(page_id, url, html, digest, size, refers_to, date)
                members.append(member(content)[:-1])
            yield pa.RecordBatch.from_pydict({"member": pa.array(members, pa.binary())})

    records, size = plan_records(pages)
    (
        records.mapInArrow(write, "member binary")
        .select(F.col("member").cast("string"))
        .write.option("lineSep", "\0")
        .option("maxRecordsPerFile", ARCHIVE_BYTES // (size + 1000) + 1)
        .text(path)
    )


def inflate(archive: memoryview) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member, one member after the other."""
    at = 0
    while at < len(archive):
        inflater = zlib.decompressobj(wbits=31)

        def pieces(inflater=inflater) -> Iterator[bytes]:
            nonlocal at
            waiting = b""
            while not inflater.eof:
                if not waiting:
                    waiting = archive[at : at + PIECE]
                    at += len(waiting)
                    if not waiting:
                        raise EOFError("the archive ends within a record")
                yield inflater.decompress(waiting, INFLATED)
                waiting = inflater.unconsumed_tail
            at -= len(inflater.unused_data)

        member_pieces = pieces()
        yield member_pieces
        for _ in member_pieces:  # whatever the reader left
            pass


def read_head(pieces: Iterator[bytes], rest: bytes) -> tuple[list[bytes], bytes]:
    """The lines up to the next blank line, and what was inflated beyond it."""
    while b"\r\n\r\n" not in rest:
        more = next(pieces, None)
        if more is None:
            raise EOFError("a record ends within its headers")
        rest += more
    head, _, rest = rest.partition(b"\r\n\r\n")
    return head.split(b"\r\n"), rest


def read_record(pieces: Iterator[bytes]) -> dict | None:
    """Type, ids, length and digest of a member's record; None for an empty member."""
    first = next((piece for piece in pieces if piece), None)
    if first is None:
        return None
    lines, rest = read_head(pieces, first)
    headers = dict(line.decode().split(": ", 1) for line in lines[1:])
    left = int(headers["Content-Length"])
    http, body = read_head(pieces, rest)
    left -= sum(len(line) + 2 for line in http) + 2
    seen = hashlib.sha256()
    payload = 0
    while left:
        part = body[:left]
        seen.update(part)
        payload += len(part)
        left -= len(part)
        if left:
            body = next(pieces, None)
            if body is None:
                raise EOFError("a record ends within its block")
    stored = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and seen.hexdigest() != stored:
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    if revisit:
        payload = int(dict(x.decode().split(": ", 1) for x in http[1:])["Content-Length"])
    page = headers["WARC-Record-ID"].strip("<>").removeprefix(_ID)
    referred = headers.get("WARC-Refers-To")
    return {
        "page_id": None if page == _NO_ID else int(page),
        "payload_bytes": payload,
        "payload_digest": stored,
        "record_type": headers["WARC-Type"],
        "refers_to": referred and int(referred.strip("<>").removeprefix(_ID)),
    }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """What the records of all archives below ``path`` hold, verified."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema(
            [
                ("page_id", pa.int64()),
                ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()),
                ("record_type", pa.string()),
                ("refers_to", pa.int64()),
            ]
        )
        for batch in batches:
            for archive in batch.column(0):
                records = map(read_record, inflate(memoryview(archive.as_buffer())))
                yield pa.RecordBatch.from_pylist([x for x in records if x], schema=kinds)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(
            read,
            "page_id long, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long",
        )
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives and read these back."""
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archives(spark, path)
