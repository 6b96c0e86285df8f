"""Personal data in texts: e-mail and network addresses, cards, phones and accounts.

One Aho-Corasick pass over a text finds its anchors: at-signs, digits, plus signs, the
``://`` of an url, and cue words such as "account" or "password".  Only around an anchor
a small parser looks for the bounds of an address or number and checks it.  A text
without anchors costs one pass and no parser.

| kind | what is found | check |
| --- | --- | --- |
| email | local part, ``@``, domain of two or more labels | |
| ip | four numbers parted by dots | each at most 255 |
| card | digits, single spaces or hyphens between them | 16 to 19 digits, Luhn |
| phone | ``+`` and digits, spaces, dots, hyphens or brackets between them | 8 to 15 digits |
| iban | country, check digits and account after the cue | remainder by 97 |
| login | user and password in an url | both are there |
| account | the value after a cue and ``:``, ``=`` or "number" | 6 characters or more, one a digit |

Spans of one kind don't overlap; those of different kinds can.  Matches that fail their
check are dropped whole: no shorter match inside them is tried.

Defined results: a null or empty text has no spans; repeated rows each get theirs.  Places are
code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds that follow the fixed patterns, and those found by a cue; spans come in this order.
BASE = ("email", "ip", "card", "phone")
CUED = ("iban", "login", "account")
KINDS = BASE + CUED

ACCOUNT_CUES = (
    "account", "acct", "customer id", "user id", "username", "login", "passport", "ssn",
    "social security", "tax id", "password", "passwd", "secret", "token", "api key", "api_key",
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:=#.]{0,5}([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"([^\s/?#@:\"'<>]{1,256}):([^\s/?#@\"'<>]{1,256})@")
_VALUE = re.compile(
    r"(?:\s?(?:number|no\.?|id|#))?\s{0,3}[:=#]\s{0,3}[\"']?([A-Za-z0-9][^\s\"',;|<>]{4,255}[A-Za-z0-9+/=])",
    re.IGNORECASE,
)

Span = tuple[str, int, int]


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; each is named for the parser that looks at it."""
    found = ahocorasick.Automaton()
    for sign, parser in (("@", "email"), ("+", "phone"), ("://", "login")):
        found.add_word(sign, parser)
    for digit in "0123456789":
        found.add_word(digit, "digit")
    for cues, parser in ((("iban",), "iban"), (ACCOUNT_CUES, "account")):
        for cue in cues:
            for written in (cue, cue.capitalize(), cue.title(), cue.upper()):
                found.add_word(written, parser)
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number checks the others."""
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def iban_checks(account: str) -> bool:
    account = account.replace(" ", "").upper()
    return int("".join(str(int(x, 36)) for x in account[4:] + account[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def find_spans(text: str) -> list[Span]:
    """(kind, start, end) of all personal data in a text, by kind and place."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, parser in anchors().iter(text):
        if parser == "digit":
            if last >= done["ip"]:
                if match := _IP.match(text, last):
                    parts = [part.lstrip("0") for part in match[0].split(".")]
                    take("ip", last, match.end(), all(len(x) < 4 and int(x or 0) < 256 for x in parts))
                else:
                    done["ip"] = _DIGITS.match(text, last).end()
            if last >= done["card"]:
                if match := _CARD.match(text, last):
                    digits = match.end() - last >= 16 and digits_of(match[0])
                    take("card", last, match.end(), bool(digits) and len(digits) in range(16, 20) and luhn(digits))
                else:
                    done["card"] = last + 1
        elif parser == "email":
            start = last
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (match := _DOMAIN.match(text, last + 1)):
                take("email", start, match.end())
        elif parser == "phone":
            if match := _PHONE.match(text, last):
                take("phone", last, match.end(), 8 <= len(digits_of(match[0])) <= 15)
        elif parser == "login":
            if match := _LOGIN.match(text, last + 1):
                take("login", match.start(), match.end() - 1)
        elif last >= done[parser]:
            pattern = _IBAN if parser == "iban" else _VALUE
            if match := pattern.match(text, last + 1):
                valid = iban_checks(match[1]) if parser == "iban" else any(x.isdigit() for x in match[1])
                take(parser, match.start(1), match.end(1), valid)
    return [span for kind in KINDS for span in found[kind]]


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (kind, start, end and the text found) of every document."""
    span = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]
    )

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (x.slice(at, 500) for x in batches for at in range(0, x.num_rows, 500)):
            spans = [
                [{"kind": kind, "start": a, "end": b, "value": text[a:b]} for kind, a, b in find_spans(text)]
                for text in (x.as_py() or "" for x in batch.column(1))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long, value: string>>"
    )


def span_text(spans: Column) -> Column:
    """Spans as one text: kind:start:end, joined by commas."""
    each = F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    return F.array_join(each, ",")


def document_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in BASE]
    return found.select(
        "doc_id", *counts, F.sha2(span_text(of_kind(*BASE)), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
