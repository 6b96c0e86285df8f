"""The contact job in plain Python, row by row, to check the Spark plans on small tables.

It follows the rules as a person would apply them and shares no code with the library.
"""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict
from datetime import date
from functools import cached_property, lru_cache
from typing import NamedTuple

import pyarrow.parquet as pq

SEQUENCES = ("0123456", "1234567", "2345678", "3456789", "4567890")


class Version(NamedTuple):
    person_id: str
    day: str | None
    seq: int | None
    phone: str | None
    kind: str | None
    outcome: str | None


class Member(NamedTuple):
    person_id: str
    portfolio: str
    active: bool
    phone: str | None
    mail_missing: bool


def integer(text):
    found = re.fullmatch(r"([+-]?[0-9]+)([.][0-9]*)?", text or "")
    return int(found[1]) if found and -(2**31) <= int(found[1]) < 2**31 else None


def longest_run(phone):
    return max((len(x[0]) for x in re.finditer(r"([0-9])\1*", phone or "")), default=0)


def has_sequence(phone):
    return any(re.search(run + "[0-9]", phone or "") for run in SEQUENCES)


def usable(phone):
    return bool(re.fullmatch("[0-9]{10}", phone or "")) and longest_run(phone) < 5 and not has_sequence(phone)


def real_day(text):
    """The date, or None if there is none or it lies in the placeholder year."""
    try:
        found = date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.ASCII) else None
    except ValueError:
        return None
    return found if found and found.year > 1 else None


class Tables:
    def __init__(self, folder: str):
        self.folder = folder

    def rows(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def history(self):
        return self.rows("phone_history")

    @cached_property
    def versions(self):
        return [self.version(row) for row in self.history]

    @staticmethod
    def version(row):
        parts = row["prefix"], row["line"]
        phone = None if None in parts else "".join(x.strip(" ") for x in parts)
        day = row["changed_at"] and row["changed_at"][:10]
        return Version(row["person_id"], day, row["seq"], phone, row["phone_kind"], row["contact_outcome"])

    @cached_property
    def phones_by_day(self):
        """person: {change day: phones of the highest sequence}, days in order."""
        found = defaultdict(lambda: defaultdict(list))
        for version in self.versions:
            if version.day is not None:
                found[version.person_id][version.day].append(version)
        return {person: {day: self._highest(days[day]) for day in sorted(days)} for person, days in found.items()}

    @staticmethod
    def _highest(versions):
        numbers = [x.seq for x in versions if x.seq is not None]
        return {x.phone for x in versions if numbers and x.seq == max(numbers)}

    def current_phones(self, last_day="9999"):
        found = {}
        for person, days in self.phones_by_day.items():
            known = [day for day in days if day <= last_day]
            if known:
                found[person] = days[known[-1]]
        return found

    @cached_property
    def periods(self):
        """(person, phone, first day, day after the last or None)."""
        found = []
        for person, days in self.phones_by_day.items():
            open_since = {}
            for day, phones in days.items():
                for phone in [x for x in open_since if x not in phones]:
                    found.append((person, phone, open_since.pop(phone), day))
                for phone in phones:
                    open_since.setdefault(phone, day)
            found += [(person, phone, since, None) for phone, since in open_since.items()]
        return found

    @cached_property
    def retail(self):
        lines = [row["record"] for row in self.rows("retail_feed")]
        parsed = [next(csv.reader([line], delimiter="|")) for line in lines]
        return [[x or None for x in fields] + [None] * (13 - len(fields)) for fields in parsed]

    @cached_property
    def members(self):
        found = [("BEI", r["customer_id"], r["active_flag"]) for r in self.rows("corporate_feed")]
        found += [("PYMES", r["customer_id"], r["active_flag"]) for r in self.rows("sme_feed")]
        found += [("PARTICULARES", r[0], r[12]) for r in self.retail]
        found += [("BMG", r["buc_mx"], "1") for r in self.rows("global_feed")]
        by_id = defaultdict(list)
        for portfolio, raw, flag in found:
            by_id[integer(raw)].append((portfolio, integer(flag) == 1))
        by_id.pop(None, None)
        return by_id

    @cached_property
    def persons(self):
        return self.rows("person_master")

    def universe(self, last_day="9999"):
        phones = self.current_phones(last_day)
        return [
            Member(row["person_id"], portfolio, active, phone, None in (row["email_local"], row["email_domain"]))
            for row in self.persons
            for portfolio, active in self.members.get(integer(row["person_id"]), ())
            for phone in phones.get(row["person_id"]) or [None]
        ]


def report(universe):
    """{(rule, all or active): failing rows} by the last digits of the rule's code."""
    carried = Counter(row.phone for row in universe)
    rules = {
        "5.O.002": lambda x: x.phone is None,
        "5.O.003": lambda x: x.phone is not None and len(x.phone) != 10,
        "5.O.004": lambda x: longest_run(x.phone) >= 5,
        "5.O.006": lambda x: has_sequence(x.phone),
        "5.O.007": lambda x: x.phone is not None and carried[x.phone] > 1,
        "6.O.002": lambda x: x.mail_missing,
    }
    return {
        code: (sum(map(fails, universe)), sum(fails(x) and x.active for x in universe)) for code, fails in rules.items()
    }


@lru_cache
def tables(folder: str) -> Tables:
    return Tables(folder)
