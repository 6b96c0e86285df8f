"""The alert stream against a plain count, with late and resent rows and a restart."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import date, timedelta

from contact_quality.streaming.phone_alerts import DAYS, add_day, block_alerts, run_phone_alerts_stream

SCHEMA = "person_id string, changed_at string, seq int, prefix string, line string"


def _expected(rows):
    phones = defaultdict(lambda: defaultdict(set))
    for person, changed_at, _, prefix, line in rows:
        try:
            day = date.fromisoformat((changed_at or "")[:10])
        except ValueError:
            continue
        if day.year > 1 and prefix is not None and line is not None and prefix.strip(" ") + line.strip(" "):
            phones[person][day].add(prefix.strip(" ") + line.strip(" "))
    found = {}
    for person, days in phones.items():
        for day in days:
            recent = set().union(*(days.get(day - timedelta(back), set()) for back in range(30)))
            if len(recent) >= 3:
                found[person, day] = len(recent)
    return found


def _alerts(rows):
    rows = rows.collect()
    found = {(r.person_id, r.day): r.phones for r in rows}
    assert len(found) == len(rows)
    return found


def test_alerts_with_late_rows_and_a_restart(spark, tmp_path):
    chance = random.Random(7)
    rows = [
        (f"p{chance.randint(0, 12)}", f"{date(2023, 1, 1) + timedelta(chance.randint(0, 200))}-10.00.00.000000", 1,
         chance.choice(["55", " 55", "33"]), f"{chance.randint(0, 9)}")
        for _ in range(400)
    ]
    odd = [None, "0001-01-01-00.00.00.000000", "2023-02-30-10.00.00.000000", "2023-13-01", "x"]
    rows += [("p0", day, 1, "1", str(i)) for i, day in enumerate(odd)]
    rows += [("p1", "2023-03-03", 1, None, "5"), ("p1", "2023-03-03", 1, " ", ""), ("p2", "2023-03-03", None, "9", "9")]
    chance.shuffle(rows)  # many rows arrive long after later ones
    landing, args = f"{tmp_path}/landing", (SCHEMA, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")

    def arrive(part):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    os.makedirs(landing)
    arrive(rows[:150])
    arrive(rows[150:250])
    assert _alerts(run_phone_alerts_stream(spark, landing, *args, files_per_batch=1)) == _expected(rows[:250])
    arrive(rows[250:])
    arrive(rows[:100])  # resent
    expected = _expected(rows)
    assert _alerts(run_phone_alerts_stream(spark, landing, *args)) == expected
    assert _alerts(run_phone_alerts_stream(spark, landing, *args)) == expected
    assert len(expected) > 50


def test_days_are_counted_once_in_any_order():
    """Phones of a block's days and the 29 before, added in random order."""
    chance = random.Random(3)
    for _ in range(200):
        days = [chance.randint(0, 2 * DAYS - 2) for _ in range(chance.randint(1, 8))]
        seen, counts = 0, [0] * DAYS
        for day in days:
            seen, _ = add_day(seen, day, counts)
        assert counts == [int(any(end <= day < end + DAYS for day in days)) for end in range(DAYS)]


def test_alerts_of_a_whole_block():
    """All changes of a person in a block are counted at once."""
    chance = random.Random(4)
    for _ in range(200):
        changes = {(str(chance.randint(0, 5)), chance.randint(0, 2 * DAYS - 2)) for _ in range(chance.randint(1, 12))}
        expected = []
        for day in range(DAYS):
            phones = {phone for phone, place in changes if day <= place < day + DAYS}
            if len(phones) >= 3 and any(place == day + DAYS - 1 for _, place in changes):
                expected.append((day, len(phones)))
        assert block_alerts(list(changes)) == expected
