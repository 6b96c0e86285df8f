"""Alerts for persons who have many different phones within a month, raised as versions arrive.

A phone counts on its change day, however late it arrives.  So one version can raise
alerts on its own day and on the 29 after it, which others may already have reached.
The stream keeps the phones and days of each person and block of 30 days, with the 29 days
before it.  A new version touches two blocks at most, and a person of very many versions
is spread over time.  Only blocks with enough changes are looked at day by day.

The counts of a day only grow.  New alerts are added to a table and the highest count of a
day holds, so neither a restart nor a resent version changes anything.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contact_quality.functions.phones import valid_day
from contact_quality.operators.history import phone_normalize
from contact_quality.streaming.tables import commit_changes, read_state

#: Days looked back, the first one included, and phones from which on an alert is raised.
DAYS, PHONES = 30, 3

ALERTS = "person_id string, day date, phones bigint"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def add_day(seen: int, place: int, counts: list[int]) -> tuple[int, int]:
    """Count a phone that was changed on day ``place`` of the two blocks up to a block's end.

    ``seen`` has a bit for each day on which the phone was changed before.  Returns it
    with the new day, and bits of the block's days whose count has grown.
    """
    grown = 0
    if not seen >> place & 1:
        window = (1 << DAYS) - 1
        for day in range(max(0, place - DAYS + 1), min(DAYS - 1, place) + 1):
            if not seen >> day & window:
                counts[day] += 1
                grown |= 1 << day
    return seen | 1 << place, grown


def block_alerts(changes: list[tuple[str, int]]) -> list[tuple[int, int]]:
    """(day, phones) of the days of a block on which a phone was changed and that raise an alert.

    ``changes`` are the distinct phones and places, as :func:`add_day` counts them.
    """
    counts, seen = [0] * DAYS, defaultdict(int)
    for phone, place in changes:
        seen[phone], _ = add_day(seen[phone], place, counts)
    changed = {place - DAYS + 1 for _, place in changes}
    return [(day, counts[day]) for day in sorted(changed) if day >= 0 and counts[day] >= PHONES]


def phone_days(history: DataFrame) -> DataFrame:
    """(person_id, block, place, phone) of dated phones, for each block that they count in."""
    number = F.unix_date(valid_day("day"))
    rows = phone_normalize(history).where("phone <> ''").select("person_id", number.alias("number"), "phone")
    blocks = F.transform(
        F.array(F.lit(0), F.lit(1)),
        lambda later: F.struct(
            (F.floor(F.col("number") / DAYS) + later).alias("block"),
            (F.pmod("number", F.lit(DAYS)) + (1 - later) * DAYS - 1).alias("place"),
        ),
    )
    return (
        rows.where("number IS NOT NULL")
        .select("person_id", "phone", F.explode(blocks).alias("at"))
        .where("at.place >= 0")
        .select("person_id", "at.block", F.col("at.place").cast("int").alias("place"), "phone")
    )


def raised_alerts(blocks: DataFrame) -> DataFrame:
    """The alerts of blocks (person_id, block, changes)."""
    found = F.udf(block_alerts, "array<struct<day: int, phones: bigint>>")
    alerts = blocks.where(F.size("changes") >= PHONES).select("person_id", "block", F.inline(found("changes")))
    day = F.date_from_unix_date((F.col("block") * DAYS + F.col("day")).cast("int"))
    return alerts.select("person_id", day.alias("day"), "phones")


def _highest(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("person_id", "day").agg(F.max("phones").alias("phones"))


def run_phone_alerts_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 4,
) -> DataFrame:
    """Process every history file now in ``landing_dir``; return all alerts so far.

    One row per person and day on which the person changed a phone and the 30 days up to it
    hold three or more different ones.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    changes = F.collect_set(F.struct("phone", "place")).alias("changes")
    blocks = phone_days(stream).groupBy("person_id", "block").agg(changes)

    def add(batch: DataFrame, batch_id: int) -> None:
        known = read_state(batch.sparkSession, table_dir, ALERTS, _highest, before=batch_id)
        news = raised_alerts(batch).join(known, ["person_id", "day", "phones"], "left_anti")
        commit_changes(batch.sparkSession, table_dir, batch_id, news, ALERTS, _highest)

    store = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)  # the state of a long history doesn't fit in memory
    try:
        query = (
            blocks.writeStream.foreachBatch(add)
            .outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(_STATE_STORE, store)
    query.awaitTermination()
    return read_state(spark, table_dir, ALERTS, _highest)
