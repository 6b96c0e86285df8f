"""Customers who newly fail or no longer fail a phone rule between two days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contact_quality.operators.rules import KPI_CODES, PHONE_SHARED, row_rules, shared_phone_counts


def phone_rule_states(universe: DataFrame) -> DataFrame:
    """One row per person: whether any row fails each phone rule, and a digest of the phones."""
    # The length as a second key lets Spark split the rows of a phone that very many carry.
    size = F.length("phone").alias("size")
    shared = shared_phone_counts(universe).select("phone", size, F.lit(True).alias("carried"))
    rows = universe.select("person_id", "phone", size).distinct().join(shared, ["phone", "size"], "left")
    flags = {rule.name: rule.flag for rule in row_rules() if rule.name.startswith("phone")}
    flags[PHONE_SHARED] = F.col("carried").isNotNull()
    phone = F.xxhash64(F.col("phone").isNull(), "phone")
    return rows.groupBy("person_id").agg(
        F.array(*[F.struct(F.lit(KPI_CODES[x]).alias("KPI_Name"), F.bool_or(flag).alias("fails")) for x, flag in flags.items()]).alias("rules"),
        F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor(phone).alias("digest")).alias("phones"),
    )


def rule_failure_changes(first: DataFrame, second: DataFrame) -> DataFrame:
    """person_id, KPI_Name, change (``new`` or ``mended``) and whether the person's own phones changed.

    Both universes hold the same persons, with the phones of two days.
    """
    before = phone_rule_states(first).select("person_id", F.col("rules").alias("old"), F.col("phones").alias("old_phones"))
    both = phone_rule_states(second).join(before, "person_id")
    rules = F.zip_with(
        "rules", "old", lambda new, old: F.struct(new["KPI_Name"], new["fails"].alias("now"), old["fails"].alias("before"))
    )
    return (
        both.select("person_id", (F.col("phones") != F.col("old_phones")).alias("own_phone_changed"), F.explode(rules).alias("rule"))
        .where("rule.now <> rule.before")
        .select("person_id", "rule.KPI_Name", F.when(F.col("rule.now"), "new").otherwise("mended").alias("change"), "own_phone_changed")
    )
