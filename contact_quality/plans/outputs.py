"""Jobs that write stages, evidence and reports, and read them back.

Outputs go to a fresh folder under the session's shared checkpoint folder
unless the caller names one.  Each function returns what it wrote, read
back, so the files themselves are what is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contact_quality.operators import conform, corrections, report, rules
from contact_quality.operators import history as hist
from contact_quality.operators.universe import is_active
from contact_quality.plans import inputs
from contact_quality.session import new_run_dir
from contact_quality.sinks import read_headed_csv, write_headed_csv, write_single_csv, write_stage
from contact_quality.sources import read_table
from contact_quality.sinks.fs import is_complete, move_aside, path_exists

# The phone rules of the report, each with an evidence file of its own.
EVIDENCE_RULES = tuple((kpi, name) for name, kpi in rules.REPORT_RULES if name.startswith("phone"))


def _evidence_frame(universe: DataFrame, rule: str) -> DataFrame:
    if rule == rules.PHONE_SHARED:
        return rules.phone_shared(universe).where(is_active()).select(
            "person_id", "phone", "phone_count"
        )
    return rules.phone_evidence(rules.flagged_rows(universe, rule, active_only=True))


def write_evidence(universe: DataFrame, out_dir: str) -> dict[str, str]:
    """One headed CSV folder per phone rule with its active failing rows.

    Earlier files at the same paths are replaced (moved aside, never
    deleted).  Returns {KPI code: path}.
    """
    paths = {}
    for kpi, rule in EVIDENCE_RULES:
        path = f"{out_dir.rstrip('/')}/{kpi}"
        write_headed_csv(_evidence_frame(universe, rule), path)
        paths[kpi] = path
    return paths


def read_evidence(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Evidence files read back, tagged with their KPI code."""
    frames = []
    for kpi, path in paths.items():
        has_count = kpi == rules.KPI_CODES[rules.PHONE_SHARED]
        schema = "person_id string, phone string" + (", phone_count bigint" if has_count else "")
        df = read_headed_csv(spark, path, schema)
        if not has_count:
            df = df.withColumn("phone_count", F.lit(None).cast("bigint"))
        frames.append(df.select(F.lit(kpi).alias("KPI_Name"), "person_id", "phone", "phone_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_report(report_df: DataFrame, path: str) -> None:
    """The report as one headed CSV file, replacing an earlier one."""
    write_single_csv(report_df.select(*report.REPORT_COLUMNS), path, order_by=["KPI_Name"])


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return read_headed_csv(spark, path, report.REPORT_SCHEMA)


def rule_report_from_stage(spark: SparkSession, universe_stage: str, out_dir: str) -> DataFrame:
    """Report job over a saved universe stage.

    Reads the stage, writes the five evidence files and the report, and
    returns the report read back.  The stage is read once per output; its
    Parquet scan prunes to the columns each output needs.
    """
    universe = spark.read.parquet(universe_stage)
    write_evidence(universe, f"{out_dir.rstrip('/')}/evidence")
    report_path = f"{out_dir.rstrip('/')}/report"
    write_report(report.kpi_report(universe), report_path)
    return read_report(spark, report_path)


# --- (spark, tables_dir) plans ---------------------------------------------


def sink_parquet(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the current phones as a Parquet stage and read it back.

    Writing to a path that already exists fails and leaves it unchanged.
    """
    target = path or new_run_dir(spark, "current-phone")
    write_stage(inputs.current_phone(spark, tables_dir), target)
    return spark.read.parquet(target)


def sink_evidence(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five phone-rule evidence files and read them back.

    What the files need of the universe is saved first, so it is built only once.
    """
    target = out_dir or new_run_dir(spark, "evidence")
    stage = new_run_dir(spark, "evidence-universe")
    universe = inputs.universe_with_phone(spark, tables_dir)
    write_stage(universe.select("person_id", "phone", "active_flag"), stage)
    paths = write_evidence(spark.read.parquet(stage), target)
    return read_evidence(spark, paths)


def sink_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the KPI report as one headed CSV file and read it back."""
    target = path or new_run_dir(spark, "report")
    write_report(report.kpi_report(inputs.universe_with_phone(spark, tables_dir)), target)
    return read_report(spark, target)


def write_id_extract(members: DataFrame, path: str) -> None:
    """Conformed customer ids as one CSV file headed ``ID_CLIENTE``.

    A NULL id is written as the empty quoted field ``""``: in a one-column
    file a bare empty field would be a blank line, which readers skip.
    """
    ids = F.coalesce(F.col("customer_id").cast("string"), F.lit(""))
    write_single_csv(members.select(ids.alias("ID_CLIENTE")), path)


def customer_id_extract(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export every member's customer id to one headed CSV; return it read back."""
    target = path or new_run_dir(spark, "customer-ids")
    write_id_extract(inputs.members(spark, tables_dir), target)
    return spark.read.option("header", True).schema("ID_CLIENTE int").csv(target)


def rule_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the universe stage, then run the report job from that stage."""
    target = out_dir or new_run_dir(spark, "rule-report")
    stage = f"{target}/universe"
    write_stage(inputs.universe_with_phone(spark, tables_dir), stage)
    return rule_report_from_stage(spark, stage, target)


def contact_repair_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Propose another phone for every customer without a usable one.

    Writes ``proposals``, and the customers left without one as ``unresolved``;
    returns both, read back.
    """
    target = out_dir or new_run_dir(spark, "contact-repair")
    write_stage(
        corrections.persons_without_phone(inputs.universe_with_phone(spark, tables_dir)),
        f"{target}/persons",
    )
    retail = conform.retail_fields(read_table(spark, tables_dir, "retail_feed"))
    write_stage(
        corrections.propose_phones(
            spark.read.parquet(f"{target}/persons"), inputs.phone_history(spark, tables_dir), retail
        ),
        f"{target}/checked",
    )
    checked = spark.read.parquet(f"{target}/checked")
    write_stage(checked.where("proposed_phone IS NOT NULL"), f"{target}/proposals")
    write_stage(checked.where("proposed_phone IS NULL"), f"{target}/unresolved")
    return spark.read.parquet(f"{target}/proposals", f"{target}/unresolved")


# --- batch merge of the current-phone table ---------------------------------


def _next_month(month: str) -> str:
    year, mon = int(month[:4]), int(month[5:7])
    return f"{year + mon // 12:04d}-{mon % 12 + 1:02d}"


def merge_by_month(spark: SparkSession, history: DataFrame, table_dir: str) -> DataFrame:
    """Maintain the current-phone table by merging monthly arrival batches.

    Batches are the calendar months of ``loaded_at``, merged in order.  Each adds
    ``<table_dir>/state-<month>`` with the latest versions among its own rows;
    the table is made of the latest versions in all of them.  A folder is complete
    once Spark has committed it, and one left half-written by a stop is moved
    aside.  A rerun resumes after the last complete month, so a stop loses
    nothing.  Returns the current-phone table.

    A batch is a range filter on ``loaded_at``; it reaches the Parquet scan,
    and as the history is stored in arrival order, row-group statistics let
    each batch skip the row groups of other months.
    """
    base = table_dir.rstrip("/")
    months = [
        r.m
        for r in history.select(F.date_format("loaded_at", "yyyy-MM").alias("m"))
        .where(F.col("m").isNotNull())
        .distinct()
        .orderBy("m")
        .collect()
    ]
    paths = [f"{base}/state-{month}" for month in months]
    for month, path in zip(months, paths, strict=True):
        if is_complete(spark, path):
            continue
        if path_exists(spark, path):
            move_aside(spark, path, "partial")
        lo = F.lit(f"{month}-01 00:00:00").cast(history.schema["loaded_at"].dataType)
        hi = F.lit(f"{_next_month(month)}-01 00:00:00").cast(history.schema["loaded_at"].dataType)
        batch = history.where((F.col("loaded_at") >= lo) & (F.col("loaded_at") < hi))
        write_stage(hist.merge_current_phone_state(None, batch), path)
    if not paths:
        return spark.createDataFrame([], "person_id string, phone string")
    merged = hist.latest_state(spark.read.schema(hist.STATE_SCHEMA).parquet(*paths))
    return hist.current_phone_from_state(merged)


def phone_current_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    target = table_dir or new_run_dir(spark, "current-phone-table")
    return merge_by_month(spark, inputs.phone_history(spark, tables_dir), target)
