"""The file-to-file jobs: feeds and masters in, stages, evidence and reports out.

Feeds arrive in their own formats -- corporate as '|'-delimited text with a
header, small business as tab-delimited text with a header, retail as
headerless '|'-delimited lines and global as Excel workbooks -- and the
person master and phone history as Parquet.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contact_quality.operators import conform, history, report, rules, sales, universe
from contact_quality.plans.outputs import (
    read_report,
    write_evidence,
    write_report,
)
from contact_quality.sinks.fs import fingerprint, move_aside, path_exists
from contact_quality.sinks import StageStore, read_headed_csv, write_stage
from contact_quality.sources import (
    scan_csv,
    scan_parquet,
    scan_pipe,
    scan_pipe_headerless,
    scan_tab,
    scan_xlsx,
)

# Header cells of the global workbooks and the column names they become.
GLOBAL_WORKBOOK_COLUMNS = {
    "BUC (MX)": "buc_mx",
    "NOMBRE CLIENTE": "client_name",
    "PAIS": "country",
    "INICIO RELACION": "relationship_start",
}


@dataclass(frozen=True)
class FeedFiles:
    """Where each portfolio feed's files are."""

    corporate: str
    sme: str
    retail: str
    world: str


def read_members(spark: SparkSession, feeds: FeedFiles) -> DataFrame:
    """Read each feed in its own format and conform them into the member table."""
    return conform.portfolio_union(
        conform.conform_corporate(scan_pipe(spark, feeds.corporate)),
        conform.conform_sme(scan_tab(spark, feeds.sme)),
        conform.conform_retail(
            scan_pipe_headerless(spark, feeds.retail, width=conform.RETAIL_WIDTH)
        ),
        conform.conform_global(scan_xlsx(spark, feeds.world, GLOBAL_WORKBOOK_COLUMNS)),
    )


def _build_universe(
    spark: SparkSession,
    feeds: FeedFiles,
    persons_path: str,
    history_path: str,
    phone_stage: str,
    universe_stage: str,
    store: StageStore,
) -> DataFrame:
    persons = scan_parquet(spark, persons_path)
    phones = store.get(
        phone_stage, lambda: history.current_phone(scan_parquet(spark, history_path))
    )
    return store.get(
        universe_stage,
        lambda: universe.universe_with_phone(
            universe.current_universe(persons, read_members(spark, feeds)), phones
        ),
    )


def universe_build_job(
    spark: SparkSession,
    feeds: FeedFiles,
    persons_path: str,
    history_path: str,
    phone_stage: str,
    universe_stage: str,
) -> DataFrame:
    """Build and save the current-phone and universe stages; return the universe.

    Each stage is written as Parquet to its own path and read back; a path
    that already holds something is never overwritten (the write fails).
    """
    store = StageStore(spark, reuse=False)
    return _build_universe(
        spark, feeds, persons_path, history_path, phone_stage, universe_stage, store
    )


def stage_restart_job(
    spark: SparkSession,
    feeds: FeedFiles,
    persons_path: str,
    history_path: str,
    phone_stage: str,
    universe_stage: str,
    reuse: bool = True,
) -> DataFrame:
    """Rerun the universe build, reusing every completely written stage.

    A missing stage is built, saved and read back; a partly written one is
    moved aside and rebuilt.  The result equals a fresh build.
    """
    store = StageStore(spark, reuse=reuse)
    return _build_universe(
        spark, feeds, persons_path, history_path, phone_stage, universe_stage, store
    )


def contact_quality_job(
    spark: SparkSession,
    feeds: FeedFiles,
    persons_path: str,
    history_path: str,
    out_dir: str,
    reuse: bool = True,
) -> DataFrame:
    """The whole job, files to files; returns the KPI report read back.

    Writes the current-phone and universe stages (Parquet, below ``stages``),
    ``evidence/<KPI code>`` (one headed CSV per phone rule, replaced on a
    rerun) and ``report`` (one headed CSV, replaced on a rerun).  With
    ``reuse``, complete stages that were built from the same, unchanged input
    files are read again; otherwise all stages are built anew.
    """
    base = out_dir.rstrip("/")
    inputs = [feeds.corporate, feeds.sme, feeds.retail, feeds.world, persons_path, history_path]
    stages = f"{base}/stages/{fingerprint(spark, inputs) if reuse else uuid.uuid4().hex}"
    store = StageStore(spark, reuse=reuse)
    uni = _build_universe(
        spark,
        feeds,
        persons_path,
        history_path,
        f"{stages}/current_phone",
        f"{stages}/universe",
        store,
    )
    write_evidence(uni, f"{base}/evidence")
    write_report(report.kpi_report(uni), f"{base}/report")
    return read_report(spark, f"{base}/report")


def read_domain_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """The accepted-suffix dictionary from a headed CSV with column ``DOMINIO``.

    A quoted empty entry (``""``) stays an empty suffix, which accepts an
    empty second label such as the one of ``example.``; only a bare empty
    field is NULL.
    """
    return rules.domain_dictionary(read_headed_csv(spark, path), column="DOMINIO")


def email_quality_job(
    spark: SparkSession, universe_df: DataFrame, domains_csv: str, out_dir: str
) -> DataFrame:
    """E-mail report rows for missing parts and bad domains.

    The per-person address frequency table is saved as Parquet to
    ``<out_dir>/email_frequency``; that of an earlier run is moved aside.
    """
    path = f"{out_dir.rstrip('/')}/email_frequency"
    if path_exists(spark, path):
        move_aside(spark, path, "previous")
    write_stage(rules.email_frequency(universe_df), path)
    labels = rules.email_domain_labels(universe_df)
    bad = rules.email_bad_domain(labels, read_domain_dictionary(spark, domains_csv))
    return report.email_report(universe_df, bad)


def sales_totals_job(spark: SparkSession, sales_csv: str) -> DataFrame:
    """Total sales per seller from the comma-delimited sales file."""
    return sales.sales_kpi(scan_csv(spark, sales_csv))


def read_email_frequency(spark: SparkSession, out_dir: str) -> DataFrame:
    """The address frequency table an e-mail quality run saved under ``out_dir``."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/email_frequency").select(
        "person_id", "address", F.col("Contador")
    )
