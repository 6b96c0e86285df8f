"""Running per-portfolio member counts as feed files arrive.

Four file streams, one per feed format, are conformed exactly as in the
batch job, unioned and counted per portfolio by a streaming aggregation.
The file sources record every file they read in the checkpoint, so a file
seen before a restart is not counted again.  Each micro-batch replaces the
result table with the complete counts, as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contact_quality.operators import conform
from contact_quality.operators.universe import is_active
from contact_quality.sources.delimited import positional_schema
from contact_quality.sources.workbook import decode_workbooks, workbook_schema
from contact_quality.streaming.tables import commit_version, read_latest

CORPORATE_SCHEMA = (
    "customer_id string, active_flag string, customer_name string, "
    "branch_code string, segment string, load_date string"
)
SME_SCHEMA = (
    "customer_id string, active_flag string, company_name string, "
    "sector string, annual_revenue string, load_date string"
)

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _csv_stream(spark: SparkSession, path: str, sep: str, header: bool, schema):
    return (
        spark.readStream.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("multiLine", header)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def member_stream(
    spark: SparkSession, corporate: str, sme: str, retail: str, world: str, workbook_columns: dict
) -> DataFrame:
    """Conformed member rows of the four feed folders, as one stream."""
    corp = conform.conform_corporate(_csv_stream(spark, corporate, "|", True, CORPORATE_SCHEMA))
    small = conform.conform_sme(_csv_stream(spark, sme, "\t", True, SME_SCHEMA))
    lines = _csv_stream(spark, retail, "|", False, positional_schema(conform.RETAIL_WIDTH))
    ret = conform.conform_retail(lines)
    books = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.xlsx")
        .load(world)
        .select("path", "content")
        .mapInPandas(decode_workbooks(workbook_columns), workbook_schema(workbook_columns))
    )
    glob = conform.conform_global(books)
    return conform.portfolio_union(corp, small, ret, glob)


def member_counts(members: DataFrame) -> DataFrame:
    return members.groupBy("portfolio").agg(
        F.count(F.lit(1)).cast("long").alias("member_rows"),
        F.count("customer_id").cast("long").alias("valid_id_rows"),
        F.count_if(is_active()).cast("long").alias("active_rows"),
    )


def run_member_counts_stream(
    spark: SparkSession,
    corporate: str,
    sme: str,
    retail: str,
    world: str,
    workbook_columns: dict,
    result_dir: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Count every feed file now present; return the per-portfolio counts."""
    counts = member_counts(member_stream(spark, corporate, sme, retail, world, workbook_columns))

    def publish(batch: DataFrame, batch_id: int) -> None:
        commit_version(batch.sparkSession, result_dir, batch_id, lambda: batch)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_latest(
        spark,
        result_dir,
        "portfolio string, member_rows bigint, valid_id_rows bigint, active_rows bigint",
    )
