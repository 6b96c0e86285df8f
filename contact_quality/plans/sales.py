"""Plans over the sales file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contact_quality.operators import sales
from contact_quality.sources import read_table


def sales_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three sales columns, values unchanged."""
    return sales.sales_project(read_table(spark, tables_dir, "seller_ledger"))


def sales_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total sales per seller as a double, non-numbers skipped."""
    return sales.sales_kpi(read_table(spark, tables_dir, "seller_ledger"))
