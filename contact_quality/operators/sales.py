"""Sales totals per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A plain decimal number: digits with an optional fraction, or a bare
# fraction; no sign, grouping commas, spaces or exponent.
DECIMAL_PATTERN = r"^([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def sales_project(sales: DataFrame) -> DataFrame:
    """First name, second name and total sales text, values unchanged."""
    return sales.select(
        F.col("first_name").alias("first_name"),
        F.col("second_name").alias("second_name"),
        F.col("total_sales").alias("total_sales"),
    )


def sales_amount(text: str = "total_sales"):
    """Amount as a double, NULL unless the text is a plain decimal number."""
    c = F.col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def sales_kpi(sales: DataFrame) -> DataFrame:
    """Total sales per (first name, second name), exact text, NULL a group too."""
    return sales_project(sales).groupBy("first_name", "second_name").agg(
        F.sum(sales_amount()).alias("KPI_Sales")
    )
