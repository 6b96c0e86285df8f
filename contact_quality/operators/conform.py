"""Portfolio feeds to member rows.

Each feed becomes rows of ``(customer_id int, portfolio string, active_flag
int)``.  Ids and flags go through :func:`id_to_int`, so unusable values
become NULL instead of stopping the job, and no feed row is dropped: the
member table is a bag that keeps repeats and customers listed in several
portfolios.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contact_quality.functions import id_to_int

# Portfolio labels: corporate, small business, retail and global banking.
CORPORATE = "BEI"
SME = "PYMES"
RETAIL = "PARTICULARES"
GLOBAL = "BMG"

MEMBER_COLUMNS = ("customer_id", "portfolio", "active_flag")

# Retail records have 13 '|'-separated fields: id first, active flag last.
RETAIL_WIDTH = 13
RETAIL_ID_FIELD = 0
RETAIL_FLAG_FIELD = 12


def _members(raw_id: Column, portfolio: str, active_flag: Column) -> list[Column]:
    return [
        id_to_int(raw_id).alias("customer_id"),
        F.lit(portfolio).alias("portfolio"),
        active_flag.alias("active_flag"),
    ]


def conform_named(
    feed: DataFrame,
    portfolio: str,
    id_column: str = "customer_id",
    flag_column: str = "active_flag",
) -> DataFrame:
    """Member rows of a feed whose id and flag are named columns."""
    return feed.select(*_members(F.col(id_column), portfolio, id_to_int(F.col(flag_column))))


def conform_corporate(feed: DataFrame) -> DataFrame:
    """Corporate feed rows as members of portfolio BEI."""
    return conform_named(feed, CORPORATE)


def conform_sme(feed: DataFrame) -> DataFrame:
    """Small-business feed rows as members of portfolio PYMES."""
    return conform_named(feed, SME)


def retail_fields(
    records: DataFrame, record_column: str = "record", width: int = RETAIL_WIDTH
) -> DataFrame:
    """Split raw retail lines into positional text fields, ``_c0`` to ``_c12`` by default.

    Parsing uses Spark's CSV parser on each line (``from_csv``), so a
    double-quoted field may hold '|', short lines get NULL in the missing
    fields, extra fields are ignored and empty fields are NULL -- exactly as
    when the lines are read from a file with :func:`scan_pipe_headerless`.
    """
    schema = ", ".join(f"_c{i} string" for i in range(width))
    parsed = F.from_csv(
        F.col(record_column),
        schema,
        {"sep": "|", "quote": '"', "escape": '"', "mode": "PERMISSIVE"},
    )
    return records.select(parsed.alias("f")).select("f.*")


def widest_record(records: DataFrame, record_column: str = "record") -> int:
    """The number of fields of the longest retail line, also of lines with more than usual."""
    field = r'("[^"]*(?:""[^"]*)*"|[^|]*)[|]'
    line = F.concat(F.col(record_column), F.lit("|"))
    longest = records.agg(F.max(F.size(F.regexp_extract_all(line, F.lit(field), 1)))).first()[0]
    return max(longest or 0, 1)


def conform_retail(fields: DataFrame) -> DataFrame:
    """Positional retail fields as members of portfolio PARTICULARES."""
    return fields.select(
        *_members(
            F.col(f"_c{RETAIL_ID_FIELD}"),
            RETAIL,
            id_to_int(F.col(f"_c{RETAIL_FLAG_FIELD}")),
        )
    )


def conform_global(feed: DataFrame, id_column: str = "buc_mx") -> DataFrame:
    """Global workbook rows as members of portfolio BMG, every row active."""
    return feed.select(*_members(F.col(id_column), GLOBAL, F.lit(1).cast("int")))


def portfolio_union(*members: DataFrame) -> DataFrame:
    """Bag union of conformed feeds: the member table."""
    return reduce(DataFrame.unionByName, [m.select(*MEMBER_COLUMNS) for m in members])


def intake_problems(
    feed: DataFrame, portfolio: str, raw_id: Column, raw_flag: Column | None
) -> DataFrame:
    """Feed rows whose id or flag does not convert, one row per problem.

    ``raw_flag=None`` marks a feed without a flag column (every row active).
    """
    flag = raw_flag if raw_flag is not None else F.lit(None).cast("string")
    reasons = [F.when(id_to_int(raw_id).isNull(), F.lit("bad_id"))]
    if raw_flag is not None:
        reasons.append(F.when(id_to_int(raw_flag).isNull(), F.lit("bad_flag")))
    return feed.select(
        F.lit(portfolio).alias("portfolio"),
        raw_id.cast("string").alias("raw_id"),
        flag.cast("string").alias("raw_flag"),
        F.explode(F.filter(F.array(*reasons), lambda r: r.isNotNull())).alias("reason"),
    )
