"""Delimited text readers.

Every column is read as text: the job converts ids itself, so no type is
inferred and no value is rewritten on the way in.  Quoted fields may hold the
delimiter; a doubled quote inside a quoted field is a literal quote.  Empty
fields read as NULL.  Files are split across tasks unless ``multi_line`` is
set for inputs whose quoted values hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CTRL_A = "\x01"


def positional_schema(width: int) -> StructType:
    """``_c0`` .. ``_c<width-1>``, all strings: Spark's names for headerless files."""
    return StructType([StructField(f"_c{i}", StringType()) for i in range(width)])


def scan_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    header: bool,
    width: int | None = None,
    quoting: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text, every column as a string.

    ``width`` fixes the number of positional columns of a headerless file;
    shorter lines get NULL in the missing columns and longer lines lose their
    extra fields.  Without it the first line decides.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
    )
    if quoting:
        reader = reader.option("quote", '"').option("escape", '"')
    else:
        reader = reader.option("quote", "")
    if width is not None:
        reader = reader.schema(positional_schema(width))
    return reader.csv(path)


def scan_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Comma-delimited text with a header row.

    Quoted values may hold line breaks, so a file is read by one task: large
    tables come as many files.  ``multi_line=False`` splits large files instead.
    """
    return scan_delimited(spark, path, ",", header=True, multi_line=multi_line)


def scan_pipe(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """'|'-delimited text with a header row (the corporate feed's format)."""
    return scan_delimited(spark, path, "|", header=True, multi_line=multi_line)


def scan_tab(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Tab-delimited text with a header row (the small-business feed's format)."""
    return scan_delimited(spark, path, "\t", header=True, multi_line=multi_line)


def scan_ctrl_a(spark: SparkSession, path: str, width: int | None = None) -> DataFrame:
    """Headerless text split on U+0001 only; quotes, tabs and commas are data."""
    return scan_delimited(spark, path, CTRL_A, header=False, width=width, quoting=False)


def scan_pipe_headerless(
    spark: SparkSession, path: str, width: int | None = None
) -> DataFrame:
    """Headerless '|'-delimited lines into positional columns ``_c0``...

    This is the retail feed's format; pass ``width=13`` to fix its layout
    regardless of which line comes first.
    """
    return scan_delimited(spark, path, "|", header=False, width=width)
