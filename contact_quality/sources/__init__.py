"""Readers for the job's inputs: delimited text, Parquet and Excel workbooks."""

from contact_quality.sources.delimited import (
    scan_csv,
    scan_ctrl_a,
    scan_delimited,
    scan_pipe,
    scan_pipe_headerless,
    scan_tab,
)
from contact_quality.sources.parquet import read_table, scan_parquet
from contact_quality.sources.workbook import scan_xlsx

__all__ = [
    "read_table",
    "scan_csv",
    "scan_ctrl_a",
    "scan_delimited",
    "scan_parquet",
    "scan_pipe",
    "scan_pipe_headerless",
    "scan_tab",
    "scan_xlsx",
]
