"""Excel workbook (.xlsx) reader.

Spark has no built-in workbook source, so workbooks are listed and loaded
with the ``binaryFile`` source and decoded on the executors with
``mapInPandas``: one task per workbook, many workbooks in parallel.  A
workbook is a zip of XML parts; only the first sheet is read, as text, with
its first row as the header.  Cell values come back as written: shared and
inline strings as text, numbers as the text stored in the cell, empty
strings as ''.  Cells absent from a row are NULL.

The caller names the header cells to keep, so the output schema is known
without opening any file and the scan stays lazy.
"""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Ship this module's code with the task, so executors decode workbooks
# whether or not the package is installed where they run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    """0-based column index of a cell reference's letters ('A' is 0)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node: ElementTree.Element) -> str:
    """Text of a string item: its plain text or its rich-text runs.

    Phonetic hints (``rPh``) are not part of the value and are skipped.
    """
    parts = []
    for child in node:
        if child.tag == _MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == _MAIN + "r":
            t = child.find(_MAIN + "t")
            parts.append((t.text or "") if t is not None else "")
    return "".join(parts)


def _first_sheet_part(zf: zipfile.ZipFile) -> str:
    """Zip member name of the workbook's first sheet."""
    wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    first = wb.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if first is None:
        raise ValueError("workbook has no sheet")
    rid = first.get(_REL + "id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(_PKG_REL + "Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise ValueError("first sheet has no relationship target")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(_MAIN + "si")]


def _cell_value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(_MAIN + "is")
        return "" if node is None else _text_of(node)
    v = cell.find(_MAIN + "v")
    if v is None:
        return "" if kind in ("s", "str") else None
    raw = v.text or ""
    if kind == "s":
        return shared[int(raw)]
    if kind == "b":
        return "TRUE" if raw == "1" else "FALSE"
    return raw


def read_workbook_rows(content: bytes) -> Iterator[tuple[int, dict[int, str | None]]]:
    """(row number, {column index: value}) for every row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        with zf.open(_first_sheet_part(zf)) as sheet:
            next_row = 1
            for _, el in ElementTree.iterparse(sheet, events=("end",)):
                if el.tag != _MAIN + "row":
                    continue
                row_no = int(el.get("r") or next_row)
                next_row = row_no + 1
                cells: dict[int, str | None] = {}
                next_col = 0
                for c in el.iter(_MAIN + "c"):
                    ref = c.get("r")
                    m = _CELL_REF.match(ref or "")
                    col = _column_index(m.group(1)) if m else next_col
                    next_col = col + 1
                    cells[col] = _cell_value(c, shared)
                yield row_no, cells
                el.clear()


def workbook_schema(columns: dict[str, str]) -> StructType:
    """Schema of :func:`scan_xlsx` output for a header-to-column mapping."""
    return StructType(
        [StructField("workbook", StringType()), StructField("sheet_row", IntegerType())]
        + [StructField(n, StringType()) for n in columns.values()]
    )


def decode_workbooks(columns: dict[str, str]):
    """``mapInPandas`` function turning (path, content) rows into sheet rows."""
    header_names: Sequence[str] = list(columns.keys())
    output_names: Sequence[str] = list(columns.values())

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = posixpath.basename(path)
                records: list[list] = []
                positions: list[int | None] | None = None
                for row_no, cells in read_workbook_rows(bytes(content)):
                    if positions is None:
                        by_header = {v: k for k, v in cells.items() if v is not None}
                        positions = [by_header.get(h) for h in header_names]
                        continue
                    records.append(
                        [name, row_no]
                        + [cells.get(p) if p is not None else None for p in positions]
                    )
                    if len(records) >= 10_000:
                        yield pd.DataFrame(records, columns=["workbook", "sheet_row", *output_names])
                        records = []
                if records:
                    yield pd.DataFrame(records, columns=["workbook", "sheet_row", *output_names])

    return decode


def scan_xlsx(
    spark: SparkSession,
    path: str,
    columns: dict[str, str],
    glob: str = "*.xlsx",
) -> DataFrame:
    """Read the first sheet of every workbook under ``path``.

    ``columns`` maps header cells to output column names, for example
    ``{"BUC (MX)": "buc_mx"}``.  The result has ``workbook`` (file name),
    ``sheet_row`` (1-based row number; the header is row 1) and one string
    column per entry of ``columns``.  A header cell missing from a workbook
    gives NULL in its column.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    return files.mapInPandas(decode_workbooks(columns), workbook_schema(columns))
