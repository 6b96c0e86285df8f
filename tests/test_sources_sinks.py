"""Readers and writers: round trips through files made by the tests."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from contact_quality.operators import conform
from contact_quality.plans import history, outputs
from contact_quality.sinks import (
    StageStore,
    is_complete,
    read_headed_csv,
    write_headed_csv,
    write_single_csv,
    write_stage,
)
from contact_quality.sources import (
    scan_csv,
    scan_ctrl_a,
    scan_pipe,
    scan_pipe_headerless,
    scan_tab,
    scan_xlsx,
)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cq-test-")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_delimited_readers(spark, scratch):
    # Made-up feed rows: a quoted delimiter, an empty field, a padded id,
    # a non-numeric id and non-ASCII text.
    _write(f"{scratch}/pipe/a.txt",
           'customer_id|active_flag|customer_name\n0001000123|1|"Maú |Grupo"\nN/D||Ñandú "Sur"\n')
    _write(f"{scratch}/tab/a.txt", 'customer_id\tsector\n1\t"turismo\tviajes"\n2\ta,b\n')
    _write(f"{scratch}/csv/a.csv", 'first_name,second_name,total_sales\nana ,"x,y","1,200"\nLoce,,\n')
    _write(f"{scratch}/ctrl/a.txt", 'a\x01b\tc\x01"q,r\n\x01\x01z\n')
    _write(f"{scratch}/retail/a.txt",
           "1|n|\"Calle 1 | Int 2\"|c|s|z|p|e|b|seg|20200101|WEB|1\n"
           "2|n|calle|c\n"
           "3|n|calle|c|s|z|p|e|b|seg|20200101|WEB|0|EXTRA|\n")
    pipe = scan_pipe(spark, f"{scratch}/pipe").collect()
    assert [tuple(r) for r in pipe] == [("0001000123", "1", "Maú |Grupo"), ("N/D", None, 'Ñandú "Sur"')]
    tab = scan_tab(spark, f"{scratch}/tab").collect()
    assert [tuple(r) for r in tab] == [("1", "turismo\tviajes"), ("2", "a,b")]
    csv = scan_csv(spark, f"{scratch}/csv").collect()
    assert [tuple(r) for r in csv] == [("ana ", "x,y", "1,200"), ("Loce", None, None)]
    ctrl = scan_ctrl_a(spark, f"{scratch}/ctrl").collect()
    assert [tuple(r) for r in ctrl] == [("a", "b\tc", '"q,r'), (None, None, "z")]
    retail = scan_pipe_headerless(spark, f"{scratch}/retail").collect()
    assert retail[0]._c2 == "Calle 1 | Int 2" and retail[0]._c12 == "1"
    assert retail[1]._c3 == "c" and retail[1]._c12 is None
    assert retail[2]._c12 == "0" and len(retail[2]) == 13
    members = conform.conform_retail(scan_pipe_headerless(spark, f"{scratch}/retail", width=13))
    assert [tuple(r) for r in members.collect()] == [
        (1, "PARTICULARES", 1), (2, "PARTICULARES", None), (3, "PARTICULARES", 0),
    ]


def _sheet_xml(rows):
    body = "".join(f'<row r="{r}">{cells}</row>' for r, cells in rows)
    return ('<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns='
            '"http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f"<sheetData>{body}</sheetData></worksheet>")


def _workbook(rows, shared):
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                    '<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="worksheets/first.xml"/>'
                    "</Relationships>")
        zf.writestr("xl/worksheets/first.xml", _sheet_xml(rows))
        items = "".join(f"<si><t>{s}</t></si>" for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{items}</sst>')
    return buf.getvalue()


def test_workbook_reader(spark, scratch):
    header = ('<c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>NAME</t></is></c>')
    first = _workbook(
        [
            (1, header),
            (2, '<c r="A2"><v>1000123</v></c><c r="B2" t="s"><v>1</v></c>'),
            (3, '<c r="A3" t="s"><v>2</v></c><c r="B3" t="inlineStr"><is><t></t></is></c>'),
            (5, '<c r="B5" t="inlineStr"><is><r><t>Ma</t></r><r><t>ú</t></r></is></c>'),
            (6, ""),
        ],
        ["BUC (MX)", "Grupo Ñandú", "1.0001230E+06"],
    )
    second = _workbook(
        [(1, '<c r="B1" t="inlineStr"><is><t>NAME</t></is></c><c r="C1" t="s"><v>0</v></c>'),
         (2, '<c r="C2" t="s"><v>1</v></c>')],
        ["BUC (MX)", "0001000124"],
    )
    os.makedirs(f"{scratch}/books")
    with open(f"{scratch}/books/one.xlsx", "wb") as fh:
        fh.write(first)
    with open(f"{scratch}/books/two.xlsx", "wb") as fh:
        fh.write(second)
    rows = scan_xlsx(spark, f"{scratch}/books", {"BUC (MX)": "buc_mx", "NAME": "name"}).collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [
        ("one.xlsx", 2, "1000123", "Grupo Ñandú"),
        ("one.xlsx", 3, "1.0001230E+06", ""),
        ("one.xlsx", 5, None, "Maú"),
        ("one.xlsx", 6, None, None),
        ("two.xlsx", 2, "0001000124", None),
    ]


def test_stage_refuses_existing_path(spark, scratch):
    df = spark.createDataFrame([("1", None), ("2", "")], "person_id string, phone string")
    write_stage(df, f"{scratch}/stage")
    with pytest.raises(AnalysisException):
        write_stage(df.limit(1), f"{scratch}/stage")
    back = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/stage").collect())
    assert back == Counter({("1", None): 1, ("2", ""): 1})


def test_stage_store_reuses_and_rebuilds(spark, scratch):
    df = spark.createDataFrame([("1", "x")], "person_id string, phone string")
    # A folder without the commit marker stands for a stage a stopped run left.
    os.makedirs(f"{scratch}/partial")
    _write(f"{scratch}/partial/part-00000.parquet", "not parquet")
    store = StageStore(spark, reuse=True)
    got = store.get(f"{scratch}/partial", lambda: df)
    assert [tuple(r) for r in got.collect()] == [("1", "x")]
    assert store.events[0][0] == "set_aside" and store.events[1][0] == "built"
    assert is_complete(spark, f"{scratch}/partial")
    again = StageStore(spark, reuse=True)
    again.get(f"{scratch}/partial", lambda: df.limit(0))
    assert again.events == [("reused", f"{scratch}/partial")]


def test_csv_keeps_null_empty_and_spaces(spark, scratch):
    df = spark.createDataFrame(
        [("1", None), ("2", ""), ("3", " 55 "), ("4", 'a"b,c')], "person_id string, phone string"
    )
    write_headed_csv(df, f"{scratch}/ev")
    write_headed_csv(df.limit(2), f"{scratch}/ev")
    back = sorted(tuple(r) for r in read_headed_csv(spark, f"{scratch}/ev", "person_id string, phone string").collect())
    assert back == [("1", None), ("2", "")]
    write_headed_csv(df, f"{scratch}/ev")
    back = sorted(tuple(r) for r in read_headed_csv(spark, f"{scratch}/ev", "person_id string, phone string").collect())
    assert back == [("1", None), ("2", ""), ("3", " 55 "), ("4", 'a"b,c')]


def test_single_csv_has_one_header(spark, scratch):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("CAST(id AS INT) AS ID_CLIENTE")
    write_single_csv(df, f"{scratch}/ids")
    parts = [p for p in os.listdir(f"{scratch}/ids") if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(f"{scratch}/ids/{parts[0]}", encoding="utf-8").read().splitlines()
    assert lines[0] == "ID_CLIENTE" and lines.count("ID_CLIENTE") == 1 and len(lines) == 1001


def test_evidence_and_report_files(spark, small_tables, scratch):
    evidence = outputs.sink_evidence(spark, small_tables, f"{scratch}/evidence")
    counts = Counter(r.KPI_Name for r in evidence.collect())
    report_rows = outputs.sink_report(spark, small_tables, f"{scratch}/report").collect()
    assert len(report_rows) == 6
    for r in report_rows:
        assert counts.get(r.KPI_Name, 0) == (r.Numerador_Act if r.KPI_Name.startswith("K.BMX.PE.00005") else 0)
    again = outputs.sink_report(spark, small_tables, f"{scratch}/report").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, report_rows))
    report_files = [p for p in os.listdir(f"{scratch}/report") if p.startswith("part-")]
    assert len(report_files) == 1
    first = open(f"{scratch}/report/{report_files[0]}").readline().strip()
    assert first == "KPI_Name,Numerador_Vig,Denominador_Vig,Numerador_Act,Denominador_Act"


def test_evidence_files_share_one_universe(spark, small_tables, scratch, monkeypatch):
    sources = []

    def write(df, path):
        sources.append(df.inputFiles())
        write_headed_csv(df, path)

    monkeypatch.setattr(outputs, "write_headed_csv", write)
    outputs.sink_evidence(spark, small_tables, f"{scratch}/evidence")
    assert len(sources) == 5
    assert not [file for files in sources for file in files if small_tables in file]


def test_customer_id_extract(spark, small_tables, scratch):
    got = outputs.customer_id_extract(spark, small_tables, f"{scratch}/ids")
    from contact_quality.plans import inputs

    expected = Counter(r.customer_id for r in inputs.members(spark, small_tables).collect())
    assert Counter(r.ID_CLIENTE for r in got.collect()) == expected


def test_sink_parquet_and_merge(spark, small_tables, scratch):
    from contact_quality.plans import inputs

    expected = Counter(tuple(r) for r in inputs.current_phone(spark, small_tables).collect())
    back = outputs.sink_parquet(spark, small_tables, f"{scratch}/cp")
    assert Counter(tuple(r) for r in back.collect()) == expected
    with pytest.raises(AnalysisException):
        outputs.sink_parquet(spark, small_tables, f"{scratch}/cp")
    assert Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/cp").collect()) == expected


def test_line_breaks_inside_quoted_values(spark, tmp_path):
    from contact_quality.sinks.files import read_headed_csv
    from contact_quality.sources import delimited

    value = 'x\ny, "z" | \t end'
    readers = {",": delimited.scan_csv, "|": delimited.scan_pipe, "\t": delimited.scan_tab}
    for number, (sep, read) in enumerate(readers.items()):
        quoted = '"' + value.replace('"', '""') + '"'
        (tmp_path / f"{number}.txt").write_text(f"a{sep}b\n{quoted}{sep}1\n2{sep}3\n")
        rows = read(spark, str(tmp_path / f"{number}.txt")).collect()
        assert [tuple(r) for r in rows] == [(value, "1"), ("2", "3")]
    assert read_headed_csv(spark, str(tmp_path / "0.txt")).count() == 2


def test_input_fingerprint_follows_the_files(spark, tmp_path):
    from contact_quality.sinks.fs import fingerprint

    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/a").write_text("1")
    first = fingerprint(spark, [str(tmp_path / "feed")])
    assert fingerprint(spark, [str(tmp_path / "feed")]) == first
    (tmp_path / "feed/b").write_text("2")
    assert fingerprint(spark, [str(tmp_path / "feed")]) != first


def test_intake_saves_problems_apart_from_members(spark, small_tables):
    from contact_quality.plans import inputs, universe

    problems = universe.feed_intake_validation(spark, small_tables)
    folder = problems.inputFiles()[0].rsplit("/quarantine/", 1)[0]
    assert spark.read.parquet(f"{folder}/members").count() == inputs.members(spark, small_tables).count()
    assert problems.count() == universe.intake_problems(spark, small_tables).count() > 0


def test_wall_clock_times_survive_a_clock_change(spark, tmp_path):
    """02:30 didn't exist on that day in that zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    stored = "2022-04-03T02:30:00.000001"
    rows = spark.sql(f"SELECT '1' AS person_id, TIMESTAMP_NTZ '{stored.replace('T', ' ')}' AS loaded_at")
    rows.write.parquet(f"{tmp_path}/phone_history.parquet")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
        found = history.scan_parquet(spark, str(tmp_path))
        assert dict(found.dtypes)["loaded_at"] == "timestamp_ntz"
        assert found.first().loaded_at.isoformat() == stored
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
