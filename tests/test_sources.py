"""Readers: charsets, quoting, null tokens, workbooks and format routing on files the tests write."""

import os
import zipfile

import pytest
from pyspark.sql import types as T
from civicstat.sources.excel import first_sheet_rows
from civicstat.sources.route import load_file

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _write(folder, name, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


@pytest.mark.parametrize("spelling", ["Latin 1", "latin1", "iso-8859-1"])
def test_latin1_spellings_decode_the_same(spark, workdir, spelling):
    # Made-up rows in Latin-1 bytes.
    path = _write(workdir, "a.csv", "k;v\nJOÃO;1\n".encode("latin-1"))
    rows = load_file(spark, path, " CSV", separator=";", charset=spelling, schema=SCHEMA).collect()
    assert [tuple(r) for r in rows] == [("JOÃO", 1)]


def test_doubled_quotes_and_null_tokens(spark, workdir):
    path = _write(workdir, "b.csv", b'k;v\n"a ""b"";c";2\nb;NA\nc;\n')
    rows = load_file(spark, path, "csv", separator=";", null_token="NA").collect()
    assert [tuple(r) for r in rows] == [('a "b";c', 2), ("b", None), ("c", None)]
    assert dict(load_file(spark, path, "csv", separator=";", null_token="NA").dtypes)["v"] == "bigint"


def test_unknown_format_is_an_error(spark, workdir):
    with pytest.raises(ValueError):
        load_file(spark, workdir, "json")
    with pytest.raises(ValueError):
        load_file(spark, workdir, None)


def _book(sheets: list[tuple[str, str]], first_rid: str) -> bytes:
    """A minimal workbook; `sheets` are (part name, sheet xml) and the index lists `first_rid` first."""
    import io
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    order = sorted(range(len(sheets)), key=lambda i: f"rId{i + 1}" != first_rid)
    book = (f'<workbook {ns} {rns}><sheets>' +
            "".join(f'<sheet name="s{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in order) +
            "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' +
            "".join(f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/{p}"/>'
                    for i, (p, _) in enumerate(sheets)) + "</Relationships>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}><si><t>UF</t></si><si><t>SP</t></si></sst>')
        for p, xml in sheets:
            z.writestr(f"xl/worksheets/{p}", xml)
    return buf.getvalue()


def test_workbook_first_sheet_by_index(spark, workdir):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    data = (f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c>'
            f'<c r="B1" t="inlineStr"><is><t>VALOR</t></is></c></row>'
            f'<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>600.5</v></c></row>'
            f'<row r="3"><c r="A3" t="inlineStr"><is><t>BA</t></is></c></row></sheetData></worksheet>')
    other = f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>'
    content = _book([("sheet1.xml", other), ("sheet2.xml", data)], first_rid="rId2")
    assert first_sheet_rows(content) == [["UF", "VALOR"], ["SP", 600.5], ["BA"]]
    folder = os.path.join(workdir, "books")
    os.makedirs(folder)
    _write(folder, "one.xlsx", content)
    schema = T.StructType([T.StructField("UF", T.StringType()), T.StructField("VALOR", T.DoubleType())])
    rows = load_file(spark, folder, "Excel", schema=schema).collect()
    assert sorted(tuple(r) for r in rows) == [("BA", None), ("SP", 600.5)]


def _sheet(*rows):
    cell = lambda v: f'<c><v>{v}</v></c>' if isinstance(v, (int, float)) else f'<c t="inlineStr"><is><t>{v}</t></is></c>' if v else "<c/>"
    return ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>\n'
            + "\n".join(f"<row> {' '.join(map(cell, row))} </row>" for row in rows) + "</sheetData></worksheet>")


def test_types_come_from_all_workbooks_and_each_is_opened_once(spark, workdir):
    books = {"a": _sheet(["code", "amount", "place"], ["007", 5, "São  João"], ["1", None, None]),
             "b": _sheet(["code", "place", "amount"], [12, "x", 2.5], [None, None, None]), "c": _sheet(["code", "amount", "place"])}
    for name, sheet in books.items():
        _write(workdir, f"{name}.xlsx", _book([("sheet1.xml", sheet)], first_rid="rId1"))
    found = load_file(spark, workdir, "excel")
    for name in books:
        # Made-up damage: a workbook that is opened again can't be read.
        _write(workdir, f"{name}.xlsx", b"damaged")
    assert found.dtypes == [("code", "string"), ("amount", "double"), ("place", "string")]
    assert sorted(map(tuple, found.collect())) == [("007", 5.0, "São  João"), ("1", None, None), ("12", 2.5, "x")]


def test_types_are_known_once_the_cells_are_written(spark, workdir):
    for name, amounts in (("a", [1, None]), ("b", ["", 2.5])):
        _write(workdir, f"{name}.xlsx", _book([("sheet1.xml", _sheet(["place", "amount"], *(["x", v] for v in amounts)))], first_rid="rId1"))
    spark.sparkContext.setJobGroup(workdir, "load workbooks")
    found = load_file(spark, workdir, "excel")
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(workdir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1, "the written cells are read again to find their types"
    assert found.dtypes == [("place", "string"), ("amount", "double")]
    assert sorted(map(tuple, found.collect()), key=str) == [("x", 1.0), ("x", 2.5), ("x", None), ("x", None)]


def test_folder_without_workbooks_or_with_empty_sheets_has_no_columns(spark, workdir):
    assert load_file(spark, workdir, "excel").columns == []
    _write(workdir, "a.xlsx", _book([("sheet1.xml", _sheet())], first_rid="rId1"))
    assert load_file(spark, workdir, "excel").columns == []


def test_workbook_without_a_column_of_the_others_is_named(spark, workdir):
    for name, header in (("a", ["code", "amount"]), ("b", ["code"])):
        _write(workdir, f"{name}.xlsx", _book([("sheet1.xml", _sheet(header))], first_rid="rId1"))
    with pytest.raises(ValueError, match="b.xlsx lacks columns .'amount'"):
        load_file(spark, workdir, "excel")


def test_formulas_and_line_breaks_between_cells_are_no_values():
    from civicstat.sources.excel import first_sheet_rows
    data = _sheet(["a", "b"]).replace("</sheetData>", '<row><c r="B2"><f>1+2</f>\n<v>3</v>\n</c></row></sheetData>')
    assert first_sheet_rows(_book([("sheet1.xml", data)], first_rid="rId1")) == [["a", "b"], [None, 3]]


def test_fetch_and_split_lines(spark, workdir):
    from civicstat.sources.fetch import fetch_to_shared, file_lines
    _write(workdir, "one.csv", b"h1;h2\r\na;1\r\n\nb;2")
    _write(workdir, "empty.csv", b"")
    urls = spark.createDataFrame([(1, f"file://{workdir}/one.csv"), (2, f"file://{workdir}/empty.csv")],
                                 "file_id long, url string")
    fetched = fetch_to_shared(urls, os.path.join(workdir, "copies"))
    fetched.write.parquet(os.path.join(workdir, "listing"))
    listing = spark.read.parquet(os.path.join(workdir, "listing"))
    got = sorted((r.file_id, r.line_no, bytes(r.line)) for r in file_lines(listing).collect())
    assert got == [(1, 1, b"h1;h2\r"), (1, 2, b"a;1\r"), (1, 3, b""), (1, 4, b"b;2")]


def test_types_come_from_all_values(spark, workdir):
    with open(os.path.join(workdir, "a.csv"), "w", encoding="utf-8") as f:
        f.write("n;none;amount;day;at;big;flag\n007;NA;1.50;2024-01-02;2024-01-02T03:04:05.000006Z;99999999999999999999;true\n"
                "NA;NA;2;NA;NA;1;NA\n")
    df = load_file(spark, workdir, "csv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "string", "string", "timestamp", "string", "string"]
    first = df.where("n is not null").first()
    assert (first["n"], first["none"], first["amount"], first["day"]) == (7, None, "1.50", "2024-01-02")


def test_rows_without_values_and_files_without_rows_have_long_columns(spark, workdir):
    for name, content in (("values", b"a;b\nNA;NA\n"), ("rows", b"a;b\n")):
        path = _write(workdir, f"{name}.csv", content)
        assert load_file(spark, path, "csv").dtypes == [("a", "bigint"), ("b", "bigint")]
