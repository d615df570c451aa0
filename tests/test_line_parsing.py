"""The raw-line parse jobs against a plain-Python parse of the same lines."""

import csv
import os
import re

import duckdb
import pytest

import frames
from civicstat.plans import ingest
from fixtures import write_tables

LATIN1 = {"latin 1", "latin1", "latin-1", "iso-8859-1", "iso8859-1", "iso_8859_1"}
INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
LAYOUT = {
    "ocorrencias": (13, {0, 1, 2, 4, 5, 7, 9, 10, 11, 12}),
    "pagamentos": (9, set()),
    "votacao": (9, {0, 2, 4, 5, 6, 8}),
}


def _int(text):
    return None if text in ("", "NA") else int(text)


def python_parse(source):
    con = duckdb.connect()
    files = con.execute(f"SELECT file_id, dataset, format, separator, charset "
                        f"FROM '{source}/source_files.parquet'").fetchall()
    lines = con.execute(f"SELECT file_id, line_no, line FROM '{source}/raw_csv_lines.parquet'").fetchall()
    meta = {}
    for fid, dataset, fmt, sep, charset in files:
        if fmt is not None and fmt.strip().lower() == "csv" and dataset in LAYOUT:
            latin = charset is not None and charset.strip().lower() in LATIN1
            meta[fid] = (dataset, sep or ",", "latin-1" if latin else "utf-8")
    decoded = {}
    for fid, no, raw in lines:
        if fid in meta:
            text = bytes(raw).decode(meta[fid][2], errors="replace")
            decoded[(fid, no)] = text[:-1] if text.endswith("\r") else text
    headers = {fid: t for (fid, no), t in decoded.items() if no == 1}
    good = {d: {} for d in LAYOUT}
    bad = {}
    for (fid, no), text in decoded.items():
        dataset, sep, _ = meta[fid]
        if no == 1 or text.strip(" ") == "" or text == headers.get(fid):
            continue
        fields = next(csv.reader([text], delimiter=sep, quotechar='"', doublequote=True)) if text else [""]
        count, ints = LAYOUT[dataset]
        if len(fields) != count:
            bad[(fid, no)] = (dataset, "field_count", text)
            continue
        if dataset == "pagamentos":
            amount = fields[8].replace(",", ".")
            ok = (fields[8] in ("", "NA") or DEC.fullmatch(amount)) and re.fullmatch(r"[0-9]+", fields[3])
        else:
            ok = all(fields[i] == "" or (dataset == "ocorrencias" and fields[i] == "NA") or INT.fullmatch(fields[i])
                     for i in ints)
        if not ok:
            bad[(fid, no)] = (dataset, "bad_value", text)
            continue
        row = []
        for i, f in enumerate(fields):
            if dataset == "pagamentos" and i == 8:
                row.append(None if f in ("", "NA") else float(f.replace(",", ".")))
            elif dataset == "pagamentos" and i == 3:
                row.append(int(f))
            elif i in ints:
                row.append(_int(f))
            else:
                row.append(f)
        good[dataset][(fid, no)] = tuple(row)
    return good, bad


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def parsed(request):
    source = os.path.join(frames.data_root(), request.param)
    return source, python_parse(source)


@pytest.mark.parametrize("dataset, job", [("ocorrencias", ingest.parse_incident_lines),
                                          ("pagamentos", ingest.parse_payment_lines),
                                          ("votacao", ingest.parse_vote_lines)])
def test_good_rows(spark, parsed, dataset, job, workdir):
    source, (good, _) = parsed
    found = job(spark, source, f"{workdir}/out").collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == good[dataset]
    assert len(found) == len(good[dataset])


def test_quarantine(spark, parsed, workdir):
    source, (_, bad) = parsed
    found = ingest.quarantine_bad_lines(spark, source, f"{workdir}/out").collect()
    assert {(r.file_id, r.line_no): (r.dataset, r.reason, r.text) for r in found} == bad
    assert len(found) == len(bad)


def test_unknown_charset_is_reported(spark, workdir):
    """Made-up file in a charset that isn't known: no line of it counts as good, and no load reads it."""
    files = spark.createDataFrame([(1, "votacao", "csv", ",", "koi8-r")],
                                  "file_id long, dataset string, format string, separator string, charset string")
    lines = spark.createDataFrame([(1, 1, "h"), (1, 2, "2,SP,1,A,1,1,13,B,5")], "file_id long, line_no long, line string")
    source = write_tables(spark, f"{workdir}/in", source_files=files, raw_csv_lines=lines)
    assert [(r.line_no, r.reason) for r in ingest.quarantine_bad_lines(spark, source, f"{workdir}/bad").collect()] == [
        (2, "unknown_charset")]
    assert ingest.parse_vote_lines(spark, source, f"{workdir}/good").count() == 0
    assert [r.status for r in ingest.load_manifest_files(spark, source, f"{workdir}/load").collect()] == ["unsupported"]
    assert [(r.reader, r.charset, r.status) for r in ingest.load_table(spark, source).collect()] == [("csv", None, "ok")]
