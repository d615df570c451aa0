"""Read the first sheet of every ``.xlsx`` workbook in a folder, in parallel.

Spark has no spreadsheet source, so workbooks are listed and loaded with the
``binaryFile`` source (one row per workbook) and each task opens its
workbooks with ``zipfile``, ``xml.etree`` and, for the cells, ``expat``. The first sheet is the first
``<sheet>`` of the workbook index, resolved through its relationship file,
not guessed from part names. Shared strings, inline strings, numbers and
booleans are read; skipped cells are empty. The first row is the header and
names the columns, which are matched to the requested schema by name.

Types that aren't given depend on all workbooks. To open each workbook only
once, its cells are then written to the shared folder as text. The types are
known from the headers seen while writing, so Spark reads the cells once, to
cast them.
"""

from __future__ import annotations

import functools
import io
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.session import run_dir, ship_package

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
R_ID = "{%s}id" % NS["r"]


@functools.lru_cache(maxsize=20_000)
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter("{%s}t" % NS["m"]))


def first_sheet_rows(data: bytes) -> list[list[object]]:
    """Cell values of the workbook's first sheet, row by row."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", NS)
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", NS)
                      if r.get("Id") == first.get(R_ID))
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", NS)]
        return _sheet_rows(z.read(sheet_path), shared)


def _cell_value(kind: str, text: str | None, shared: list[str]) -> object:
    if kind == "s":
        return shared[int(text)]
    if kind == "b":
        return text == "1"
    if kind in ("inlineStr", "str"):
        return text
    if not text:
        return None
    number = float(text)
    return int(number) if number.is_integer() else number


def _sheet_rows(xml: bytes, shared: list[str]) -> list[list[object]]:
    """Cell values of a sheet, taken while it is parsed, so that no tree of its many elements is built."""
    row_tag, cell_tag, value_tag, text_tag = (f"{NS['m']} {tag}" for tag in ("row", "c", "v", "t"))
    rows: list[list[object]] = []
    cells: dict[int, object] = {}
    pieces: list[str] = []
    place, kind, text = 0, "n", None

    def start(tag: str, attributes: dict[str, str]) -> None:
        nonlocal cells, place, kind, text
        if tag == cell_tag:
            ref, kind = attributes.get("r"), attributes.get("t", "n")
            place = _column_index(ref.rstrip("0123456789")) if ref else place + 1
            text = "" if kind == "inlineStr" else None
        elif tag == row_tag:
            cells, place = {}, -1
        else:
            pieces.clear()

    def end(tag: str) -> None:
        nonlocal text
        if tag == value_tag:
            text = "".join(pieces)
        elif tag == text_tag:
            text = (text or "") + "".join(pieces)
        elif tag == cell_tag:
            cells[place] = _cell_value(kind, text, shared)
        elif tag == row_tag:
            rows.append([cells.get(i) for i in range(max(cells) + 1 if cells else 0)])

    parser = expat.ParserCreate(namespace_separator=" ")
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, pieces.append
    parser.Parse(xml, True)
    return rows


def _opened(path: str, content: bytes) -> list[list[object]]:
    try:
        return first_sheet_rows(bytes(content))
    except Exception as exc:
        raise RuntimeError(f"cannot read workbook {path}: {exc}") from exc


ROWS_PER_BATCH = 10_000

# What a column may hold, from the narrowest type to the widest.
EMPTY, WHOLE, FRACTION, TEXT = range(4)
COLUMN_TYPES = {EMPTY: T.StringType(), WHOLE: T.LongType(), FRACTION: T.DoubleType(), TEXT: T.StringType()}


CELLS = "path string, names array<string>, kinds array<int>, cells array<string>"


def _cell_kind(value: object) -> int:
    if value is None:
        return EMPTY
    if isinstance(value, (str, bool)):
        return TEXT
    return WHOLE if isinstance(value, int) and -2**63 <= value < 2**63 else FRACTION


def _column_names(row: list[object]) -> list[str]:
    return [str(h) if h is not None else "" for h in row]


def _cells_as_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of each workbook as text, after one row that tells what its columns hold.

    Columns are in the order of their names, which is the same for all workbooks.
    """
    lists = {"names": pa.list_(pa.string()), "kinds": pa.list_(pa.int32()), "cells": pa.list_(pa.string())}

    def batch_of(count: int, **values: list) -> pa.RecordBatch:
        columns = {"path": pa.string(), **lists}
        return pa.record_batch({name: pa.array(values.get(name, [None] * count), kind) for name, kind in columns.items()})

    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            found = _opened(path, content.as_py())
            if not found:
                continue
            position = {name: i for i, name in enumerate(_column_names(found[0]))}
            rows = [r for r in found[1:] if any(v is not None for v in r)]
            columns = [[r[i] if i < len(r) else None for r in rows] for _, i in sorted(position.items())]
            kinds = [max(map(_cell_kind, column), default=EMPTY) for column in columns]
            yield batch_of(1, path=[path], names=[list(position)], kinds=[[kinds[k] for k in map(sorted(position).index, position)]])
            texts = [[None if v is None or v == "" else str(v) for v in column] for column in columns]
            for at in range(0, len(rows), ROWS_PER_BATCH):
                cells = list(zip(*(t[at : at + ROWS_PER_BATCH] for t in texts), strict=True))
                yield batch_of(len(cells), cells=cells)


def _read_with_found_types(files: DataFrame) -> DataFrame:
    """Column names from the header rows, and the widest type that any workbook needs.

    Text cells make a string column even where they look like numbers.
    Numeric cells make whole numbers unless one has a fraction.
    """
    folder, headers = run_dir(files.sparkSession, "workbook_cells"), Observation()
    # Few workbooks differ in their header or in what their columns hold, so few distinct ones are kept.
    header = F.when(F.col("path").isNotNull(), F.struct("names", "kinds"))
    (files.select("path", "content").mapInArrow(_cells_as_text, CELLS).observe(headers, F.collect_set(header).alias("found"))
     .write.parquet(folder))
    written = files.sparkSession.read.schema(CELLS).parquet(folder)
    found = headers.get["found"]
    columns: dict[str, tuple[int, int]] = {}
    for names, kinds in found:
        for position, (name, kind) in enumerate(zip(names, kinds, strict=True)):
            first, widest = columns.get(name, (position, kind))
            columns[name] = min(first, position), max(widest, kind)
    if any(len(names) < len(columns) for names, _ in found):
        lacking = written.where(F.size("names") < len(columns)).select("path", "names").first()
        raise ValueError(f"workbook {lacking['path']} lacks columns {sorted(columns.keys() - set(lacking['names']))}")
    places = {name: i for i, name in enumerate(sorted(columns))}
    in_order = sorted(columns, key=lambda name: (columns[name][0], name))
    return written.where("path is null").select(*(F.get("cells", F.lit(places[name])).cast(COLUMN_TYPES[columns[name][1]]).alias(name)
                                                  for name in in_order))


def read_workbooks(spark: SparkSession, folder: str | list[str], schema: T.StructType | None = None,
                   pattern: str = "*.xlsx") -> DataFrame:
    """One table from the first sheet of every workbook in ``folder``.

    Without a schema, names and types are taken from all workbooks together.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    if schema is None:
        return _read_with_found_types(files)
    names = [f.name for f in schema.fields]
    kinds = {f.name: f.dataType for f in schema.fields}

    def convert(value, kind):
        if value is None or value == "":
            return None
        if isinstance(kind, (T.LongType, T.IntegerType)):
            return int(value)
        if isinstance(kind, T.DoubleType):
            return float(value)
        if isinstance(kind, T.StringType):
            return str(int(value)) if isinstance(value, float) and value.is_integer() else str(value)
        return value

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                rows = _opened(path, content)
                if not rows:
                    continue
                position = {h: i for i, h in enumerate(_column_names(rows[0]))}
                missing = [n for n in names if n not in position]
                if missing:
                    raise ValueError(f"workbook {path} lacks columns {missing}")
                out = {n: [] for n in names}
                for r in rows[1:]:
                    if all(v is None for v in r):
                        continue
                    for n in names:
                        i = position[n]
                        out[n].append(convert(r[i] if i < len(r) else None, kinds[n]))
                frame = pd.DataFrame(out, columns=names, dtype=object)
                for n in names:
                    if isinstance(kinds[n], (T.LongType, T.IntegerType)):
                        frame[n] = frame[n].astype("Int64")
                yield frame

    return files.select("path", "content").mapInPandas(parse, schema)
