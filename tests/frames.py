"""Helpers for the tests: sessions, DuckDB references and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("benefit_payments", "vote_tallies", "precinct_monthly", "source_files", "raw_csv_lines",
          "municipalities", "municipality_population", "candidates")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_df, source_dir: str, sql: str, places: int = 6, rel: float = 1e-9) -> list[str]:
    """Differences between a job's rows and its reference SQL's rows, as text (empty when equal).

    Floats are compared with a relative tolerance, so large totals and small
    statistics are both checked to many significant digits.
    """
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: {len(s_rows)} vs {len(d_rows)}")
    key = lambda r: tuple((0, "") if v is None else (1, str(_norm(v, 3))) for v in r)
    s_sorted = sorted((tuple(_norm(v, 12) for v in r) for r in s_rows), key=key)
    d_sorted = sorted((tuple(_norm(v, 12) for v in r) for r in d_rows), key=key)
    for a, b in zip(s_sorted, d_sorted):
        if not _rows_close(a, b, rel):
            problems.append(f"first differing row: {a} vs {b}")
            break
    return problems


def _rows_close(a, b, rel) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True
