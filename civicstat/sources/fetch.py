"""Fetch files published at URLs to shared storage, in parallel on the executors.

The list of addresses is a DataFrame, spread so that each file is fetched by
one task; a task streams its file to the shared folder in chunks, never
holding it whole in memory. An address that cannot be read fails the job
with the file named: nothing is skipped silently.

The fetched files are then read by Spark's own readers, or line by line into
(file_id, line_no, bytes) rows when a job needs the physical lines.
"""

from __future__ import annotations

import os
import urllib.request
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from civicstat.session import as_local_path, run_dir, ship_package

CHUNK = 1 << 20
LINE_BATCH = 10_000

FETCHED_SCHEMA = "file_id long, url string, path string, bytes long"
LINE_SCHEMA = "file_id long, line_no long, line binary"


def _fetch_one(url: str, dest: str) -> int:
    os.makedirs(os.path.dirname(dest), exist_ok=True)
    size = 0
    # Spark ignores hidden files, so a copy that was never finished is not read.
    part = os.path.join(os.path.dirname(dest), f".{os.path.basename(dest)}.part")
    with urllib.request.urlopen(url, timeout=120) as src, open(part, "wb") as out:
        while True:
            chunk = src.read(CHUNK)
            if not chunk:
                break
            out.write(chunk)
            size += len(chunk)
    os.replace(part, dest)
    return size


MOST_TASKS = 10_000


def fetch_to_shared(urls: DataFrame, dest_dir: str) -> DataFrame:
    """Copy every (file_id, url) to ``dest_dir/<file_id>/<name>`` and list the copies.

    ``dest_dir`` must be a folder every executor can write (a shared mount).
    Re-fetching a file overwrites its copy, so a retried task is harmless.
    """
    root = as_local_path(dest_dir)
    ship_package(urls.sparkSession)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for file_id, url in zip(pdf["file_id"], pdf["url"]):
                name = os.path.basename(url.rstrip("/")) or "file"
                dest = os.path.join(root, str(int(file_id)), name)
                try:
                    size = _fetch_one(url, dest)
                except Exception as exc:
                    raise RuntimeError(f"cannot fetch file_id={int(file_id)} from {url}: {exc}") from exc
                out.append((int(file_id), url, dest, size))
            yield pd.DataFrame(out, columns=["file_id", "url", "path", "bytes"])

    # A task for each file, up to a number that any cluster keeps busy.
    spread = urls.select("file_id", "url").repartition(min(max(urls.count(), 1), MOST_TASKS))
    return spread.mapInPandas(fetch, FETCHED_SCHEMA)


def fetch_files(spark: SparkSession, urls: Sequence[str]) -> str:
    """Fetch files now and return the pattern of the folders that hold the copies."""
    work = run_dir(spark, "fetched")
    listed = spark.createDataFrame(list(enumerate(urls)), "file_id long, url string")
    fetch_to_shared(listed, f"{work}/files").write.parquet(f"{work}/listing")
    return f"{work}/files/*"


def file_lines(fetched: DataFrame) -> DataFrame:
    """Physical lines of fetched files as (file_id, line_no, bytes without the newline).

    Lines are split on ``\\n`` only, so a carriage return stays part of its
    line, and each file is read by one task in streaming fashion.
    """
    ship_package(fetched.sparkSession)

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for file_id, path in zip(pdf["file_id"], pdf["path"]):
                ids, nos, data = [], [], []
                with open(path, "rb") as fh:
                    content_tail = b""
                    line_no = 0
                    seen = 0
                    while True:
                        chunk = fh.read(CHUNK)
                        if not chunk:
                            break
                        seen += len(chunk)
                        parts = (content_tail + chunk).split(b"\n")
                        content_tail = parts.pop()
                        for p in parts:
                            line_no += 1
                            ids.append(int(file_id)); nos.append(line_no); data.append(p)
                            if len(ids) >= LINE_BATCH:
                                yield pd.DataFrame({"file_id": ids, "line_no": nos, "line": data})
                                ids, nos, data = [], [], []
                    # An empty file has no lines; otherwise the text after the last newline is a line.
                    if seen:
                        line_no += 1
                        ids.append(int(file_id)); nos.append(line_no); data.append(content_tail)
                if ids:
                    yield pd.DataFrame({"file_id": ids, "line_no": nos, "line": data})

    return fetched.select("file_id", "path").mapInPandas(lines, LINE_SCHEMA)
