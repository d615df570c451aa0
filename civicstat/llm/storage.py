"""Intermediate tables in the shared folder, and Arrow batches cut at group borders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicstat.session import run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh shared folder and read it back.

    Later jobs start from the files, so a lost executor never repeats the work before them.
    """
    folder = run_dir(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def documents_only(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns alone, so that other columns of any name do no harm."""
    return docs.select(*(docs[c] for c in columns))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never split a group; the batches come sorted by ``keys``."""
    held: list[pa.Table] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.concat_tables(held).combine_chunks()
        cut = group_starts(table, keys)[-1]
        if cut:
            yield table.slice(0, cut)
        held, count = [table.slice(cut)], table.num_rows - cut
    if count:
        yield pa.concat_tables(held).combine_chunks()


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """First row of every run of equal keys."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)
