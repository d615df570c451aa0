"""Large arrays of counts, summed over all tasks without a row for each count."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICES = 64
SCHEMA = "slice int, counts binary"


def sliced(total: np.ndarray) -> pa.RecordBatch:
    """A task's counts in slices that are summed apart."""
    parts = np.array_split(np.minimum(total, 2**31 - 1).astype(np.int32), SLICES)
    return pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()),
                            "counts": pa.array([p.tobytes() for p in parts], pa.binary())})


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for key, counts in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
            part = np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
            totals[key] = totals[key] + part if key in totals else part
    yield pa.record_batch({"slice": pa.array(list(totals), pa.int32()),
                           "counts": pa.array([t.tobytes() for t in totals.values()], pa.binary())})


def summed(counted: DataFrame, size: int) -> np.ndarray:
    """The sum of all tasks' counts, an array of ``size``."""
    known = {row["slice"]: row["counts"] for row in counted.repartition("slice").mapInArrow(_add, SCHEMA).collect()}
    if not known:
        return np.zeros(size, np.int64)
    return np.concatenate([np.frombuffer(known[k], np.int64) for k in range(SLICES)])
