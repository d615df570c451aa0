"""Words of whole texts as 64-bit hashes, computed on UTF-8 bytes for many documents at once.

Every separator is an ASCII byte, and UTF-8 uses no ASCII byte inside other
characters, so cutting bytes gives the same words as cutting characters.
Letters A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000
BLOCK_ROWS = 2_000

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words between white space: all but the space and 0x09-0x0D.
SPACED = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: Bytes of plain words: digits, letters and everything outside ASCII.
PLAIN = ((LOWER >= 97) & (LOWER <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = np.asarray(values, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mix(LOWER.astype(np.uint64) + np.uint64(_BASE))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, kept between blocks."""
    global _powers
    if len(_powers[0]) < length:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(max(length, BLOCK_BYTES + 1), base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        if length > BLOCK_BYTES + 1:
            return tables[0], tables[1]
        _powers = (tables[0], tables[1])
    return _powers


@dataclass
class Words:
    """Words of a run of documents; ``first[d]:first[d + 1]`` are those of document ``d``."""

    rows: pa.RecordBatch
    first: np.ndarray
    doc: np.ndarray
    hashes: np.ndarray


def text_runs(batches: Iterator[pa.RecordBatch], column: str = "text",
              block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of whole documents of limited total length: rows, byte offsets and bytes; null is empty."""
    for batch in batches:
        text = pc.fill_null(batch.column(column), "")
        if isinstance(text, pa.ChunkedArray):
            text = text.combine_chunks()
        wide = np.int64 if pa.types.is_large_string(text.type) else np.int32
        _, offsets, data = text.buffers()
        if not len(text):
            continue
        offsets = np.frombuffer(offsets, wide)[text.offset : text.offset + len(text) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(text):
            stop = int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), start + BLOCK_ROWS, len(text))
            yield (batch.slice(start, stop - start), offsets[start : stop + 1] - offsets[start],
                   data[offsets[start] : offsets[stop]])
            start = stop


def split_words(offsets: np.ndarray, data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes, never across two documents."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first], ends[last] = inside[first], inside[last]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def hash_words(batches: Iterator[pa.RecordBatch], word_bytes: np.ndarray, column: str = "text",
               block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """Hash every word of whole texts, a run of documents at a time."""
    for rows, offsets, data in text_runs(batches, column, block_bytes):
        starts, ends = split_words(offsets, data, word_bytes)
        power, inverse = _power_tables(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(CODES[data] * power[: len(data)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * inverse[starts])
        first = np.searchsorted(starts, offsets)
        yield Words(rows, first, np.repeat(np.arange(rows.num_rows), np.diff(first)), hashes)
