"""Secrets in texts: known patterns, and strings that look as random as a key.

Random strings are told from words by a battery of tests on the alphabet that
a string seems to use. Random keys have all p-values equally often; names and
paths mostly have small ones, the more so the longer they are. How often they
reach larger ones is measured on a reference of ordinary names, and the p-value
asked of a string of some length keeps false finds below a chosen share. The
reference is fixed, so a string is judged alike in every text and corpus.
"""

from __future__ import annotations

import builtins
import errno
import inspect
import os
import re
import signal
import socket
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from math import erfc, exp, log, sqrt
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.llm.storage import documents_only
from civicstat.llm.words import split_words, text_runs
from civicstat.session import ship_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
PART = re.compile(r"[^/]{20,}")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
#: Kinds of finds in the order of those that start together.
KINDS = ("assign", "access", "hex", "random")
LEAST_LENGTH = 20
#: First lengths of the bands that have a p-value of their own.
BANDS = (20, 23, 26, 32, 40, 56)
#: Largest share of false ones among the random strings that are found, if one long string in ``ORDINARY + 1`` is a key.
FALSE_FINDS, ORDINARY = 0.05, 4
REFERENCE_NAMES = 1_500
#: Encodings from the smallest alphabet to the largest.
ALPHABETS = tuple({c: k for k, c in enumerate(letters)} for letters in (
    digits, digits + "abcdef", digits + "ABCDEF", ascii_uppercase + "234567", digits + ascii_lowercase,
    digits + ascii_uppercase, *(ascii_uppercase + ascii_lowercase + digits + others for others in ("", "+/", "-_", "+/-_="))))
#: Kinds of characters; random strings change between them far more often than names made of words.
CHARACTER_KINDS = {c: k for k, letters in enumerate((ascii_lowercase, ascii_uppercase, digits)) for c in letters}

_LONG_BYTES = np.zeros(256, bool)
_LONG_BYTES[list((ascii_lowercase + ascii_uppercase + digits + "+/_=-").encode())] = True


def randomness(value: str) -> float:
    """How well a string fits independent uniform draws from its encoding's alphabet: a p-value.

    Combines a chi-squared test of uniform characters, the number of runs
    above and below the middle, and the correlation of neighbours. Neighbours
    of one kind (small, capital, digit, other) are tested apart, as too many
    of them alone give away a name that joins words.
    """
    value = value.rstrip("=") or value  # Base64 is padded
    alphabet = next(a for a in ALPHABETS if all(c in a for c in value))
    x = np.array([alphabet[c] for c in value], float)
    n, size = len(x), len(alphabet)
    expected = n / size
    chi = (((np.bincount(x.astype(int), minlength=size) - expected) ** 2) / expected).sum()
    uniform = erfc(max(0.0, (chi - (size - 1)) / sqrt(2 * (size - 1) * (n - 1) / n)) / sqrt(2))
    high = x >= size / 2
    ups = int(high.sum())
    if 0 < ups < n:
        mean = 1 + 2 * ups * (n - ups) / n
        spread = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        runs = erfc(abs(1 + (high[1:] != high[:-1]).sum() - mean) / spread / sqrt(2))
    else:
        runs = 2.0 ** (1 - n)
    centred = x - (size - 1) / 2
    serial = (centred[1:] * centred[:-1]).sum() / ((size * size - 1) / 12) / sqrt(n - 1)
    total = -sum(log(max(p, 1e-300)) for p in (uniform, runs, erfc(abs(serial) / sqrt(2))))
    fisher = exp(-total) * (1 + total + total * total / 2)
    kinds = [CHARACTER_KINDS.get(c, 3) for c in value]
    alike = sum((np.bincount([CHARACTER_KINDS.get(c, 3) for c in alphabet]) / size) ** 2)
    more = sum(a == b for a, b in zip(kinds, kinds[1:])) - alike * (n - 1)
    joined = erfc(more / sqrt(2 * (n - 1) * alike * (1 - alike))) / 2 if alike < 1 else 1.0
    return min(1.0, 2 * min(fisher, joined))


def _is_plain(value: str) -> bool:
    """Words: letters in one case, a capital first at most."""
    return value.isalpha() and (value[1:].islower() or value.isupper())


def score(value: str) -> float:
    """The p-value of a string, or of what is left without its dashes if that is larger; 0 for plain words."""
    forms = {value, value.replace("-", "")} if "-" in value.strip("-") else {value}
    return max((randomness(form) for form in forms if len(form) >= LEAST_LENGTH and not _is_plain(form)), default=0.0)


def ordinary_names(least: int, most: int, count: int, seed: int = 5) -> list[str]:
    """Made-up names and paths of some length, joined from the words in names of Python's standard library."""
    names = " ".join(name for module in (builtins, errno, inspect, os, signal, socket) for name in dir(module))
    words, rng, found = sorted({w.lower() for w in re.findall("[A-Z]?[a-z]{2,}|[A-Z]{3,}", names)}), Random(seed), []
    styles = (lambda w: w[0] + "".join(x.title() for x in w[1:]), lambda w: "".join(x.title() for x in w), "_".join, "-".join, "/".join,
              lambda w: "_".join(w).upper(), lambda w: "/".join(w[:2]) + "-".join(("", *w[2:])))
    while len(found) < count:
        parts = [rng.choice(words) for _ in range(rng.randint(2, most // 5 + 1))]
        if rng.random() < 0.3:
            parts.insert(rng.randint(1, len(parts)), rng.choice((str(rng.randint(0, 99)), str(rng.randint(1990, 2030)), f"v{rng.randint(1, 9)}")))
        name = rng.choice(styles)(parts)
        if least <= len(name) < most:
            found.append(name)
    return found


@cache
def least_scores() -> tuple[float, ...]:
    """The score from which strings of each band count as random.

    At a score of t, a share 1 - t of keys is found. With the share of ordinary
    names that reach it, this gives the expected share of false finds.
    """
    levels = []
    for least, most in zip(BANDS, (*BANDS[1:], 2 * BANDS[-1]), strict=True):
        scores = np.sort([score(name) for name in ordinary_names(least, most, REFERENCE_NAMES)])
        asked = np.geomspace(1e-4, 0.5, 200)
        false = ORDINARY * (len(scores) - np.searchsorted(scores, asked) + 1) / (len(scores) + 1)
        kept = np.flatnonzero(false <= FALSE_FINDS * (false + 1 - asked))
        levels.append(float(asked[kept[0]] if len(kept) else 0.5))
    return tuple(levels)


def _candidates(rows, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, str | None]]:
    """Documents that can hold any find, with their text; others come without."""
    starts, ends = split_words(offsets, data, _LONG_BYTES)
    long = np.zeros(rows.num_rows, bool)
    long[np.searchsorted(offsets, starts[ends - starts >= LEAST_LENGTH], side="right") - 1] = True
    for d in range(rows.num_rows):
        raw = data[offsets[d] : offsets[d + 1]].tobytes()
        lowered = raw.lower()
        yield d, raw.decode() if long[d] or any(name in lowered for name in NAMES) else None


def find_secrets(text: str, levels: tuple[float, ...] | None = None) -> list[tuple[int, str, int]]:
    """Start, kind and end of every find; random strings only where no pattern has matched.

    ``levels`` are the least scores of random strings by length, those of ``least_scores`` by default.
    """
    levels = levels or least_scores()
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    starts, ends = [], []  # of the text that patterns cover, in order and without overlaps
    for a, _, b in sorted(found):
        if ends and a <= ends[-1]:
            ends[-1] = max(b, ends[-1])
        else:
            starts.append(a)
            ends.append(b)

    def is_random(start: int, end: int) -> bool:
        near = bisect_right(ends, start)
        free = near == len(ends) or starts[near] >= end
        return free and score(text[start:end]) >= levels[bisect_right(BANDS, end - start) - 1]

    for m in LONG.finditer(text):
        if is_random(*m.span()):
            found.append((m.start(), "random", m.end()))
        elif "/" in m[0]:  # a path, of which a part may be a key
            parts = (p.span() for p in PART.finditer(text, *m.span()))
            found += [(a, "random", b) for a, b in parts if is_random(a, b)]
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[1])))


def _scan(levels: tuple[float, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets, data in text_runs(batches):
            found = [[{"kind": k, "start": a, "end": b} for a, k, b in find_secrets(text, levels)] if text else []
                     for _, text in _candidates(rows, offsets, data)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"doc_id": rows["doc_id"], "finds": pa.array(found, kind)})
    return run


def scan_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``finds`` (kind, start and end in characters) of every document.

    Kinds are ``assign`` (a password, secret, token or key given a value),
    ``access`` (access key ids), ``hex`` (24 or more lower-case hex digits)
    and ``random`` (other strings of 20 or more characters that look random).
    A null text has no finds.
    """
    ship_package(spark)
    docs = documents_only(docs, "doc_id", "text")
    return docs.mapInArrow(_scan(least_scores()),
                           "doc_id bigint, finds array<struct<kind: string, start: bigint, end: bigint>>")


def redact(text: str, finds: list[tuple[int, str, int]], mark: str = "[secret]") -> str:
    """The text with each find, or run of finds that overlap, replaced by a mark."""
    parts, upto = [], 0
    for start, _, end in finds:
        if start >= upto:
            parts += [text[upto:start], mark]
        upto = max(upto, end)
    return "".join((*parts, text[upto:]))


def redact_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The same documents with secrets replaced by ``[secret]`` in ``text``, and ``n_chars`` to match if there is one."""
    ship_package(spark)
    levels = least_scores()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets, data in text_runs(batches):
            clean, changed = rows["text"].to_pylist(), False
            for d, text in _candidates(rows, offsets, data):
                finds = find_secrets(text, levels) if text else []
                if finds:
                    clean[d], changed = redact(text, finds), True
            if changed:
                rows = rows.set_column(rows.schema.get_field_index("text"), rows.schema.field("text"), pa.array(clean, rows["text"].type))
            yield rows

    cleaned = docs.mapInArrow(run, docs.schema)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
