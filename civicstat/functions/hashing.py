"""Repeatable pseudo-random keys and bootstrap weights built from MD5.

A row's order in a split and its bootstrap weight depend only on a seed and
its key, never on partitioning or row order, so results are repeatable on any
cluster and in any SQL engine that has MD5.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int | Column, *parts: str | Column) -> Column:
    """Lower-case hex MD5 of ``seed:part1:part2...`` with integers in decimal."""
    pieces: list[Column] = [F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string")]
    for p in parts:
        pieces.append(F.lit(":"))
        pieces.append((F.col(p) if isinstance(p, str) else p).cast("string"))
    return F.md5(F.concat(*pieces))


def hex_prefix_value(hex_text: Column, digits: int) -> Column:
    """The first ``digits`` hex digits of a hash as a non-negative long."""
    return F.conv(F.substring(hex_text, 1, digits), 16, 10).cast("bigint")


def poisson1_thresholds(max_weight: int = 8) -> list[int]:
    """floor(2^32 * P(Poisson(1) <= w)) for w = 0 .. max_weight - 1."""
    out, cdf, term = [], 0.0, math.exp(-1.0)
    for w in range(max_weight):
        if w > 0:
            term /= w
        cdf += term
        out.append(math.floor(2 ** 32 * cdf))
    return out


def poisson1_weight(h32: Column, max_weight: int = 8) -> Column:
    """Poisson(1) bootstrap weight from a uniform 32-bit integer.

    The weight is the smallest w with h < floor(2^32 * CDF(w)), else max_weight.
    """
    expr = None
    for w, bound in enumerate(poisson1_thresholds(max_weight)):
        expr = F.when(h32 < bound, F.lit(w)) if expr is None else expr.when(h32 < bound, F.lit(w))
    return expr.otherwise(F.lit(max_weight)).cast("bigint")
