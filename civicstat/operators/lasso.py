"""Lasso regression from sums of products, which Spark works out in one aggregation.

A group of rows is summed up by its moments: the products of all columns, a
constant first and the target last, summed over its rows. Moments of groups
add up, and tell the squared error of any linear prediction, so one pass over
the data is enough for all penalties and folds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SWEEPS, TOLERANCE = 100_000, 1e-9


def moments(rows: DataFrame, group: str, columns: Sequence[str]) -> dict[int, np.ndarray]:
    """The moments of each group; the groups must be few, as they are gathered on Spark's driver."""
    every = [F.lit(1.0), *(F.col(c).cast("double") for c in columns)]
    upper = np.triu_indices(len(every))
    sums = [F.sum(every[i] * every[j]) for i, j in zip(*upper, strict=True)]
    found = {}
    for row in rows.groupBy(group).agg(F.array(*sums)).collect():
        found[row[0]] = np.zeros((len(every), len(every)))
        found[row[0]][upper] = row[1]
        found[row[0]] += np.triu(found[row[0]], 1).T
    return found


def covariances(sums: np.ndarray) -> np.ndarray:
    """Covariances of the columns and the target."""
    means = sums[0, 1:] / sums[0, 0]
    return sums[1:, 1:] / sums[0, 0] - np.outer(means, means)


def lasso(cov: np.ndarray, penalty: float, start: np.ndarray | None = None) -> np.ndarray:
    """Coefficients that minimise half the mean squared error plus ``penalty`` times their absolute sum.

    Takes one coefficient after the other. Once it is clear which of them stay
    and with which sign, those are solved for exactly; the others are exactly 0.
    """
    own, target = cov[:-1, :-1], cov[:-1, -1]
    b = np.zeros(len(target)) if start is None else start.copy()
    usable = np.flatnonzero(np.diag(own) > TOLERANCE)
    for sweep in range(SWEEPS):
        before = b.copy()
        for k in usable:
            rest = target[k] - own[k] @ b + own[k, k] * b[k]
            b[k] = np.sign(rest) * max(abs(rest) - penalty, 0) / own[k, k]
        kept = np.flatnonzero(b)
        if sweep % 10 == 0 and len(kept):
            exact = np.zeros_like(b)
            exact[kept] = np.linalg.lstsq(own[np.ix_(kept, kept)], target[kept] - penalty * np.sign(b[kept]), rcond=None)[0]
            slack = penalty + TOLERANCE * np.abs(target).max() - np.abs(target - own @ exact)
            if (np.sign(exact) == np.sign(b)).all() and (slack >= 0).all():
                return exact
        if np.array_equal(b, before):
            break
    return b


def with_intercept(sums: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """The coefficients after their free intercept."""
    means = sums[0, 1:] / sums[0, 0]
    return np.append(means[-1] - coefficients @ means[:-1], coefficients)


def squared_error(sums: np.ndarray, model: np.ndarray) -> float:
    """Summed squared error of a model, intercept first, over the rows of the moments."""
    weights = np.append(-model, 1.0)
    return max(0.0, float(weights @ sums @ weights))
