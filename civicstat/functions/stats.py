"""Aggregate expressions for correlation and least squares.

Spark's ``corr`` raises a division by zero on a constant column under ANSI
mode, so Pearson's r is built from the ``regr_*`` central moments: it is null
for fewer than two complete pairs or a constant side. A side is constant when
its minimum equals its maximum. Its moments don't tell, as merging partial
averages leaves rounding errors in them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def varies(value: str | Column, other: str | Column | None = None) -> Column:
    """Whether a column has different values, over the rows where ``other`` is known too."""
    value = _col(value)
    if other is not None:
        value = F.when(_col(other).isNotNull(), value)
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson's r over rows where both x and y are non-null; null if undefined."""
    x, y = _col(x), _col(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(varies(x, y) & varies(y, x), r)


def pair_count(x: str | Column, y: str | Column) -> Column:
    """Number of rows where both x and y are non-null."""
    return F.regr_count(_col(y), _col(x))


def ols_slope(x: str | Column, y: str | Column) -> Column:
    """Least-squares slope of y on x; 0 when x is constant over the pairs."""
    x, y = _col(x), _col(y)
    return F.when(varies(x, y), F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))).otherwise(F.lit(0.0))


def ols_intercept(x: str | Column, y: str | Column) -> Column:
    """Intercept matching ``ols_slope``: mean y minus slope times mean x, over the pairs."""
    x, y = _col(x), _col(y)
    return F.regr_avgy(y, x) - ols_slope(x, y) * F.regr_avgx(y, x)


def exact_sum_to_cent(c: str | Column) -> Column:
    """Sum of money exactly to the cent, as a double; 0 when every value is null.

    Each amount is rounded to cents as DECIMAL(18,2) so the total does not
    depend on the order in which partial sums merge.
    """
    total = F.sum(_col(c).cast("decimal(18,2)"))
    return F.coalesce(total, F.lit(0).cast("decimal(28,2)")).cast("double")


def sum_or_zero(c: str | Column) -> Column:
    """Sum of the non-null values; 0 when all are null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast("bigint"))
