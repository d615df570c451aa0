"""Number parsing and report formatting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional point and digits.
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_to_point(text: str | Column) -> Column:
    """Replace every decimal comma by a point; dots are never removed."""
    return F.regexp_replace(_col(text), ",", ".")


def parse_decimal_comma(text: str | Column, strict: bool = False) -> Column:
    """Read text such as ``600,50`` as 600.5.

    Thousands dots are not understood: ``1.250,00`` does not parse. Lenient
    mode (the default) gives null for text that does not parse, including
    empty text and ``NA``; strict mode raises on such text instead.
    """
    normalised = comma_to_point(text)
    if strict:
        return normalised.cast("double")
    return F.when(normalised.rlike(DECIMAL_PATTERN), normalised.try_cast("double"))


def parse_integer(text: str | Column) -> Column:
    """Text of an optional minus sign and digits as a long; null otherwise."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def format_locale(value: str | Column, places: int = 2) -> Column:
    """Render a number with a decimal comma and dot thousands separators.

    ``format_number`` rounds half to even at ``places`` decimals and groups
    thousands with commas; swapping the two marks gives ``1.234.567,89``.
    Null stays null.
    """
    rendered = F.format_number(_col(value), places)
    return F.translate(rendered, ",.", ".,")
