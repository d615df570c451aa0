"""Charset names, byte decoding and CSV field splitting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN1 = "iso-8859-1"
UTF8 = "utf-8"

# Spellings of the two charsets found in published manifests (compared lower-cased and trimmed).
LATIN1_SPELLINGS = ("latin 1", "latin1", "latin-1", "iso-8859-1", "iso8859-1", "iso_8859_1")
UTF8_SPELLINGS = ("utf-8", "utf8")


def normalise_charset_name(name: str | None) -> str:
    """Python-side charset normalisation for reader options; unknown names raise."""
    if name is None:
        return UTF8
    key = name.strip().lower()
    if key in LATIN1_SPELLINGS:
        return LATIN1
    if key in UTF8_SPELLINGS:
        return UTF8
    raise ValueError(f"unsupported charset {name!r}")


def charset_column(name: str | Column) -> Column:
    """Normalised charset of a manifest column: Latin-1 or UTF-8 spellings, null is UTF-8.

    Other spellings give null, which callers treat as unsupported.
    """
    key = F.lower(F.trim(F.col(name) if isinstance(name, str) else name))
    return (F.when(key.isNull(), F.lit(UTF8))
            .when(key.isin(*LATIN1_SPELLINGS), F.lit(LATIN1))
            .when(key.isin(*UTF8_SPELLINGS), F.lit(UTF8)))


def decode_bytes(data: str | Column, charset: str | Column) -> Column:
    """Decode binary text by a normalised charset column.

    Latin-1 maps every byte; UTF-8 replaces each invalid sequence with U+FFFD.
    """
    b = F.col(data) if isinstance(data, str) else data
    cs = F.col(charset) if isinstance(charset, str) else charset
    return (F.when(cs == LATIN1, F.decode(b, "ISO-8859-1"))
            .otherwise(F.make_valid_utf8(b.cast("string"))))


def drop_trailing_cr(text: str | Column) -> Column:
    """Remove one carriage return at the end of a line."""
    t = F.col(text) if isinstance(text, str) else text
    # \z is the very end of the text; $ would also match before a final line terminator.
    return F.regexp_replace(t, r"\r\z", "")


def split_csv_fields(text: str | Column, separator: str | Column) -> Column:
    """Split a CSV line into unquoted fields.

    A separator splits only outside double quotes; a field wrapped in quotes
    loses them and each doubled quote inside stands for one. The separator may
    be a column, so each file keeps its own (a string is a literal separator).
    Trailing empty fields are kept.
    """
    t = F.col(text) if isinstance(text, str) else text
    sep = F.lit(separator) if isinstance(separator, str) else separator
    # Split at a separator followed by an even number of quotes up to the end of the line.
    # That look-ahead rescans the rest of the line at each separator, so lines without
    # any quote take a plain literal split instead.
    quoted = F.concat(F.lit(r"\Q"), sep, F.lit(r'\E(?=(?:[^"]*"[^"]*")*[^"]*\z)'))
    literal = F.concat(F.lit(r"\Q"), sep, F.lit(r"\E"))
    parts = F.when(F.instr(t, '"') == 0, F.split(t, literal, -1)).otherwise(F.split(t, quoted, -1))
    return F.transform(
        parts,
        lambda f: F.when(
            f.rlike(r'^"(?s:.*)"\z') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
