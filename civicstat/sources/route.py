"""Read published files by their format name, as a loader of published data does.

``csv`` goes to the CSV reader with the given separator and charset (types
inferred and widened unless a schema is given), ``excel`` to the workbook
reader (first sheet, first row as header), ``parquet`` to Parquet. Format
names are trimmed and lower-cased; any other name is a ``ValueError``, never
a silent empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicstat.sources.excel import read_workbooks
from civicstat.sources.fetch import fetch_files
from civicstat.sources.files import read_csv, read_parquet

# Addresses that are fetched. Spark reads all others, such as hdfs:// or s3a://, by itself.
URL_STARTS = ("http://", "https://", "ftp://", "file://")
FORMATS = ("csv", "excel", "parquet")


def normalise_format(name: str | None) -> str:
    key = (name or "").strip().lower()
    if key not in FORMATS:
        raise ValueError(f"unsupported format {name!r}; expected one of {', '.join(FORMATS)}")
    return key


def load_file(spark: SparkSession, path: str | Sequence[str], fmt: str, separator: str = ";",
              charset: str | None = "utf-8", schema: T.StructType | None = None,
              null_token: str | None = "NA") -> DataFrame:
    """Read files, folders or URLs by their format name.

    URLs are fetched to the shared folder first, and one that can't be read
    fails the job. Without a schema, names come from the header and types
    from all files together.
    """
    kind = normalise_format(fmt)
    paths = [path] if isinstance(path, str) else list(path)
    if all(p.lower().startswith(URL_STARTS) for p in paths):
        paths = [fetch_files(spark, paths)]
    if kind == "csv":
        return read_csv(spark, paths, charset=charset, separator=separator, schema=schema, null_token=null_token)
    if kind == "excel":
        return read_workbooks(spark, paths, schema)
    return read_parquet(spark, paths, schema)
