"""Parse published CSV files from their raw lines, setting bad lines aside.

Input is one row per physical line (file id, line number, bytes) and a
manifest naming each file's dataset, format, charset and separator. All the
work is Spark SQL: each line is decoded by its file's charset, loses one
trailing carriage return, is split on its file's separator outside double
quotes, and is checked against its dataset's layout. Line 1, blank lines and
repeats of a file's header are skipped; every other line is either good
(typed row) or bad (quarantined with a reason). Both kinds are written in one
pass over the lines.

The manifest and the per-file header lines have one row per file, so they
are broadcast after a size check and the line table is never shuffled by
file, which would put a large file in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.functions.numbers import (DECIMAL_PATTERN, DIGITS_PATTERN, INTEGER_PATTERN, comma_to_point,
                                         parse_decimal_comma)
from civicstat.functions.text import charset_column, decode_bytes, drop_trailing_cr, split_csv_fields
from civicstat.operators.relational import BROADCAST_MAX_ROWS
from civicstat.schemas import INCIDENT_LINE, PAYMENT_LINE, VOTE_LINE

INCIDENTS, PAYMENTS, VOTES = "ocorrencias", "pagamentos", "votacao"

LAYOUTS = {INCIDENTS: INCIDENT_LINE, PAYMENTS: PAYMENT_LINE, VOTES: VOTE_LINE}
FIELD_COUNTS = {d: len(s.fields) for d, s in LAYOUTS.items()}

QUARANTINE = "quarantine"
_PLACE = [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.LongType())]
#: What is written of the lines: typed rows of each dataset, and bad lines.
OUTCOMES = {d: T.StructType(_PLACE + layout.fields) for d, layout in LAYOUTS.items()} | {
    QUARANTINE: T.StructType(_PLACE + [T.StructField(c, T.StringType()) for c in ("dataset", "reason", "text")])}


def csv_files(manifest: DataFrame) -> DataFrame:
    """Manifest rows of csv files of a known dataset, with normalised charset and separator."""
    fmt = F.lower(F.trim(F.col("format")))
    return (manifest.filter((fmt == "csv") & F.col("dataset").isin(*LAYOUTS))
            .select("file_id", "dataset",
                    charset_column("charset").alias("charset"),
                    F.coalesce(F.col("separator"), F.lit(",")).alias("separator")))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _int_ok(f: Column, allow_na: bool) -> Column:
    missing = (f == "") | (f == "NA") if allow_na else (f == "")
    return missing | (f.rlike(INTEGER_PATTERN) & f.try_cast("bigint").isNotNull())


def _int_value(f: Column) -> Column:
    return F.when((f == "") | (f == "NA"), F.lit(None).cast("bigint")).otherwise(f.try_cast("bigint"))


def _values_ok(dataset: str) -> Column:
    layout = LAYOUTS[dataset]
    if dataset == PAYMENTS:
        amount = _field(8)
        amount_ok = (amount == "") | (amount == "NA") | comma_to_point(amount).rlike(DECIMAL_PATTERN)
        code = _field(3)
        code_ok = code.rlike(DIGITS_PATTERN) & code.try_cast("bigint").isNotNull()
        return amount_ok & code_ok
    ok = F.lit(True)
    for i, field in enumerate(layout.fields):
        if field.dataType.typeName() == "long":
            ok = ok & _int_ok(_field(i), allow_na=dataset == INCIDENTS)
    return ok


def classify_lines(lines: DataFrame, manifest: DataFrame, datasets: tuple[str, ...] = tuple(LAYOUTS),
                   broadcast_files: bool | None = None) -> DataFrame:
    """One row per data line of the chosen datasets' csv files with its outcome.

    Columns: file_id, line_no, dataset, text, fields, status ('good' or 'bad') and reason ('field_count' or 'bad_value' for bad lines, and
    'unknown_charset' for those of a file whose charset can't be told).
    ``broadcast_files`` says whether the manifest is known to be small; by
    default its size is checked here.
    """
    files = csv_files(manifest).filter(F.col("dataset").isin(*datasets))
    small = broadcast_files if broadcast_files is not None else (
        files.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS)
    pick = F.broadcast if small else (lambda d: d)
    decoded = (lines.join(pick(files), "file_id")
               .withColumn("text", drop_trailing_cr(decode_bytes("line", "charset"))))
    headers = decoded.filter(F.col("line_no") == 1).select("file_id", F.col("text").alias("_header"))
    with_header = decoded.join(pick(headers), "file_id", "left")
    count = F.size("fields")
    expected = F.col("dataset")
    expected_count = F.when(expected == INCIDENTS, FIELD_COUNTS[INCIDENTS]) \
        .when(expected == PAYMENTS, FIELD_COUNTS[PAYMENTS]).otherwise(FIELD_COUNTS[VOTES])
    values_ok = (F.when(expected == INCIDENTS, _values_ok(INCIDENTS))
                 .when(expected == PAYMENTS, _values_ok(PAYMENTS))
                 .otherwise(_values_ok(VOTES)))
    skip = ((F.col("line_no") == 1) | (F.trim(F.col("text")) == "") |
            F.col("text").eqNullSafe(F.col("_header")))
    unknown = F.col("charset").isNull()
    # Skipped lines go before any line is split; a filter on the outcome would repeat the split for every field.
    return (with_header.filter(~F.coalesce(skip, F.lit(False)))
            .withColumn("fields", split_csv_fields("text", F.col("separator")))
            .withColumn("status", F.when(unknown | (count != expected_count), "bad")
                        .when(values_ok, "good").otherwise("bad"))
            .withColumn("reason", F.when(F.col("status") != "bad", F.lit(None).cast("string"))
                        .when(unknown, "unknown_charset").when(count != expected_count, "field_count").otherwise("bad_value"))
            .select("file_id", "line_no", "dataset", "text", "fields", "status", "reason"))


def _typed_values(dataset: str) -> list[Column]:
    """The fields of a good line in its dataset's types; null on all other lines."""
    mine = (F.col("status") == "good") & (F.col("dataset") == dataset)
    cols = []
    for i, field in enumerate(LAYOUTS[dataset].fields):
        f = _field(i)
        if dataset == PAYMENTS and field.name == "valor_parcela":
            value = F.when((f == "") | (f == "NA"), F.lit(None).cast("double")) \
                .otherwise(comma_to_point(f).try_cast("double"))
        elif field.dataType.typeName() == "long":
            value = _int_value(f)
        else:
            value = f
        cols.append(F.when(mine, value).cast(field.dataType).alias(field.name))
    return cols


def write_lines(classified: DataFrame, datasets: Sequence[str], out_dir: str, partition_by: str | None = None) -> None:
    """Write good lines, typed, and bad lines with their reason in one pass.

    Each line goes to the ``outcome`` partition of its dataset or of the
    quarantine, and there to that of ``partition_by``, if given. Columns of
    other datasets are null in a partition and take no room. ``read_lines``
    reads one outcome.
    """
    good = F.col("status") == "good"
    rows = classified.select(
        "file_id", "line_no", *[value for d in datasets for value in _typed_values(d)], "dataset", "reason",
        F.when(~good, F.col("text")).alias("text"), F.when(good, F.col("dataset")).otherwise(QUARANTINE).alias("outcome"))
    parts = ["outcome", partition_by] if partition_by else ["outcome"]
    if partition_by:
        # Each partition gets a few files instead of one from every task; AQE splits a large one.
        rows = rows.hint("rebalance", *parts)
    rows.write.partitionBy(*parts).parquet(out_dir)


def read_lines(spark: SparkSession, outcome: str, *folders: str, base: str | None = None) -> DataFrame:
    """The typed rows of a dataset, or the quarantine, from folders of ``write_lines``.

    Several folders are partitions of ``base``.
    """
    schema = OUTCOMES[outcome]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(T.StructType([*schema.fields, T.StructField("outcome", T.StringType())]))
    if base:
        reader = reader.option("basePath", base)
    return reader.parquet(*folders).filter(F.col("outcome") == outcome).select(*schema.names)


def amount_fields(classified: DataFrame) -> DataFrame:
    """The amount field of every payment data line with exactly nine fields, parsed leniently."""
    rows = classified.filter((F.col("dataset") == PAYMENTS) &
                             (F.size("fields") == FIELD_COUNTS[PAYMENTS]))
    return rows.select("file_id", "line_no", _field(8).alias("amount_text"),
                       parse_decimal_comma(_field(8)).alias("amount"))
