"""Jobs that turn the published CSV files (as raw lines) into typed tables.

Each job reads and decodes the lines of its files once and writes good rows
and quarantined lines in the same pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.text import LATIN1, UTF8, charset_column
from civicstat.operators.lines import (INCIDENTS, LAYOUTS, PAYMENTS, QUARANTINE, VOTES, amount_fields,
                                       classify_lines, read_lines, write_lines)
from civicstat.operators.versions import path_exists
from civicstat.session import fresh_dir, output_dir
from civicstat.tables import read_table

TABLE_NAMES = {INCIDENTS: "incidents", PAYMENTS: "payments", VOTES: "votes", QUARANTINE: "quarantine"}


def raw_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, source_dir, "raw_csv_lines"), read_table(spark, source_dir, "source_files")


def parse_datasets(spark: SparkSession, source_dir: str, datasets: tuple[str, ...], out_dir: str) -> None:
    """Write the good rows and the quarantine of some datasets' files; precinct rows by year."""
    lines, manifest = raw_inputs(spark, source_dir)
    write_lines(classify_lines(lines, manifest, datasets), datasets, out_dir, "ano" if INCIDENTS in datasets else None)


def parse_dataset(spark: SparkSession, source_dir: str, dataset: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or fresh_dir(output_dir(spark, f"parsed_{TABLE_NAMES[dataset]}", source_dir))
    parse_datasets(spark, source_dir, (dataset,), out_dir)
    return read_lines(spark, dataset, out_dir)


def parse_incident_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed monthly precinct rows from the published ';'-separated files."""
    return parse_dataset(spark, source_dir, INCIDENTS, out_dir)


def parse_payment_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed payment rows from the published files with decimal-comma amounts."""
    return parse_dataset(spark, source_dir, PAYMENTS, out_dir)


def parse_vote_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed vote tally rows from the published comma-separated UTF-8 files."""
    return parse_dataset(spark, source_dir, VOTES, out_dir)


def quarantine_bad_lines(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every data line of the three datasets' csv files that fails parsing, with the reason."""
    out_dir = out_dir or fresh_dir(output_dir(spark, "parsed_all", source_dir))
    parse_datasets(spark, source_dir, tuple(LAYOUTS), out_dir)
    return read_lines(spark, QUARANTINE, out_dir)


def parse_decimal_comma(spark: SparkSession, source_dir: str) -> DataFrame:
    """The amount text of every nine-field payment line and its lenient numeric value."""
    lines, manifest = raw_inputs(spark, source_dir)
    return amount_fields(classify_lines(lines, manifest, (PAYMENTS,)))


# The spellings of each charset that publishers are asked to use, in any case.
DECLARED_SPELLINGS = {LATIN1: ("latin 1", "latin1", "iso-8859-1"), UTF8: ("utf-8", "utf8")}


def audit_file_charsets(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The charset that each published file is really in, next to the declared one.

    A file is UTF-8 if all its lines are valid in it, Latin-1 if one is not,
    and ``ascii`` if it reads the same either way. The manifest with the
    charsets put right is written as a table.
    """
    out_dir = out_dir or fresh_dir(output_dir(spark, "manifest_charsets", source_dir))
    lines, manifest = raw_inputs(spark, source_dir)
    text = F.col("line").cast("string")
    valid = F.is_valid_utf8(text)
    # Only ASCII text has as many bytes as characters; invalid bytes have no sure length.
    plain = valid & (F.octet_length(text) == F.char_length(text))
    found = lines.groupBy("file_id").agg(F.count_if(~plain).alias("non_ascii_lines"), F.every(valid).alias("valid"))
    named = F.lower("charset")
    declared = F.when(named.isNull(), UTF8)
    for charset, spellings in DECLARED_SPELLINGS.items():
        declared = declared.when(named.isin(*spellings), charset)
    detected = F.when(F.col("non_ascii_lines") == 0, "ascii").when(F.col("valid"), UTF8).otherwise(LATIN1)
    audit = manifest.join(found, "file_id").select("file_id", "dataset", declared.alias("declared"),
                                                   detected.alias("detected"), "non_ascii_lines")
    audit = audit.withColumn("misdeclared", (F.col("detected") != "ascii") &
                             ~F.col("detected").eqNullSafe(F.col("declared")))
    audit.write.parquet(f"{out_dir}/audit")
    audit = spark.read.schema(audit.schema).parquet(f"{out_dir}/audit")
    wrong = audit.filter("misdeclared").select("file_id", "detected")
    (manifest.join(wrong, "file_id", "left").withColumn("charset", F.coalesce("detected", "charset"))
     .select(*manifest.columns).write.parquet(f"{out_dir}/source_files"))
    return audit


def manifest_routes(manifest: DataFrame) -> DataFrame:
    """Route each manifest file to a reader by its normalised format name.

    csv and excel files get a reader; any other format, null included, is
    'unsupported' and reported per file, never read. csv files also get a
    normalised charset (UTF-8 if none is declared, null if it is unknown) and
    separator (',' when null).
    """
    fmt = F.lower(F.trim(F.col("format")))
    is_csv = fmt == "csv"
    reader = F.when(fmt.isin("csv", "excel"), fmt)
    return manifest.select(
        "file_id", "dataset", reader.alias("reader"),
        F.when(is_csv, charset_column("charset")).alias("charset"),
        F.when(is_csv, F.coalesce(F.col("separator"), F.lit(","))).alias("separator"),
        F.when(reader.isNotNull(), "ok").otherwise("unsupported").alias("status"))


def load_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One route per manifest file: reader, charset, separator and status."""
    return manifest_routes(read_table(spark, source_dir, "source_files"))


LEDGER_SCHEMA = "file_id long, dataset string, status string, good long, bad long, load string"


def load_manifest_files(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every manifest file by its own route into per-dataset tables, resumably.

    csv files not yet in the ledger are parsed from their raw lines in one
    job; their rows go to a new load folder (three parsed tables and the
    quarantine, each partitioned by file_id) in one pass. Only then is each file
    appended to the ledger with its counts and load folder, so a rerun or a
    restart after a stop skips ledger files, and rows of a load that stopped
    before its ledger entry are never read (``manifest_tables`` reads only
    ledgered files). Excel files are 'skipped' (their bytes are not in the
    line table); other formats, and csv files of an unknown charset, are
    'unsupported', one error row per file.
    """
    out_dir = out_dir or output_dir(spark, "manifest_load", source_dir)
    lines, manifest = raw_inputs(spark, source_dir)
    routes = manifest_routes(manifest).withColumn("reader", F.when((F.col("reader") == "excel") | F.col("charset").isNotNull(), F.col("reader")))
    ledger_path = f"{out_dir}/_ledger"
    ledger = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) if path_exists(spark, ledger_path)
              else spark.createDataFrame([], LEDGER_SCHEMA))
    # A file whose lines have not arrived yet stays out of the ledger, and is looked at again next time.
    pending = (manifest.join(routes.filter(F.col("reader") == "csv").select("file_id"), "file_id", "left_semi")
               .join(lines.select("file_id").distinct(), "file_id", "left_semi")
               .join(ledger.select("file_id"), "file_id", "left_anti")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if pending.limit(1).count():
            load = fresh_dir(f"{out_dir}/loads")
            write_lines(classify_lines(lines, pending), tuple(LAYOUTS), load, "file_id")
            # Both columns are partitions, so only the files' row counts are read.
            written = spark.read.schema("outcome string, file_id long").parquet(load)
            counts = written.groupBy("file_id").agg(F.count_if(F.col("outcome") != QUARANTINE).alias("good"),
                                                    F.count_if(F.col("outcome") == QUARANTINE).alias("bad"))
            entries = (pending.select("file_id", "dataset").join(counts, "file_id", "left")
                       .select("file_id", "dataset", F.lit("loaded").alias("status"),
                               F.coalesce("good", F.lit(0)).cast("bigint").alias("good"),
                               F.coalesce("bad", F.lit(0)).cast("bigint").alias("bad"),
                               F.lit(load.rsplit("/", 1)[1]).alias("load")))
            entries.write.mode("append").parquet(ledger_path)
    finally:
        pending.unpersist()
    recorded = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path) if path_exists(spark, ledger_path) else ledger
    done = (recorded
            .groupBy("file_id").agg(F.first("status").alias("_status"), F.first("good").alias("_good"),
                                    F.first("bad").alias("_bad")))
    report = routes.join(done, "file_id", "left")
    status = (F.when(F.col("reader") == "csv", F.coalesce("_status", F.lit("empty")))
              .when(F.col("reader") == "excel", "skipped").otherwise("unsupported"))
    return report.select("file_id", "dataset", status.alias("status"),
                         F.coalesce(F.col("_good"), F.lit(0)).cast("bigint").alias("good"),
                         F.coalesce(F.col("_bad"), F.lit(0)).cast("bigint").alias("bad"))


def manifest_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The parsed tables and quarantine of every ledgered file of ``load_manifest_files``.

    Each file's rows are read from the load its ledger entry names. The
    list of loads (one per run that loaded files) is read on the driver to
    name the folders.
    """
    if not path_exists(spark, f"{out_dir}/_ledger"):
        raise ValueError(f"no manifest load has been recorded under {out_dir}")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{out_dir}/_ledger").filter(F.col("load").isNotNull())
    loads = sorted(r["load"] for r in ledger.select("load").distinct().collect())
    out = {}
    for outcome, name in TABLE_NAMES.items():
        parts = [read_lines(spark, outcome, f"{out_dir}/loads/{load}")
                 .join(ledger.filter(F.col("load") == load).select("file_id"), "file_id", "left_semi") for load in loads]
        out[name] = reduce(DataFrame.unionByName, parts)
    return out
