"""Columns with a single value stay constant however their rows are spread and merged."""

import pytest
from pyspark.sql import functions as F

from civicstat.functions.stats import ols_slope, pearson
from civicstat.operators.bootstrap import bootstrap_pearson_interval
from civicstat.operators.regression import r2_holdout, scaler_fit
from civicstat.plans.ingest import load_manifest_files, manifest_tables
from civicstat.functions.numbers import parse_decimal_comma, parse_integer


def test_constant_side_over_many_partitions(spark):
    setting = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for n in range(5, 46, 2):
            rows = (spark.range(n * n).repartition(7, F.expr(f"id % {n} % 5"))
                    .select(F.lit(0.1).alias("x"), (F.col("id") % 17).cast("double").alias("y"), F.lit(0.5).alias("p")))
            row = rows.agg(pearson("x", "y").alias("r"), pearson("y", "x").alias("q"), ols_slope("x", "y").alias("slope")).first()
            assert (row["r"], row["q"], row["slope"]) == (None, None, 0.0)
            assert scaler_fit(rows, "x").first()["scale"] == 1.0
            assert r2_holdout(rows, "x", "p").first()["r2"] == 0.0
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", setting)


def test_no_usable_replicate_counts_zero(spark):
    rows = spark.createDataFrame([(k, 5, k) for k in range(6)], "k long, x long, y long")
    found = bootstrap_pearson_interval(rows, "k", "x", "y", replicates=5).first()
    assert (found["r"], found["replicates"], found["lower"]) == (None, 0, None)


@pytest.mark.parametrize("text", ["600,50\r", "600,50\u0085", "600,50\n"])
def test_numbers_end_with_their_text(spark, text):
    row = spark.createDataFrame([(text, text[:3] + text[-1])], "a string, i string").select(
        parse_decimal_comma("a"), parse_integer("i")).first()
    assert tuple(row) == (None, None)


def test_manifest_file_whose_lines_come_late(spark, workdir):
    """Made-up files: one has lines at first, the other gets them before the second load."""
    from datetime import datetime

    from civicstat.schemas import RAW_CSV_LINES, SOURCE_FILES
    when = datetime(2026, 1, 1)
    files = [(1, "votacao", "https://example.org/a.csv", "csv", ",", "utf-8", when),
             (2, "ocorrencias", "https://example.org/b.csv", "csv", ";", "utf-8", when)]
    names = [f.name for f in SOURCE_FILES]
    assert names[:2] == ["file_id", "dataset"]
    spark.createDataFrame(files, "file_id long, dataset string, url string, format string, separator string, charset string, "
                          "published_at timestamp").write.parquet(f"{workdir}/one/source_files.parquet")
    spark.createDataFrame(files, "file_id long, dataset string, url string, format string, separator string, charset string, "
                          "published_at timestamp").write.parquet(f"{workdir}/two/source_files.parquet")
    first, late = [(1, 1, b"x,y"), (1, 2, b"bad")], [(2, 1, b"x;y"), (2, 2, b"bad")]
    spark.createDataFrame(first, RAW_CSV_LINES).write.parquet(f"{workdir}/one/raw_csv_lines.parquet")
    spark.createDataFrame(first + late, RAW_CSV_LINES).write.parquet(f"{workdir}/two/raw_csv_lines.parquet")
    out = f"{workdir}/out"
    status = lambda folder: {r["file_id"]: r["status"] for r in load_manifest_files(spark, f"{workdir}/{folder}", out).collect()}
    assert status("one") == {1: "loaded", 2: "empty"}
    assert status("two") == {1: "loaded", 2: "loaded"}
    tables = manifest_tables(spark, out)
    assert {r["file_id"] for r in tables["quarantine"].collect()} == {1, 2}
    assert dict(tables["quarantine"].dtypes)["file_id"] == "bigint"
    assert all(table.count() == 0 for name, table in tables.items() if name != "quarantine")
