"""Jobs over welfare payments: totals by state, municipality and month, distinct
beneficiaries, amount percentiles, validation and deduplication.

Money is summed exactly to the cent. The hot municipality (about a tenth of
all rows) and the largest state are handled by partial aggregation before
every shuffle; distinct counts are planned by Spark as an aggregation on
(group, beneficiary) first, which spreads a hot group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.functions.numbers import format_locale
from civicstat.functions.stats import exact_sum_to_cent
from civicstat.operators.percentile import exact_percentiles
from civicstat.operators.relational import broadcast_if_small, rank_totals, spread_by, sum_by, top_per_group
from civicstat.operators.validate import STATE_CODES, normalise_state, write_validated
from civicstat.session import fresh_dir, output_dir
from civicstat.tables import read_table

AMOUNT, STATE, TOWN, BENEFICIARY = "valor_parcela", "uf", "codigo_municipio_siafi", "nis_favorecido"
PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_NAMES = ("p50", "p90", "p99")


def payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "benefit_payments")


def scan_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed payment table with its stored schema, every row and column."""
    return payments(spark, source_dir)


def state_totals(rows: DataFrame) -> DataFrame:
    """Total payments per exact state code (null and ' sp' are groups of their own)."""
    return sum_by(rows.select(STATE, AMOUNT), [STATE], [AMOUNT], money=True)


def sum_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total welfare payments per state code."""
    return state_totals(payments(spark, source_dir))


def rank_totals_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """States ranked by total payments, largest first, before any join with votes."""
    return rank_totals(state_totals(payments(spark, source_dir)), AMOUNT, STATE)


def format_locale_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """State payment totals rendered as report text such as 1.234.567,89."""
    totals = state_totals(payments(spark, source_dir))
    return totals.withColumn("total_text", format_locale(AMOUNT, 2))


def municipality_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(TOWN).agg(
        exact_sum_to_cent(AMOUNT).alias("total"),
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.countDistinct(BENEFICIARY).cast("bigint").alias("beneficiaries"),
    )


def benefit_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, payment count and distinct beneficiaries per municipality."""
    return municipality_totals(payments(spark, source_dir))


def top_municipalities_by_benefit(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten municipalities with the largest payment totals in each state of the register."""
    totals = municipality_totals(payments(spark, source_dir)).select(TOWN, "total")
    towns = broadcast_if_small(read_table(spark, source_dir, "municipalities"))
    joined = totals.join(towns, totals[TOWN] == towns["cd_municipio"], "inner")
    ranked = top_per_group(joined, "sg_uf", [F.col("total").desc(), F.col("cd_municipio").asc()], k)
    return ranked.select("sg_uf", "position", "cd_municipio", "nm_municipio", "total")


def benefit_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment totals and counts per paid month and state."""
    return payments(spark, source_dir).groupBy("mes_competencia", STATE).agg(
        exact_sum_to_cent(AMOUNT).alias("total"), F.count(F.lit(1)).cast("bigint").alias("payments"))


def distinct_beneficiaries_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct beneficiaries per state code."""
    return payments(spark, source_dir).groupBy(STATE).agg(
        F.countDistinct(BENEFICIARY).cast("bigint").alias("beneficiaries"))


def approx_distinct_beneficiaries(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct beneficiaries per state (1% relative deviation)."""
    return payments(spark, source_dir).groupBy(STATE).agg(
        F.approx_count_distinct(BENEFICIARY, rsd).cast("bigint").alias("beneficiaries"))


def payment_percentiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact interpolated median, 90th and 99th percentiles of amounts per state."""
    rows = payments(spark, source_dir).select(STATE, AMOUNT)
    return exact_percentiles(rows, AMOUNT, PERCENTILES, PERCENTILE_NAMES, groups=[STATE])


def approx_payment_percentiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per state (rank error at most n / accuracy), exact n."""
    rows = payments(spark, source_dir).select(STATE, AMOUNT)
    approx = F.percentile_approx(AMOUNT, list(PERCENTILES), accuracy)
    g = rows.groupBy(STATE).agg(F.count(AMOUNT).cast("bigint").alias("n"), approx.alias("_p"))
    return g.select(STATE, "n", *[F.col("_p")[i].alias(name) for i, name in enumerate(PERCENTILE_NAMES)])


def retroactive_payment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each state's payment rows that refer to a month before the month paid."""
    rows = payments(spark, source_dir)
    earlier = F.col("mes_referencia").try_cast("int") < F.col("mes_competencia").try_cast("int")
    g = rows.groupBy(STATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count(F.when(earlier, 1)).cast("bigint").alias("retroactive"))
    return g.withColumn("share", F.col("retroactive") / F.col("payments"))


def validate_benefit_payments(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean payment rows with normalised state codes; failures go to a quarantine table."""
    out_dir = out_dir or fresh_dir(output_dir(spark, "benefit_payments_validated", source_dir))
    rows = payments(spark, source_dir).withColumn(STATE, normalise_state(STATE))
    rules = [("state", F.col(STATE).isin(*STATE_CODES)), ("amount", F.col(AMOUNT).isNotNull())]
    clean, _ = write_validated(spark, rows, rules, out_dir, "mes_competencia")
    return clean


def dedupe_benefit_payments(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payment rows with exact repeats removed, written as a table."""
    out_dir = out_dir or fresh_dir(output_dir(spark, "benefit_payments_distinct", source_dir))
    rows = payments(spark, source_dir)
    # Amounts are left out, as equal numbers may differ in their bits.
    spread_by(rows, [c for c in rows.columns if c != AMOUNT]).distinct().write.parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)


def payment_concentration_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """How concentrated each state's payments are across its municipalities.

    Municipal totals (exact to the cent) are placed in their state by the
    municipality register. Per state: municipalities paid, the total, the
    largest municipality's share of it and the Herfindahl index (sum of
    squared shares, 1 when one municipality takes everything). A state whose
    total is 0 or negative has null shares.
    """
    totals = municipality_totals(payments(spark, source_dir)).select(TOWN, "total")
    towns = broadcast_if_small(read_table(spark, source_dir, "municipalities").select("cd_municipio", "sg_uf"))
    placed = totals.join(towns, totals[TOWN] == towns["cd_municipio"], "inner")
    state_total = F.sum(F.col("total").cast("decimal(18,2)")).over(Window.partitionBy("sg_uf")).cast("double")
    shares = placed.withColumn("_share", F.when(state_total > 0, F.col("total") / state_total))
    return shares.groupBy("sg_uf").agg(
        F.count(F.lit(1)).cast("bigint").alias("municipalities"),
        exact_sum_to_cent("total").alias("total"),
        F.max("_share").alias("top_share"),
        F.sum(F.col("_share") * F.col("_share")).alias("herfindahl"))

