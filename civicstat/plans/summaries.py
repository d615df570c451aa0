"""Small monthly summaries of the payments, from which any run of months is answered.

A summary holds sketches that can be merged: one of the beneficiaries, in which
someone paid in several months still counts once, and one of the amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.operators.versions import numbered_attempts
from civicstat.plans.payments import AMOUNT, BENEFICIARY, PERCENTILE_NAMES, PERCENTILES, STATE, payments
from civicstat.session import fresh_dir, output_dir

MONTH = "mes_competencia"
#: Sizes of the sketches: counts are within 2.5 % and ranks within 0.5 % in all but one case of a hundred.
COUNT_SIZE, AMOUNT_SIZE = 14, 1_000
SUMMARIES = f"{STATE} string, people binary, n bigint, amounts binary, {MONTH} string"


def stored_months(spark: SparkSession, table_dir: str) -> list[str]:
    """The months whose summaries are complete."""
    return sorted(f"{number:06d}" for number in numbered_attempts(spark, table_dir, "month", "_SUCCESS"))


def store_summaries(rows: DataFrame, table_dir: str) -> None:
    """Summarise the months that the table doesn't have yet; those that it has stay as they are."""
    known = stored_months(rows.sparkSession, table_dir)
    rows = rows.where(~F.col(MONTH).isin(known)) if known else rows
    summaries = rows.groupBy(MONTH, STATE).agg(F.hll_sketch_agg(BENEFICIARY, COUNT_SIZE).alias("people"), F.count(AMOUNT).alias("n"),
                                               F.kll_sketch_agg_double(AMOUNT, AMOUNT_SIZE).alias("amounts"))
    # All new months are summarised in one pass; a row for each state is then dealt to the months' own folders.
    passed = fresh_dir(f"{table_dir}/_new")
    summaries.write.partitionBy(MONTH).parquet(passed)
    new = rows.sparkSession.read.schema(SUMMARIES).parquet(passed)
    for (month,) in new.select(MONTH).distinct().orderBy(MONTH).collect():
        new.where(F.col(MONTH) == month).coalesce(1).write.parquet(f"{table_dir}/month={month}-0")


def read_summaries(spark: SparkSession, table_dir: str) -> DataFrame:
    folders = [f"{table_dir}/month={month}-0" for month in stored_months(spark, table_dir)]
    return spark.read.schema(SUMMARIES).parquet(*folders) if folders else spark.createDataFrame([], SUMMARIES)


def answer_periods(summaries: DataFrame) -> DataFrame:
    """Beneficiaries and quantiles of every state and run of months, from the summaries alone."""
    months = summaries.agg(F.collect_set(MONTH)).scalar()
    periods = (summaries.withColumn("from_month", F.explode(months)).where(F.col("from_month") <= F.col(MONTH))
               .withColumn("to_month", F.explode(months)).where(F.col("to_month") >= F.col(MONTH)))
    merged = periods.groupBy(STATE, "from_month", "to_month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("people")).alias("beneficiaries"), F.sum("n").alias("n"),
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("amounts")), AMOUNT_SIZE).alias("amounts"))
    quantiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(p))).alias(name)
                 for p, name in zip(PERCENTILES, PERCENTILE_NAMES, strict=True)]
    return merged.select(STATE, "from_month", "to_month", "beneficiaries", "n", *quantiles)


def payment_summaries_any_period(spark: SparkSession, source_dir: str, table_dir: str | None = None) -> DataFrame:
    """Summarise new months of payments, then answer all periods; the payments are read once."""
    table_dir = table_dir or fresh_dir(output_dir(spark, "payment_summaries", source_dir))
    store_summaries(payments(spark, source_dir), table_dir)
    return answer_periods(read_summaries(spark, table_dir))
