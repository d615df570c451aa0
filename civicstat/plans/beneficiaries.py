"""Jobs that follow each beneficiary: unbroken payment spells, and how unequally payments are spread."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.plans.payments import AMOUNT, BENEFICIARY, STATE, payments

#: Range of totals, in cents, that are ranked together.
SLICE_CENTS = 1_000


def month_name(month: Column) -> Column:
    """``YYYYMM`` of a month numbered through the years."""
    return F.format_string("%04d%02d", F.floor(month / 12), month % 12 + 1)


def beneficiary_payment_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unbroken runs of months for which each beneficiary was paid, with the gap before each.

    A retroactive payment covers the month that it refers to. Payments are
    first summed per month, so repeats don't lengthen a spell, and no task sees
    more of a beneficiary than a row for each month.
    """
    year, month = (F.substring("mes_referencia", *at).cast("bigint") for at in ((1, 4), (5, 2)))
    covered = (payments(spark, source_dir).where(F.col("mes_referencia").rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z"))
               .groupBy(BENEFICIARY, (year * 12 + month - 1).alias("month")).agg(F.sum(F.col(AMOUNT).cast("decimal(18,2)")).alias("total")))
    own = Window.partitionBy(BENEFICIARY)
    # Within a run, months and their positions grow alike.
    spells = (covered.withColumn("run", F.col("month") - F.row_number().over(own.orderBy("month"))).groupBy(BENEFICIARY, "run")
              .agg(F.min("month").alias("first"), F.max("month").alias("last"), F.sum("total").cast("double").alias("total")))
    return spells.select(
        BENEFICIARY, month_name(F.col("first")).alias("first_month"), month_name(F.col("last")).alias("last_month"),
        (F.col("last") - F.col("first") + 1).alias("months"), F.coalesce("total", F.lit(0.0)).alias("total"),
        (F.col("first") - F.lag("last").over(own.orderBy("first")) - 1).alias("gap_before"))


def payment_gini_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gini coefficient of the beneficiaries' totals in each state, exact to the cent.

    Equal totals are counted together. The others are ranked in slices of the
    scale, whose counts and sums are then added up, so a state is never sorted
    in one task.
    """
    cents = (F.sum(F.col(AMOUNT).cast("decimal(18,2)")) * 100).cast("decimal(38,0)")
    totals = payments(spark, source_dir).groupBy(STATE, BENEFICIARY).agg(cents.alias("cents"))
    values = totals.groupBy(STATE, "cents").agg(F.count("cents").cast("decimal(20,0)").alias("n"))
    values = values.withColumns({"slice": F.floor(F.col("cents") / SLICE_CENTS), "sum": (F.col("cents") * F.col("n")).cast("decimal(38,0)")})
    slices = values.groupBy(STATE, "slice").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))

    def before(column: str, *keys: str, order: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(earlier), F.lit(0)).cast("decimal(38,0)")

    lower = slices.select(F.col(STATE).alias("of"), F.col("slice").alias("at"), before("n", STATE, order="slice").alias("n_lower"),
                          before("sum", STATE, order="slice").alias("sum_lower"))
    ranked = values.withColumns({"n_below": before("n", STATE, "slice", order="cents"), "sum_below": before("sum", STATE, "slice", order="cents")})
    ranked = ranked.join(lower, F.col(STATE).eqNullSafe(F.col("of")) & F.col("slice").eqNullSafe(F.col("at")))
    # What each total exceeds the smaller ones by, summed: half of the differences of all ordered pairs.
    more = F.col("sum") * (F.col("n_below") + F.col("n_lower")) - F.col("n") * (F.col("sum_below") + F.col("sum_lower"))
    found = ranked.groupBy(STATE).agg(F.sum("n").cast("bigint").alias("beneficiaries"), F.sum("sum").cast("double").alias("sum"),
                                      F.sum(more.cast("decimal(38,0)")).cast("double").alias("more"))
    return found.select(STATE, "beneficiaries", F.try_divide(F.col("sum") / 100, F.col("beneficiaries")).alias("mean_total"),
                        F.when(F.col("sum") > 0, F.col("more") / F.col("sum") / F.col("beneficiaries")).alias("gini"))
