"""Municipal studies: payments, votes and robberies set against the number of inhabitants.

Every table is first reduced to one row per municipality (or state) and then
joined, so the joins work on a few thousand rows whatever the facts weigh.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.functions.stats import exact_sum_to_cent, sum_or_zero, varies
from civicstat.operators.correlation import pearson_by_group
from civicstat.plans.payments import AMOUNT, BENEFICIARY, STATE, TOWN, payments, state_totals
from civicstat.plans.precincts import X as ROBBERIES
from civicstat.plans.precincts import precincts
from civicstat.plans.votes import BLANK, NULL_VOTE, RUNOFF_BALLOTS, current_sections, runoff_rows, runoff_totals, votes
from civicstat.session import fresh_dir, output_dir
from civicstat.tables import read_table

CODE, INHABITANTS = "cd_municipio", "populacao"
SIZE_LIMITS = (5_000, 10_000, 20_000, 50_000, 100_000, 500_000)


def municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The register of municipalities with their inhabitants, null where there is no estimate."""
    population = read_table(spark, source_dir, "municipality_population")
    return read_table(spark, source_dir, "municipalities").join(population, CODE, "left")


def vote_payment_correlation_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run-off ballot name, Pearson r across states of votes and payments per inhabitant.

    States without inhabitants, or missing from one of the three tables, are left out.
    """
    people = (municipalities(spark, source_dir).groupBy(F.col("sg_uf").alias("SG_UF"))
              .agg(F.sum(INHABITANTS).alias("people")).filter("people > 0"))
    # In whole cents, equal ratios are equal doubles, so a constant side is seen as one.
    paid = state_totals(payments(spark, source_dir)).select(F.col(STATE).alias("SG_UF"),
                                                            F.round(F.col(AMOUNT) * 100).alias("cents"))
    ratios = (runoff_totals(votes(spark, source_dir)).join(paid, "SG_UF").join(people, "SG_UF")
              .select(F.col("NM_VOTAVEL").alias("grp"), (F.col("QT_VOTOS") / F.col("people")).alias("votes"),
                      (F.col("cents") / F.col("people")).alias("payments")))
    return pearson_by_group(ratios, "grp", "votes", "payments")


def size_band(inhabitants: str) -> Column:
    """The size band of a municipality, such as ``5001-10000``; ``unknown`` without inhabitants."""
    value = F.col(inhabitants)
    band, lowest = F.when(value.isNull(), "unknown"), 0
    for limit in SIZE_LIMITS:
        band, lowest = band.when(value <= limit, f"{lowest}-{limit}"), limit + 1
    return band.otherwise(f"{lowest}+")


def payment_share_by_municipality_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each size band's share of payments next to its share of inhabitants."""
    paid = (payments(spark, source_dir).groupBy(F.col(TOWN).alias(CODE))
            .agg(F.sum(F.col(AMOUNT).cast("decimal(18,2)")).alias("paid")))
    bands = (read_table(spark, source_dir, "municipality_population").join(paid, CODE, "full")
             .groupBy(size_band(INHABITANTS).alias("band"))
             .agg(F.count(F.lit(1)).cast("bigint").alias("municipalities"),
                  sum_or_zero(INHABITANTS).alias("inhabitants"),
                  F.coalesce(F.sum("paid").cast("double"), F.lit(0.0)).alias("payments")))
    every_band = Window.partitionBy(F.lit(0))
    return bands.select(
        "*", F.try_divide(F.col("payments"), F.sum("payments").over(every_band)).alias("payment_share"),
        F.try_divide(F.col("inhabitants").cast("double"), F.sum("inhabitants").over(every_band).cast("double"))
        .alias("population_share"))


def runoff_by_municipality(rows: DataFrame) -> DataFrame:
    """Run-off votes for both candidates and for the first of them, per municipality."""
    first = F.when(F.col("NR_VOTAVEL") == RUNOFF_BALLOTS[0], F.col("QT_VOTOS"))
    return (runoff_rows(rows).groupBy(F.col("CD_MUNICIPIO").alias(CODE))
            .agg(sum_or_zero("QT_VOTOS").alias("runoff_votes"), sum_or_zero(first).alias("first_votes")))


def positive_ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part).cast("double") / F.col(whole))


def municipality_profile(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inhabitants, payments, run-off votes and vehicle robberies of every municipality, written as a table.

    Tables are matched by code. Totals are 0 where a municipality has no
    payments or votes; robberies are null where no precinct reports them.
    """
    out_dir = out_dir or fresh_dir(output_dir(spark, "municipality_profile", source_dir))
    paid = (payments(spark, source_dir).groupBy(F.col(TOWN).alias(CODE))
            .agg(exact_sum_to_cent(AMOUNT).alias("payments"), F.countDistinct(BENEFICIARY).alias("beneficiaries")))
    robbed = (precincts(spark, source_dir).groupBy(F.col("mcirc").alias(CODE))
              .agg(sum_or_zero(ROBBERIES).alias("vehicle_robberies")))
    parts = [paid, runoff_by_municipality(votes(spark, source_dir)), robbed]
    profile = reduce(lambda left, right: left.join(right, CODE, "left"), parts, municipalities(spark, source_dir))
    profile = profile.fillna(0, ["payments", "beneficiaries", "runoff_votes", "first_votes"]).select(
        CODE, "nm_municipio", "sg_uf", F.col(INHABITANTS).alias("inhabitants"), "payments", "beneficiaries",
        positive_ratio("payments", INHABITANTS).alias("payments_per_inhabitant"), "runoff_votes",
        positive_ratio("first_votes", "runoff_votes").alias("share_13"), "vehicle_robberies")
    profile.write.parquet(out_dir)
    return spark.read.schema(profile.schema).parquet(out_dir)


# ---------------------------------------------------------------- regression with state intercepts

# Below this share of independent variation, two regressors count as one.
LEAST_INDEPENDENT = 1e-12


def within(column: str, group: str) -> Column:
    """A column less its group's mean, and exactly 0 where the group has one value only."""
    w = Window.partitionBy(group)
    return F.when(F.min(column).over(w) == F.max(column).over(w), 0.0).otherwise(
        F.col(column) - F.avg(column).over(w))


def municipal_vote_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares of the first run-off candidate's share on payments per inhabitant and log population.

    Each state has its own intercept, which is taken out by centring all
    columns within the state. Coefficients and errors are null if the two
    regressors can't be told apart.
    """
    paid = payments(spark, source_dir).groupBy(F.col(TOWN).alias(CODE)).agg(exact_sum_to_cent(AMOUNT).alias("paid"))
    people = municipalities(spark, source_dir).filter(F.col(INHABITANTS) > 0)
    voted = runoff_by_municipality(votes(spark, source_dir)).filter("runoff_votes > 0")
    rows = people.join(paid, CODE).join(voted, CODE).select(
        "sg_uf", (F.col("first_votes") / F.col("runoff_votes")).alias("y"),
        (F.col("paid") / F.col(INHABITANTS)).alias("p"), F.log(F.col(INHABITANTS).cast("double")).alias("q"))
    # One row per municipality, read twice: for the coefficients and for the residuals.
    centred = rows.select("sg_uf", *[within(c, "sg_uf").alias(c) for c in "ypq"]).checkpoint()

    def product(a: str, b: str) -> Column:
        return F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)).alias(a + b)

    moments = centred.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("sg_uf").alias("states"),
                          *[product(*pair) for pair in ("pp", "qq", "pq", "py", "qy")])
    fit = moments.withColumn("det", F.expr("pp * qq - pq * pq")).withColumn(
        "det", F.when(F.col("det") > LEAST_INDEPENDENT * F.col("pp") * F.col("qq"), F.col("det"))).select(
        "*", F.expr("(py * qq - qy * pq) / det").alias("b1"), F.expr("(qy * pp - py * pq) / det").alias("b2"))
    residual = F.col("y") - F.col("b1") * F.col("p") - F.col("b2") * F.col("q")
    squares = centred.join(F.broadcast(fit.select("b1", "b2"))).agg(F.sum(residual * residual)).scalar()
    freedom = F.col("n") - F.col("states") - 2
    variance = F.when(freedom > 0, squares / freedom)
    terms = F.array(
        F.struct(F.lit("payments_per_inhabitant").alias("term"), F.col("b1").alias("coefficient"),
                 F.sqrt(variance * F.col("qq") / F.col("det")).alias("std_error")),
        F.struct(F.lit("log_population").alias("term"), F.col("b2").alias("coefficient"),
                 F.sqrt(variance * F.col("pp") / F.col("det")).alias("std_error")))
    return fit.select("n", "states", F.explode(terms).alias("t")).select(
        "t.term", "n", "states", "t.coefficient", "t.std_error")


# ---------------------------------------------------------------- payments and the first-round vote

def payment_change_by_first_round_vote(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether payments per inhabitant grew more where the first run-off candidate was strong in the first round.

    For each month after the earliest, the change since then is set against
    the candidate's share of valid votes, one point for each municipality.
    """
    valid = current_sections(votes(spark, source_dir)).where((F.col("NR_TURNO") == 1) & ~F.col("NR_VOTAVEL").isin(BLANK, NULL_VOTE))
    first = F.when(F.col("NR_VOTAVEL") == RUNOFF_BALLOTS[0], F.col("QT_VOTOS"))
    shares = (valid.groupBy(F.col("CD_MUNICIPIO").alias(CODE)).agg(sum_or_zero("QT_VOTOS").alias("valid"), sum_or_zero(first).alias("own"))
              .where("valid > 0").join(municipalities(spark, source_dir).where(F.col(INHABITANTS) > 0), CODE)
              .select(CODE, INHABITANTS, (F.col("own") / F.col("valid")).alias("s")))
    rows = payments(spark, source_dir)
    paid = rows.groupBy(F.col(TOWN).alias(CODE), "mes_competencia").agg(exact_sum_to_cent(AMOUNT).alias("paid"))
    # A few dozen months, held in an array so that every municipality gets all of them.
    months = rows.agg(F.sort_array(F.collect_set("mes_competencia"))).scalar()
    points = (shares.withColumn("mes_competencia", F.explode(months)).join(paid, [CODE, "mes_competencia"], "left")
              .withColumn("p", F.coalesce("paid", F.lit(0.0)) / F.col(INHABITANTS)))
    start = F.first("p").over(Window.partitionBy(CODE).orderBy("mes_competencia"))
    changes = points.withColumn("d", F.col("p") - start).where(F.col("mes_competencia") > F.get(months, F.lit(0)))
    found = changes.groupBy("mes_competencia").agg(
        F.count("*").alias("n"), F.avg("d").alias("mean_change"), varies("s").alias("varies"), F.regr_slope("d", "s").alias("slope"),
        F.regr_sxx("d", "s").alias("sxx"), F.regr_sxy("d", "s").alias("sxy"), F.regr_syy("d", "s").alias("syy"))
    found = found.withColumn("slope", F.when(F.col("varies"), F.col("slope")))
    left = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    error = F.when(F.col("varies") & (F.col("n") > 2), F.sqrt(left / (F.col("n") - 2) / F.col("sxx")))
    return found.select("mes_competencia", "n", "mean_change", "slope", error.alias("std_error"))
