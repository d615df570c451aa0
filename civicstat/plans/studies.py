"""The regional correlation study: run-off votes against welfare payments.

Votes of the run-off round for the two run-off ballot numbers are totalled
per (state, ballot name), payments per state; the two totals are joined on
the exact state code and one Pearson r per ballot name is computed across
the joined states. Both totals are aggregated before the join (joining raw
facts would multiply the sums), and both are small, so AQE broadcasts one
side at run time. Variants key the study by ballot number, run it for every
registered candidate in every round, or across municipalities instead of
states.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.stats import exact_sum_to_cent, sum_or_zero
from civicstat.operators.correlation import pearson_by_group, spearman_by_group
from civicstat.operators.relational import broadcast_if_small, encode_categorical, join_inner, \
    rank_totals, rank_within_group
from civicstat.plans.payments import AMOUNT, STATE, payments, state_totals
from civicstat.plans.votes import RUNOFF_BALLOTS, RUNOFF_ROUND, current_sections, runoff_rows, runoff_totals, \
    share_by_state, votes
from civicstat.session import fresh_dir, output_dir
from civicstat.tables import read_table


def joined_totals(vote_rows: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Run-off vote totals per state and name joined to payment totals per state."""
    return join_inner(runoff_totals(vote_rows), state_totals(payment_rows), "SG_UF", STATE)


def join_vote_and_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run-off vote totals joined to payment totals on the exact state code."""
    return joined_totals(votes(spark, source_dir), payments(spark, source_dir))


def pearson_by_ballot_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """One Pearson r per ballot name between state vote totals and state payment totals."""
    joined = joined_totals(votes(spark, source_dir), payments(spark, source_dir))
    return pearson_by_group(joined, "NM_VOTAVEL", "QT_VOTOS", AMOUNT)


def rank_states_within_ballot_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined states ranked within each ballot name by vote total, largest first."""
    joined = joined_totals(votes(spark, source_dir), payments(spark, source_dir))
    return (rank_within_group(joined, "NM_VOTAVEL", "QT_VOTOS", "SG_UF")
            .select("NM_VOTAVEL", "position", "SG_UF", "QT_VOTOS"))


def state_code_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """One shared code per exact state code found in the vote or payment rows."""
    values = (votes(spark, source_dir).select(F.col("SG_UF").alias("value"))
              .unionByName(payments(spark, source_dir).select(F.col(STATE).alias("value"))))
    return encode_categorical(values)


def regional_correlation(vote_rows: DataFrame, payment_rows: DataFrame,
                         out_dir: str) -> DataFrame:
    """Run the study on two DataFrames and write the result and both rankings.

    ``out_dir`` must be a new folder. Returns the written result table (grp, n, r).
    """
    spark = vote_rows.sparkSession
    # Both totals have one row per state (and name): keep them for the three outputs
    # so the fact tables are scanned once.
    vote_totals = runoff_totals(vote_rows).persist(StorageLevel.MEMORY_AND_DISK)
    pay_totals = state_totals(payment_rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        joined = join_inner(vote_totals, pay_totals, "SG_UF", STATE)
        result = (pearson_by_group(joined, "NM_VOTAVEL", "QT_VOTOS", AMOUNT)
                  .select(F.col("NM_VOTAVEL").alias("grp"), "n", "r"))
        rank_totals(pay_totals, AMOUNT, STATE).write.parquet(f"{out_dir}/payment_ranking")
        (rank_within_group(joined, "NM_VOTAVEL", "QT_VOTOS", "SG_UF")
         .select("NM_VOTAVEL", "position", "SG_UF", "QT_VOTOS")
         .write.parquet(f"{out_dir}/vote_ranking"))
        result.write.parquet(f"{out_dir}/result")
    finally:
        vote_totals.unpersist()
        pay_totals.unpersist()
    return spark.read.parquet(f"{out_dir}/result")


def regional_correlation_study(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per run-off candidate, Pearson r of state vote totals against state payment totals."""
    out_dir = out_dir or fresh_dir(output_dir(spark, "regional_correlation_study", source_dir))
    return regional_correlation(votes(spark, source_dir), payments(spark, source_dir), out_dir)


def regional_correlation_all_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The regional correlation for every registered candidate in every round, by ballot number."""
    register = broadcast_if_small(read_table(spark, source_dir, "candidates")
                                  .select("NR_VOTAVEL", "NM_VOTAVEL"))
    vote_rows = votes(spark, source_dir).join(register.select("NR_VOTAVEL"), "NR_VOTAVEL", "left_semi")
    totals = vote_rows.groupBy("NR_TURNO", "NR_VOTAVEL", "SG_UF").agg(sum_or_zero("QT_VOTOS").alias("votes"))
    joined = join_inner(totals, state_totals(payments(spark, source_dir)), "SG_UF", STATE)
    result = pearson_by_group(joined, ["NR_TURNO", "NR_VOTAVEL"], "votes", AMOUNT)
    return (result.join(register, "NR_VOTAVEL", "left")
            .select("NR_TURNO", "NR_VOTAVEL", "NM_VOTAVEL", "n", "r"))


def municipal_correlation_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run-off ballot number, Pearson r of municipal vote totals against municipal payments."""
    vote_totals = (runoff_rows(votes(spark, source_dir))
                   .groupBy("NR_VOTAVEL", "CD_MUNICIPIO").agg(sum_or_zero("QT_VOTOS").alias("votes")))
    pay_totals = payments(spark, source_dir).groupBy("codigo_municipio_siafi").agg(
        exact_sum_to_cent(AMOUNT).alias("total"))
    joined = join_inner(vote_totals, pay_totals, "CD_MUNICIPIO", "codigo_municipio_siafi")
    return pearson_by_group(joined, "NR_VOTAVEL", "votes", "total")


def vote_share_payment_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run-off ballot number, Pearson r across states of its vote share against payments.

    Shares come from the current version of every section (valid votes only),
    so a populous state weighs in by its split of the vote, not by its size;
    payments are the exact state totals. States join on the exact code.
    """
    shares = (share_by_state(current_sections(votes(spark, source_dir)))
              .filter((F.col("NR_TURNO") == RUNOFF_ROUND) & F.col("NR_VOTAVEL").isin(*RUNOFF_BALLOTS)))
    joined = join_inner(shares, state_totals(payments(spark, source_dir)), "SG_UF", STATE)
    return pearson_by_group(joined, "NR_VOTAVEL", "share", AMOUNT)


def vote_payment_rank_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run-off ballot name, Spearman's rho of state vote totals against state payments.

    The same joined totals as the regional study, compared by rank, so one or
    two very large states cannot carry the coefficient alone.
    """
    joined = joined_totals(votes(spark, source_dir), payments(spark, source_dir))
    return spearman_by_group(joined, "NM_VOTAVEL", "QT_VOTOS", AMOUNT).select(
        F.col("NM_VOTAVEL").alias("grp"), "n", "rho")

