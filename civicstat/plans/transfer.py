"""Where the voters of each first-round candidate went in the run-off."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.stats import sum_or_zero
from civicstat.plans.votes import SECTION, current_sections, votes


def solve_exactly(matrix: list[list[int]], targets: list[list[int]]) -> list[list[Fraction]] | None:
    """Solve a square system for several right-hand sides in fractions; None if it has no single solution."""
    size = len(matrix)
    rows = [[Fraction(v) for v in left + right] for left, right in zip(matrix, targets)]
    for column in range(size):
        pivot = next((r for r in range(column, size) if rows[r][column]), None)
        if pivot is None:
            return None
        rows[column], rows[pivot] = rows[pivot], rows[column]
        lead = rows[column][column]
        rows[column] = [v / lead for v in rows[column]]
        for r in range(size):
            factor = rows[r][column]
            if r != column and factor:
                rows[r] = [v - factor * w for v, w in zip(rows[r], rows[column])]
    return [row[size:] for row in rows]


def ballot_products(rows: DataFrame) -> DataFrame:
    """Sums over sections of the products of first-round votes with all other votes.

    A section counts if it has rows in both rounds. Each section is one row
    with a short list of ballot numbers, and the products are added up
    before the shuffle. ``round`` 0 stands for the first-round votes alone.
    """
    per_ballot = rows.groupBy(*SECTION, "NR_TURNO", "NR_VOTAVEL").agg(sum_or_zero("QT_VOTOS").alias("votes"))
    entry = F.struct(F.col("NR_TURNO").alias("round"), F.col("NR_VOTAVEL").alias("ballot"), "votes")
    sections = per_ballot.filter(F.col("NR_TURNO").isin(1, 2)).groupBy(*SECTION).agg(F.collect_list(entry).alias("all"))
    alone = F.array(F.struct(F.lit(0).cast("bigint").alias("round"), F.lit(0).cast("bigint").alias("ballot"),
                             F.lit(1).cast("bigint").alias("votes")))
    return (sections.filter(F.exists("all", lambda e: e["round"] == 1) & F.exists("all", lambda e: e["round"] == 2))
            .select("all", F.explode(F.filter("all", lambda e: e["round"] == 1)).alias("a"))
            .select("a", F.explode(F.concat("all", alone)).alias("b"))
            .groupBy(F.col("a.ballot").alias("from_ballot"), F.col("b.round").alias("round"),
                     F.col("b.ballot").alias("ballot"))
            .agg(F.sum((F.col("a.votes") * F.col("b.votes")).cast("decimal(20,0)")).alias("total")))


def runoff_vote_transfer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-round number's votes that went to each run-off number, by least squares.

    The shares best explain the run-off result of all sections, without an
    intercept and without bounds. Only the sums of products, one for each pair
    of ballot numbers, leave the cluster. They are whole numbers and are
    solved in fractions, so a system without a single solution is told
    apart exactly; then every share is null.
    """
    sums = {(r["from_ballot"], r["round"], r["ballot"]): int(r["total"])
            for r in ballot_products(current_sections(votes(spark, source_dir))).collect()}
    first = sorted({a for a, _, _ in sums})
    second = sorted({b for _, turn, b in sums if turn == 2})
    shares = solve_exactly([[sums.get((a, 1, b), 0) for b in first] for a in first],
                           [[sums.get((a, 2, b), 0) for b in second] for a in first])
    rows = [(a, b, sums[a, 0, 0], None if shares is None else float(shares[i][j]))
            for i, a in enumerate(first) for j, b in enumerate(second)]
    return spark.createDataFrame(rows, "from_ballot long, to_ballot long, from_votes long, transfer double")
