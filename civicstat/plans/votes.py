"""Jobs over polling-section vote tallies: filters, the current version of each
section, shares and winners, municipality totals, re-totalisation audits,
ballot-name spellings and validation.

A section-round is (CD_MUNICIPIO, NR_ZONA, NR_SECAO, NR_TURNO). Its current
version is the set of rows with its greatest DT_GERACAO, exact repeats once.
The section key is fine-grained, so the hot municipality spreads over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstat.functions.stats import sum_or_zero
from civicstat.operators.relational import broadcast_if_small, filter_all, filter_equals, filter_in, \
    select_columns, spread_by
from civicstat.operators.validate import write_validated
from civicstat.operators.versions import latest_version_rows
from civicstat.session import fresh_dir, output_dir
from civicstat.tables import read_table

RUNOFF_ROUND = 2
RUNOFF_BALLOTS = (13, 22)
BLANK, NULL_VOTE = 95, 96
NON_CANDIDATE_NAMES = {BLANK: "VOTO BRANCO", NULL_VOTE: "VOTO NULO"}
SECTION = ("CD_MUNICIPIO", "NR_ZONA", "NR_SECAO")
SECTION_ROUND = SECTION + ("NR_TURNO",)


def votes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "vote_tallies")


def runoff_rows(rows: DataFrame) -> DataFrame:
    """Rows of the run-off round for the two run-off ballot numbers."""
    return filter_all(rows, F.col("NR_TURNO") == RUNOFF_ROUND, F.col("NR_VOTAVEL").isin(*RUNOFF_BALLOTS))


def select_vote_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """State, ballot name and vote count of every vote row."""
    return select_columns(votes(spark, source_dir), ["SG_UF", "NM_VOTAVEL", "QT_VOTOS"])


def filter_runoff_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vote rows of the run-off round."""
    return filter_equals(votes(spark, source_dir), "NR_TURNO", RUNOFF_ROUND)


def filter_runoff_ballots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vote rows of the two run-off ballot numbers, any round."""
    return filter_in(votes(spark, source_dir), "NR_VOTAVEL", RUNOFF_BALLOTS)


def filter_runoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run-off round rows of the two run-off ballot numbers: the vote study's first step."""
    return runoff_rows(votes(spark, source_dir))


def runoff_totals(rows: DataFrame) -> DataFrame:
    """Run-off votes per exact (state, ballot name), nulls kept as groups, all-null sums 0."""
    return runoff_rows(rows).groupBy("SG_UF", "NM_VOTAVEL").agg(sum_or_zero("QT_VOTOS").alias("QT_VOTOS"))


def sum_by_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total run-off votes per state and ballot name for the two run-off candidates."""
    return runoff_totals(votes(spark, source_dir))


def distinct_runoff_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct ballot names among the run-off rows of the two candidates, compared exactly."""
    return runoff_rows(votes(spark, source_dir)).select("NM_VOTAVEL").distinct()


def current_sections(rows: DataFrame) -> DataFrame:
    """Rows of each section-round's latest DT_GERACAO, exact repeats once."""
    return latest_version_rows(rows, list(SECTION_ROUND), "DT_GERACAO")


def dedupe_vote_tallies(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current vote table: latest version of each section-round, written as a table."""
    out_dir = out_dir or fresh_dir(output_dir(spark, "vote_tallies_current", source_dir))
    rows = votes(spark, source_dir)
    current_sections(rows).write.parquet(out_dir)
    return spark.read.schema(rows.schema).parquet(out_dir)


def share_by_state(current: DataFrame) -> DataFrame:
    valid = current.filter(~F.col("NR_VOTAVEL").isin(BLANK, NULL_VOTE))
    totals = valid.groupBy("NR_TURNO", "SG_UF", "NR_VOTAVEL").agg(sum_or_zero("QT_VOTOS").alias("votes"))
    w = Window.partitionBy("NR_TURNO", "SG_UF")
    return totals.withColumn("share", F.try_divide(F.col("votes").cast("double"),
                                                   F.sum("votes").over(w).cast("double")))


def vote_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid ballot number's share of valid votes per state and round, current versions."""
    return share_by_state(current_sections(votes(spark, source_dir)))


def state_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ballot numbers with the most valid votes in each state and round (ties kept)."""
    shares = share_by_state(current_sections(votes(spark, source_dir)))
    w = Window.partitionBy("NR_TURNO", "SG_UF")
    return (shares.withColumn("_top", F.max("votes").over(w)).filter(F.col("votes") == F.col("_top"))
            .drop("_top"))


def votes_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Votes and contributing sections per round, municipality and ballot number."""
    current = current_sections(votes(spark, source_dir))
    return current.groupBy("NR_TURNO", "CD_MUNICIPIO", "NR_VOTAVEL").agg(
        sum_or_zero("QT_VOTOS").alias("votes"),
        F.countDistinct("NR_ZONA", "NR_SECAO").cast("bigint").alias("sections"))


def national_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """National votes and share of valid votes per round and ballot number, register names."""
    current = current_sections(votes(spark, source_dir))
    totals = current.groupBy("NR_TURNO", "NR_VOTAVEL").agg(sum_or_zero("QT_VOTOS").alias("votes"))
    valid = ~F.col("NR_VOTAVEL").isin(BLANK, NULL_VOTE)
    w = Window.partitionBy("NR_TURNO")
    valid_total = F.sum(F.when(valid, F.col("votes"))).over(w)
    shares = totals.withColumn("share", F.when(valid, F.try_divide(F.col("votes").cast("double"),
                                                                   valid_total.cast("double"))))
    register = broadcast_if_small(read_table(spark, source_dir, "candidates")
                                  .select("NR_VOTAVEL", F.col("NM_VOTAVEL").alias("_name")))
    named = shares.join(register, "NR_VOTAVEL", "left")
    name = (F.when(F.col("NR_VOTAVEL") == BLANK, NON_CANDIDATE_NAMES[BLANK])
            .when(F.col("NR_VOTAVEL") == NULL_VOTE, NON_CANDIDATE_NAMES[NULL_VOTE])
            .otherwise(F.col("_name")))
    return named.select("NR_TURNO", "NR_VOTAVEL", name.alias("NM_VOTAVEL"), "votes", "share")


def retotalised_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Section-rounds generated more than once, with how the latest version changed the counts."""
    # The window shuffles by section-round; the distinct after it (exact repeats once)
    # groups by a superset of that key and so needs no second shuffle.
    w = Window.partitionBy(*SECTION_ROUND)
    versions = (votes(spark, source_dir)
                .withColumn("first_at", F.min("DT_GERACAO").over(w))
                .withColumn("last_at", F.max("DT_GERACAO").over(w))
                .filter(F.col("first_at") < F.col("last_at"))
                .distinct())
    qt = F.coalesce(F.col("QT_VOTOS"), F.lit(0))
    per_ballot = versions.groupBy(*SECTION_ROUND, "NR_VOTAVEL").agg(
        F.first("first_at").alias("first_at"), F.first("last_at").alias("last_at"),
        F.collect_set("DT_GERACAO").alias("_times"),
        F.sum(F.when(F.col("DT_GERACAO") == F.col("first_at"), qt).otherwise(0)).alias("_first"),
        F.sum(F.when(F.col("DT_GERACAO") == F.col("last_at"), qt).otherwise(0)).alias("_last"))
    return per_ballot.groupBy(*SECTION_ROUND).agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("_times")))).cast("bigint").alias("versions"),
        F.first("first_at").alias("first_at"), F.first("last_at").alias("last_at"),
        F.sum("_first").cast("bigint").alias("votes_first"),
        F.sum("_last").cast("bigint").alias("votes_last"),
        F.count(F.when(F.col("_first") != F.col("_last"), 1)).cast("bigint").alias("changed_ballots"))


def candidate_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of each ballot name in the vote rows, checked against the register."""
    counts = votes(spark, source_dir).groupBy("NR_VOTAVEL", "NM_VOTAVEL").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    register = broadcast_if_small(read_table(spark, source_dir, "candidates")
                                  .select("NR_VOTAVEL", F.col("NM_VOTAVEL").alias("_clean")))
    joined = counts.join(register, "NR_VOTAVEL", "left")
    registered = F.coalesce(F.col("NM_VOTAVEL") == F.col("_clean"), F.lit(False))
    return joined.select("NR_VOTAVEL", "NM_VOTAVEL", "rows", registered.alias("registered"))


def validate_vote_tallies(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Vote rows that can be counted; the rest go to a quarantine table with the first failed rule."""
    out_dir = out_dir or fresh_dir(output_dir(spark, "vote_tallies_validated", source_dir))
    rows = votes(spark, source_dir)
    register = broadcast_if_small(read_table(spark, source_dir, "candidates")
                                  .select(F.col("NR_VOTAVEL").alias("_registered")).distinct())
    tagged = rows.join(register, rows["NR_VOTAVEL"] == register["_registered"], "left")
    ballot_ok = F.col("NR_VOTAVEL").isin(BLANK, NULL_VOTE) | F.col("_registered").isNotNull()
    rules = [("state", F.col("SG_UF").isNotNull()),
             ("votes", F.col("QT_VOTOS").isNotNull() & (F.col("QT_VOTOS") >= 0)),
             ("round", F.col("NR_TURNO").isin(1, 2)),
             ("ballot", ballot_ok)]
    clean, _ = write_validated(spark, tagged, rules, out_dir, "NR_TURNO", keep=rows.columns)
    return clean


PLACES = ("sg_uf", "CD_MUNICIPIO", "NR_ZONA", "NR_SECAO")
LEVELS = ("section", "zone", "municipality", "state", "nation")


def vote_results_all_levels(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Votes, sections and shares of every ballot number from the nation down to each section, written as a table.

    One rollup gives all levels. One row of each section-round carries its
    count, so a place's sections are the sum over its ballot numbers.
    """
    out_dir = out_dir or fresh_dir(output_dir(spark, "vote_results_all_levels", source_dir))
    register = broadcast_if_small(read_table(spark, source_dir, "municipalities").select(F.col("cd_municipio").alias("_code"), "sg_uf"))
    rows = spread_by(votes(spark, source_dir), SECTION_ROUND)
    sections = current_sections(rows).groupBy(*SECTION_ROUND, "NR_VOTAVEL").agg(sum_or_zero("QT_VOTOS").alias("QT_VOTOS"))
    first = F.min("NR_VOTAVEL").over(Window.partitionBy(*SECTION_ROUND)) == F.col("NR_VOTAVEL")
    sections = sections.withColumn("_counts", first.cast("bigint")).join(register, F.col("CD_MUNICIPIO") == F.col("_code"), "left")
    # The grouping id has a bit for each rolled-up column: 0, 1, 3, 7 and 15 from section to nation.
    prefixes = [list(PLACES[:k]) for k in range(len(PLACES), -1, -1)]
    sets = [[F.col(c) for c in ("NR_TURNO", "NR_VOTAVEL", *places)] for places in prefixes]
    totals = (sections.groupingSets(sets, "NR_TURNO", "NR_VOTAVEL", *PLACES)
              .agg(F.grouping_id().alias("_id"), F.sum("QT_VOTOS").alias("votes"), F.sum("_counts").alias("_counts")))
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.bit_count("_id") + 1)
    place = Window.partitionBy("_id", "NR_TURNO", *PLACES)
    valid = ~F.col("NR_VOTAVEL").isin(BLANK, NULL_VOTE)
    every = F.sum(F.when(valid, F.col("votes"))).over(place)
    results = totals.select(level.alias("level"), "NR_TURNO", *PLACES, "NR_VOTAVEL", "votes", F.sum("_counts").over(place).alias("sections"),
                            F.when(valid, F.try_divide(F.col("votes").cast("double"), every.cast("double"))).alias("share"))
    results.write.partitionBy("level").parquet(out_dir)
    return spark.read.schema(results.schema).parquet(out_dir).select(*results.columns)
