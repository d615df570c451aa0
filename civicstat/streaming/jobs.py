"""Structured Streaming jobs over tables that arrive as files.

Each job reads its source folder as a file stream (``maxFilesPerTrigger``
files per micro-batch), keeps its state in the streaming checkpoint, and
publishes its result table as numbered snapshots through ``foreachBatch``.
A run uses ``availableNow``: it processes what has arrived and stops; the
next run resumes from the checkpoint, so stopping and restarting at any
point neither loses nor double-counts rows.

- Additive totals (payments per month and state, run-off votes per state and
  name) are Spark's own streaming aggregations in complete mode: their
  result has one row per group, bounded by months x states or states x names.
- Vote totals over the *current* version of each section keep the rows of
  every section-round, with the time of the batch that brought them, in an
  ordinary streaming aggregation. A batch gets the sections that it touches:
  their version before it is taken off the totals and the one after it is
  added. A re-totalised section's earlier version therefore never stays in
  the totals, and late or out-of-order versions are handled.
- Precinct publications are merged batch by batch into a keyed table.
- Raw CSV lines are parsed as they land; a line waits until its file's
  header (line 1) has arrived, since repeats of the header are skipped.
  Each batch adds its new headers and waiting lines; none is written twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.functions.stats import exact_sum_to_cent
from civicstat.operators.correlation import pearson_by_group
from civicstat.operators.lines import LAYOUTS, OUTCOMES, QUARANTINE, classify_lines, read_lines, write_lines
from civicstat.operators.relational import BROADCAST_MAX_ROWS, join_inner
from civicstat.operators.versions import merge_latest, new_attempt, numbered_attempts, read_appended, read_before, write_snapshot
from civicstat.schemas import BENEFIT_PAYMENTS, PRECINCT_MONTHLY, RAW_CSV_LINES, VOTE_TALLIES
from civicstat.session import fresh_dir
from civicstat.streaming.sinks import add_deltas, current, replace_snapshot

RUNOFF_ROUND, RUNOFF_BALLOTS = 2, (13, 22)
SECTION_ROUND = ["CD_MUNICIPIO", "NR_ZONA", "NR_SECAO", "NR_TURNO"]


def file_stream(spark: SparkSession, source: str, schema, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch))
            .parquet(source))


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# ---------------------------------------------------------------- additive totals

BENEFIT_TOTALS = "mes_competencia string, uf string, total double, payments bigint"


def stream_benefit_totals(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Monthly payment totals per state, kept current as payment files arrive."""
    rows = file_stream(spark, source, BENEFIT_PAYMENTS, files_per_batch)
    totals = rows.groupBy("mes_competencia", "uf").agg(
        exact_sum_to_cent("valor_parcela").alias("total"), F.count(F.lit(1)).cast("bigint").alias("payments"))
    _run(totals.writeStream.outputMode("complete").foreachBatch(replace_snapshot(out_dir)), checkpoint)
    return current(spark, out_dir, BENEFIT_TOTALS)


REGIONAL = "grp string, n bigint, r double"


def stream_regional_correlation(spark: SparkSession, source: str, payments: DataFrame, checkpoint: str,
                                out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Per-candidate regional correlation kept current as vote files arrive.

    Payment totals per state are computed once from the static payment
    table and written before the stream starts; each batch joins the
    complete run-off vote totals (one row per state and name) to them.
    """
    pay_dir = fresh_dir(f"{out_dir}/_payment_totals")
    (payments.groupBy("uf").agg(exact_sum_to_cent("valor_parcela").alias("valor_parcela"))
     .write.parquet(pay_dir))
    pay_totals = spark.read.parquet(pay_dir)
    rows = file_stream(spark, source, VOTE_TALLIES, files_per_batch)
    votes = (rows.filter((F.col("NR_TURNO") == RUNOFF_ROUND) & F.col("NR_VOTAVEL").isin(*RUNOFF_BALLOTS))
             .groupBy("SG_UF", "NM_VOTAVEL")
             .agg(F.coalesce(F.sum("QT_VOTOS"), F.lit(0)).cast("bigint").alias("QT_VOTOS")))

    def correlate(batch: DataFrame) -> DataFrame:
        joined = join_inner(batch, pay_totals, "SG_UF", "uf")
        return (pearson_by_group(joined, "NM_VOTAVEL", "QT_VOTOS", "valor_parcela")
                .select(F.col("NM_VOTAVEL").alias("grp"), "n", "r"))

    _run(votes.writeStream.outputMode("complete").foreachBatch(replace_snapshot(out_dir, correlate)),
         checkpoint)
    return current(spark, out_dir, REGIONAL)


# ---------------------------------------------------------------- current section versions

def section_rows(rows: DataFrame) -> DataFrame:
    """All rows so far of every section-round that a batch of a vote stream touches.

    Each row carries the time of the batch that brought it, and ``batch_time``
    is that of the current one. Spark keeps both in the checkpoint, so a
    replayed batch has the same.
    """
    row = F.struct(F.col("DT_GERACAO").alias("dt"), "SG_UF", "NR_VOTAVEL", "QT_VOTOS",
                   F.md5(F.to_json(F.struct(*rows.columns))).alias("sig"))
    return (rows.withColumn("arrived", F.current_timestamp()).groupBy(*SECTION_ROUND)
            .agg(F.collect_set(F.struct(row.alias("row"), "arrived")).alias("rows"))
            .withColumn("batch_time", F.current_timestamp()))


def _current_rows(rows: Column) -> Column:
    """The distinct rows of a section-round's latest version."""
    found = F.array_distinct(F.transform(rows, lambda r: r["row"]))
    latest = F.array_max(F.transform(found, lambda r: r["dt"]))
    return F.filter(found, lambda r: r["dt"] == latest)


def version_changes(sections: DataFrame) -> DataFrame:
    """What a batch changes: rows of current versions with ``sign`` 1, and of those before the batch with -1."""
    before = _current_rows(F.filter("rows", lambda r: r["arrived"] != F.col("batch_time")))
    signed = lambda rows, sign: F.transform(rows, lambda r: F.struct(F.lit(sign).alias("sign"), r.alias("row")))
    return (sections.select(*SECTION_ROUND, F.explode(F.concat(signed(before, -1), signed(_current_rows(F.col("rows")), 1))).alias("change"))
            .select(*SECTION_ROUND, "change.sign", "change.row.*"))


def _summed_changes(sections: DataFrame, keys: list[str]) -> DataFrame:
    """Changes of votes and of contributing sections by round and further keys."""
    votes = F.coalesce(F.sum("QT_VOTOS"), F.lit(0))
    return (version_changes(sections).withColumn("hour", F.date_trunc("hour", "dt"))
            .groupBy(*SECTION_ROUND, "sign", *keys).agg(votes.alias("votes"))
            .groupBy("NR_TURNO", *keys).agg(F.sum(F.col("sign") * F.col("votes")).alias("votes"),
                                            F.sum("sign").alias("sections")))


VOTE_TOTALS = "NR_TURNO bigint, SG_UF string, NR_VOTAVEL bigint, votes bigint, sections bigint"


def stream_vote_totals(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Vote totals per round, state and ballot over the current version of every section."""
    sections = section_rows(file_stream(spark, source, VOTE_TALLIES, files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_deltas(batch.sparkSession, out_dir, _summed_changes(batch, ["SG_UF", "NR_VOTAVEL"]),
                   ["NR_TURNO", "SG_UF", "NR_VOTAVEL"], ["votes", "sections"], batch_id, live="sections")

    _run(sections.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return current(spark, out_dir, VOTE_TOTALS)


HOURLY = "NR_TURNO bigint, hour timestamp, sections bigint, votes bigint"


def stream_hourly_vote_progress(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Sections counted and votes per round and hour of generation, current versions only."""
    sections = section_rows(file_stream(spark, source, VOTE_TALLIES, files_per_batch))

    def sink(batch: DataFrame, batch_id: int) -> None:
        add_deltas(batch.sparkSession, out_dir, _summed_changes(batch, ["hour"]), ["NR_TURNO", "hour"],
                   ["sections", "votes"], batch_id, live="sections")

    _run(sections.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return current(spark, out_dir, HOURLY)


# ---------------------------------------------------------------- hours that close

HOURS = "NR_TURNO bigint, hour timestamp, votes bigint, results bigint"
#: How long resent copies of a result are recognised; results that come even later than that are dropped.
REMEMBERED = "30 days"


def stream_hourly_votes_with_limit(spark: SparkSession, source: str, checkpoint: str, out_dir: str, limit_hours: int = 6,
                                   files_per_batch: int = 1) -> DataFrame:
    """Votes per round and hour of generation, each hour closed once results ``limit_hours`` newer have arrived.

    A closed hour never changes again: rows that come for it later go to a
    table of their own (``late_votes``), and none is counted in both. Spark's
    own limit would drop them without a trace, so it only bounds how long
    resent copies are recognised. ``results`` is the number of rows counted.
    """
    rows = file_stream(spark, source, VOTE_TALLIES, files_per_batch)
    rows = rows.withWatermark("DT_GERACAO", REMEMBERED).dropDuplicates(rows.columns)

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        newest = read_before(s, f"{out_dir}/newest", batch_id, "newest timestamp")
        newest = s.createDataFrame([], "newest timestamp") if newest is None else newest
        open_from = F.date_trunc("hour", newest.select(F.max("newest") - F.make_interval(hours=F.lit(limit_hours))).scalar())
        judged = batch.withColumn("hour", F.date_trunc("hour", "DT_GERACAO")).withColumn("late", F.coalesce(F.col("hour") < open_from, F.lit(False)))
        judged.persist()
        try:
            judged.where("late").select(*batch.columns).write.parquet(new_attempt(f"{out_dir}/late", "batch", batch_id))
            counted = judged.where("not late").groupBy("NR_TURNO", "hour").agg(
                F.coalesce(F.sum("QT_VOTOS"), F.lit(0)).alias("votes"), F.count("*").alias("results"))
            add_deltas(s, f"{out_dir}/hours", counted, ["NR_TURNO", "hour"], ["votes", "results"], batch_id, live="results")
            write_snapshot(newest.unionByName(judged.select(F.col("DT_GERACAO").alias("newest"))).agg(F.max("newest").alias("newest")),
                           f"{out_dir}/newest", batch_id)
        finally:
            judged.unpersist()

    _run(rows.writeStream.foreachBatch(sink), checkpoint)
    return current(spark, f"{out_dir}/hours", HOURS)


def late_votes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows that came after their hour was closed."""
    attempts = list(numbered_attempts(spark, f"{out_dir}/late", "batch", "_SUCCESS").values())
    return spark.read.schema(VOTE_TALLIES).parquet(*attempts) if attempts else spark.createDataFrame([], VOTE_TALLIES)


# ---------------------------------------------------------------- keyed merge

def stream_precinct_upsert(spark: SparkSession, source: str, checkpoint: str, target_dir: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Merge precinct publications into the current table as they arrive."""
    rows = file_stream(spark, source, PRECINCT_MONTHLY, files_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, target_dir, batch.filter(F.col("cisp").isNotNull()),
                     ["cisp", "ano", "mes"], "atualizado_em", number=batch_id)

    _run(rows.writeStream.foreachBatch(sink), checkpoint)
    return current(spark, target_dir, PRECINCT_MONTHLY)


# ---------------------------------------------------------------- raw lines

def stream_ingest_raw_lines(spark: SparkSession, source: str, manifest: DataFrame, checkpoint: str,
                            out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Parse raw CSV lines as they land into the three parsed tables and the quarantine.

    Each batch writes good and bad lines in one pass into a new attempt folder
    under ``batches``; a replayed batch writes another attempt and readers
    take one complete attempt per batch, so no line is lost or counted twice.
    Lines whose file header has not arrived yet are set aside by file, and
    read again in the batch that brings the header. Returns the quarantine
    table.
    """
    rows = file_stream(spark, source, RAW_CSV_LINES, files_per_batch)
    state_dir = f"{out_dir}/_state"
    # The manifest is static: size-check it once for the broadcast, not per batch.
    small_manifest = manifest.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS

    def sink(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        headers_dir, waiting_dir = f"{state_dir}/headers", f"{state_dir}/waiting"
        earlier = read_appended(s, headers_dir, batch_id, RAW_CSV_LINES)
        arrived = batch.filter(F.col("line_no") == 1).join(earlier.select("file_id"), "file_id", "left_anti")
        arrived = s.read.schema(RAW_CSV_LINES).parquet(write_snapshot(arrived, headers_dir, batch_id))
        headers = earlier.unionByName(arrived)
        lines = batch.filter(F.col("line_no") != 1)
        write_snapshot(lines.join(headers.select("file_id"), "file_id", "left_anti"), waiting_dir, batch_id, ["file_id"])
        released = (read_appended(s, waiting_dir, batch_id, RAW_CSV_LINES)
                    .join(arrived.select("file_id"), "file_id", "left_semi"))
        ready = lines.join(headers.select("file_id"), "file_id", "left_semi").unionByName(released)
        write_lines(classify_lines(ready.unionByName(headers), manifest, broadcast_files=small_manifest), tuple(LAYOUTS),
                    new_attempt(f"{out_dir}/batches", "batch", batch_id))

    _run(rows.writeStream.foreachBatch(sink), checkpoint)
    return ingested_tables(spark, out_dir)[QUARANTINE]


def ingested_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The three parsed tables and the quarantine written by ``stream_ingest_raw_lines``."""
    base = f"{out_dir}/batches"
    attempts = numbered_attempts(spark, base, "batch", "_SUCCESS").values()
    return {outcome: read_lines(spark, outcome, *attempts, base=base) for outcome in OUTCOMES}
