"""Matches the municipality names written in payment and vote rows with the register.

Names are compared without case and accents and may differ by two typing
errors. Comparing every name with every registered one isn't needed: if a
registered name is cut into three parts, two errors leave at least one part
intact, at most two places from where it was. So each name looks up its own
pieces among the parts, and only names that share one are compared in full.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstat.plans.payments import STATE, payments
from civicstat.plans.votes import votes
from civicstat.tables import read_table

MOST_ERRORS = 2


@cache
def _accents() -> tuple[str, str]:
    """Accented characters with their plain ones; what follows in the first text is to be removed."""
    plain, marks = {}, []
    for code in range(0x80, min(sys.maxunicode, 0xFFFF) + 1):
        char = chr(code)
        if unicodedata.combining(char):
            marks.append(char)
            continue
        left = [c for c in unicodedata.normalize("NFD", char) if not unicodedata.combining(c)]
        if len(left) == 1 and left[0] != char:
            plain[char] = left[0]
    return "".join(plain) + "".join(marks), "".join(plain.values())


def folded(text: str | Column) -> Column:
    """Text without accents, in upper case, with single spaces and none at the ends."""
    plain = F.translate(F.col(text) if isinstance(text, str) else text, *_accents())
    return F.trim(F.regexp_replace(F.upper(plain), r"(?U)\s+", " "))


def _parts(name: Column, length: Column, shift: Column) -> Column:
    """The three pieces of ``name`` that stand where a name of ``length`` characters has its parts, moved by ``shift``."""
    count = MOST_ERRORS + 1
    starts = [F.floor(length * k / count).cast("int") for k in range(count + 1)]
    return F.array(*(F.struct(F.lit(k).alias("part"), F.substring(name, F.greatest(starts[k] + shift, F.lit(0)) + 1, starts[k + 1] - starts[k])
                              .alias("piece")) for k in range(count)))


def close_names(names: DataFrame, register: DataFrame, state: str, name: str) -> DataFrame:
    """Pairs of a name and a registered one of the same state with at most two errors between them.

    Both tables have columns ``state`` and ``name``; the register's name is
    returned as ``registered``, with the ``distance``.
    """
    errors = F.array(*(F.lit(k) for k in range(-MOST_ERRORS, MOST_ERRORS + 1)))
    parts = register.select(state, F.col(name).alias("registered"), F.length(name).alias("length"),
                            F.inline(_parts(F.col(name), F.length(name), F.lit(0))))
    asked = (names.select(state, name, F.explode(errors).alias("longer")).withColumn("length", F.length(name) + F.col("longer"))
             .where("length >= 0").withColumn("shift", F.explode(errors))
             .select(state, name, "length", F.inline(_parts(F.col(name), F.col("length"), F.col("shift")))))
    pairs = asked.distinct().join(parts, [state, "length", "part", "piece"]).select(state, name, "registered").distinct()
    return pairs.withColumn("distance", F.levenshtein(name, "registered", MOST_ERRORS).cast("bigint")).where("distance >= 0")


def municipality_name_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registered municipality for every state and name written in payment and vote rows.

    A name belongs to the closest registered ones of its state; ``cd_municipio``
    is given if there is only one, and none is sought beyond two errors.
    """
    written = payments(spark, source_dir).select(F.lit("payments").alias("source"), F.col(STATE).alias("state"), F.col("nome_municipio").alias("name"))
    written = written.unionByName(votes(spark, source_dir).select(
        F.lit("votes").alias("source"), F.col("SG_UF").alias("state"), F.col("NM_MUNICIPIO").alias("name")))
    written = (written.dropna().groupBy("source", "state", "name").agg(F.count("*").alias("rows"))
               .withColumns({"in_state": folded("state"), "plain": folded("name")}))
    register = (read_table(spark, source_dir, "municipalities").groupBy(folded("sg_uf").alias("in_state"), folded("nm_municipio").alias("plain"))
                .agg(F.count("*").alias("places"), F.min("cd_municipio").alias("code")))
    names = written.select("in_state", "plain").distinct()
    exact = names.join(register.select("in_state", "plain"), ["in_state", "plain"])
    others = names.join(register.select("in_state", "plain"), ["in_state", "plain"], "left_anti")
    near = close_names(others, register, "in_state", "plain").unionByName(
        exact.select("in_state", "plain", F.col("plain").alias("registered"), F.lit(0).cast("bigint").alias("distance")))
    found = (near.join(register.withColumnRenamed("plain", "registered"), ["in_state", "registered"])
             .groupBy("in_state", "plain", "distance").agg(F.sum("places").alias("matches"), F.min("code").alias("code"))
             .groupBy("in_state", "plain").agg(F.min(F.struct("distance", "matches", "code")).alias("best")))
    return written.join(found, ["in_state", "plain"], "left").select(
        "source", "state", "name", "rows", "best.distance", F.coalesce("best.matches", F.lit(0)).alias("matches"),
        F.when(F.col("best.matches") == 1, F.col("best.code")).alias("cd_municipio"))
