"""Edge cases of the operators: nulls, constants, ties, repeats and partitioning."""

import pytest
from pyspark.sql import functions as F

from civicstat.functions.numbers import format_locale, parse_decimal_comma
from civicstat.functions.stats import exact_sum_to_cent
from civicstat.functions.text import normalise_charset_name, split_csv_fields
from civicstat.operators import regression as reg
from civicstat.operators.correlation import pearson_by_group, pearson_overall
from civicstat.operators.percentile import exact_percentiles, filter_below_percentile
from civicstat.operators.relational import encode_categorical, join_inner, rank_totals, sum_by
from civicstat.operators.versions import latest_row_per_key, latest_version_rows


def test_sums_keep_or_drop_null_keys(spark):
    df = spark.createDataFrame([(None, 5), ("a", None)], "k string, v long")
    kept = sorted(sum_by(df, ["k"], ["v"]).collect(), key=lambda r: (r.k is not None, str(r.k)))
    assert [tuple(r) for r in kept] == [(None, 5), ("a", 0)]
    assert [tuple(r) for r in sum_by(df, ["k"], ["v"], drop_null_keys=True).collect()] == [("a", 0)]


def test_money_sums_exactly(spark):
    df = spark.createDataFrame([("x", 0.1), ("x", 0.2)], "k string, v double").repartition(2)
    assert df.groupBy("k").agg(exact_sum_to_cent("v").alias("t")).first().t == 0.3


def test_null_keys_never_join(spark):
    left = spark.createDataFrame([(None, 1)], "k string, a long")
    right = spark.createDataFrame([(None, 2)], "j string, b long")
    assert join_inner(left, right, "k", "j").count() == 0


def test_percentile_interpolates(spark):
    df = spark.range(1, 21).select(F.col("id").alias("v"))
    assert exact_percentiles(df, "v", [0.95], ["p"]).first().p == pytest.approx(19.05)


def test_constant_column_cut_leaves_nothing(spark):
    df = spark.createDataFrame([(7,)] * 5, "v long")
    assert filter_below_percentile(df, "v", 0.95).count() == 0


def test_pearson_null_for_constant_or_single_row(spark):
    const = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0)], "x long, y double")
    assert pearson_overall(const, "x", "y").first().r is None
    one = spark.createDataFrame([(1, 2.0)], "x long, y double")
    assert pearson_overall(one, "x", "y").first().r is None
    grouped = pearson_by_group(const.withColumn("g", F.lit("a")), "g", "x", "y").first()
    assert grouped.n == 3 and grouped.r is None


def test_pearson_skips_incomplete_pairs(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 7), (None, 9)], "x long, y long")
    row = pearson_overall(df, "x", "y").first()
    assert row.n == 3 and row.r == pytest.approx(0.993399, abs=1e-6)


def test_rank_puts_null_first(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 2.0)], "k string, v double")
    ranked = [r.k for r in rank_totals(df, "v", "k").orderBy("position").collect()]
    assert ranked == ["b", "c", "a"]


def test_codes_agree_across_tables(spark):
    left = spark.createDataFrame([("SP",), ("AC",), (None,)], "value string")
    right = spark.createDataFrame([("BA",), ("SP",)], "value string")
    codes = {r.value: r.code for r in encode_categorical(left.unionByName(right)).collect()}
    assert codes == {"AC": 0, "BA": 1, "SP": 2}


def test_decimal_comma_and_locale_text(spark):
    df = spark.createDataFrame([("600,50",), ("12.5",), ("1.234,56",), ("NA",), ("",)], "t string")
    got = [r.v for r in df.select(parse_decimal_comma("t").alias("v")).collect()]
    assert got == [600.5, 12.5, None, None, None]
    nums = spark.createDataFrame([(1234567.891,), (-1234.5,), (0.125,), (None,)], "v double")
    text = [r.t for r in nums.select(format_locale("v").alias("t")).collect()]
    assert text == ["1.234.567,89", "-1.234,50", "0,12", None]


def test_csv_field_splitting(spark):
    # Made-up lines exercising quoting rules.
    df = spark.createDataFrame([('"a ""b"";c";2',), ("b;NA",), ("c;",), ("",)], "line string")
    got = [r.f for r in df.select(split_csv_fields("line", ";").alias("f")).collect()]
    assert got == [['a "b";c', "2"], ["b", "NA"], ["c", ""], [""]]


def test_charset_names():
    for name in ("Latin 1", "latin1", "iso-8859-1", "ISO-8859-1"):
        assert normalise_charset_name(name) == "iso-8859-1"
    assert normalise_charset_name(None) == "utf-8"
    with pytest.raises(ValueError):
        normalise_charset_name("koi8-r")


def test_split_is_the_same_on_any_partitioning(spark):
    base = spark.range(100).select(F.col("id").alias("k"), F.col("id").alias("x"), F.col("id").alias("y"))
    sets = []
    for parts in (1, 2, 4, 7):
        split = reg.train_test_split(base.repartition(parts), "k")
        sets.append(frozenset(r.k for r in split.filter("is_test").collect()))
    assert len(set(sets)) == 1 and len(sets[0]) == 20


def test_scaler_and_constant_fit(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 1.0)], "x long, y double")
    s = reg.scaler_fit(df, "x").first()
    assert s.mean == 2 and s.scale == pytest.approx(0.816497, abs=1e-6)
    const = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0)], "x long, y double")
    sc = reg.scaler_fit(const, "x")
    assert sc.first().scale == 1
    z = reg.scaler_transform(const, sc, "x")
    m = reg.ols_fit(z, sc, "z", "y").first()
    assert (m.slope_scaled, m.intercept_scaled) == (0.0, 2.0)


def test_r2_can_be_negative(spark):
    df = spark.createDataFrame([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)], "y double, prediction double")
    assert reg.r2_holdout(df, "y").first().r2 == pytest.approx(-149)


def test_latest_versions(spark):
    rows = [("s", 1, "a", 5), ("s", 1, "a", 5), ("s", 2, "b", 7), ("s", 2, "c", 1), ("t", 1, "a", 2)]
    df = spark.createDataFrame(rows, "k string, v long, ballot string, n long")
    got = sorted(tuple(r) for r in latest_version_rows(df, ["k"], "v").collect())
    assert got == [("s", 2, "b", 7), ("s", 2, "c", 1), ("t", 1, "a", 2)]
    one = sorted(tuple(r) for r in latest_row_per_key(df, ["k"], "v").collect())
    assert one == [("s", 2, "c", 1), ("t", 1, "a", 2)]


def test_codes_apply_with_null_kept(spark):
    from civicstat.operators.relational import apply_codes
    codes = encode_categorical(spark.createDataFrame([("SP",), ("AC",)], "value string"))
    rows = spark.createDataFrame([("SP", 1), (None, 2), ("AC", 3)], "uf string, n long")
    got = sorted((r.n, r.uf_code) for r in apply_codes(rows, "uf", codes).collect())
    assert got == [(1, 1), (2, None), (3, 0)]


def test_sliced_percentiles_equal_the_full_method(spark):
    draws = [(g, v * 1.37 ** g - 40.0) for g in range(6) for v in range(7 ** g % 900 + 1)]
    draws += [(1, None), (7, None), (None, 2.0), (8, -3.5), (8, -3.5), (8, 1e12)]
    rows = spark.createDataFrame(draws, "g long, v double").repartition(7)
    probs, names = [0.0, 0.5, 0.9, 0.99, 1.0], ["a", "b", "c", "d", "e"]
    for groups in (["g"], []):
        full = {tuple(r) for r in exact_percentiles(rows, "v", probs, names, groups, sliced=False).collect()}
        sliced = [tuple(r) for r in exact_percentiles(rows, "v", probs, names, groups).collect()]
        assert len(sliced) == len(full) and set(sliced) == full
    none = exact_percentiles(rows.limit(0), "v", [0.5], ["p"])
    assert [tuple(r) for r in none.collect()] == [(0, None)]


def test_spearman_uses_average_ranks(spark):
    from civicstat.operators.correlation import spearman_by_group
    rows = [("g", 1, 10), ("g", 2, 20), ("g", 2, 20), ("g", 3, 15), ("h", 1, 1), ("h", None, 2)]
    df = spark.createDataFrame(rows, "k string, x long, y long")
    got = {r.k: r for r in spearman_by_group(df, "k", "x", "y").collect()}
    # Ranks of x: 1, 2.5, 2.5, 4; of y: 1, 3.5, 3.5, 2 (Pearson of those ranks).
    rx, ry = [1, 2.5, 2.5, 4], [1, 3.5, 3.5, 2]
    mx, my = sum(rx) / 4, sum(ry) / 4
    sxy = sum((a - mx) * (b - my) for a, b in zip(rx, ry))
    sxx = sum((a - mx) ** 2 for a in rx)
    syy = sum((b - my) ** 2 for b in ry)
    assert got["g"].n == 4 and got["g"].rho == pytest.approx(sxy / (sxx * syy) ** 0.5)
    assert got["h"].n == 1 and got["h"].rho is None


def test_merge_touches_only_updated_years(spark, workdir):
    from civicstat.operators.versions import merge_latest
    schema = "k long, ano long, v long, t long"
    first = spark.createDataFrame([(1, 2020, 10, 1), (2, 2021, 20, 1)], schema)
    merge_latest(spark, workdir, first, ["k", "ano"], "t", touched_by="ano")
    update = spark.createDataFrame([(2, 2021, 21, 2), (2, 2021, 99, 0), (3, 2021, 30, 1)], schema)
    out = merge_latest(spark, workdir, update, ["k", "ano"], "t", touched_by="ano")
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2020, 10, 1), (2, 2021, 21, 2), (3, 2021, 30, 1)]
    again = merge_latest(spark, workdir, update, ["k", "ano"], "t", touched_by="ano")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def test_tasks_grow_in_number_with_the_rows(spark, monkeypatch):
    from civicstat.operators import relational
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 10)
    rows = spark.range(400).selectExpr("id % 200 as k", "if(id < 200, 0.0D, -0.0D) as v")
    spread = relational.spread_by(rows, ["k"])
    assert spread.rdd.getNumPartitions() == 40 and spread.distinct().count() == 200
    assert spread.distinct().rdd.getNumPartitions() == 40
