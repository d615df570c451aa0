"""Stored monthly summaries against exact counts and ranks."""

import os

import pytest
from pyspark.sql import functions as F

import frames
from civicstat.plans import payments, summaries


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_answers_are_close_for_every_period(spark, scale):
    source = os.path.join(frames.data_root(), scale)
    rows = payments.payments(spark, source).select("uf", "mes_competencia", "nis_favorecido", "valor_parcela").toPandas()
    found = summaries.payment_summaries_any_period(spark, source).toPandas()
    months = sorted(rows["mes_competencia"].unique())
    assert not found.duplicated(["uf", "from_month", "to_month"]).any()
    periods = 0
    for first in months:
        for last in [m for m in months if m >= first]:
            inside = rows[rows["mes_competencia"].between(first, last)]
            answers = {None if r.uf != r.uf else r.uf: r for r in found[(found["from_month"] == first) & (found["to_month"] == last)].itertuples()}
            assert len(answers) == inside["uf"].nunique(dropna=False)
            periods += len(answers)
            for uf, group in inside.groupby("uf", dropna=False):
                answer, people = answers[None if uf != uf else uf], group["nis_favorecido"].nunique()
                amounts = group["valor_parcela"].dropna().sort_values().to_numpy()
                assert abs(answer.beneficiaries - people) <= max(5, 0.05 * people) and answer.n == len(amounts)
                for p, value in ((0.5, answer.p50), (0.9, answer.p90), (0.99, answer.p99)):
                    if not len(amounts):
                        assert value != value
                        continue
                    low, high = amounts.searchsorted(value, "left"), amounts.searchsorted(value, "right") - 1
                    rank, slack = p * (len(amounts) - 1), max(1, 0.01 * len(amounts))
                    assert high >= low and low - slack <= rank <= high + slack
    assert periods == len(found)


def test_a_new_month_leaves_the_others_alone(spark, workdir):
    rows = spark.createDataFrame([("SP", "202601", "a", 5.0), ("SP", "202602", "a", 7.0), ("SP", "202602", "b", None)],
                                 "uf string, mes_competencia string, nis_favorecido string, valor_parcela double")
    summaries.store_summaries(rows.where("mes_competencia = '202601'"), workdir)
    before = {name: os.path.getmtime(os.path.join(workdir, name)) for name in os.listdir(workdir) if name.startswith("month=")}
    summaries.store_summaries(rows.withColumn("valor_parcela", F.lit(1.0)), workdir)
    assert summaries.stored_months(spark, workdir) == ["202601", "202602"]
    assert all(os.path.getmtime(os.path.join(workdir, name)) == at for name, at in before.items())
    found = {tuple(r)[1:] for r in summaries.answer_periods(summaries.read_summaries(spark, workdir)).collect()}
    assert found == {("202601", "202601", 1, 1, 5.0, 5.0, 5.0), ("202602", "202602", 2, 2, 1.0, 1.0, 1.0), ("202601", "202602", 2, 3, 1.0, 5.0, 5.0)}
