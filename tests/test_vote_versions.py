"""Vote jobs on a hand-worked table with a re-totalised section, a resent one and a tie."""

import datetime as dt

import pytest

from civicstat.plans import votes
from fixtures import write_tables

FIRST, LATER = dt.datetime(2026, 10, 25, 20), dt.datetime(2026, 10, 27, 9)

# Made-up results of three polling sections.
RESENT = [(FIRST, 2, "SP", 1, 1, 2, 13, 10), (FIRST, 2, "SP", 1, 1, 2, 22, 40)]
ROWS = [(FIRST, 2, "SP", 1, 1, 1, 13, 100), (FIRST, 2, "SP", 1, 1, 1, 22, 50),
        (LATER, 2, "SP", 1, 1, 1, 13, 103), (LATER, 2, "SP", 1, 1, 1, 22, 50), (LATER, 2, "SP", 1, 1, 1, 95, 4),
        *RESENT, *RESENT,
        (FIRST, 2, "BA", 2, 1, 1, 13, 30), (FIRST, 2, "BA", 2, 1, 1, 22, 30)]


@pytest.fixture()
def folder(spark, workdir):
    table = spark.createDataFrame(ROWS, "DT_GERACAO timestamp, NR_TURNO long, SG_UF string, CD_MUNICIPIO long, "
                                        "NR_ZONA long, NR_SECAO long, NR_VOTAVEL long, QT_VOTOS long")
    register = spark.createDataFrame([(13, "ÁGATA"), (22, "JOÃO")], "NR_VOTAVEL long, NM_VOTAVEL string")
    return write_tables(spark, workdir, vote_tallies=table, candidates=register)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_state_winners_keep_ties(spark, folder):
    found = rows(votes.state_winners(spark, folder), "SG_UF", "NR_VOTAVEL", "votes", "share")
    assert found == [("BA", 13, 30, 0.5), ("BA", 22, 30, 0.5), ("SP", 13, 113, pytest.approx(113 / 203))]


def test_votes_by_municipality(spark, folder):
    found = rows(votes.votes_by_municipality(spark, folder), "CD_MUNICIPIO", "NR_VOTAVEL", "votes", "sections")
    assert found == [(1, 13, 113, 2), (1, 22, 90, 2), (1, 95, 4, 1), (2, 13, 30, 1), (2, 22, 30, 1)]


def test_national_results(spark, folder):
    found = rows(votes.national_results(spark, folder), "NR_VOTAVEL", "votes", "share")
    assert found == [(13, 143, pytest.approx(143 / 263)), (22, 120, pytest.approx(120 / 263)), (95, 4, None)]
    names = rows(votes.national_results(spark, folder).where("NR_VOTAVEL < 90"), "NR_VOTAVEL", "NM_VOTAVEL")
    assert names == [(13, "ÁGATA"), (22, "JOÃO")]


def test_retotalised_sections(spark, folder):
    found = rows(votes.retotalised_sections(spark, folder), "CD_MUNICIPIO", "NR_SECAO", "versions", "votes_first",
                 "votes_last", "changed_ballots")
    assert found == [(1, 1, 2, 150, 157, 2)]
