"""Stream jobs on small hand-built arrivals, including late, resent and re-totalised sections."""

import datetime as dt
import os

from civicstat.schemas import VOTE_TALLIES
from civicstat.streaming import jobs


def _t(day, hour):
    return dt.datetime(2026, 10, day, hour, 0, 0, tzinfo=dt.timezone.utc)


def _row(when, uf, muni, zona, secao, ballot, votes, turno=2):
    return (when, 2026, turno, uf, muni, "CIDADE", zona, secao, ballot, f"NOME {ballot}", votes)


# Made-up polling-section results, in arrival order, one file per batch.
BATCHES = [
    [_row(_t(4, 20), "SP", 1, 1, 1, 13, 100), _row(_t(4, 20), "SP", 1, 1, 1, 22, 50),
     _row(_t(4, 21), "BA", 2, 1, 7, 13, 30)],
    # Section (1, 1, 1) is re-totalised: ballot 22 changes and ballot 95 appears; ballot 13 is dropped.
    [_row(_t(6, 9), "SP", 1, 1, 1, 22, 53), _row(_t(6, 9), "SP", 1, 1, 1, 95, 2),
     # An exact resend of BA's only row.
     _row(_t(4, 21), "BA", 2, 1, 7, 13, 30)],
    # An older version of (1, 1, 1) arrives late and must change nothing; a null count counts 0 votes.
    [_row(_t(4, 19), "SP", 1, 1, 1, 13, 999), _row(_t(4, 22), None, 3, 2, 9, 22, None)],
]


def _write_batches(spark, folder):
    import pyarrow as pa
    import pyarrow.parquet as pq
    names = [f.name for f in VOTE_TALLIES.fields]
    types = [pa.timestamp("us", tz="UTC"), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(),
             pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64()]
    for i, rows in enumerate(BATCHES):
        columns = list(zip(*rows))
        table = pa.table([pa.array(list(c), type=t) for c, t in zip(columns, types)], names=names)
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_vote_totals_follow_current_versions(spark, workdir):
    source = os.path.join(workdir, "in")
    os.makedirs(source)
    _write_batches(spark, source)
    out = jobs.stream_vote_totals(spark, source, f"{workdir}/ck", f"{workdir}/out")
    got = {(r.NR_TURNO, r.SG_UF, r.NR_VOTAVEL): (r.votes, r.sections) for r in out.collect()}
    assert got == {(2, "SP", 22): (53, 1), (2, "SP", 95): (2, 1), (2, "BA", 13): (30, 1), (2, None, 22): (0, 1)}


def test_hourly_progress_counts_latest_hour_only(spark, workdir):
    source = os.path.join(workdir, "in")
    os.makedirs(source)
    _write_batches(spark, source)
    out = jobs.stream_hourly_vote_progress(spark, source, f"{workdir}/ck", f"{workdir}/out")
    got = {(r.NR_TURNO, r.hour.replace(tzinfo=dt.timezone.utc)): (r.sections, r.votes) for r in out.collect()}
    assert got == {(2, _t(6, 9)): (1, 55), (2, _t(4, 21)): (1, 30), (2, _t(4, 22)): (1, 0)}


def test_closed_hours_never_change(spark, workdir):
    source = os.path.join(workdir, "in")
    os.makedirs(source)
    _write_batches(spark, source)
    out = jobs.stream_hourly_votes_with_limit(spark, source, f"{workdir}/ck", f"{workdir}/out")
    got = {(r.NR_TURNO, r.hour.replace(tzinfo=dt.timezone.utc)): (r.votes, r.results) for r in out.collect()}
    assert got == {(2, _t(4, 20)): (150, 2), (2, _t(4, 21)): (30, 1), (2, _t(6, 9)): (55, 2)}
    assert sorted(r.DT_GERACAO.hour for r in jobs.late_votes(spark, f"{workdir}/out").collect()) == [19, 22]
