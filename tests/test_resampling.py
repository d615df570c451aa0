"""Approximate aggregates within their bounds; resampling jobs against NumPy versions."""

import hashlib
import math
import os

import numpy as np
import pytest

import frames
from civicstat.functions.hashing import poisson1_thresholds
from civicstat.plans import payments, precincts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request):
    return os.path.join(frames.data_root(), request.param)


def test_approx_distinct_within_bound(spark, source):
    exact = {r.uf: r.beneficiaries for r in payments.distinct_beneficiaries_by_state(spark, source).collect()}
    approx = {r.uf: r.beneficiaries for r in payments.approx_distinct_beneficiaries(spark, source).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        allowed = 5 if e < 100 else 0.05 * e
        assert abs(approx[k] - e) <= allowed, (k, e, approx[k])


def test_approx_percentiles_are_values_near_the_rank(spark, source):
    df = payments.payments(spark, source).select("uf", "valor_parcela").toPandas()
    out = payments.approx_payment_percentiles(spark, source).collect()
    for r in out:
        group = df[df.uf.isna()] if r.uf is None else df[df.uf == r.uf]
        values = np.sort(group.valor_parcela.dropna().to_numpy())
        n = len(values)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n == 0:
                assert got is None
                continue
            ranks = np.nonzero(values == got)[0]
            # An actual value can sit up to one rank from a fractional p * (n - 1) in a small group.
            assert len(ranks) and np.min(np.abs(ranks - p * (n - 1))) <= max(0.01 * n, 1.0), (r.uf, p)


def _trimmed(spark, source):
    rows = precincts.trim_sequential(spark, source).collect()
    return np.array([r.cisp for r in rows]), np.array([r.x for r in rows], float), np.array([r.y for r in rows], float)


def _hash_order(keys, seed=42):
    return sorted(keys, key=lambda k: (hashlib.md5(f"{seed}:{k}".encode()).hexdigest(), k))


def test_kfold_matches_numpy(spark, source):
    keys, x, y = _trimmed(spark, source)
    pos = {k: i for i, k in enumerate(_hash_order(keys.tolist()))}
    fold = np.array([pos[k] % 5 for k in keys])
    got = {r.fold: r for r in precincts.kfold_r2(spark, source).collect()}
    for k in range(5):
        tr, te = fold != k, fold == k
        mean, sd = x[tr].mean(), x[tr].std()
        sd = sd if sd != 0 else 1.0
        z = (x[tr] - mean) / sd
        slope = np.cov(z, y[tr], bias=True)[0, 1] / z.var() if z.var() > 0 else 0.0
        intercept = y[tr].mean() - slope * z.mean()
        pred = intercept + slope * (x[te] - mean) / sd
        sse, sst = ((y[te] - pred) ** 2).sum(), ((y[te] - y[te].mean()) ** 2).sum()
        expected = None if te.sum() < 2 else (1 - sse / sst if sst else float(sse == 0))
        assert got[k].n_test == te.sum()
        assert got[k].r2 == pytest.approx(expected, rel=1e-9, abs=1e-9)


def _weights(keys, replicates=1000, seed=42):
    bounds = poisson1_thresholds()
    w = np.zeros((replicates, len(keys)))
    for b in range(replicates):
        for j, k in enumerate(keys):
            h = int(hashlib.md5(f"{seed}:{b}:{k}".encode()).hexdigest()[:8], 16)
            w[b, j] = next((i for i, t in enumerate(bounds) if h < t), len(bounds))
    return w


def test_bootstrap_matches_numpy(spark):
    source = frames.scale_dir("sf0.001")
    keys, x, y = _trimmed(spark, source)
    w = _weights(keys.tolist())
    rs, slopes, intercepts = [], [], []
    for wb in w:
        m = wb > 0
        if len(set(x[m])) > 1 and len(set(y[m])) > 1:
            cx = np.cov(x, y, aweights=wb, bias=True)
            rs.append(cx[0, 1] / math.sqrt(cx[0, 0] * cx[1, 1]))
        if len(set(x[m])) > 1:
            cx = np.cov(x, y, aweights=wb, bias=True)
            s = cx[0, 1] / cx[0, 0]
            slopes.append(s)
            intercepts.append(np.average(y, weights=wb) - s * np.average(x, weights=wb))
    got = precincts.bootstrap_pearson_interval(spark, source).first()
    assert got.replicates == len(rs)
    assert got.lower == pytest.approx(np.percentile(rs, 2.5), rel=1e-9)
    assert got.upper == pytest.approx(np.percentile(rs, 97.5), rel=1e-9)
    band = {r.g: r for r in precincts.trend_band(spark, source).collect()}
    grid = x.min() + np.arange(100) * (x.max() - x.min()) / 99
    preds = np.array(intercepts)[:, None] + np.array(slopes)[:, None] * grid[None, :]
    for g in (0, 37, 99):
        assert band[g].lower == pytest.approx(np.percentile(preds[:, g], 2.5), rel=1e-9)
        assert band[g].upper == pytest.approx(np.percentile(preds[:, g], 97.5), rel=1e-9)
