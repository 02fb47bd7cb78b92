"""Two-sample tests on hand-sized inputs and against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from driftwatch.operators import stats


def _long(spark, rows, with_week):
    if with_week:
        return spark.createDataFrame(rows, "week int, feature string, value double")
    return spark.createDataFrame(rows, "feature string, value double")


def brute_ks(a, b):
    a, b = np.sort(a), np.sort(b)
    pts = np.concatenate([a, b])
    fa = np.searchsorted(a, pts, side="right") / len(a)
    fb = np.searchsorted(b, pts, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def brute_w1(a, b):
    a, b = np.sort(a), np.sort(b)
    pts = np.unique(np.concatenate([a, b]))
    fa = np.searchsorted(a, pts, side="right") / len(a)
    fb = np.searchsorted(b, pts, side="right") / len(b)
    return float(np.sum(np.abs(fa - fb)[:-1] * np.diff(pts)))


def test_ks_and_wasserstein_hand_case(spark):
    ref = _long(spark, [("x", float(v)) for v in (1, 2, 3, 4)], False)
    batch = _long(spark, [(1, "x", float(v)) for v in (3, 4, 5, 6)], True)
    ks = stats.ks_table(ref, batch).collect()[0]
    assert ks.d == pytest.approx(0.5)
    assert ks.n_ref == 4 and ks.n_batch == 4
    w = stats.wasserstein_table(ref, batch).collect()[0]
    assert w.distance == pytest.approx(2.0)
    assert w.normalised == pytest.approx(1.788854, abs=1e-6)
    assert w.drifted
    back = stats.wasserstein_table(
        _long(spark, [("x", float(v)) for v in (3, 4, 5, 6)], False),
        _long(spark, [(1, "x", float(v)) for v in (1, 2, 3, 4)], True),
    ).collect()[0]
    assert back.distance == pytest.approx(2.0)


def test_against_brute_force_with_ties_and_missing(spark):
    rnd = random.Random(7)
    ref_vals = {f: [round(rnd.gauss(0, 1), 1) for _ in range(300)] for f in ("a", "b")}
    ref_rows = [(f, v) for f, vs in ref_vals.items() for v in vs] + [("a", None), ("b", float("nan"))]
    batch_vals = {}
    rows = []
    for w in (1, 2, 3):
        for f in ("a", "b"):
            vs = [round(rnd.gauss(0.3 * w, 1 + 0.2 * w), 1) for _ in range(120 + 40 * w)]
            batch_vals[(w, f)] = vs
            rows += [(w, f, v) for v in vs]
    rows += [(2, "a", None), (3, "b", float("nan"))]
    ref = _long(spark, ref_rows, False)
    batch = _long(spark, rows, True)
    ks = {(r.week, r.feature): r for r in stats.ks_table(ref, batch).collect()}
    ws = {(r.week, r.feature): r for r in stats.wasserstein_table(ref, batch).collect()}
    for (w, f), vs in batch_vals.items():
        assert ks[(w, f)].d == pytest.approx(brute_ks(ref_vals[f], vs), abs=1e-12)
        assert ws[(w, f)].distance == pytest.approx(brute_w1(ref_vals[f], vs), rel=1e-9, abs=1e-9)
        sd = float(np.std(ref_vals[f]))
        assert ws[(w, f)].normalised == pytest.approx(ws[(w, f)].distance / max(0.001, sd), rel=1e-9)


def test_a_value_range_has_a_limited_size(spark):
    rows = [(f, float(v % 97)) for f in ("a", "b") for v in range(500)]
    ranged = stats.value_ranges(_long(spark, rows, False), "feature", 4)
    ranges = ranged.groupBy("feature", "range").agg({"value": "count"}).collect()
    assert sum(r[2] for r in ranges) == 1000 and max(r[2] for r in ranges) <= 16


@pytest.mark.parametrize("bits", [0, 3])
def test_small_value_ranges_give_the_same_distances(spark, monkeypatch, bits):
    monkeypatch.setattr(stats, "RANGE_BITS", bits)
    rnd = random.Random(3)
    ref = [round(rnd.gauss(0, 1), 1) for _ in range(200)]
    batches = {w: [round(rnd.gauss(0.4 * w, 1), 1) for _ in range(60 * w)] for w in (1, 2)}
    found = stats.distances(_long(spark, [("x", v) for v in ref], False), _long(spark, [(w, "x", v) for w, vs in batches.items() for v in vs], True)).collect()
    assert len(found) == 2
    for r in found:
        assert r.gap == pytest.approx(brute_ks(ref, batches[r.week]), abs=1e-12)
        assert r.area == pytest.approx(brute_w1(ref, batches[r.week]), rel=1e-9)


def test_empty_side_gives_nulls(spark):
    ref = _long(spark, [("x", 1.0), ("x", 2.0), ("y", None)], False)
    batch = _long(spark, [(1, "x", None), (1, "y", 1.0)], True)
    ks = {r.feature: r for r in stats.ks_table(ref, batch).collect()}
    assert ks["x"].d is None and ks["x"].p_value is None and ks["x"].drifted is None
    assert ks["y"].d is None
    ws = {r.feature: r for r in stats.wasserstein_table(ref, batch).collect()}
    assert ws["x"].distance is None and ws["y"].distance is None


def test_p_value_matches_series(spark):
    from pyspark.sql import functions as F

    row = spark.range(1).select(stats.ks_p_value(F.lit(0.3), F.lit(100.0), F.lit(80.0)).alias("p")).collect()[0]
    lam = 0.3 * math.sqrt(100 * 80 / 180)
    p = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
    assert row.p == pytest.approx(min(1.0, max(0.0, p)))


def test_categorical_mix(spark):
    ref = spark.createDataFrame([("c", v) for v in ["pos"] * 6 + ["online"] * 4], "column string, category string")
    batch = spark.createDataFrame(
        [(1, "c", v) for v in ["pos"] * 3 + ["atm"] * 2] + [(2, "c", v) for v in ["pos"] * 6 + ["online"] * 4] + [(3, "c", None)],
        "week int, column string, category string",
    )
    out = {r.week: r for r in stats.categorical_table(ref, batch).collect()}
    assert out[2].chi2 == pytest.approx(0.0) and out[2].js == pytest.approx(0.0) and not out[2].drifted
    # week 1: categories pos, online, atm
    a = {"pos": 6, "online": 4, "atm": 0}
    b = {"pos": 3, "online": 0, "atm": 2}
    na, nb = 10, 5
    chi = 0.0
    js = 0.0
    for k in a:
        t = a[k] + b[k]
        ea, eb = na * t / (na + nb), nb * t / (na + nb)
        chi += (a[k] - ea) ** 2 / ea + (b[k] - eb) ** 2 / eb
        p, q = a[k] / na, b[k] / nb
        m = (p + q) / 2
        js += 0.5 * (p * math.log(p / m) if p else 0) + 0.5 * (q * math.log(q / m) if q else 0)
    assert out[1].n_categories == 3 and out[1].dof == 2
    assert out[1].chi2 == pytest.approx(chi)
    assert out[1].js == pytest.approx(math.sqrt(js))
    assert 3 not in out
