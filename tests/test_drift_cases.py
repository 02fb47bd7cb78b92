"""PSI on hand-sized inputs: edges, out-of-range values, smoothing and missing values."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from driftwatch.operators import drift


def _ref(spark, values, feature="x"):
    return spark.createDataFrame([(feature, v) for v in values], "feature string, value double")


def _batch(spark, values, feature="x", week=1):
    return spark.createDataFrame([(week, feature, v) for v in values], "week int, feature string, value double")


def _psi(spark, ref_vals, batch_vals, n_bins=2):
    out = drift.psi_table(_batch(spark, batch_vals), drift.long_values(
        spark.createDataFrame([(v,) for v in ref_vals], "x double"), [], ["x"]), ["week"], n_bins=n_bins)
    return out.collect()[0]


REF = [0.0, 1.0, 2.0, 3.0, 4.0]


def test_edges_are_interpolated_deciles(spark):
    edges = drift.exact_edges(_ref(spark, REF)).collect()[0].edges
    assert edges == pytest.approx([0.0, 0.4, 0.8, 1.2, 1.6, 2.0, 2.4, 2.8, 3.2, 3.6, 4.0])


def test_edges_match_numpy(spark):
    import numpy as np

    groups = {
        "ties": [1.0, 1.0, 1.0, 2.0, 2.0, 7.5, 7.5, 7.5, 7.5, 10.0, float("nan"), None],
        "constant": [3.0] * 5,
        "rounding": [7.81] * 52,
        "spread": [float(v) * 0.37 - 4.0 for v in range(41)],
        "empty": [None, float("nan")],
    }
    rows = [(g, v) for g, vals in groups.items() for v in vals]
    long = spark.createDataFrame(rows, "feature string, value double")
    got = {r.feature: (r.edges, r.n_ref) for r in drift.exact_edges(long).collect()}
    assert set(got) == set(groups)
    for g, vals in groups.items():
        clean = np.array([v for v in vals if v is not None and not math.isnan(v)])
        if clean.size == 0:
            assert got[g] == ([], 0)
            continue
        want = sorted(set(np.percentile(clean, [10 * i for i in range(11)]).tolist()))
        assert got[g][1] == clean.size
        assert len(got[g][0]) == len(want)
        assert got[g][0] == pytest.approx(want, abs=1e-12)


def test_constant_reference_has_one_edge_and_zero_psi(spark):
    row = drift.exact_edges(_ref(spark, [5.0] * 7)).collect()[0]
    assert row.edges == [5.0]
    assert _psi(spark, [5.0] * 7, [1.0, 2.0], n_bins=10).psi == 0.0


def test_binary_feature_is_blind(spark):
    ref = [0.0] * 95 + [1.0] * 5
    assert _psi(spark, ref, [0.0] * 10 + [1.0] * 10, n_bins=10).psi == pytest.approx(0.0)


@pytest.mark.parametrize(
    "batch,expected",
    [
        ([0.0, 1.0, 2.0, 3.0, 4.0], 0.0),
        ([0.0, 0.0, 1.0, 1.0, 4.0], 0.716521),
        ([2.0, 4.0], 3.522023),
        ([-1.0, 1.0, 3.0, 9.0], 0.376810),
        ([9.0, 9.0], 8.537529),
        ([0.0, 1.0, 2.0, 3.0, 4.0, None, float("nan")], 0.0),
    ],
    ids=["identical", "shifted_low", "edges_one_bin_empty", "half_out_of_range", "all_out_of_range", "missing_dropped"],
)
def test_two_bin_cases(spark, batch, expected):
    assert _psi(spark, REF, batch).psi == pytest.approx(expected, abs=1e-6)


def test_nothing_left_gives_null(spark):
    row = _psi(spark, REF, [None, float("nan")])
    assert row.psi is None and row.n_batch == 0


def test_profile_counts_sum_to_n_ref(spark):
    ref = drift.long_values(spark.createDataFrame([(float(i % 17),) for i in range(200)], "x double"), [], ["x"])
    _, profile = drift.reference_profile(ref)
    rows = profile.collect()
    assert sum(r.ref_count for r in rows) == rows[0].n_ref == 200
    assert all(r.ref_share == pytest.approx(r.ref_count / 200 + 1e-4) for r in rows)


def test_psi_is_non_negative_and_partition_free(spark):
    import random

    rnd = random.Random(3)
    ref_vals = [rnd.gauss(0, 1) for _ in range(400)]
    rows = [(w, "x", rnd.gauss(0.1 * w, 1)) for w in range(1, 6) for _ in range(150)]
    ref = drift.long_values(spark.createDataFrame([(v,) for v in ref_vals], "x double"), [], ["x"])
    batch = spark.createDataFrame(rows, "week int, feature string, value double")
    a = {r.week: r.psi for r in drift.psi_table(batch, ref).collect()}
    b = {r.week: r.psi for r in drift.psi_table(batch.repartition(7), ref.repartition(3)).collect()}
    assert all(v >= 0 for v in a.values())
    assert all(math.isclose(a[w], b[w], rel_tol=1e-12) for w in a)


def test_report_ranks_ties_in_reference_order(spark):
    # Golden week: the four shifted features of a reference report, plus two ties.
    psi = spark.createDataFrame(
        [(6, "v10", 0.2007), (6, "amount_log", 0.1756), (6, "v14", 0.1577), (6, "v4", 0.1537), (6, "v27", 0.0034), (6, "v2", 0.0034)],
        "week int, feature string, psi double",
    )
    report = {r.feature: r for r in drift.feature_drift_report(psi).collect()}
    assert [f for f, _ in sorted(((r.feature, r.rank) for r in report.values()), key=lambda t: t[1])] == [
        "v10", "amount_log", "v14", "v4", "v2", "v27"
    ]
    assert report["v10"].status == "CRITICAL" and report["v14"].status == "WARNING" and report["v2"].status == "OK"
    assert report["v10"].n_drifted == 4 and report["v10"].max_psi == pytest.approx(0.2007)
    top = drift.top_drifted(psi).collect()
    assert sorted((r.rank, r.feature) for r in top) == [(1, "v10"), (2, "amount_log"), (3, "v14")]


def test_summary_counts_strictly_above_warning(spark):
    psi = spark.createDataFrame([(1, "a", 0.10), (1, "b", None), (2, "a", None)], "week int, feature string, psi double")
    out = {r.week: r for r in drift.drift_summary(psi).collect()}
    assert out[1].max_psi == pytest.approx(0.10) and out[1].n_drifted == 0
    assert out[2].max_psi == 0.0 and out[2].n_drifted == 0


def test_a_value_is_compared_with_few_edges(spark):
    inf, edges = math.inf, [-math.inf, -1.0, 0.0, 2.5, math.inf]
    values = [None, math.nan, -inf, -3.0, -1.0, -0.0, 2.0, 2.5, 9.0, inf]
    for known, bins in ((edges, [None, None, 1, 1, 2, 3, 3, 4, 4, 4]), (edges[1:4], [None, None, None, None, 1, 2, 2, 2, None, None]), ([1.0], [None] * 10), ([], [None] * 10)):
        wide = drift.with_edge_columns(spark.createDataFrame([(known,)], "edges array<double>"))
        rows = _ref(spark, values).select(F.when(~F.isnan("value"), F.col("value")).alias("value")).coalesce(1).crossJoin(wide)
        assert [r[0] for r in rows.select(drift.bin_from_edge_columns(F.col("value"))).collect()] == bins
    text = str(drift.bin_from_edge_columns(F.col("value")))
    assert all(len(re.findall(rf"_e{i}\b", text)) == 1 for i in range(1, 11))
