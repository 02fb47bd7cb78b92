"""The per-batch verdict agrees with the tests it chose, column by column."""

from __future__ import annotations

import os

import pytest

from driftwatch.operators import stats
from driftwatch.plans import stats_jobs


def test_verdicts_follow_the_chosen_tests(spark, data_root):
    data_dir = os.path.join(data_root, "odd") if os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "sf0.01")
    out = stats_jobs.dataset_drift(spark, data_dir).collect()
    ks = {(r.week, r.feature): r.drifted for r in stats_jobs.ks_by_week(spark, data_dir).collect()}
    ws = {(r.week, r.feature): r.drifted for r in stats_jobs.wasserstein_by_week(spark, data_dir).collect()}
    ch = {r.week: r.drifted for r in stats_jobs.channel_drift(spark, data_dir).collect()}
    tests = {r.column_name: r.test for r in out}
    assert tests["hour"] == "wasserstein" and tests["channel"] == "chi_square"
    by_week = {}
    for r in out:
        if r.test == "ks":
            assert r.drifted == ks[(r.week, r.column_name)]
        elif r.test == "wasserstein":
            assert r.drifted == ws[(r.week, r.column_name)]
        elif r.column_name == "channel":
            assert r.drifted == ch[r.week]
        by_week.setdefault(r.week, []).append(r)
    for week, rows in by_week.items():
        verdicts = [r.drifted for r in rows if r.drifted is not None]
        share = sum(verdicts) / len(verdicts) if verdicts else None
        assert rows[0].share_drifted == pytest.approx(share)
        assert all(r.dataset_drifted == (share is not None and share >= 0.5) for r in rows)


def test_verdicts_do_not_depend_on_the_size_of_value_ranges(spark, sf0001, monkeypatch):
    whole = stats_jobs.dataset_drift(spark, sf0001).orderBy("week", "column_name").collect()
    monkeypatch.setattr(stats, "RANGE_BITS", 5)
    assert whole and stats_jobs.dataset_drift(spark, sf0001).orderBy("week", "column_name").collect() == whole
