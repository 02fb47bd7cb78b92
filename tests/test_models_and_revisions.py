"""Monitoring of several models, revisions by late rows, and the stress test."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from driftwatch.constants import  FEATURES
from driftwatch.plans import drift_jobs, revisions, stress
from driftwatch.plans.monitor import MonitorStore


def close(a, b):
    return a == b or isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def same_rows(a, b):
    return len(a) == len(b) and all(len(x) == len(y) and all(map(close, x, y)) for x, y in zip(sorted(a, key=str), sorted(b, key=str)))


def test_revisions_are_the_same_in_any_order_of_deliveries(spark, sf0001, scratch_dir):
    edges, profile = drift_jobs.known_reference(spark, sf0001)
    prod = spark.read.parquet(os.path.join(sf0001, "prod_txns.parquet")).cache()
    # Some transactions are made up to have been received earlier, too, with other values.
    earlier = prod.where("txn_id % 5 = 0").withColumns({"received_at": F.col("received_at") - F.expr("interval 3 days"), "v4": F.col("v4") + 1})
    rows = prod.union(earlier).withColumn("part", F.pmod(F.xxhash64("txn_id", "received_at"), F.lit(4)))
    results = []
    for name, order in (("whole", [None]), ("split", random.Random(1).sample(range(4), 4) + [2])):
        store = f"{scratch_dir}/{name}"
        for part in order:
            revisions.process_delivery(spark, rows if part is None else rows.where(f"part = {part}"), edges, store)
        results.append([tuple(r) for r in revisions.weekly_revisions(spark, store, edges, profile).collect()])
    assert same_rows(*results)


def test_revisions_match_a_recount_of_each_day(spark, sf0001):
    out = revisions.drift_revisions(spark, sf0001).collect()
    summary = {r.week: r for r in drift_jobs.week_drift_summary(spark, sf0001).collect()}
    last = {r.week: r for r in sorted(out, key=lambda r: r.delivered_on)}
    assert last.keys() == summary.keys()
    for week, r in last.items():
        assert close(r.max_psi, summary[week].max_psi) and r.n_drifted == summary[week].n_drifted
    assert any(r.late for r in out)
    before = {}
    for r in sorted(out, key=lambda r: r.delivered_on):
        assert r.changed == (before.get(r.week, r.psi_status) != r.psi_status)
        before[r.week] = r.psi_status

    from driftwatch.operators import drift
    from driftwatch.sources.tables import batches

    known = drift_jobs.known_reference(spark, sf0001)
    first = batches(spark, sf0001, FEATURES)
    for r in random.Random(2).sample(out, 2):
        day = first.where((F.col("week") == r.week) & (F.to_date("received_at") <= F.lit(r.delivered_on)))
        found = drift.drift_summary(drift.psi_against(drift.long_values(day, ["week"]), *known)).first()
        assert day.count() == r.n_txn and close(found.max_psi, r.max_psi) and found.n_drifted == r.n_drifted


def test_monitor_reacts_to_the_injected_shift_alone(spark, data_root):
    rows = sorted(stress.drift_stress_test(spark, os.path.join(data_root, "sf0.1")).collect(), key=lambda r: r.week)
    assert [r.week for r in rows] == list(range(1, 13)) and all(r.n_txn == min(5000, rows[0].n_txn) for r in rows)
    assert all(r.max_psi < 0.05 and r.status == "OK" for r in rows[:4]) and rows[11].max_psi > 1
    for status, column in (("WARNING", "first_warning"), ("CRITICAL", "first_critical")):
        assert {r[column] for r in rows} == {min((r.week for r in rows if r.status == status), default=None)}
