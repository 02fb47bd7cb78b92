"""The backfill of missed weeks, tracked metrics, chance PSI, approximate PSI and injected shifts."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.operators import drift, sampling
from driftwatch.plans import drift_jobs, monitor


def test_backfill_completes_the_store_once(spark, sf0001, scratch_dir):
    whole = monitor.run_monitor(spark, sf0001, monitor.MonitorStore(f"{scratch_dir}/whole"))
    weeks = {r.week: r for r in whole.collect()}
    store = monitor.MonitorStore(f"{scratch_dir}/gaps")
    monitor.run_monitor(spark, sf0001, store, weeks=[w for w in weeks if w not in (5, 30)])
    first = monitor.backfill(spark, sf0001, store).collect()
    assert {r.week for r in first if r.source == "backfilled"} == {5, 30} & set(weeks)
    assert {r.week for r in first if r.source == "no_data"} == set(range(min(weeks), max(weeks) + 1)) - set(weeks)
    for r in first:
        if r.source != "no_data":
            assert r[:3] == weeks[r.week][:3] and r.alert_status == weeks[r.week].alert_status
    stored = [spark.read.parquet(p).count() for p in (store.alert_log, store.metrics)]
    complete = [spark.read.parquet(f"{scratch_dir}/whole/{t}").count() for t in ("alert_log", "metrics")]
    assert stored == complete
    again = monitor.backfill(spark, sf0001, store)
    assert again.where("source = 'backfilled'").count() == 0
    assert [spark.read.parquet(p).count() for p in (store.alert_log, store.metrics)] == stored
    metrics = spark.read.parquet(store.metrics)
    assert metrics.groupBy("run_name", "name").count().where("count > 1").isEmpty()
    sizes = {r.step: r.value for r in metrics.where("name = 'max_psi'").collect()}
    assert all(math.isclose(sizes[w], r.max_psi) for w, r in weeks.items())


def test_chance_psi_bounds_random_batches():
    ref, size = [100, 100, 50, 250, 100], 40
    floor = drift_jobs.chance_psi(1, size, ref, 42, 4000, 0.95)
    share = np.array(ref) / sum(ref)
    batch = np.random.default_rng(9).multinomial(size, share, 20000) / size + 1e-4
    psi = ((batch - share - 1e-4) * np.log(batch / (share + 1e-4))).sum(axis=1)
    assert (psi > floor + 1e-9).mean() <= 0.07 and (psi >= floor - 1e-9).mean() >= 0.03
    assert floor == drift_jobs.chance_psi(1, size, ref, 42, 4000, 0.95)


def test_unknown_reference_version_is_an_error(spark, sf0001):
    with pytest.raises(ValueError, match="reference"):
        drift_jobs.psi_by_week(spark, sf0001, ref_version=99)


def test_approximate_psi_follows_from_its_edges(spark, sf0001):
    rows = [r for r in drift_jobs.psi_by_week_approx(spark, sf0001).where("feature = 'v14'").collect() if r.psi is not None][:5]
    ref = [r.value for r in drift_jobs.reference_long(spark, sf0001).where("feature = 'v14' and value is not null").collect()]
    batch = drift_jobs.batch_long(spark, sf0001).where("feature = 'v14' and value is not null").toPandas()
    for r in rows:
        own = batch.value[batch.week == r.week]
        a, b = (np.histogram(v, r.edges)[0] / len(v) + 1e-4 for v in (own, ref))
        assert math.isclose(r.psi, float(((a - b) * np.log(a / b)).sum()), abs_tol=1e-9)


def test_injected_shift_moves_mean_and_spread_only(spark):
    df = spark.range(20000).select(F.col("id").alias("txn_id"), F.lit(1.0).alias("a"), F.lit(5.0).alias("b"), (F.col("id") % 2).alias("target"), F.lit(0.5).alias("m"))
    stds = spark.createDataFrame([("a", 2.0), ("b", 1.0)], "feature string, stddev double")
    out = sampling.inject_shift(df, ["a"], "m", stds)
    r = out.agg(F.avg("a"), F.stddev("a"), F.min("b"), F.max("b"), F.sum("target")).first()
    assert abs(r[0] - 2.0) < 0.02 and abs(r[1] - 0.3) < 0.02 and (r[2], r[3], r[4]) == (5.0, 5.0, 10000)
    assert drift.long_values(out, ["txn_id"], ["a"]).where("value is null").isEmpty()
