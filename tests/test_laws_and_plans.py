"""Laws of the stored tables, seeded sampling, the model, and physical plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from driftwatch.operators import sampling
from driftwatch.plans import drift_jobs, feature_jobs, io_jobs, monitor


def _canon(rows):
    """Rows as sortable tuples with NaN replaced, since NaN never equals itself."""
    out = []
    for r in rows:
        out.append(tuple("NaN" if isinstance(v, float) and v != v else v for v in r))
    return sorted(out, key=repr)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_alert_append_twice_adds_nothing(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    first = io_jobs.append_alert_log(spark, sf001, log_path=path).count()
    second = io_jobs.append_alert_log(spark, sf001, log_path=path).count()
    assert first == second
    stored = spark.read.parquet(path)
    new = stored.where("source = 'new'")
    assert new.groupBy("model", "batch", "type").count().where("count > 1").count() == 0


def test_ingest_is_idempotent_and_checks_schema(spark, sf001, scratch_dir):
    delivered = spark.read.parquet(f"{sf001}/prod_txns.parquet")
    table, report = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "r")
    once = _canon(io_jobs.ingest_batches(spark, delivered, table, report).collect())
    twice = _canon(io_jobs.ingest_batches(spark, delivered, table, report).collect())
    assert once == twice
    assert len(once) == delivered.select("week", "txn_id").distinct().count()
    with pytest.raises(ValueError, match="amount_log"):
        io_jobs.ingest_batches(spark, delivered.drop("amount_log"), os.path.join(scratch_dir, "bad"), report)
    assert not os.path.exists(os.path.join(scratch_dir, "bad"))


def test_split_quota_exact_and_partition_free(spark):
    rows = [(i, 1 if i % 37 == 0 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "txn_id long, class int")
    a = sampling.stratified_split(df)
    b = sampling.stratified_split(df.repartition(11))
    sizes = {(r.split, r["class"]): r.n for r in sampling.split_sizes(a).collect()}
    n1 = sum(1 for _, c in rows if c == 1)
    n0 = len(rows) - n1
    assert sizes[("test", 1)] == int(n1 * 0.2 + 0.5) and sizes[("test", 0)] == int(n0 * 0.2 + 0.5)
    assert sorted(a.where("split = 'test'").select("txn_id").collect()) == sorted(b.where("split = 'test'").select("txn_id").collect())


def test_batch_sample_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(300)], "txn_id long")
    out = sampling.batch_sample(df, n=50, batches=[1, 2, 3])
    counts = {r.batch: r["count"] for r in out.groupBy("batch").count().collect()}
    assert counts == {1: 50, 2: 50, 3: 50}
    assert out.select("batch", "txn_id").distinct().count() == 150
    assert sampling.batch_sample(df, n=500, batches=[1]).count() == 300


def test_no_python_udf_and_pushdown(spark, sf001):
    psi = drift_jobs.psi_by_week(spark, sf001)
    plan = _plan(psi)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = feature_jobs.batch_scan(spark, sf001, [1, 2])
    text = _plan(scan)
    assert "PushedFilters: [IsNotNull(week), In(week, [1,2])]" in text or "In(week" in text
    pruned = _plan(feature_jobs.hour_from_seconds(spark, sf001))
    assert "ReadSchema: struct<txn_id:bigint,time_s:double>" in pruned


def test_weekly_run_fails_on_absent_batch(spark, sf001, scratch_dir):
    store = monitor.MonitorStore(os.path.join(scratch_dir, "weekly"))
    # 2024-08-12 falls in week 33, which holds no rows.
    with pytest.raises(monitor.MissingBatch, match="week 33"):
        monitor.weekly_monitor_run(spark, sf001, dt.date(2024, 8, 12), store=store)
    assert not os.path.exists(store.root)


def test_weekly_run_retry_appends_nothing(spark, sf001, scratch_dir):
    store = monitor.MonitorStore(os.path.join(scratch_dir, "weekly"))
    a = sorted(monitor.weekly_monitor_run(spark, sf001, dt.date(2024, 5, 13), store=store).collect())
    n_log = spark.read.parquet(store.alert_log).count()
    b = sorted(monitor.weekly_monitor_run(spark, sf001, dt.date(2024, 5, 13), store=store).collect())
    assert a == b and spark.read.parquet(store.alert_log).count() == n_log == len(a)
