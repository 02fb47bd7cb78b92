"""Late deliveries, equal samples, batches without values, and malformed log lines; all rows are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from driftwatch.operators import drift
from driftwatch.plans import drift_jobs, io_jobs, monitor, stats_jobs
from driftwatch.sources.tables import read_table


def test_late_delivery_joins_its_week(spark, sf0001, scratch_dir):
    rows = read_table(spark, sf0001, "prod_txns").where("week = 3")
    late = rows.where(F.col("txn_id") == rows.agg(F.min("txn_id")).first()[0])
    paths = f"{scratch_dir}/txns", f"{scratch_dir}/report"
    whole = io_jobs.ingest_batches(spark, rows, *paths).count()
    io_jobs.ingest_batches(spark, rows.subtract(late), f"{scratch_dir}/b", f"{scratch_dir}/c")
    assert io_jobs.ingest_batches(spark, late, f"{scratch_dir}/b", f"{scratch_dir}/c").count() == whole
    assert spark.read.parquet(f"{scratch_dir}/c").first().n_dropped == late.count() - 1
    assert io_jobs.ingest_batches(spark, rows, *paths).count() == whole


def test_psi_is_zero_for_equal_samples_and_never_negative(spark):
    rnd = random.Random(2)
    values = [(f"f{i}", round(rnd.gauss(0, 1), i % 4)) for i in range(12) for _ in range(300)]
    ref = spark.createDataFrame(values, "feature string, value double")
    batches = ref.withColumn("week", F.lit(1)).union(ref.sample(0.4, 3).withColumn("week", F.lit(2))).repartition(7)
    out = drift.psi_table(batches.select("week", "feature", "value"), ref).collect()
    assert {r.psi for r in out if r.week == 1} == {0.0}
    assert all(r.psi >= 0 for r in out)


def _with_missing_week(spark, data_dir, folder, week):
    """A copy of the data folder's tables in which one week has no feature values."""
    for name in ("prod_txns", "reference_rows", "feature_catalog", "served_scores"):
        table = read_table(spark, data_dir, name)
        if name == "prod_txns":
            gone = {c: F.when(F.col("week") != week, F.col(c)).alias(c) for c in ["channel", *drift_jobs.FEATURES]}
            table = table.select(*[gone.get(c, F.col(c)) for c in table.columns])
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_week_without_values(spark, sf0001, scratch_dir):
    last = read_table(spark, sf0001, "prod_txns").agg(F.max("week")).first()[0]
    folder = _with_missing_week(spark, sf0001, scratch_dir, last)
    verdicts = stats_jobs.dataset_drift(spark, folder).where(F.col("week") == last).collect()
    assert all(r.share_drifted is None and r.dataset_drifted is None for r in verdicts)
    assert {r.week for r in drift_jobs.latest_week_report(spark, folder, 2).collect()} <= {last}


def test_run_names_stay_apart_from_week_100(spark):
    names = [r[0] for r in spark.range(1, 121).select(monitor.run_name(F.col("id"))).collect()]
    assert len(set(names)) == 120 and names[0] == "monitoring_week_01" and names[99] == "monitoring_week_100"
