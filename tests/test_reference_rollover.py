"""Monitoring against a reference that is rebuilt after confirmed drift."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from driftwatch.constants import FEATURES
from driftwatch.operators import drift
from driftwatch.plans.response_jobs import reference_rollover
from driftwatch.sources.tables import first_receipts, read_table


@pytest.fixture(scope="module")
def shifted(spark, sf0001, tmp_path_factory):
    """Five weeks; made up for the test: v1 is shifted from week 2 on, so that the reference has to follow."""
    folder = str(tmp_path_factory.mktemp("shifted"))
    read_table(spark, sf0001, "reference_rows").write.parquet(f"{folder}/reference_rows.parquet")
    prod = read_table(spark, sf0001, "prod_txns").where("week <= 5")
    prod.withColumn("v1", F.col("v1") + F.when(F.col("week") >= 2, 9.0).otherwise(0.0)).write.parquet(f"{folder}/prod_txns.parquet")
    return folder


@pytest.fixture(scope="module")
def monitored(spark, shifted):
    return reference_rollover(spark, shifted, store=f"{shifted}/store").orderBy("week").collect()


def test_three_drifted_weeks_bring_the_next_version(spark, shifted, monitored):
    rows, store = monitored, f"{shifted}/store"
    newest = read_table(spark, shifted, "reference_rows").agg(F.max("ref_version")).first()[0]
    version, streak, versions = 1, 0, {1}
    for r in rows:
        streak = streak + 1 if r.max_psi >= 0.2 else 0
        assert (r.ref_version, r.refreshed) == (version, streak == 3)
        if r.refreshed:
            version, newest, streak = newest + 1, newest + 1, 0
            versions.add(version)
    assert len(versions) > 1
    assert {r.ref_version for r in spark.read.parquet(f"{store}/psi_history").select("ref_version").distinct().collect()} == versions

    # The first rebuilt version, by hand.
    last = next(r.week for r in rows if r.refreshed)
    made = min(versions - {1})
    seen = first_receipts(read_table(spark, shifted, "prod_txns").where(F.col("week") <= last), ["txn_id"])
    ref = seen.where(F.col("event_time") > seen.agg(F.max("event_time") - F.expr("interval 60 days")).first()[0])
    stored = spark.read.parquet(f"{store}/reference_rows").where(F.col("ref_version") == made)
    assert sorted(r[0] for r in stored.select("ref_row_id").collect()) == sorted(r[0] for r in ref.select("txn_id").collect())
    batch = first_receipts(read_table(spark, shifted, "prod_txns"))
    psi = drift.psi_table(drift.long_values(batch, ["week"], FEATURES), drift.long_values(ref, [], FEATURES), ["week"])
    largest = {r.week: r.max_psi for r in drift.drift_summary(psi).collect()}
    assert all(r.max_psi == pytest.approx(largest[r.week]) for r in rows if r.ref_version == made)


def test_later_weeks_change_no_earlier_row(spark, shifted, monitored, scratch_dir):
    for name in ("reference_rows", "prod_txns"):
        table = read_table(spark, shifted, name)
        (table.where("week <= 4") if name == "prod_txns" else table).write.parquet(f"{scratch_dir}/{name}.parquet")
    assert reference_rollover(spark, scratch_dir).orderBy("week").collect() == [r for r in monitored if r.week <= 4]
