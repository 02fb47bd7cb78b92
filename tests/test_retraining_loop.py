"""The operating cycle: monitoring, retraining, promotion and a new reference, week by week."""

from __future__ import annotations

import glob

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Row
from pyspark.sql import functions as F

from driftwatch.constants import FEATURES
from driftwatch.operators import drift, quality
from driftwatch.plans.retraining import decisions, is_better, needs_retraining, retraining_loop, weeks_to_retrain
from driftwatch.sources.tables import first_receipts, read_table


def week(number, max_psi, retrained=False, f1=0.9):
    return {"week": number, "max_psi": max_psi, "retrained": retrained, "f1": f1}


@pytest.mark.parametrize(
    "now, before, expected",
    [
        (week(5, 0.19, f1=0.1), [week(3, 0.9), week(4, 0.9)], False),  # low quality without drift
        (week(5, 0.2, f1=0.79), [week(4, 0.0, True)], True),
        (week(5, 0.2), [week(3, 0.2), week(4, 0.2)], True),
        (week(5, 0.2, f1=None), [week(2, 0.2), week(4, 0.2)], True),  # week 3 is absent
        (week(5, 0.2), [week(3, 0.2), week(4, 0.1)], False),
        (week(5, 0.2), [week(4, 0.2)], False),
        (week(15, 0.2), [week(3, 0.2, True), week(13, 0.2), week(14, 0.2)], False),
        (week(16, 0.2), [week(3, 0.2, True), week(14, 0.2), week(15, 0.2)], True),
    ],
)
def test_when_a_new_model_is_needed(now, before, expected):
    assert needs_retraining(Row(**now), before) is expected


def test_weeks_of_lasting_drift_are_known_ahead():
    coming = [Row(**week(n, 0.5, f1=0.7 if n == 18 else None)) for n in range(1, 32)]
    assert weeks_to_retrain(coming, []) == [3, 16, 18, 31]
    assert weeks_to_retrain(coming[2:], [week(1, 0.5), week(2, 0.5, True)]) == [15, 18, 31]


def test_a_better_model_is_worse_in_nothing():
    old = Row(f1=0.8, pr_auc=0.5)
    assert is_better(Row(f1=0.8, pr_auc=0.6), old) and is_better(Row(f1=0.9, pr_auc=0.5), old)
    assert not is_better(old, old) and not is_better(Row(f1=0.9, pr_auc=0.4), old)


@pytest.fixture(scope="module")
def changed(spark, sf001, tmp_path_factory):
    """Six weeks; made up for the test: fraud follows v1, which history doesn't teach, and v2 is shifted from week 2 on."""
    folder = str(tmp_path_factory.mktemp("changed"))
    read_table(spark, sf001, "card_txns").write.parquet(f"{folder}/card_txns.parquet")
    prod = read_table(spark, sf001, "prod_txns").where("week <= 6")
    prod = prod.withColumn("target", (F.coalesce("v1", F.lit(0.0)) > 0.5).cast(prod.schema["target"].dataType))
    prod.withColumn("v2", F.col("v2") + F.when(F.col("week") >= 2, 9.0).otherwise(0.0)).write.parquet(f"{folder}/prod_txns.parquet")
    return folder


@pytest.fixture(scope="module")
def cycle(spark, changed):
    return retraining_loop(spark, changed, rounds=2, store=f"{changed}/store").orderBy("week").collect()


def test_a_model_that_learnt_the_change_takes_over(spark, changed, cycle):
    number = 1
    for i, r in enumerate(cycle):
        assert r.model_no == number and r.retrained == needs_retraining(r, [x.asDict() for x in cycle[:i]])
        number += r.promoted
    first = next(r for r in cycle if r.promoted)
    after = next(r for r in cycle if r.week > first.week)
    assert first.f1 < 0.8 < after.f1

    # The week after the first promotion, by hand.
    root = glob.glob(f"{changed}/store/*")[0]
    prod = read_table(spark, changed, "prod_txns")
    batch = first_receipts(prod.where(F.col("week") == after.week))
    seen = first_receipts(prod.where(F.col("week") <= first.week), ["txn_id"])
    psi = drift.psi_table(drift.long_values(batch, ["week"], FEATURES), drift.long_values(seen, [], FEATURES), ["week"])  # six weeks are less than 60 days
    assert after.max_psi == pytest.approx(drift.drift_summary(psi).first().max_psi)
    model = PipelineModel.load(glob.glob(f"{root}/models/week-{first.week:02d}-*")[0])
    assert after.f1 == pytest.approx(quality.macro_f1(decisions(model, batch.where("target is not null"), ["week", "target"]), ["week"]).first().f1)
    versions = spark.read.parquet(f"{root}/reference_rows").groupBy("ref_version").agg(F.countDistinct("created_at").alias("n")).collect()
    assert len(versions) == number and {r.n for r in versions} == {1}


def test_a_repeated_run_adds_nothing(spark, changed, cycle):
    root = glob.glob(f"{changed}/store/*")[0]
    tables = ("results", "alert_log", "metrics", "feature_reports", "psi_history", "reference_rows")
    kept = {name: spark.read.parquet(f"{root}/{name}").count() for name in tables}
    assert retraining_loop(spark, changed, rounds=2, store=f"{changed}/store").orderBy("week").collect() == cycle
    spark.catalog.refreshByPath(root)
    assert kept == {name: spark.read.parquet(f"{root}/{name}").count() for name in tables}
    logged = {r.name for r in spark.read.parquet(f"{root}/metrics").where("run_name like 'retraining_week%'").collect()}
    assert logged == {"new_f1", "new_pr_auc", "old_f1", "old_pr_auc", "promoted"}


def test_later_weeks_change_no_earlier_row(spark, changed, cycle, scratch_dir):
    read_table(spark, changed, "card_txns").write.parquet(f"{scratch_dir}/card_txns.parquet")
    read_table(spark, changed, "prod_txns").where("week <= 4").write.parquet(f"{scratch_dir}/prod_txns.parquet")
    assert retraining_loop(spark, scratch_dir, rounds=2).orderBy("week").collect() == [r for r in cycle if r.week <= 4]
