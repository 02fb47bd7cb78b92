"""Stress test of the monitor: shift real history by a known schedule and see when it reacts.

Stand-in weekly batches are drawn from the labelled history without
replacement (each batch independently), chosen features are shifted by
the schedule's magnitude in population standard deviations plus Gaussian
noise, and the batches go through the same PSI and alert bands as
production.  The report says when the monitor first warns and first turns
critical, beside the magnitude that caused it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.constants import FEATURES
from driftwatch.functions.columns import drift_magnitude, psi_status
from driftwatch.operators import drift, sampling
from driftwatch.plans.feature_jobs import DEFAULT_WEEKS, SHIFTED_FEATURES
from driftwatch.session import materialise
from driftwatch.sources.tables import history_txns, training_features


def drift_stress_test(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = SHIFTED_FEATURES,
    n: int = 5000,
    weeks: Sequence[int] = DEFAULT_WEEKS,
    seed: int = 42,
) -> DataFrame:
    """Per stand-in week: the injected shift, what the monitor sees of it, and the first weeks with a warning and a critical status.

    The reference is the history's training split, so nothing but the
    injected shift sets the weeks apart from it.
    """
    feats = materialise(training_features(history_txns(spark, data_dir)))
    stds = materialise(sampling.population_stddev(drift.long_values(feats, [], FEATURES)).select("feature", "stddev"))
    train = sampling.stratified_split(feats, "target", "txn_id", 0.2, seed).where("split = 'train'")
    drawn = sampling.batch_sample(feats.select("txn_id"), "txn_id", n, weeks, seed).withColumnRenamed("batch", "week")
    rows = drawn.join(feats, "txn_id").withColumn("magnitude", drift_magnitude("week"))
    shifted = materialise(sampling.inject_shift(rows, list(columns), "magnitude", stds, "txn_id", seed=seed, salt=["week"]))
    psi = drift.psi_table(drift.long_values(shifted, ["week"], FEATURES), drift.long_values(train, [], FEATURES), ["week"])
    sizes = shifted.groupBy("week", "magnitude").agg(F.count(F.lit(1)).alias("n_txn"))
    found = materialise(sizes.join(drift.drift_summary(psi, ["week"]), "week").withColumn("status", psi_status("max_psi")))
    first = found.agg(*[F.min(F.when(F.col("status") == level, F.col("week"))).alias(f"first_{level.lower()}") for level in ("WARNING", "CRITICAL")])
    return found.withColumn("_one", F.lit(1)).join(F.broadcast(first.withColumn("_one", F.lit(1))), "_one").select(
        F.col("week").cast("int"), "magnitude", "n_txn", "max_psi", "n_drifted", "status", F.col("first_warning").cast("int"), F.col("first_critical").cast("int")
    )
