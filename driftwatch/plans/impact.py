"""Which drifted features hurt the model: its decisions with one feature put back to the reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.constants import FEATURES, PSI_WARNING
from driftwatch.operators import drift, quality
from driftwatch.operators import model as M
from driftwatch.operators.ordered import running_aggregates, running_sums
from driftwatch.plans.drift_jobs import psi_by_week, reference_long
from driftwatch.plans.training import baseline_model
from driftwatch.session import materialise
from driftwatch.sources.tables import batches


def put_back(values: DataFrame, ref_long: DataFrame) -> DataFrame:
    """For each value of ``(week, feature, value)`` the reference's value at the same place in its distribution.

    Returns distinct ``(week, feature, value, restored)``.  The k-th smallest of m
    values becomes the interpolated percentile at (k - 0.5) / m; equal values
    share the mean of their k.  Missing values are left out.  Both sides are ranked in
    value ranges, and each wanted rank then takes the last reference value that starts
    at or before it, so no feature is ever sorted in one task.
    """

    def counted(rows: DataFrame, group: list[str]) -> DataFrame:
        counts = rows.where(F.col("value").isNotNull()).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("c"))
        return running_sums(counts, group, "value", ["c"], totals=True)

    known = materialise(counted(ref_long, ["feature"]).select("feature", "value", (F.col("cum_c") - F.col("c")).alias("rank"), F.col("all_c").alias("n_ref")))
    sizes = known.groupBy("feature").agg(F.max("n_ref").alias("n_ref"))
    share = (F.col("cum_c") - F.col("c") / 2) / F.col("all_c")
    placed = counted(values, ["week", "feature"]).join(F.broadcast(sizes), "feature").select("week", "feature", "value", (share * (F.col("n_ref") - 1)).alias("place"))
    placed = materialise(placed.withColumns({"low": F.floor("place"), "high": F.ceil("place")}))

    wanted = placed.select("feature", F.explode(F.array("low", "high")).alias("rank")).distinct()
    starts = known.select("feature", "rank", "value", F.lit(0).alias("asks"))
    asked = wanted.select("feature", "rank", F.lit(None).cast("double").alias("value"), F.lit(1).alias("asks"))
    found = running_aggregates(starts.unionByName(asked), ["feature"], "rank", {"value": "max"}, tiebreak=["asks"]).where(F.col("asks") == 1)
    at = {side: found.select("feature", F.col("rank").alias(side), F.col("cum_value").alias(f"{side}_value")) for side in ("low", "high")}
    both = placed.join(at["low"], ["feature", "low"]).join(at["high"], ["feature", "high"])
    between = (F.col("high") - F.col("place")) * F.col("low_value") + (F.col("place") - F.col("low")) * F.col("high_value")
    return both.select("week", "feature", "value", F.when(F.col("low_value") == F.col("high_value"), F.col("low_value")).otherwise(between).alias("restored"))


def drift_impact(spark: SparkSession, data_dir: str, ref_version: int = 1, rounds: int = M.GBT_ROUNDS, seed: int = 42, warning: float = PSI_WARNING) -> DataFrame:
    """Per week and drifted feature, how the baseline model's decisions and macro F1 change with that feature put back.

    A feature that has drifted without changing decisions needs no action; one
    whose return to the reference raises F1 is the one to look into.
    """
    drifted = psi_by_week(spark, data_dir, ref_version).where(F.col("psi") >= warning).select("week", "feature", "psi")  # at most a row per week and feature
    fitted = baseline_model(spark, data_dir, rounds, seed)
    weeks = F.broadcast(drifted.select("week").distinct())
    rows = materialise(batches(spark, data_dir, [*FEATURES, "target"]).join(weeks, "week", "left_semi"))

    values = drift.long_values(rows, ["week", "txn_id"], FEATURES).join(F.broadcast(drifted.select("week", "feature")), ["week", "feature"])
    restored = values.join(put_back(values, reference_long(spark, data_dir, ref_version)), ["week", "feature", "value"], "left").select("week", "txn_id", "feature", "restored")
    changed = rows.join(restored, ["week", "txn_id"]).withColumns({f: F.when(F.col("feature") == f, F.col("restored")).otherwise(F.col(f)) for f in FEATURES})
    before = M.score(fitted, rows, ["week", "txn_id", "target"]).withColumnRenamed("prediction", "stored")
    after = M.score(fitted, changed, ["week", "txn_id", "feature"]).select("week", "txn_id", "feature", F.col("prediction").alias("restored"))
    decisions = materialise(before.join(after, ["week", "txn_id"]).select("week", "feature", "target", "stored", "restored"))

    flips = decisions.groupBy("week", "feature").agg(F.count(F.lit(1)).alias("n_txn"), F.count_if(F.col("stored") != F.col("restored")).alias("n_flipped"))
    labelled = decisions.where(F.col("target").isNotNull())
    f1 = {name: quality.macro_f1(labelled, ["week", "feature"], pred=pred).select("week", "feature", F.col("f1").alias(name)) for name, pred in (("f1", "stored"), ("f1_restored", "restored"))}
    out = flips.join(drifted, ["week", "feature"])
    for scores in f1.values():
        out = out.join(scores, ["week", "feature"], "left")
    return out.select(F.col("week").cast("int"), "feature", "psi", "n_txn", "n_flipped", "f1", "f1_restored")
