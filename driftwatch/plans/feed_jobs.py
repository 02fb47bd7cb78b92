"""Checks on what the model sees and how the feed delivers it.

* prediction drift: the served scores' own distribution per week, against
  the first weeks, which moves before labels arrive;
* missing rates: feeds that break often show up as NULLs, which PSI drops;
* feed health: copies, re-sent rows and late rows per week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.constants import CHAMPION, FEATURES
from driftwatch.functions.columns import epoch_day, psi_status
from driftwatch.operators import drift
from driftwatch.sources.tables import batches, read_table, reference, served_latest


def score_psi(spark: SparkSession, data_dir: str, model_version: str = CHAMPION, baseline_weeks: int = 4) -> DataFrame:
    """PSI of the model's served scores per week against weeks 1..``baseline_weeks``.

    Edges are the deciles of the baseline scores; shares, smoothing and
    out-of-range handling are those of feature PSI.
    """
    first = batches(spark, data_dir, [])
    scored = first.select("week", "txn_id").join(served_latest(spark, data_dir, model_version), "txn_id")
    long = scored.select("week", F.lit("score").alias("feature"), F.col("score").alias("value"))
    base = long.where(F.col("week") <= F.lit(baseline_weeks)).select("feature", "value")
    psi = drift.psi_table(long, base, ["week"])
    return psi.select(
        F.col("week").cast("int"), "psi", F.col("n_batch").alias("n_scored"), psi_status("psi").alias("status")
    )


def missing_rate(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """Per week and feature: share of missing (NULL or NaN) values beside the reference's share."""
    first = batches(spark, data_dir, FEATURES)
    long = drift.long_values(first, ["week"], FEATURES)
    per_week = long.groupBy("week", "feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("value").isNull()).alias("n_missing")
    )
    ref = drift.long_values(reference(spark, data_dir, ref_version), [], FEATURES).groupBy("feature").agg(
        (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).alias("ref_missing_rate")
    )
    rate = F.col("n_missing") / F.col("n_rows")
    return per_week.join(F.broadcast(ref), "feature", "left").select(
        F.col("week").cast("int"),
        "feature",
        F.col("n_rows").cast("long"),
        F.col("n_missing").cast("long"),
        rate.alias("missing_rate"),
        "ref_missing_rate",
        (rate - F.col("ref_missing_rate")).alias("rate_change"),
    )


def feed_health(spark: SparkSession, data_dir: str, late_days: int = 8) -> DataFrame:
    """Per week: stored rows, exact copies, re-sent transactions and rows arriving late.

    A copy repeats (txn_id, received_at); a re-sent transaction arrived
    more than once with different receive times; a late row reached the
    monitor ``late_days`` or more whole days after its event date.
    """
    prod = read_table(spark, data_dir, "prod_txns").select("week", "txn_id", "event_time", "received_at")
    receipts = prod.groupBy("week", "txn_id", "received_at").agg(
        F.count(F.lit(1)).alias("_n"), F.first("event_time").alias("event_time")
    )
    per_txn = receipts.groupBy("week", "txn_id").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_receipts"),
        F.min_by("event_time", "received_at").alias("event_time"),
        F.min("received_at").alias("first_received"),
    )
    delay = epoch_day("first_received") - epoch_day("event_time")
    out = per_txn.groupBy("week").agg(
        F.sum("_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_txn"),
        F.sum(F.col("_rows") - F.col("_receipts")).cast("long").alias("n_copies"),
        F.count_if(F.col("_receipts") > 1).cast("long").alias("n_resent"),
        F.count_if(delay >= late_days).cast("long").alias("n_late"),
    )
    return out.select(
        F.col("week").cast("int"), "n_rows", "n_txn", "n_copies", "n_resent", "n_late",
        (F.col("n_late") / F.col("n_txn")).alias("late_share"),
    )
