"""Runbook jobs over a data folder: trailing comparison, drift episodes,
retraining window, model comparison and reference rebuilds."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.constants import CHALLENGER, CHAMPION, FEATURES, PSI_CRITICAL
from driftwatch.operators import drift, quality, response, sampling
from driftwatch.plans.drift_jobs import batch_long, known_reference, psi_by_week
from driftwatch.session import materialise, run_folder, together
from driftwatch.sources import sinks
from driftwatch.sources.tables import batches, first_receipts, history_txns, read_table, reference, training_features

DEFAULT_REFRESH_TIME = dt.datetime(2025, 1, 6, 0, 0, 0, tzinfo=dt.timezone.utc)
SEGMENT_FEATURES = ("v14", "v10", "v4", "amount_log")


def trailing_comparison(spark: SparkSession, data_dir: str, ref_version: int = 1, lookback: int = 3) -> DataFrame:
    """PSI of each week against the pooled previous ``lookback`` weeks, on the reference's edges."""
    edges, _ = known_reference(spark, data_dir, ref_version)
    counts = drift.batch_bin_counts(batch_long(spark, data_dir), edges, ["week"])
    counts = materialise(counts)
    weeks = counts.select("week").distinct()
    return response.trailing_psi(counts, edges, weeks, lookback)


def drift_persistence(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """Episodes of consecutive drifted weeks per feature: spike, sustained or watching."""
    psi = materialise(psi_by_week(spark, data_dir, ref_version))
    weeks = read_table(spark, data_dir, "prod_txns").select("week").distinct()
    return response.drift_episodes(psi, weeks)


def labelled_first_receipts(spark: SparkSession, data_dir: str, columns: Sequence[str] = FEATURES) -> DataFrame:
    """First receipt per transaction, labelled rows only, with event time and ``columns``."""
    first = batches(spark, data_dir, ["event_time", *columns, "target"], keys=["txn_id"])
    return first.where(F.col("target").isNotNull())


def retraining_window(spark: SparkSession, data_dir: str, days: int = 90, holdout_share: float = 0.2) -> DataFrame:
    """The last ``days`` of labelled production rows; the most recent fifth held out."""
    times = labelled_first_receipts(spark, data_dir, [])
    recent = response.recent_window(labelled_first_receipts(spark, data_dir), days, keys=times)
    split = response.time_holdout(recent, holdout_share, keys=response.recent_window(times, days))
    return split.select("txn_id", "event_time", *FEATURES, F.col("target").cast("int"), "split")


def _scored(spark: SparkSession, data_dir: str, model_version: str) -> DataFrame:
    s = read_table(spark, data_dir, "served_scores").where(
        (F.col("model_version") == F.lit(model_version)) & F.col("score").isNotNull()
    )
    return s.groupBy("txn_id").agg(F.max_by(F.struct("score", "predicted"), F.col("scored_at")).alias("_s")).select(
        "txn_id", F.lit(model_version).alias("model_version"), "_s.score", "_s.predicted"
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    champion: str = CHAMPION,
    challenger: str = CHALLENGER,
    ref_version: int = 1,
    features=SEGMENT_FEATURES,
) -> DataFrame:
    """Champion and challenger on transactions both scored, overall and per reference bin.

    promote is true on every row when the challenger beats the champion on
    both macro F1 and average precision over all shared transactions.
    """
    labelled = batches(spark, data_dir, [*features, "target"], keys=["txn_id"]).where(F.col("target").isNotNull())
    a, b = _scored(spark, data_dir, champion), _scored(spark, data_dir, challenger)
    both = a.select("txn_id").join(b.select("txn_id"), "txn_id")
    holdout = materialise(labelled.join(both, "txn_id"))
    edges, _ = known_reference(spark, data_dir, ref_version)
    long = drift.long_values(holdout, ["txn_id"], list(features))
    segments = holdout.select("txn_id", F.lit("all").alias("segment")).unionByName(
        response.segment_bins(long, edges, features)
    )
    rows = segments.join(holdout.select("txn_id", "target"), "txn_id").join(a.unionByName(b), "txn_id")
    f1 = quality.macro_f1(rows.where(F.col("predicted").isNotNull()), ["segment", "model_version"]).select("segment", "model_version", "f1")
    ap = quality.average_precision(rows, ["segment", "model_version"])
    scored = ap.join(f1, ["segment", "model_version"], "left")
    overall = scored.where(F.col("segment") == "all")
    champ = overall.where(F.col("model_version") == champion).select(F.col("f1").alias("_f1a"), F.col("pr_auc").alias("_apa"))
    chall = overall.where(F.col("model_version") == challenger).select(F.col("f1").alias("_f1b"), F.col("pr_auc").alias("_apb"))
    verdict = champ.withColumn("_one", F.lit(1)).join(chall.withColumn("_one", F.lit(1)), "_one").select(
        "_one", F.coalesce((F.col("_f1b") > F.col("_f1a")) & (F.col("_apb") > F.col("_apa")), F.lit(False)).alias("promote")
    )
    out = scored.withColumn("_one", F.lit(1)).join(F.broadcast(verdict), "_one", "left")
    return out.select(
        "segment", "model_version", F.col("n").cast("long"), "f1", "pr_auc", F.coalesce("promote", F.lit(False)).alias("promote")
    )


REFERENCE_COLUMNS = ["ref_row_id", "ref_version", "created_at", "channel", *FEATURES, "target"]


def next_reference_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the highest stored reference version plus one; 1 where the folder has no reference yet."""
    if not sinks.table_exists(spark, f"{data_dir.rstrip('/')}/reference_rows.parquet"):
        return spark.createDataFrame([(1,)], "ref_version int")
    return read_table(spark, data_dir, "reference_rows").agg((F.max("ref_version") + 1).cast("int").alias("ref_version"))


def reference_snapshot(spark: SparkSession, data_dir: str, created_at: dt.datetime = DEFAULT_REFRESH_TIME, seed: int = 42) -> DataFrame:
    """Store the training split's features and label as a new reference version.

    Returns one row: the version, its size and its fraud count; the rows
    are written under the store root, partitioned by version.
    """
    split = sampling.stratified_split(history_txns(spark, data_dir), "class", "txn_id", 0.2, seed)
    train = training_features(split.where(F.col("split") == "train"))
    version = next_reference_version(spark, data_dir).withColumn("_one", F.lit(1))
    rows = train.withColumn("_one", F.lit(1)).join(F.broadcast(version), "_one").select(
        F.col("txn_id").alias("ref_row_id"),
        "ref_version",
        F.lit(created_at).cast("timestamp").alias("created_at"),
        F.lit(None).cast("string").alias("channel"),
        *FEATURES,
        "target",
    )
    path = run_folder(spark, "reference_rows")
    sinks.overwrite_partitions(rows, path, ["ref_version"])
    stored = spark.read.parquet(path)
    return stored.groupBy("ref_version").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"), F.count_if(F.col("target") == 1).cast("long").alias("n_fraud")
    ).select(F.col("ref_version").cast("int"), "n_rows", "n_fraud")


def reference_refresh(spark: SparkSession, data_dir: str, updated_at: dt.datetime = DEFAULT_REFRESH_TIME, days: int = 60) -> DataFrame:
    """Rebuild the reference from the last ``days`` of production, then recompute PSI for every week.

    The new version (highest stored plus one) and its date are written
    under the store root; the recomputed PSI replaces the stored history.
    """
    first = batches(spark, data_dir, ["event_time", "channel", *FEATURES, "target"], keys=["txn_id"])
    recent = response.recent_window(first, days)
    version = next_reference_version(spark, data_dir).withColumn("_one", F.lit(1))
    new_ref = recent.withColumn("_one", F.lit(1)).join(F.broadcast(version), "_one").select(
        F.col("txn_id").alias("ref_row_id"),
        "ref_version",
        F.lit(updated_at).cast("timestamp").alias("created_at"),
        "channel",
        *FEATURES,
        F.col("target").cast("int"),
    )
    root = run_folder(spark, "reference_refresh")
    sinks.overwrite_partitions(new_ref, f"{root}/reference_rows", ["ref_version"])
    stored_ref = spark.read.parquet(f"{root}/reference_rows")
    ref_long = drift.long_values(stored_ref, ["ref_version"], FEATURES).drop("ref_version")
    psi = drift.psi_table(batch_long(spark, data_dir), ref_long, ["week"])
    out = psi.withColumn("_one", F.lit(1)).join(
        F.broadcast(stored_ref.select("ref_version").distinct().withColumn("_one", F.lit(1))), "_one"
    ).select(
        F.col("ref_version").cast("int"),
        F.lit(updated_at).cast("timestamp").alias("ref_date"),
        F.col("week").cast("int"),
        "feature",
        "psi",
    )
    sinks.overwrite(out, f"{root}/psi_history")
    return spark.read.parquet(f"{root}/psi_history")


def reference_rollover(spark: SparkSession, data_dir: str, days: int = 60, confirm: int = 3, level: float = PSI_CRITICAL, store: str | None = None) -> DataFrame:
    """Monitor week by week; after ``confirm`` drifted weeks in a row, rebuild the reference and go on against it.

    A new version holds the last ``days`` of the weeks seen so far.  It is
    stored with the time of its latest transaction as its date, and so is the
    PSI of every week against it.  The number of passes over the batches is
    that of the versions; only one row per week reaches the driver.
    """
    root = store or run_folder(spark, "reference_rollover")
    first = materialise(batches(spark, data_dir, ["event_time", "channel", *FEATURES, "target"]).where("week is not null"))
    latest = {r.week: r.latest for r in first.groupBy("week").agg(F.max(F.unix_micros("event_time")).alias("latest")).collect()}
    waiting = sorted(latest)
    values = drift.long_values(first, ["week"], FEATURES)
    version, ref = 1, reference(spark, data_dir, 1)
    newest = next_reference_version(spark, data_dir).first().ref_version
    rows: list[tuple[int, int, float, int, bool]] = []
    while True:
        psi = drift.psi_table(values, drift.long_values(ref, [], FEATURES), ["week"])
        history = psi.coalesce(1).withColumn("ref_version", F.lit(version))  # a row per week and feature
        _, summary = together(
            spark, lambda: sinks.overwrite_partitions(history, f"{root}/psi_history", ["ref_version"]), lambda: drift.drift_summary(psi).collect()
        )
        found = {r.week: (r.max_psi, r.n_drifted) for r in summary}
        drifted = 0
        while waiting and drifted < confirm:
            week = waiting.pop(0)
            max_psi, n_drifted = found[week]
            drifted = drifted + 1 if max_psi >= level else 0
            rows.append((week, version, max_psi, n_drifted, drifted == confirm))
        if drifted < confirm:
            return spark.createDataFrame(rows, "week int, ref_version int, max_psi double, n_drifted int, refreshed boolean")
        version, newest = newest, newest + 1
        date = F.timestamp_micros(F.lit(max(at for w, at in latest.items() if w <= week and at is not None)))
        seen = first_receipts(first.where(F.col("week") <= week), ["txn_id"])
        recent = seen.where(F.col("event_time") > date - F.make_interval(days=F.lit(days)))
        rebuilt = recent.select(F.col("txn_id").alias("ref_row_id"), F.lit(version).alias("ref_version"), date.alias("created_at"), "channel", *FEATURES, F.col("target").cast("int"))
        sinks.overwrite_partitions(rebuilt, f"{root}/reference_rows", ["ref_version"])
        ref = spark.read.parquet(f"{root}/reference_rows").where(F.col("ref_version") == version)
