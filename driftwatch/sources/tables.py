"""Readers for the monitored tables and the de-duplication rules they need.

Production rows arrive dirty: exact copies, re-sent rows with a later
``received_at`` and late rows.  Every batch statistic works on the first
receipt of each transaction, one row per ``(week, txn_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.constants import CHAMPION, FEATURES
from driftwatch.functions.columns import hour_of_day, log_amount


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder: ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def first_receipts(prod: DataFrame, keys=("week", "txn_id"), order: str = "received_at") -> DataFrame:
    """One row per ``keys``: the one received first.

    Rows that share the keys and ``received_at`` are copies, so any of
    them may stand for the group.  One shuffle on the keys; the keys are
    near-unique, so no group is large however skewed other columns are.
    """
    keys = list(keys)
    rest = [c for c in prod.columns if c not in keys]
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_first")
    return prod.groupBy(*keys).agg(picked).select(*keys, "_first.*").select(*prod.columns)


def batches(spark: SparkSession, data_dir: str, columns=None, keys=("week", "txn_id")) -> DataFrame:
    """Production transactions, first receipt per week and transaction (or per ``keys``).

    ``columns`` prunes the scan; ``week``, ``txn_id`` and ``received_at``
    are always read because the de-duplication needs them.
    """
    prod = read_table(spark, data_dir, "prod_txns")
    if columns is not None:
        keep = ["week", "txn_id", "received_at"] + [c for c in columns if c not in ("week", "txn_id", "received_at")]
        prod = prod.select(*keep)
    return first_receipts(prod, keys)


def reference(spark: SparkSession, data_dir: str, version: int | None = 1) -> DataFrame:
    """Stored reference rows of one version (all versions when ``version`` is None)."""
    ref = read_table(spark, data_dir, "reference_rows")
    if version is not None:
        ref = ref.where(F.col("ref_version") == F.lit(version))
    return ref


def history_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled historical transactions, copies removed (rows sharing txn_id are copies)."""
    return read_table(spark, data_dir, "card_txns").dropDuplicates(["txn_id"])


def training_features(card: DataFrame) -> DataFrame:
    """The model's feature table from raw history: v1..v28, amount_log, hour and target."""
    return card.select(
        "txn_id",
        *[F.col(f"v{i}") for i in range(1, 29)],
        log_amount("amount").alias("amount_log"),
        hour_of_day("time_s").alias("hour"),
        F.col("class").cast("int").alias("target"),
    )


def served_latest(spark: SparkSession, data_dir: str, model_version: str | None = CHAMPION, txns: DataFrame | None = None) -> DataFrame:
    """Per transaction the model's decision and score, each from its latest row where it is set.

    Retried calls give a second row with a later ``scored_at``; timed-out
    calls have NULL score and decision and are passed over.  One
    aggregation on ``txn_id``, so the result is hash-partitioned on the
    key it is joined on.  Without ``model_version``, one row per transaction
    and model; with ``txns``, only the transactions listed there.
    """
    s = read_table(spark, data_dir, "served_scores")
    if model_version is not None:
        s = s.where(F.col("model_version") == F.lit(model_version))
    if txns is not None:
        s = s.join(txns, "txn_id", "left_semi")
    ts = F.col("scored_at")
    return (
        s.groupBy("txn_id", *([] if model_version is not None else ["model_version"]))
        .agg(
            F.max_by(F.col("predicted"), F.when(F.col("predicted").isNotNull(), ts)).alias("predicted"),
            F.max_by(F.col("score"), F.when(F.col("score").isNotNull(), ts)).alias("score"),
        )
        .where(F.col("predicted").isNotNull() | F.col("score").isNotNull())
    )
