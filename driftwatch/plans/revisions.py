"""How late and re-sent rows revise the drift results of past weeks.

A store keeps one compact receipt per transaction: when it was first received
and the reference bin of each of its features.  When a row turns up that was
received earlier than the one known, the store takes the old receipt back and
adds the new one, so bin counts are kept up to date by signed corrections.
They come out the same in whatever order deliveries are processed, and a
delivery that is processed twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwatch.constants import BATCH_EPOCH, BATCH_PERIOD_DAYS, FEATURES
from driftwatch.functions.columns import psi_status
from driftwatch.operators import drift
from driftwatch.plans.drift_jobs import known_reference
from driftwatch.session import run_folder
from driftwatch.sources import sinks
from driftwatch.sources.tables import first_receipts, read_table

RECEIPTS = "week int, txn_id long, received_at timestamp, bins array<tinyint>, sign int"


def known_receipts(spark: SparkSession, store: str, weeks: list[int] | None = None) -> DataFrame:
    """The store's receipts that no later correction took back."""
    rows = sinks.read_or_empty(spark, store, RECEIPTS)
    rows = rows if weeks is None else rows.where(F.col("week").isin(weeks))
    return rows.groupBy("week", "txn_id", "received_at").agg(F.sum("sign").alias("sign"), F.any_value("bins").alias("bins")).where("sign > 0")


def process_delivery(spark: SparkSession, rows: DataFrame, edges: DataFrame, store: str) -> None:
    """Adds delivered rows of production transactions to ``store``, correcting what is known of the weeks they touch.

    One write holds a delivery's new receipts and its corrections, so a
    delivery is in the store as a whole or not at all.
    """
    by_feature = {r.feature: list(r.edges) for r in edges.collect()}  # at most eleven edges per feature
    bins = F.array(*[drift.bin_number(F.col(f).cast("double"), by_feature[f]) for f in FEATURES])
    arrived = first_receipts(rows.select("week", "txn_id", "received_at", bins.alias("bins"), F.lit(1).alias("sign")))
    weeks = [r.week for r in rows.select("week").distinct().collect()]  # batch numbers, which prune the store's partitions
    old = known_receipts(spark, store, weeks).select("week", "txn_id", F.struct("received_at", "bins").alias("old"))
    new = arrived.join(old, ["week", "txn_id"], "left").where("old is null or received_at < old.received_at")
    signed = F.array(F.struct("received_at", "bins", F.lit(1).alias("sign")), F.when(F.col("old").isNotNull(), F.struct("old.received_at", "old.bins", F.lit(-1).alias("sign"))))
    changes = new.select("week", "txn_id", F.inline(F.array_compact(signed)))
    sinks.append(changes.repartition("week"), store, ["week"])


def weekly_revisions(spark: SparkSession, store: str, edges: DataFrame, profile: DataFrame) -> DataFrame:
    """Per week and day of delivery: the week's size and drift results as known at the end of that day.

    Daily bin counts are added up from the signed receipts; everything after
    that works on one row per week, day, feature and bin.
    """
    day = F.to_date("received_at").alias("delivered_on")
    receipts = sinks.read_or_empty(spark, store, RECEIPTS)
    sizes = receipts.groupBy("week", day).agg(F.sum("sign").alias("n_new")).where("n_new > 0")
    positions = receipts.select("week", day, "sign", F.posexplode("bins").alias("position", "bin")).where("bin is not null")
    names = F.array(*[F.lit(f) for f in FEATURES])
    daily = positions.groupBy("week", "delivered_on", names[F.col("position")].alias("feature"), F.nullif("bin", F.lit(0)).cast("int").alias("bin")).agg(F.sum("sign").alias("new"))

    cells = daily.select("week", "feature", "bin").distinct()
    every = sizes.select("week", "delivered_on").join(cells, "week")
    same = [every[c].eqNullSafe(daily[c]) for c in ("week", "delivered_on", "feature", "bin")]
    filled = every.join(daily, same, "left").select(*[every[c] for c in every.columns], F.coalesce("new", F.lit(0)).alias("new"))
    upto = Window.partitionBy("week", "feature", "bin").orderBy("delivered_on")
    counts = filled.select("week", "delivered_on", "feature", "bin", F.sum("new").over(upto).alias("cnt"))
    psi = drift.psi_from_counts(counts, profile, edges, ["week", "delivered_on"])
    summary = drift.drift_summary(psi, ["week", "delivered_on"])

    days = Window.partitionBy("week").orderBy("delivered_on")
    status = psi_status("max_psi")
    last_day = F.date_add(F.lit(BATCH_EPOCH), F.col("week") * BATCH_PERIOD_DAYS - 1)
    found = sizes.join(summary, ["week", "delivered_on"], "left").withColumns({"max_psi": F.coalesce("max_psi", F.lit(0.0)), "n_drifted": F.coalesce("n_drifted", F.lit(0))})
    return found.withColumn("psi_status", status).select(
        F.col("week").cast("int"),
        "delivered_on",
        F.col("n_new").cast("long"),
        F.sum("n_new").over(days).cast("long").alias("n_txn"),
        "max_psi",
        F.col("n_drifted").cast("int"),
        "psi_status",
        (F.col("delivered_on") > last_day).alias("late"),
        F.coalesce(F.col("psi_status") != F.lag("psi_status").over(days), F.lit(False)).alias("changed"),
    )


def drift_revisions(spark: SparkSession, data_dir: str, ref_version: int = 1, store: str | None = None) -> DataFrame:
    """Processes all delivered rows and shows how each day's deliveries revised their weeks' drift results."""
    store = store or f"{run_folder(spark, 'revisions')}/receipts"
    edges, profile = known_reference(spark, data_dir, ref_version)
    process_delivery(spark, read_table(spark, data_dir, "prod_txns"), edges, store)
    return weekly_revisions(spark, store, edges, profile)
