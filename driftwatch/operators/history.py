"""Questions asked of stored monitoring results (one row per model and week).

Results come from repeated runs: a (model, week) pair may have been run
again later and some rows are stored twice.  :func:`current_results`
keeps the latest run of each pair; everything else builds on it.  Every
window here is partitioned by model, whose history is at most one row per
week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwatch.constants import BATCH_EPOCH, BATCH_PERIOD_DAYS, F1_THRESHOLD, PSI_CRITICAL, PSI_WARNING
from driftwatch.functions.columns import clean_status, escalation_band, psi_status
from driftwatch.operators.alerts import alert_status

RESULT_COLUMNS = ["model_name", "week", "f1", "pr_auc", "max_psi", "n_drifted", "alert_status", "run_at"]


def current_results(history: DataFrame, keys=("model_name", "week"), order: str = "run_at") -> DataFrame:
    """Latest run per key; the stored status trimmed and upper-cased.

    Associative and order-free: merging any split of the rows, in any
    order, gives the same table as merging them at once.
    """
    keys = list(keys)
    rest = [c for c in history.columns if c not in keys]
    latest = history.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(order)).alias("_r")).select(*keys, "_r.*")
    return latest.withColumn("alert_status", clean_status("alert_status")).select(*history.columns)


def _by_model():
    return Window.partitionBy("model_name").orderBy("week")


def psi_bands(results: DataFrame) -> DataFrame:
    """Status from the largest PSI alone."""
    return results.select("model_name", "week", "max_psi", psi_status("max_psi").alias("psi_status"))


def with_f1_delta(results: DataFrame) -> DataFrame:
    """Adds ``prev_week`` (next lower week present) and ``f1_delta``."""
    w = _by_model()
    return results.withColumn("prev_week", F.lag("week").over(w)).withColumn(
        "f1_delta", F.col("f1") - F.lag("f1").over(w)
    )


def f1_deltas(results: DataFrame) -> DataFrame:
    return with_f1_delta(results).select("model_name", "week", "f1", "prev_week", "f1_delta")


def latest_kpis(results: DataFrame) -> DataFrame:
    """Per model, the headline figures of its highest week."""
    d = with_f1_delta(results)
    picked = d.groupBy("model_name").agg(
        F.max_by(F.struct("week", "f1", "max_psi", "n_drifted", "alert_status", "f1_delta"), F.col("week")).alias("_k")
    )
    return picked.select(
        "model_name",
        "_k.week",
        "_k.f1",
        "_k.max_psi",
        "_k.n_drifted",
        "_k.alert_status",
        psi_status(F.col("_k.max_psi")).alias("psi_status"),
        "_k.f1_delta",
    )


def first_breach(results: DataFrame) -> DataFrame:
    """First week each model's stored status was exactly WARNING, and exactly CRITICAL."""
    return (
        results.where(F.col("alert_status").isin("WARNING", "CRITICAL"))
        .groupBy("model_name", F.col("alert_status").alias("status"))
        .agg(F.min("week").alias("week"), F.min_by("max_psi", "week").alias("max_psi"))
    )


def drift_timeline(results: DataFrame, threshold: float = F1_THRESHOLD) -> DataFrame:
    """Quality and drift per week with threshold flags and the four escalation bands."""
    return results.select(
        "model_name",
        "week",
        "f1",
        "max_psi",
        (F.col("f1") < threshold).alias("f1_breach"),
        psi_status("max_psi").alias("psi_status"),
        escalation_band("max_psi").alias("band"),
    )


def degradation_cause(results: DataFrame, threshold: float = F1_THRESHOLD, warning: float = PSI_WARNING) -> DataFrame:
    """For each F1 breach: the first drifted week up to it, and drift or labels_or_feed."""
    w = _by_model().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min(F.when(F.col("max_psi") >= warning, F.col("week"))).over(w)
    return (
        results.withColumn("first_drift_week", first)
        .where(F.col("f1") < threshold)
        .select(
            "model_name",
            "week",
            "f1",
            "first_drift_week",
            F.when(F.col("first_drift_week").isNotNull(), F.lit("drift")).otherwise(F.lit("labels_or_feed")).alias("cause"),
        )
    )


def season_weeks(seasons: DataFrame, epoch=BATCH_EPOCH, period_days: int = BATCH_PERIOD_DAYS) -> DataFrame:
    """Weeks that share at least one day with a seasonal period, one row each.

    A period [start, end] touches weeks batch(start)..batch(end); the
    calendar is a handful of rows, so the result is small.
    """
    def week_of(d):
        return (F.floor(F.datediff(d, F.lit(epoch.isoformat()).cast("date")) / F.lit(period_days)) + 1).cast("int")

    return (
        seasons.select(F.explode(F.sequence(week_of(F.col("start_date")), week_of(F.col("end_date")))).alias("week"))
        .distinct()
    )


def retrain_decision(results: DataFrame, seasons: DataFrame, threshold: float = F1_THRESHOLD, warning: float = PSI_WARNING, critical: float = PSI_CRITICAL) -> DataFrame:
    """Retraining action and escalation level per model and week.

    First match: watch in a season when drifted or low F1; nothing else in
    a season; retrain now on critical drift with low F1; watch a one-week
    spike; schedule a retrain on critical drift; watch on warning drift or
    low F1; else none.
    """
    w = _by_model()
    prev_psi = F.lag("max_psi").over(w)
    next_psi = F.lead("max_psi").over(w)
    flagged = (
        results.join(F.broadcast(season_weeks(seasons).withColumn("seasonal", F.lit(True))), "week", "left")
        .withColumn("seasonal", F.coalesce("seasonal", F.lit(False)))
        .withColumn(
            "spike",
            (F.col("max_psi") >= warning) & F.coalesce((prev_psi < warning) & (next_psi < warning), F.lit(False)),
        )
        .withColumn("_low", F.coalesce(F.col("f1") < threshold, F.lit(False)))
    )
    drifted = F.col("max_psi") >= warning
    severe = F.col("max_psi") >= critical
    action = (
        F.when(F.col("seasonal") & (drifted | F.col("_low")), F.lit("watch"))
        .when(F.col("seasonal"), F.lit("none"))
        .when(severe & F.col("_low"), F.lit("retrain_now"))
        .when(F.col("spike"), F.lit("watch"))
        .when(severe, F.lit("schedule_retrain"))
        .when(drifted | F.col("_low"), F.lit("watch"))
        .otherwise(F.lit("none"))
    )
    return flagged.select(
        "model_name", "week", "seasonal", "spike", action.alias("action"), escalation_band("max_psi").alias("level")
    )


def rolled_up_status(results: DataFrame) -> DataFrame:
    """Status rolled up from the alert rules beside the stored one, and whether they agree."""
    s = alert_status(F.col("max_psi"), F.col("f1"))
    return results.select(
        "model_name",
        "week",
        s.alias("alert_status"),
        clean_status("alert_status").alias("stored_status"),
    ).withColumn("matches", F.col("alert_status") == F.col("stored_status"))
