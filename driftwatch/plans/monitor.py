"""The end-to-end monitor: drift, quality and alert status for every batch.

Weeks and features are grouping keys, not loops:

* PSI per (week, feature) comes from the broadcast reference profile;
* the served model's decisions and scores are joined on ``txn_id`` to the
  labels alone, so the features are shuffled once;
* both are computed at the same time, each from its own pruned scan;
* results, the per-feature report, alerts and tracked metrics are written
  from small per-week tables, the results last: a week with stored results
  is complete.

The functions taking ``(spark, data_dir)`` are the runnable jobs; the
others are the reusable pieces.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.constants import CHAMPION, FEATURES
from driftwatch.operators import alerts, drift, quality
from driftwatch.functions.columns import batch_of_date
from driftwatch.plans.drift_jobs import known_reference
from driftwatch.session import materialise, run_folder, store_root, together
from driftwatch.sources import alert_log, sinks
from driftwatch.sources.tables import batches, read_table, served_latest

RESULT_SCHEMA = "week int, n_txn bigint, f1 double, pr_auc double, max_psi double, n_drifted int, alert_status string"
DEFAULT_RUN_TIME = dt.datetime(2025, 1, 6, 9, 0, 0, tzinfo=dt.timezone.utc)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("step", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class MonitorStore:
    """Where a monitor writes: results, per-feature reports, alert log, metrics."""

    root: str

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def reports(self) -> str:
        return f"{self.root}/feature_reports"

    @property
    def alert_log(self) -> str:
        return f"{self.root}/alert_log"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"


def served_rows(first: DataFrame, scores: DataFrame) -> DataFrame:
    """Every batch row's week and label beside the decision and score given for it, written once.

    ``scores`` has one row per transaction, or per week and transaction.
    """
    keys = [c for c in ("week", "txn_id") if c in scores.columns]
    return materialise(first.select("week", "txn_id", "target").join(scores, keys, "left").drop("txn_id"))


def batch_quality(served: DataFrame) -> DataFrame:
    """Per week: rows, macro F1 and average precision of the served model on labelled rows."""
    labelled = served.where(F.col("target").isNotNull())
    sizes = served.groupBy("week").agg(F.count(F.lit(1)).alias("n_txn"))
    f1 = quality.macro_f1(labelled.where(F.col("predicted").isNotNull()), ["week"]).select("week", "f1")
    ap = quality.average_precision(labelled.where(F.col("score").isNotNull()), ["week"]).select("week", "pr_auc")
    return sizes.join(f1, "week", "left").join(ap, "week", "left")


def results_table(batch: DataFrame, psi: DataFrame) -> DataFrame:
    """One row per week present: size, quality, drift summary and alert status."""
    out = batch.join(drift.drift_summary(psi, ["week"]), "week", "left")
    out = out.withColumn("max_psi", F.coalesce("max_psi", F.lit(0.0)))
    return out.select(
        F.col("week").cast("int"),
        F.col("n_txn").cast("long"),
        "f1",
        "pr_auc",
        "max_psi",
        F.coalesce("n_drifted", F.lit(0)).cast("int").alias("n_drifted"),
        alerts.alert_status(F.col("max_psi"), F.col("f1")).alias("alert_status"),
    )


def run_name(week: Column) -> Column:
    """Name of a week's tracked run; the number has two digits at least."""
    text = week.cast("string")
    return F.concat(F.lit("monitoring_week_"), F.when(F.length(text) < 2, F.lpad(text, 2, "0")).otherwise(text))


def metric_rows(results: DataFrame, top: DataFrame, run: Column | None = None) -> DataFrame:
    """Per week a tracked run: named metrics and parameters in long form.

    Metrics: f1_score, pr_auc, max_psi, n_drifted_features, alert_fired and
    psi_<feature> of the week's top features; parameters: week and
    alert_status.  NULL metrics give no row.  ``run`` names a row's run, by
    default after its week.
    """
    run = run_name(F.col("week")) if run is None else run
    metric_cols = {
        "f1_score": F.col("f1"),
        "pr_auc": F.col("pr_auc"),
        "max_psi": F.col("max_psi"),
        "n_drifted_features": F.col("n_drifted").cast("double"),
        "alert_fired": F.when(F.col("alert_status") == "OK", F.lit(0.0)).otherwise(F.lit(1.0)),
    }
    metrics = F.array(
        *[F.struct(F.lit("metric").alias("kind"), F.lit(k).alias("name"), v.cast("double").alias("value"), F.lit(None).cast("string").alias("text")) for k, v in metric_cols.items()],
        F.struct(F.lit("param").alias("kind"), F.lit("week").alias("name"), F.lit(None).cast("double").alias("value"), F.col("week").cast("string").alias("text")),
        F.struct(F.lit("param").alias("kind"), F.lit("alert_status").alias("name"), F.lit(None).cast("double").alias("value"), F.col("alert_status").alias("text")),
    )
    base = results.select(run.alias("run_name"), F.col("week").cast("int").alias("step"), F.explode(metrics).alias("_m")).select(
        "run_name", "_m.kind", "_m.name", "_m.value", "_m.text", "step"
    )
    tops = top.select(
        run.alias("run_name"),
        F.lit("metric").alias("kind"),
        F.concat(F.lit("psi_"), F.col("feature")).alias("name"),
        F.col("psi").cast("double").alias("value"),
        F.lit(None).cast("string").alias("text"),
        F.col("week").cast("int").alias("step"),
    )
    rows = base.unionByName(tops)
    return rows.where((F.col("kind") == "param") | F.col("value").isNotNull())


def record_alerts(spark: SparkSession, results: DataFrame, log_path: str, model: str, run_time: dt.datetime) -> None:
    """Append the weeks' alerts to the stored log once per (model, week, type)."""
    append_alerts(spark, alerts.all_alerts(results.withColumn("model_name", F.lit(model)), ["model_name"], "week"), log_path, run_time)


def append_alerts(spark: SparkSession, raised: DataFrame, log_path: str, run_time: dt.datetime) -> None:
    """Append raised alerts to the stored log once per (model, week, type)."""
    existing = sinks.read_or_empty(spark, log_path, alert_log.LOG_SCHEMA)
    fresh = alert_log.unseen(alert_log.new_alert_rows(raised, run_time), existing)
    sinks.append(fresh.select(*alert_log.LOG_SCHEMA.names), log_path)


def log_metrics(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Append tracked metrics and parameters once per run and name."""
    logged = sinks.read_or_empty(spark, path, METRICS_SCHEMA).select("run_name", "name")
    sinks.append(rows.join(logged, ["run_name", "name"], "left_anti").select(*METRICS_SCHEMA.names), path)


def run_monitor(
    spark: SparkSession,
    data_dir: str,
    store: MonitorStore,
    ref_version: int = 1,
    model_version: str = CHAMPION,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
    weeks: Sequence[int] | None = None,
    tracked: Sequence[str] | None = None,
    ref_rows: DataFrame | None = None,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Monitor every batch, or those of ``weeks``; write results, reports, alerts and metrics; return the results.

    Results and reports of the monitored weeks replace stored ones; alerts
    and metrics that are already stored aren't added again.  ``tracked``
    names the metrics to log, all by default.  ``ref_rows`` takes the place of
    the folder's reference, and ``scores (week, txn_id, predicted, score)`` that
    of the served scores.
    """

    def rows(columns: Sequence[str]) -> DataFrame:
        first = batches(spark, data_dir, columns)
        return first if weeks is None else first.where(F.col("week").isin(list(weeks)))

    def drifted() -> DataFrame:
        known = known_reference(spark, data_dir, ref_version) if ref_rows is None else drift.reference_profile(drift.long_values(ref_rows, [], FEATURES))
        return drift.psi_against(drift.long_values(rows(FEATURES), ["week"], FEATURES), *known)

    def served() -> DataFrame:
        first = rows(["target"])
        given = served_latest(spark, data_dir, model_version, None if weeks is None else first.select("txn_id")) if scores is None else scores
        return materialise(batch_quality(served_rows(first, given)))

    psi, batch = together(spark, drifted, served)
    results = materialise(results_table(batch, psi))
    metrics = metric_rows(results, drift.top_drifted(psi, 3, ["week"]))
    if tracked is not None:
        metrics = metrics.where(F.col("name").isin(list(tracked)))

    together(
        spark,
        lambda: sinks.save_latest(drift.feature_drift_report(psi, ["week"]), store.reports, weeks is None),
        lambda: record_alerts(spark, results, store.alert_log, model_version, run_time),
        lambda: log_metrics(spark, metrics, store.metrics),
    )
    sinks.save_latest(results, store.results, weeks is None)
    return results


def stored_results(spark: SparkSession, store: MonitorStore) -> DataFrame:
    """The stored results table; empty before the first run."""
    return sinks.read_latest(spark, store.results, RESULT_SCHEMA)


def backfill(
    spark: SparkSession,
    data_dir: str,
    store: MonitorStore,
    ref_version: int = 1,
    model_version: str = CHAMPION,
    run_time: dt.datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Monitor the weeks that an outage left without stored results; return the completed results table.

    Missed are all weeks between the first and the last delivered one that
    have no stored result.  ``source`` tells stored weeks from backfilled
    ones and from those without data (``no_data``), which can't be
    monitored.  A second run finds nothing left to do.
    """
    delivered = {r.week for r in read_table(spark, data_dir, "prod_txns").select("week").distinct().collect()} - {None}
    done = {r.week for r in stored_results(spark, store).select("week").collect()}
    missed = [w for w in range(min(delivered), max(delivered) + 1) if w not in done] if delivered else []
    found = [w for w in missed if w in delivered]
    if found:
        run_monitor(spark, data_dir, store, ref_version, model_version, run_time, found)
    source = F.when(F.col("week").isin(found), "backfilled").otherwise("stored")
    absent = spark.createDataFrame([(w, 0, None, None, None, None, None, "no_data") for w in missed if w not in delivered], f"{RESULT_SCHEMA}, source string")
    return stored_results(spark, store).withColumn("source", source).unionByName(absent)


def monitor_batches(spark: SparkSession, data_dir: str, ref_version: int = 1, model_version: str = CHAMPION) -> DataFrame:
    """Drift, served-model quality and alert status for every weekly batch."""
    store = MonitorStore(run_folder(spark, "monitor"))
    return run_monitor(spark, data_dir, store, ref_version, model_version)


def run_metrics_log(spark: SparkSession, data_dir: str, ref_version: int = 1, model_version: str = CHAMPION) -> DataFrame:
    """Each week's monitoring results as a tracked run of metrics and parameters."""
    store = MonitorStore(run_folder(spark, "monitor"))
    run_monitor(spark, data_dir, store, ref_version, model_version)
    return spark.read.schema(METRICS_SCHEMA).parquet(store.metrics)


def served_quality(spark: SparkSession, data_dir: str, model_version: str = CHAMPION) -> tuple[DataFrame, DataFrame]:
    """Labelled first receipts joined to the model's decision and to its score."""
    first = batches(spark, data_dir, ["target"]).where(F.col("target").isNotNull()).select("week", "txn_id", "target")
    joined = first.join(served_latest(spark, data_dir, model_version), "txn_id")
    return joined.where(F.col("predicted").isNotNull()), joined.where(F.col("score").isNotNull())


def week_macro_f1(spark: SparkSession, data_dir: str, model_version: str = CHAMPION) -> DataFrame:
    """Macro F1 of the served model's decisions per week."""
    decisions, _ = served_quality(spark, data_dir, model_version)
    return quality.macro_f1(decisions, ["week"]).select(F.col("week").cast("int"), "f1", F.col("n").cast("long"))


def week_average_precision(spark: SparkSession, data_dir: str, model_version: str = CHAMPION) -> DataFrame:
    """Average precision of the served model's scores per week."""
    _, scores = served_quality(spark, data_dir, model_version)
    return quality.average_precision(scores, ["week"]).select(F.col("week").cast("int"), "pr_auc", "n", "n_pos")


def week_classification_report(spark: SparkSession, data_dir: str, model_version: str = CHAMPION) -> DataFrame:
    """Per-class precision, recall, F1 and support with summary rows per week."""
    decisions, _ = served_quality(spark, data_dir, model_version)
    return quality.classification_report(decisions, ["week"]).select(
        F.col("week").cast("int"), "label", "precision", "recall", "f1", "support"
    )


def week_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: stored rows, distinct transactions, labelled share and fraud rate."""
    prod = read_table(spark, data_dir, "prod_txns").select("week")
    first = batches(spark, data_dir, ["target"])
    return quality.label_counts(prod, first)


DEFAULT_RUN_DATE = dt.date(2024, 5, 13)

WEEKLY_ALERT_SCHEMA = "week int, type string, severity string, max_psi double, n_drifted int, f1 double"


class MissingBatch(RuntimeError):
    """The scheduled batch has no rows; nothing was written."""


def weekly_monitor_run(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    ref_version: int = 1,
    model_version: str = CHAMPION,
    store: MonitorStore | None = None,
) -> DataFrame:
    """Scheduled entry point: monitor the batch of ``run_date`` alone and record its alerts.

    The week is floor(days since the epoch / 7) + 1.  A week without rows
    fails before anything is written.  Alerts go to the store's log once
    per (model, week, type) and the week's F1 and PR-AUC to its metrics,
    so a retry for the same date returns the same rows and appends
    nothing.  Returns the week's alerts, zero to two rows.
    """
    week = batch_of_date(run_date)
    store = store or MonitorStore(f"{store_root(spark)}/weekly")
    prod = read_table(spark, data_dir, "prod_txns")
    if prod.where(F.col("week") == F.lit(week)).select("week").isEmpty():
        raise MissingBatch(f"no production rows for week {week} (run date {run_date.isoformat()}); nothing written")
    run_time = dt.datetime.combine(run_date, dt.time(9, 0), dt.timezone.utc)
    results = run_monitor(spark, data_dir, store, ref_version, model_version, run_time, [week], ["f1_score", "pr_auc"])
    raised = alerts.all_alerts(results.withColumn("model_name", F.lit(model_version)), ["model_name"], "week")
    return raised.join(results, "week").select(
        F.col("week").cast("int"), "type", "severity", "max_psi", "n_drifted", "f1"
    )
