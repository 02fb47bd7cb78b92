"""The classifier's operating cycle: monitor, retrain on confirmed drift, promote a better model, renew the reference.

Which week needs a new model depends on the model in force, but what a new
model learns depends only on the transactions up to its week.  So one pass
over the batches looks at all weeks ahead with the model and reference in
force, and a further pass is needed only after a promotion.  Fitted models
are stored under their week and the content of the rows up to it, and a
resumed or repeated run takes them from there.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from driftwatch.constants import F1_THRESHOLD, FEATURES, PSI_CRITICAL
from driftwatch.operators import alerts, drift, quality, response
from driftwatch.operators import model as M
from driftwatch.plans import monitor, training
from driftwatch.session import materialise, store_root, together
from driftwatch.sources import sinks
from driftwatch.sources.tables import batches, first_receipts, read_table

LOOP_SCHEMA = f"week int, model_no int, {monitor.RESULT_SCHEMA.removeprefix('week int, ')}, retrained boolean, promoted boolean"
#: Name of the served model in the alert log, whichever number is in force.
SERVED = "retrained"
#: Fits that Spark's scheduler can serve at the same time.
MOST_FITS = 8


def needs_retraining(row: Row, before: Sequence[dict], pause: int = 12) -> bool:
    """Whether a week's drift calls for a new model.

    It does when quality is low as well, or when the two present weeks before
    had drifted too and none of the last ``pause`` weeks brought a retraining.
    ``before`` holds the results of the earlier weeks in order.
    """
    if row.max_psi < PSI_CRITICAL:
        return False
    if row.f1 is not None and row.f1 < F1_THRESHOLD:
        return True
    lasting = len(before) >= 2 and all(r["max_psi"] >= PSI_CRITICAL for r in before[-2:])
    return lasting and not any(r["retrained"] and r["week"] >= row.week - pause for r in before)


def weeks_to_retrain(coming: Sequence[Row], before: Sequence[dict]) -> list[int]:
    """Which of the ``coming`` weeks will call for a new model if the one in force stays."""
    seen = list(before)
    for row in coming:
        seen.append({**row.asDict(), "retrained": needs_retraining(row, seen)})
    return [r["week"] for r in seen[len(before) :] if r["retrained"]]


def is_better(new: Row, old: Row) -> bool:
    """Whether one of macro F1 and average precision is higher and neither is lower."""
    pairs = [(new.f1, old.f1), (new.pr_auc, old.pr_auc)]
    return any(n > o for n, o in pairs) and all(n >= o for n, o in pairs)


@dataclass
class Retrainer:
    """Fits a model on the recent labelled transactions of all weeks up to a given one, once for each week."""

    first: DataFrame
    root: str
    rounds: int
    seed: int
    days: int = 90
    splits: dict[int, DataFrame] = field(default_factory=dict)
    models: dict[int, PipelineModel | None] = field(default_factory=dict)

    def __post_init__(self) -> None:
        content = F.sum(F.xxhash64(*self.first.columns).cast("decimal(38,0)"))
        self.content = sorted(tuple(r) for r in self.first.groupBy("week").agg(F.count(F.lit(1)), content).collect())  # a row per week

    def path(self, week: int) -> str:
        seen = f"{[r for r in self.content if r[0] <= week]}|{self.days}"
        return f"{self.root}/models/week-{week:02d}-{hashlib.sha256(seen.encode()).hexdigest()[:16]}"

    def at_once(self, week: int) -> int:
        """How many fits like this week's fill the cluster: one where the rows are many."""
        rows = sum(n for w, n, _ in self.content if week - self.days / 7 < w <= week)
        return max(1, min(MOST_FITS, self.first.sparkSession.sparkContext.defaultParallelism // max(1, math.ceil(rows / M.ROWS_PER_TASK))))

    def fit_first(self, weeks: Sequence[int]) -> None:
        """Fits the first of ``weeks`` that has no model yet, and beside it as many of the next as the cluster has room for."""
        due = [w for w in weeks if w not in self.models]
        if due:
            together(self.first.sparkSession, *[lambda w=w: self.fit(w) for w in due[: self.at_once(due[0])]])

    def fit(self, week: int) -> None:
        """Leaves the week's train and holdout rows in ``splits`` and its model in ``models``; None where the train rows lack a class."""
        if week in self.models:
            return
        spark = self.first.sparkSession
        seen = first_receipts(self.first.where(F.col("week") <= week), ["txn_id"]).where(F.col("target").isNotNull())
        recent = materialise(response.recent_window(seen, self.days))
        self.splits[week] = split = materialise(response.time_holdout(recent))
        train = split.where(F.col("split") == "train")
        size = train.agg(F.count_if(F.col("target") == 0).alias("legit"), F.count_if(F.col("target") == 1).alias("fraud")).first()
        path = self.path(week)
        if not size.legit or not size.fraud:
            self.models[week] = None
            return
        if not sinks.table_exists(spark, f"{path}/fitted"):  # written last, so that a broken run leaves no half model in use
            rows = M.evenly_spread(M.with_class_weight(train, size.legit / size.fraud), size.legit + size.fraud).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                M.fit(rows, M.classifier_pipeline(rounds=self.rounds, seed=self.seed)).write().overwrite().save(path)
            finally:
                rows.unpersist()
            train.agg(F.lit(week).alias("week"), F.max("event_time").alias("trained_until"), F.count(F.lit(1)).alias("n_train")).write.parquet(f"{path}/fitted")
        self.models[week] = PipelineModel.load(path)


def decisions(model: PipelineModel, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` of every row with the model's decision and probability."""
    return M.score(model, rows, keys).select(*keys, F.col("prediction").alias("predicted"), F.col("probability").alias("score"))


def holdout_quality(holdout: DataFrame, models: dict[str, PipelineModel]) -> dict[str, Row]:
    """Macro F1 and average precision of each model on the same rows."""
    scored = [decisions(m, holdout, ["target"]).withColumn("model", F.lit(name)) for name, m in models.items()]
    both = materialise(scored[0].unionByName(scored[1]))
    return {r.model: r for r in quality.macro_f1(both, ["model"]).join(quality.average_precision(both, ["model"]).drop("n"), "model").collect()}


def retraining_loop(
    spark: SparkSession, data_dir: str, rounds: int = M.GBT_ROUNDS, seed: int = 42, days: int = 60, store: str | None = None
) -> DataFrame:
    """Run the whole cycle over all weeks; one row per week with the model in force and what was decided.

    The first model and reference come from labelled history.  A model that
    does better on the most recent fifth of its window is in force from the
    next week on, with the last ``days`` of transactions as its reference.
    Where one fit leaves most of the cluster idle, the next weeks that call for
    a new model so far are fitted beside it; lasting drift from the training rows
    shows such weeks before the first model is there.

    Models, references, results, the PSI of every week against every
    reference, reports, alerts and metrics are kept in one folder per history
    and settings, under ``store`` or the store root.  A repeated run adds
    nothing to them twice.  One row per week reaches the driver.
    """
    M.require_features(read_table(spark, data_dir, "prod_txns"))
    root = f"{store or f'{store_root(spark)}/retraining_loop'}/{training._model_key(spark, data_dir, rounds, seed)}"
    kept = monitor.MonitorStore(root)
    first = materialise(batches(spark, data_dir, ["event_time", "channel", *FEATURES, "target"]).where("week is not null"))
    values = drift.long_values(first, ["week"], FEATURES)
    retrainer = Retrainer(first, root, rounds, seed)

    def fit_for_lasting_drift() -> None:
        train = training.split_training_rows(spark, data_dir, seed).where(F.col("split") == "train")
        psi = drift.psi_table(values, drift.long_values(train, [], FEATURES), ["week"])
        summary = drift.drift_summary(psi).withColumn("f1", F.lit(None).cast("double")).orderBy("week").collect()  # a row per week
        due = weeks_to_retrain(summary, [])
        if due and retrainer.at_once(due[-1]) > 1:
            retrainer.fit_first(due)

    if not sinks.table_exists(spark, kept.metrics):  # the last table that the training writes
        together(spark, lambda: training.train_baseline(spark, data_dir, rounds, seed, store=root), fit_for_lasting_drift)
    serving, number = PipelineModel.load(f"{root}/model"), 1
    version = base = spark.read.parquet(f"{root}/reference_rows").agg(F.min("ref_version")).first()[0]
    rows: list[dict] = []
    logged: list[tuple] = []

    def look_ahead() -> list[Row]:
        """Results of all weeks still to come with the model and reference in force."""
        ref = spark.read.parquet(f"{root}/reference_rows").where(F.col("ref_version") == version)

        def drifted() -> DataFrame:
            psi = drift.psi_table(values, drift.long_values(ref, [], FEATURES), ["week"]).withColumn("ref_version", F.lit(version))
            sinks.overwrite_partitions(psi.coalesce(1), f"{root}/psi_history", ["ref_version"])  # a row per week and feature
            return spark.read.parquet(f"{root}/psi_history").where(F.col("ref_version") == version)

        def served() -> DataFrame:
            coming = first.where(F.col("week") > (rows[-1]["week"] if rows else -math.inf))
            return materialise(monitor.batch_quality(materialise(decisions(serving, coming, ["week", "target"]))))

        psi, batch = together(spark, drifted, served)
        return monitor.results_table(batch, psi).orderBy("week").collect()

    waiting = look_ahead()
    while waiting:
        now = waiting.pop(0)
        week, retrained, promoted = now.week, needs_retraining(now, rows), False
        if retrained:
            if week not in retrainer.models:
                retrainer.fit_first(weeks_to_retrain([now, *waiting], rows))
            fitted = retrainer.models[week]
            if fitted:
                found = holdout_quality(retrainer.splits[week].where(F.col("split") == "holdout"), {"new": fitted, "old": serving})
                promoted = is_better(found["new"], found["old"])
                for name, r in found.items():
                    logged += [(f"retraining_week_{week:02d}", "metric", f"{name}_{metric}", r[metric], None, week) for metric in ("f1", "pr_auc")]
                logged.append((f"retraining_week_{week:02d}", "param", "promoted", None, str(promoted).lower(), week))
        rows.append({**now.asDict(), "model_no": number, "retrained": retrained, "promoted": promoted})
        if promoted:
            serving, number, version = fitted, number + 1, version + 1
            seen = first_receipts(first.where(F.col("week") <= week), ["txn_id"])
            recent = response.recent_window(seen, days).join(F.broadcast(seen.agg(F.max("event_time").alias("created_at"))))
            rebuilt = recent.select(F.col("txn_id").alias("ref_row_id"), F.lit(version).alias("ref_version"), "created_at", "channel", *FEATURES, F.col("target").cast("int"))
            sinks.overwrite_partitions(rebuilt, f"{root}/reference_rows", ["ref_version"])
            waiting = look_ahead() if waiting else []

    out = spark.createDataFrame([tuple(r[c] for c in _names(LOOP_SCHEMA)) for r in rows], LOOP_SCHEMA)
    results = out.select(*_names(monitor.RESULT_SCHEMA))
    in_force = out.select("week", (F.col("model_no") + (base - 1)).alias("ref_version"))
    psi = materialise(spark.read.parquet(f"{root}/psi_history").join(F.broadcast(in_force), ["week", "ref_version"]).drop("ref_version"))
    raised = alerts.all_alerts(results.withColumn("model_name", F.lit(SERVED)), ["model_name"], "week")
    tracked = monitor.metric_rows(results, drift.top_drifted(psi, 3, ["week"])).unionByName(spark.createDataFrame(logged, monitor.METRICS_SCHEMA))
    together(
        spark,
        lambda: sinks.save_latest(drift.feature_drift_report(psi, ["week"]), kept.reports, True),
        lambda: monitor.append_alerts(spark, raised, kept.alert_log, monitor.DEFAULT_RUN_TIME),
        lambda: monitor.log_metrics(spark, tracked, kept.metrics),
    )
    sinks.save_latest(out, kept.results, True)
    return out


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]
