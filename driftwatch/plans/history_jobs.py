"""Jobs over stored monitoring results (``monitor_history``) and the season calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators import alerts, history
from driftwatch.session import run_folder
from driftwatch.sources import sinks
from driftwatch.sources.tables import read_table


def current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest run of every (model, week) in the stored results."""
    return history.current_results(read_table(spark, data_dir, "monitor_history"))


def psi_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model-week's largest PSI banded as OK, WARNING or CRITICAL, ignoring F1."""
    return history.psi_bands(current_results(spark, data_dir))


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one data-drift alert per model and week."""
    return alerts.drift_alerts(current_results(spark, data_dir))


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A critical performance alert for each model-week with macro F1 below 0.80."""
    return alerts.performance_alerts(current_results(spark, data_dir))


def rolled_up_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rolled up from the alert rules, checked against the stored status."""
    return history.rolled_up_status(current_results(spark, data_dir))


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of each model's most recent week."""
    return history.latest_kpis(current_results(spark, data_dir))


def f1_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in macro F1 from each model's previous monitored week."""
    return history.f1_deltas(current_results(spark, data_dir))


def first_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """First WARNING week and first CRITICAL week of each model, with the PSI then."""
    return history.first_breach(current_results(spark, data_dir))


def drift_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and week: quality, drift, threshold flags and escalation band."""
    return history.drift_timeline(current_results(spark, data_dir))


def degradation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each F1 breach, whether drift came first or labels and feed are suspect."""
    return history.degradation_cause(current_results(spark, data_dir))


def retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retraining action and escalation level per model and week, seasons considered."""
    seasons = read_table(spark, data_dir, "season_calendar")
    return history.retrain_decision(current_results(spark, data_dir), seasons)


def merge_into_results(spark: SparkSession, incoming: DataFrame, results_path: str) -> DataFrame:
    """Upsert result rows into the stored results table keyed by model and week.

    Only the weeks that ``incoming`` touches are rewritten; within them
    the latest run of each model wins.  Returns the stored table.
    """
    schema = incoming.schema
    stored = sinks.read_or_empty(spark, results_path, schema)
    touched = incoming.select("week").distinct()
    affected = stored.join(F.broadcast(touched), "week", "left_semi") if sinks.table_exists(spark, results_path) else stored
    merged = history.current_results(affected.unionByName(incoming))
    sinks.overwrite_partitions(merged.select(*schema.names), results_path, ["week"])
    return spark.read.parquet(results_path).select(*schema.names)


def results_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored result rows into one current row per model and week.

    The rows go through the same upsert a weekly run uses, into a results
    table under the store root.
    """
    rows = read_table(spark, data_dir, "monitor_history").select(*history.RESULT_COLUMNS)
    path = run_folder(spark, "results")
    return merge_into_results(spark, rows, path)
