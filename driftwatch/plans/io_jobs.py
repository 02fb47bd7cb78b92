"""Jobs that land and read stored tables: the alert log and the production ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.constants import FEATURES
from driftwatch.functions.columns import clean_category
from driftwatch.operators import alerts, history
from driftwatch.session import materialise, run_folder
from driftwatch.sources import alert_log, sinks
from driftwatch.sources.tables import first_receipts, read_table

DEFAULT_APPEND_TIME = dt.datetime(2025, 1, 6, 9, 0, 0, tzinfo=dt.timezone.utc)

PROD_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        *[T.StructField(f, T.DoubleType()) for f in FEATURES],
        T.StructField("target", T.IntegerType()),
    ]
)


def scan_alert_log(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed alert rows from the raw log; malformed lines go to a quarantine table."""
    lines = read_table(spark, data_dir, "alert_log_lines")
    parsed, quarantine = alert_log.parse_lines(lines)
    path = quarantine_path or f"{run_folder(spark, 'alert_log_scan')}/quarantine"
    sinks.overwrite(quarantine, path)
    return parsed.select("line_id", "severity", "type", "message", "action", "logged_at", "batch", "model")


def append_alert_log(spark: SparkSession, data_dir: str, run_time: dt.datetime = DEFAULT_APPEND_TIME, log_path: str | None = None) -> DataFrame:
    """Append the alerts raised from stored results to the parsed log, once per (model, batch, type).

    The log is stored under ``log_path`` (a new folder under the store
    root by default); appending the same alerts again adds no row.
    Returns the stored log after the append.
    """
    path = log_path or f"{run_folder(spark, 'alert_log')}/log"
    if not sinks.table_exists(spark, path):
        parsed, _ = alert_log.parse_lines(read_table(spark, data_dir, "alert_log_lines"))
        sinks.overwrite(alert_log.as_log(parsed).select(*alert_log.LOG_SCHEMA.names), path)
    existing = spark.read.schema(alert_log.LOG_SCHEMA).parquet(path)
    results = history.current_results(read_table(spark, data_dir, "monitor_history"))
    raised = alerts.all_alerts(results, ["model_name"], "week")
    fresh = materialise(alert_log.unseen(alert_log.new_alert_rows(raised, run_time), existing).select(*alert_log.LOG_SCHEMA.names))
    sinks.append(fresh, path)
    return spark.read.schema(alert_log.LOG_SCHEMA).parquet(path)


def check_schema(df: DataFrame, expected: T.StructType) -> None:
    """Fail before anything is written when names or types differ from ``expected``."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        missing = [n for n, _ in want if n not in dict(got)]
        extra = [n for n, _ in got if n not in dict(want)]
        wrong = [n for n, t in want if n in dict(got) and dict(got)[n] != t]
        raise ValueError(
            "production batch schema does not match: "
            f"missing {missing}, unexpected {extra}, wrong type {wrong}"
        )


def ingest_batches(spark: SparkSession, delivered: DataFrame, table_path: str, report_path: str) -> DataFrame:
    """Land delivered rows as a clean table partitioned by week.

    One row per (week, txn_id), the first received; channel trimmed and
    lower-cased.  Only the weeks present in the delivery are rewritten, with
    the rows they already hold, so late rows join their week and running
    twice gives the same table.  A per-week count of dropped
    copies is written beside it.
    """
    check_schema(delivered, PROD_SCHEMA)
    weeks = [r.week for r in delivered.select("week").distinct().collect()]  # batch numbers, which prune the table's partitions
    earlier = sinks.read_or_empty(spark, table_path, PROD_SCHEMA).where(F.col("week").isin(weeks))
    before = materialise(earlier.groupBy("week").agg(F.count(F.lit(1)).alias("n_before")))
    clean = first_receipts(earlier.unionByName(delivered)).withColumn("channel", clean_category("channel"))
    sinks.overwrite_partitions(clean, table_path, ["week"], reads_path=sinks.table_exists(spark, table_path))
    stored = spark.read.parquet(table_path).select(*PROD_SCHEMA.names)
    kept = stored.join(F.broadcast(delivered.select("week").distinct()), "week", "left_semi").groupBy("week").agg(
        F.count(F.lit(1)).alias("n_kept")
    )
    raw = delivered.groupBy("week").agg(F.count(F.lit(1)).alias("n_rows"))
    report = raw.join(kept, "week", "left").join(before, "week", "left").select(
        F.col("week").cast("int"), "n_rows", "n_kept", (F.col("n_rows") + F.coalesce("n_before", F.lit(0)) - F.coalesce("n_kept", F.lit(0))).alias("n_dropped")
    )
    sinks.overwrite(report, report_path)
    return stored


def txn_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered production rows as a clean, week-partitioned table."""
    root = run_folder(spark, "ingest")
    delivered = read_table(spark, data_dir, "prod_txns")
    return ingest_batches(spark, delivered, f"{root}/prod_txns", f"{root}/copies_dropped")
