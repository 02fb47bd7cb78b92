"""Day-by-day watch for changed feature means in arriving production rows.

Rows are read with Structured Streaming.  The first receipt of every transaction
is stored; when an earlier one turns up, the old values are taken
back and the new ones added.  So each micro-batch gives signed corrections to
the count and the sum of every date and feature.  It looks its transactions up
among the stored ones with one join, whatever their number.  Sums are
exact decimals: neither the order of arrival nor a restart changes them.

The daily sums hold a row per date and feature.  A two-sided cumulative sum
test over them gives the alarms, whenever somebody asks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from driftwatch.constants import FEATURES
from driftwatch.functions.columns import epoch_day
from driftwatch.operators import drift
from driftwatch.session import run_folder
from driftwatch.sources import sinks
from driftwatch.sources.tables import reference

RECEIPTS = "txn_id long, received long, day long, values array<double>, replaced struct<day: long, values: array<double>>"
TOTALS = "day long, feature string, n long, total decimal(38,15)"
ALARMS = "feature string, alarm_day date, direction string, start_day date, mean_before double, mean_after double"


def earliest(receipts: DataFrame) -> DataFrame:
    """``(txn_id, received, day, values)`` of each transaction's first receipt."""
    return receipts.groupBy("txn_id").agg(F.min_by(F.struct("received", "day", "values"), "received").alias("first")).select("txn_id", "first.*")


def new_first_receipts(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """First receipts among ``rows`` that are earlier than the stored one of their transaction, which they replace, or have none."""
    first = earliest(rows)
    known = earliest(stored.join(first.select("txn_id"), "txn_id", "left_semi"))
    known = known.select("txn_id", F.col("received").alias("before"), F.struct("day", "values").alias("replaced"))
    return first.join(known, "txn_id", "left").where(F.col("before").isNull() | (F.col("received") < F.col("before"))).drop("before")


def daily_changes(changed: DataFrame) -> DataFrame:
    """Signed rows added up per date and feature; missing and infinite values are left out."""
    names = F.array(*[F.lit(f) for f in FEATURES])
    each = changed.select("sign", "day", F.posexplode("values").alias("place", "value"))
    exact = F.expr("try_cast(value as decimal(38,15))")
    found = each.select("day", names[F.col("place")].alias("feature"), "sign", exact.alias("value")).where(F.col("value").isNotNull())
    value = F.when(F.col("sign") > 0, F.col("value")).otherwise(-F.col("value"))
    return found.groupBy("day", "feature").agg(F.sum("sign").cast("long").alias("n"), F.sum(value).cast("decimal(38,15)").alias("total"))


def start(spark: SparkSession, source: str, root: str, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Take in what has arrived in ``source`` since the last run with the same ``root``, then stop.

    ``root`` keeps the stream's checkpoint, the first receipts and the daily sums,
    each increment's under its number: a repeated increment replaces its own.
    """
    rows = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    values = F.array(*[F.col(f).cast("double") for f in FEATURES])
    narrow = rows.select("txn_id", F.unix_micros("received_at").alias("received"), epoch_day("event_time").alias("day"), values.alias("values"))
    receipts = f"{root}/receipts"

    def add(batch: DataFrame, epoch: int) -> None:
        if epoch > 0:
            stored = spark.read.schema(f"{RECEIPTS}, epoch int").parquet(receipts).where(F.col("epoch") < epoch)
            found = new_first_receipts(batch, stored)
        else:
            found = earliest(batch).withColumn("replaced", F.lit(None).cast("struct<day: long, values: array<double>>"))
        sinks.overwrite(found, f"{receipts}/epoch={epoch}")
        kept = spark.read.schema(RECEIPTS).parquet(f"{receipts}/epoch={epoch}")
        taken_back = kept.where(F.col("replaced").isNotNull()).select(F.lit(-1).alias("sign"), "replaced.day", "replaced.values")
        sums = daily_changes(kept.select(F.lit(1).alias("sign"), "day", "values").unionByName(taken_back))
        if epoch > 0:
            sums = sums.unionByName(spark.read.schema(TOTALS).parquet(f"{root}/totals/epoch={epoch - 1}"))
        both = sums.groupBy("day", "feature").agg(F.sum("n").alias("n"), F.sum("total").cast("decimal(38,15)").alias("total"))
        sinks.overwrite(both.coalesce(1), f"{root}/totals/epoch={epoch}")

    return narrow.writeStream.foreachBatch(add).option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()


def mean_changes(days: Iterable[tuple[int, int, float]], mean: float, spread: float, slack: float = 0.1, limit: float = 100.0) -> Iterator[tuple]:
    """Alarms ``(day, direction, start, mean before, mean after)`` of ascending ``(day, n, total)``.

    A sum for each direction gathers the distance from the present mean in
    standard deviations, less ``slack`` per value.  Above ``limit`` it raises an
    alarm, and the mean since the sum left zero becomes the present one.
    """
    fresh = {"up": (0.0, None, 0, 0.0), "down": (0.0, None, 0, 0.0)}  # sum, first date, values and their total since it was zero
    sums = dict(fresh)
    for day, n, total in days:
        distance = (total - n * mean) / spread
        for direction, sign in (("up", 1), ("down", -1)):
            gathered, since, count, added = sums[direction] if sums[direction][0] > 0 else (0.0, day, 0, 0.0)
            sums[direction] = max(0.0, gathered + sign * distance - slack * n), since, count + n, added + total
        for direction, (gathered, since, count, added) in sums.items():
            if gathered > limit:
                yield day, direction, since, mean, added / count
                mean, sums = added / count, dict(fresh)
                break


def alarms(spark: SparkSession, data_dir: str, root: str, ref_version: int = 1, slack: float = 0.1, limit: float = 100.0) -> DataFrame:
    """Changed means of every feature in what has arrived so far, starting from its mean in the reference."""
    totals = sinks.read_or_empty(spark, f"{root}/totals", f"{TOTALS}, epoch int")
    last = totals.agg(F.max("epoch")).first()[0]
    known = drift.long_values(reference(spark, data_dir, ref_version), [], FEATURES, drop_missing=True).groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread"))
    days = totals.where((F.col("epoch") == F.lit(last)) & (F.col("n") > 0)).select("feature", "day", "n", F.col("total").cast("double").alias("total"))

    def watch(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        start_of = dt.date(1970, 1, 1)
        found = mean_changes(rows[["day", "n", "total"]].itertuples(index=False, name=None), rows["mean"].iat[0], rows["spread"].iat[0], slack, limit)
        listed = [(rows["feature"].iat[0], start_of + dt.timedelta(int(day)), way, start_of + dt.timedelta(int(since)), before, after) for day, way, since, before, after in found]
        return pd.DataFrame(listed, columns=[c.split()[0] for c in ALARMS.split(", ")])

    return days.join(F.broadcast(known.where(F.col("spread") > 0)), "feature").groupBy("feature").applyInPandas(watch, ALARMS)


def watch_feature_means(spark: SparkSession, data_dir: str, ref_version: int = 1, root: str | None = None) -> DataFrame:
    """Read the production table as a stream and list when each feature's mean changed, in which direction and since when.

    With the same ``root`` a later run takes in only files that are new.
    """
    root = root or run_folder(spark, "change_points")
    if reference(spark, data_dir, ref_version).isEmpty():
        raise ValueError(drift.NO_REFERENCE)
    start(spark, f"{data_dir.rstrip('/')}/prod_txns.parquet*", root).awaitTermination()
    return alarms(spark, data_dir, root, ref_version)
