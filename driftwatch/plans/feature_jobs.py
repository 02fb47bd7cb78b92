"""Feature derivation, batch bookkeeping and sampling jobs over a data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.constants import FEATURES
from driftwatch.functions.columns import batch_index, hour_of_day, log_amount
from driftwatch.operators import drift, sampling
from driftwatch.sources.tables import batches, history_txns, read_table, training_features

DEFAULT_WEEKS = tuple(range(1, 13))
REFERENCE_BOOKKEEPING = ("ref_row_id", "ref_version", "created_at", "target")


def amount_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + amount) of each historical transaction; NULL at or below -1."""
    card = history_txns(spark, data_dir)
    return card.select("txn_id", "amount", log_amount("amount").alias("amount_log"))


def hour_from_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional hour of day in [0, 24) from elapsed seconds."""
    card = history_txns(spark, data_dir)
    return card.select("txn_id", "time_s", hour_of_day("time_s").alias("hour"))


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's 30 features in reference order plus the label, one row per transaction."""
    return training_features(history_txns(spark, data_dir))


def feature_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviation of every feature over the whole history."""
    long = drift.long_values(training_feature_table(spark, data_dir), [], FEATURES)
    return sampling.population_stddev(long).select("feature", "n", "stddev")


def feature_values_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch features as one row per (week, transaction, feature), missing values dropped."""
    first = batches(spark, data_dir, FEATURES)
    return drift.long_values(first, ["week", "txn_id"], FEATURES, drop_missing=True).select(
        F.col("week").cast("int"), "txn_id", "feature", "value"
    )


def shared_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference feature columns that the production batches also carry.

    Works on the two tables' schemas only; no rows are read.
    """
    ref_fields = read_table(spark, data_dir, "reference_rows").schema.fields
    prod_names = set(read_table(spark, data_dir, "prod_txns").columns)
    rows = [
        (f.name, i, f.dataType.simpleString())
        for i, f in enumerate(ref_fields, start=1)
        if f.name not in REFERENCE_BOOKKEEPING and f.name in prod_names
    ]
    return spark.createDataFrame(rows, "feature string, position int, data_type string")


def batch_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly batch number from each row's event time, beside the delivered week."""
    prod = read_table(spark, data_dir, "prod_txns")
    b = batch_index("event_time")
    return prod.select("txn_id", "received_at", "week", b.alias("batch"), (b == F.col("week")).alias("matches"))


def batch_scan(spark: SparkSession, data_dir: str, weeks: Sequence[int] = DEFAULT_WEEKS) -> DataFrame:
    """Stored rows of the chosen weeks, as they are; absent weeks are simply empty.

    The week filter reaches the Parquet scan (and prunes partitions of a
    table written partitioned by week).
    """
    prod = read_table(spark, data_dir, "prod_txns")
    return prod.where(F.col("week").isin([int(w) for w in weeks]))


def drift_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress-test shift magnitude and phase of each week present."""
    weeks = read_table(spark, data_dir, "prod_txns").select("week").distinct()
    return sampling.drift_schedule(weeks)


def batch_volume(spark: SparkSession, data_dir: str, short_ratio: float = 0.5) -> DataFrame:
    """Every week from the lowest to the highest present, flagged absent, short or ok."""
    first = batches(spark, data_dir, [])
    sizes = first.groupBy("week").agg(F.count(F.lit(1)).alias("n_txn"))
    span = sizes.agg(F.min("week").alias("lo"), F.max("week").alias("hi"), F.median("n_txn").alias("median_txn"))
    expected = span.select(F.explode(F.sequence("lo", "hi")).alias("week"), "median_txn")
    out = expected.join(sizes, "week", "left").withColumn("n_txn", F.coalesce("n_txn", F.lit(0)).cast("long"))
    flag = (
        F.when(F.col("n_txn") == 0, F.lit("absent"))
        .when(F.col("n_txn") < F.lit(short_ratio) * F.col("median_txn"), F.lit("short"))
        .otherwise(F.lit("ok"))
    )
    return out.select(F.col("week").cast("int"), "n_txn", F.col("median_txn").cast("double"), flag.alias("flag"))


def split_history(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Historical transactions with a seeded, class-stratified train/test ``split`` column."""
    return sampling.stratified_split(history_txns(spark, data_dir), "class", "txn_id", test_share, seed)


def stratified_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions per split and class of the seeded 80/20 split."""
    return sampling.split_sizes(split_history(spark, data_dir))


def fraud_class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-split legitimate transactions per training-split fraud transaction."""
    return sampling.class_weight(sampling.class_quotas(history_txns(spark, data_dir)))


def stand_in_batches(spark: SparkSession, data_dir: str, n: int = 5000, weeks: Sequence[int] = DEFAULT_WEEKS, seed: int = 42) -> DataFrame:
    """min(n, N) historical transactions drawn without replacement for each stand-in batch."""
    card = history_txns(spark, data_dir).select("txn_id")
    return sampling.batch_sample(card, "txn_id", n, weeks, seed).select(F.col("batch").cast("int"), "txn_id")


SHIFTED_FEATURES = ("v14", "v10", "v4", "amount_log")


def shifted_batches(spark: SparkSession, data_dir: str, columns: Sequence[str] = SHIFTED_FEATURES, seed: int = 42) -> DataFrame:
    """Production batches with the stress-test shift injected into ``columns``.

    Each week's rows move by its scheduled magnitude times the feature's
    population standard deviation over the history, plus Gaussian noise;
    labels and other columns are untouched.
    """
    first = batches(spark, data_dir, [*FEATURES, "target"])
    sched = sampling.drift_schedule(first.select("week").distinct())
    stds = feature_stddev(spark, data_dir)
    with_m = first.join(F.broadcast(sched.select("week", "magnitude")), "week")
    shifted = sampling.inject_shift(with_m, list(columns), "magnitude", stds, "txn_id", seed=seed)
    return shifted.select(F.col("week").cast("int"), "txn_id", "magnitude", *FEATURES, "target")
