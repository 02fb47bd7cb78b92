"""Drift jobs over a data folder: PSI and its reports for every weekly batch.

Each function takes the session and the folder holding the tables
(``prod_txns``, ``reference_rows`` ...) and returns a DataFrame; nothing
is collected.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.constants import FEATURES, SHARE_EPS
from driftwatch.operators import drift
from driftwatch.functions.columns import clean_category
from driftwatch.session import materialise, run_folder, store_root
from driftwatch.sources import sinks
from driftwatch.sources.tables import batches, read_table, reference


def reference_long(spark: SparkSession, data_dir: str, version: int | None = 1, keys=()) -> DataFrame:
    """Reference values of one version as ``(keys..., feature, value)``, missing as NULL."""
    ref = reference(spark, data_dir, version)
    return drift.long_values(ref, list(keys), FEATURES)


def batch_long(spark: SparkSession, data_dir: str, keys=("week",)) -> DataFrame:
    """First-receipt batch values as ``(keys..., feature, value)``, missing as NULL."""
    b = batches(spark, data_dir, [*[k for k in keys if k not in ("week", "txn_id")], *FEATURES])
    return drift.long_values(b, list(keys), FEATURES)


def reference_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(ref_version, feature, edges, below, n_ref)`` of all stored reference versions.

    Computed once and kept under the store root; a changed reference table
    gets new ones.
    """
    key = sinks.content_key(spark, f"{data_dir.rstrip('/')}/reference_rows.parquet")
    by = ("ref_version", "feature")
    return sinks.computed_once(spark, f"{store_root(spark)}/reference_deciles/{key}", lambda: drift.exact_deciles(reference_long(spark, data_dir, None, by[:1]), by).coalesce(1))


def known_reference(spark: SparkSession, data_dir: str, version: int = 1) -> tuple[DataFrame, DataFrame]:
    """Edges and profile of a stored reference version; an unknown version is an error."""
    deciles = reference_deciles(spark, data_dir).where(F.col("ref_version") == version).drop("ref_version")
    if deciles.isEmpty():
        raise ValueError(drift.NO_REFERENCE)
    return deciles.drop("below"), drift.profile_of_deciles(deciles)


def psi_by_week(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """PSI of every feature in every weekly batch against reference ``ref_version``."""
    out = drift.psi_against(batch_long(spark, data_dir), *known_reference(spark, data_dir, ref_version))
    return out.select(F.col("week").cast("int"), "feature", "psi", "n_batch")


def reference_edges(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """Decile edges of every feature of one reference version."""
    edges, _ = known_reference(spark, data_dir, ref_version)
    return edges.select("feature", "edges", F.size("edges").cast("int").alias("n_edges"))


def reference_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges, bin counts and smoothed shares for every stored reference version, kept as a table by version."""
    profile = drift.profile_of_deciles(reference_deciles(spark, data_dir), ("ref_version", "feature"))
    path = run_folder(spark, "reference_profiles")
    sinks.overwrite(profile, path, ["ref_version"])
    return spark.read.schema(profile.schema).parquet(path).select(
        F.col("ref_version").cast("int"), "feature", "bin", "lo", "hi", "ref_count", "n_ref", "ref_share"
    )


def week_bin_counts(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """Per week, feature and reference bin: batch count and share beside the reference share."""
    edges, profile = known_reference(spark, data_dir, ref_version)
    out = drift.bin_count_table(batch_long(spark, data_dir), edges, profile, ("week",))
    return out.select(F.col("week").cast("int"), "feature", "bin", "lo", "hi", "batch_count", "n_batch", "batch_share", "ref_share", "n_outside")


def week_drift_summary(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """Per week: largest PSI and number of features above the warning threshold."""
    return drift.drift_summary(psi_by_week(spark, data_dir, ref_version))


def week_feature_report(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """Per week every feature ranked by PSI with its status and the week's summary, kept as a table by week."""
    report = drift.feature_drift_report(psi_by_week(spark, data_dir, ref_version))
    path = run_folder(spark, "feature_reports")
    sinks.overwrite(report.coalesce(1), path)  # a row per week and feature
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def week_top_drifted(spark: SparkSession, data_dir: str, ref_version: int = 1, k: int = 3) -> DataFrame:
    """The three features with the highest PSI in each week."""
    return drift.top_drifted(psi_by_week(spark, data_dir, ref_version), k)


def latest_week_report(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """The per-feature report of the highest week present, however small that week is."""
    latest = read_table(spark, data_dir, "prod_txns").agg(F.max("week")).first()[0]
    rows = batch_long(spark, data_dir).where(F.col("week") == F.lit(latest))
    return drift.feature_drift_report(drift.psi_against(rows, *known_reference(spark, data_dir, ref_version)).withColumn("week", F.col("week").cast("int")))


def psi_by_week_and_merchant(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """PSI of every feature for each merchant's transactions of each week, against the whole reference.

    One merchant may hold a large share of the rows; bin counts are
    aggregated map-side first, so its rows never meet in one task.
    """
    long = batch_long(spark, data_dir, ("week", "merchant_id"))
    out = drift.psi_against(long, *known_reference(spark, data_dir, ref_version), ("week", "merchant_id"))
    return out.select(F.col("week").cast("int"), "merchant_id", "feature", "psi", "n_batch")


def psi_by_week_approx(spark: SparkSession, data_dir: str, ref_version: int = 1, accuracy: int = 10_000) -> DataFrame:
    """PSI per week and feature from approximate reference deciles (bounded memory per feature)."""
    ref_long = reference_long(spark, data_dir, ref_version)
    edges = materialise(drift.approx_edges(ref_long, ("feature",), accuracy=accuracy))
    profile = drift.profile_from_edges(ref_long, edges)
    counts = drift.batch_bin_counts(batch_long(spark, data_dir), edges, ("week",))
    psi = drift.psi_from_counts(counts, profile, edges, ("week",))
    return psi.join(F.broadcast(edges.select("feature", "edges")), "feature").select(
        F.col("week").cast("int"), "feature", "edges", "psi"
    )


def psi_by_week_and_segment(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """PSI of every feature per week and channel, and per week and merchant tier, against the whole reference.

    Shows where a shift comes from.  Values are counted once per week,
    channel, tier and bin; the small counts are then added up in both ways.
    A missing channel or merchant gives segment ``unknown``.
    """
    tiers = read_table(spark, data_dir, "merchants").groupBy("merchant_id").agg(F.min("tier").alias("tier"))
    rows = batches(spark, data_dir, ["channel", "merchant_id", *FEATURES]).join(tiers, "merchant_id", "left")
    rows = rows.withColumns({c: F.coalesce(clean_category(c), F.lit("unknown")) for c in ("channel", "tier")})
    edges, profile = known_reference(spark, data_dir, ref_version)
    counts = drift.batch_bin_counts(drift.long_values(rows, ["week", "channel", "tier"], FEATURES), edges, ["week", "channel", "tier"])
    ways = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("segment")) for d, c in (("channel", "channel"), ("merchant_tier", "tier"))])
    segments = counts.select("week", "feature", "bin", "cnt", F.inline(ways)).groupBy("week", "dimension", "segment", "feature", "bin").agg(F.sum("cnt").alias("cnt"))
    psi = drift.psi_from_counts(segments, profile, edges, ["week", "dimension", "segment"])
    return psi.select(F.col("week").cast("int"), "dimension", "segment", "feature", "psi", "n_batch")


def psi_noise_floor(spark: SparkSession, data_dir: str, ref_version: int = 1, seed: int = 42, draws: int = 4000, level: float = 0.95) -> DataFrame:
    """PSI per week and feature beside the PSI that chance alone gives a batch of that size.

    ``noise_psi`` is the ``level`` quantile of the PSI of ``draws`` random
    batches.  A batch drawn from the reference is a multinomial draw of bin
    counts, so its cost doesn't depend on its size.  The seed follows from
    the feature and the size, so the result doesn't depend on partitioning.
    """
    edges, profile = known_reference(spark, data_dir, ref_version)
    counts = drift.batch_bin_counts(batch_long(spark, data_dir), edges, ["week"])
    psi = materialise(drift.psi_from_counts(counts, profile, edges, ["week"]))
    bins = profile.groupBy("feature").agg(F.transform(F.array_sort(F.collect_list(F.struct("bin", "ref_count"))), lambda b: b["ref_count"]).alias("bins"))

    @F.pandas_udf("double")
    def noise(feature: pd.Series, size: pd.Series, bins: pd.Series) -> pd.Series:
        return pd.Series([chance_psi(zlib.crc32(f.encode()), int(n), b, seed, draws, level) for f, n, b in zip(feature, size, bins)], dtype="float64")

    pairs = psi.where(F.col("n_batch") > 0).select("feature", "n_batch").distinct().join(F.broadcast(bins), "feature")
    floors = pairs.select("feature", "n_batch", noise("feature", "n_batch", "bins").alias("noise"))
    out = psi.join(floors, ["feature", "n_batch"], "left").join(F.broadcast(edges.select("feature", F.size("edges").alias("k"))), "feature", "left")
    floor = F.when(F.coalesce("k", F.lit(0)) < 2, F.lit(0.0)).otherwise(F.col("noise"))
    return out.select(F.col("week").cast("int"), "feature", "psi", "n_batch", floor.alias("noise_psi"), (F.col("psi") > floor).alias("above_noise"))


def chance_psi(name: int, size: int, ref_counts: Sequence[int], seed: int, draws: int, level: float) -> float:
    """The ``level`` quantile of the PSI of random batches of ``size`` values with the reference's bin shares."""
    share = np.asarray(ref_counts, float) / np.sum(ref_counts)
    drawn = np.random.default_rng([seed, name, size]).multinomial(size, share, draws) / size + SHARE_EPS
    psi = ((drawn - share - SHARE_EPS) * np.log(drawn / (share + SHARE_EPS))).sum(axis=1)
    return float(np.quantile(psi, level, method="inverted_cdf"))
