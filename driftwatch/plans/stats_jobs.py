"""Two-sample drift tests over a data folder: KS, Wasserstein, categorical mix, verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.constants import FEATURES, PSI_WARNING
from driftwatch.functions.columns import clean_category
from driftwatch.operators import drift, joint, stats
from driftwatch.session import materialise, together
from driftwatch.plans.drift_jobs import batch_long, reference_long, week_drift_summary
from driftwatch.sources.tables import batches, read_table, reference


def ks_by_week(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """KS statistic, p-value and verdict of every feature in every week."""
    out = stats.ks_table(reference_long(spark, data_dir, ref_version), batch_long(spark, data_dir), ["week"], "feature")
    return out.select(F.col("week").cast("int"), "feature", "d", "p_value", "drifted", "n_ref", "n_batch")


def wasserstein_by_week(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """First Wasserstein distance of every feature in every week, raw and in reference sds."""
    out = stats.wasserstein_table(reference_long(spark, data_dir, ref_version), batch_long(spark, data_dir), ["week"], "feature")
    return out.select(F.col("week").cast("int"), "feature", "distance", "normalised", "drifted")


def _channel_long(df: DataFrame, keys) -> DataFrame:
    return df.select(*keys, F.lit("channel").alias("column"), clean_category("channel").alias("category"))


def channel_drift(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """Chi-square and Jensen-Shannon distance of the channel mix per week."""
    ref = _channel_long(reference(spark, data_dir, ref_version), [])
    first = batches(spark, data_dir, ["channel"])
    scored = stats.categorical_table(ref, _channel_long(first, ["week"]), ["week"], "column")
    weeks = first.select("week").distinct()
    return weeks.join(scored, "week", "left").select(
        F.col("week").cast("int"), "n_categories", "chi2", "dof", "js", "drifted"
    )


def dataset_drift(spark: SparkSession, data_dir: str, ref_version: int = 1) -> DataFrame:
    """Per week and monitored column: the chosen test and its verdict, plus the week's verdict.

    KS and Wasserstein share one comparison of the numeric features'
    distributions; chi-square runs on the categorical columns and on numeric
    columns with few distinct reference values (compared as numbers).
    """
    catalog = read_table(spark, data_dir, "feature_catalog")
    ref = reference(spark, data_dir, ref_version)
    values = drift.long_values(ref, [], FEATURES, drop_missing=True).select("feature", (F.col("value") + F.lit(0.0)).cast("string").alias("category"))
    named = values.unionByName(_channel_long(ref, []).where(F.col("category").isNotNull()).withColumnRenamed("column", "feature"))
    ref_distinct = named.groupBy(F.col("feature").alias("column_name")).agg(F.countDistinct("category").alias("n_distinct"), F.count(F.lit(1)).alias("n_values"))
    chosen = {r.column_name: r.test for r in stats.choose_tests(catalog, ref_distinct).collect()}  # a row per monitored column
    numeric = [f for f in FEATURES if chosen.get(f) in ("ks", "wasserstein")]
    few = [f for f in FEATURES if chosen.get(f) == "chi_square"]

    def compared() -> DataFrame:
        """Both numeric tests; each feature takes the verdict of its own."""
        rows = drift.long_values(batches(spark, data_dir, numeric), ["week"], numeric)
        found = stats.distances(drift.long_values(ref, [], numeric), rows)
        by_gap = F.col("feature").isin([f for f in numeric if chosen[f] == "ks"])
        verdict = F.when(by_gap, stats.ks_test()["drifted"]).otherwise(stats.wasserstein_test()["drifted"])
        return materialise(found.select("week", F.col("feature").alias("column_name"), verdict.alias("drifted")))

    def counted() -> DataFrame:
        """Chi-square columns, numbers as text, and the weeks present."""

        def categories(df: DataFrame, keys: list[str]) -> DataFrame:
            long = _channel_long(df, keys)
            if few:
                numbers = drift.long_values(df, keys, few).select(*keys, F.col("feature").alias("column"), (F.col("value") + F.lit(0.0)).cast("string").alias("category"))
                long = long.unionByName(numbers)
            return long

        first = batches(spark, data_dir, ["channel", *few])
        tested = stats.categorical_table(categories(ref, []), categories(first, ["week"]), ["week"], "column")
        return materialise(first.select("week").distinct().join(tested, "week", "left").select("week", F.col("column").alias("column_name"), "drifted"))

    parts = together(spark, *([compared] if numeric else []), counted)
    verdicts = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    tests = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("test")) for c, t in chosen.items() if c in (*FEATURES, "channel")])
    grid = parts[-1].select("week").distinct().select("week", F.inline(tests))
    per_col = grid.join(verdicts, ["week", "column_name"], "left")
    share = F.try_divide(F.count_if(F.col("drifted")), F.count("drifted"))
    shares = per_col.groupBy("week").agg(share.alias("share_drifted"))
    return per_col.join(shares, "week").select(
        F.col("week").cast("int"), "column_name", "test", "drifted", "share_drifted", (F.col("share_drifted") >= 0.5).alias("dataset_drifted")
    )


def joint_drift(spark: SparkSession, data_dir: str, ref_version: int = 1, seed: int = 42, fit_rows: int = joint.FIT_ROWS) -> DataFrame:
    """Whether a classifier can tell each week's transactions from the reference, beside the week's largest PSI.

    A week is drifted when the classifier beats what chance gives in 95 of 100
    weeks without drift.  ``joint_only`` marks drift in how features go together that no
    single feature shows.
    """
    ref = reference(spark, data_dir, ref_version)
    if ref.isEmpty():
        raise ValueError(drift.NO_REFERENCE)
    told = joint.two_sample_auc(batches(spark, data_dir, FEATURES), ref, seed=seed, fit_rows=fit_rows)
    rows = F.col("n_ref").cast("double"), F.col("n_batch").cast("double")
    chance = F.when(F.col("auc").isNotNull(), 0.5 + 1.645 * F.sqrt((rows[0] + rows[1] + 1) / (12 * rows[0] * rows[1])))
    judged = told.withColumn("drifted", F.col("auc") > chance).join(week_drift_summary(spark, data_dir, ref_version).select("week", "max_psi"), "week", "left")
    joint_only = F.when(F.col("drifted").isNotNull(), F.col("drifted") & (F.col("max_psi") < PSI_WARNING))
    return judged.select(F.col("week").cast("int"), "n_ref", "n_batch", "auc", "drifted", "max_psi", joint_only.alias("joint_only"))
