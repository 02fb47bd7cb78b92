"""Seeded splits, samples and shifts that do not depend on partitioning.

Randomness comes from ``md5(seed:key)`` (see
:func:`driftwatch.functions.columns.seeded_hash`), so the same seed picks
the same rows whatever the partitioning or row order.  Exact quotas are
met by ranking rows on that hash within each group; the ranks come from
:func:`driftwatch.operators.ordered.running_sums`, which splits every
group into value ranges, so a class holding almost all rows is never
sorted in one task.  Only keys are ranked: the row at the quota gives a cut
value, and all rows are then judged by comparing with it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.functions.columns import drift_magnitude, drift_phase, seeded_hash, seeded_normal
from driftwatch.operators.ordered import running_sums


def seeded_rank(df: DataFrame, group: Sequence[str], seed, key: str, salt_cols: Sequence[str] = ()) -> DataFrame:
    """Adds ``_rank``: 1-based position of each row within ``group`` by its seeded hash.

    Ties in the hash are broken by ``key``.
    """
    h = seeded_hash(seed, *salt_cols, key)
    with_hash = df.withColumn("_h", h).withColumn("_one", F.lit(1))
    ranked = running_sums(with_hash, list(group), "_h", ["_one"], tiebreak=[key])
    return ranked.withColumnRenamed("cum__one", "_rank").drop("_h", "_one")


def stratified_split(df: DataFrame, label: str = "class", key: str = "txn_id", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` (train or test): exactly round(test_share * N_c) test rows per class.

    Halves round up.  Rows must be unique per ``key``.
    """
    keys = df.select(label, key)
    quota = class_quotas(keys, label, test_share).select(label, F.col("n_test").alias("_rank"))
    last = seeded_rank(keys, [label], seed, key).join(F.broadcast(quota), [label, "_rank"])
    order = F.struct(seeded_hash(seed, key).alias("hash"), F.col(key).alias("key"))
    cuts = last.select(label, order.alias("_cut"))  # none for a class without test rows
    test = F.coalesce(order <= F.col("_cut"), F.lit(False))
    return df.join(F.broadcast(cuts), label, "left").withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train"))).drop("_cut")


def class_quotas(df: DataFrame, label: str = "class", test_share: float = 0.2) -> DataFrame:
    """``(label, n_train, n_test)``: how many rows of each class a stratified split puts on each side."""
    test = F.round(F.count(F.lit(1)) * F.lit(test_share)).cast("long")
    return df.groupBy(label).agg((F.count(F.lit(1)) - test).alias("n_train"), test.alias("n_test"))


def split_sizes(split: DataFrame, label: str = "class") -> DataFrame:
    """Rows per split and class."""
    return split.groupBy("split", F.col(label).alias("class")).agg(F.count(F.lit(1)).cast("long").alias("n"))


def class_weight(quotas: DataFrame, label: str = "class") -> DataFrame:
    """Legitimate over fraud training rows, from :func:`class_quotas`; fraud rows get this weight, others 1."""
    rows = [F.coalesce(F.sum(F.when(F.col(label) == c, F.col("n_train"))), F.lit(0)).alias(name) for c, name in ((0, "n_negative"), (1, "n_positive"))]
    return quotas.agg(*rows).withColumn("pos_weight", F.when(F.col("n_positive") > 0, F.col("n_negative") / F.col("n_positive")))


def batch_sample(df: DataFrame, key: str = "txn_id", n: int = 5000, batches: Sequence[int] = tuple(range(1, 13)), seed: int = 42) -> DataFrame:
    """For each batch id, min(n, N) distinct rows without replacement.

    Batches draw independently (the hash is salted with the batch id) and
    may share rows.  Rows must be unique per ``key``.  Only rows with a small
    hash are ranked: on average ten standard deviations more than ``n``, so
    that a batch never runs short.
    """
    ids = F.array(*[F.lit(int(b)) for b in batches])
    total = df.count()
    limit = min(1.0, (n + 10 * math.sqrt(n) + 100) / max(1, total)) * 2**32
    exploded = df.select(F.explode(ids).alias("batch"), *df.columns).where(seeded_hash(seed, "batch", key) < limit)
    ranked = seeded_rank(exploded, ["batch"], seed, key, ["batch"])
    return ranked.where(F.col("_rank") <= F.lit(n)).drop("_rank")


def population_stddev(long: DataFrame, group: Sequence[str] = ("feature",)) -> DataFrame:
    """Per group: non-missing count and population standard deviation (NULL when empty)."""
    return long.groupBy(*group).agg(
        F.count("value").cast("long").alias("n"),
        F.stddev_pop("value").alias("stddev"),
    )


def drift_schedule(weeks: DataFrame, week: str = "week") -> DataFrame:
    """Shift magnitude and phase of the stress-test schedule for each week."""
    m = drift_magnitude(F.col(week))
    return weeks.select(F.col(week).cast("int").alias("week"), m.alias("magnitude"), drift_phase(m).alias("phase"))


def inject_shift(
    df: DataFrame,
    columns: Sequence[str],
    magnitude: str,
    stddevs: DataFrame,
    key: str = "txn_id",
    noise_ratio: float = 0.3,
    seed: int = 42,
    salt: Sequence[str] = (),
) -> DataFrame:
    """Shift ``columns`` by magnitude x sigma plus Gaussian noise of sd noise_ratio x magnitude x sigma.

    ``stddevs`` is ``(feature, stddev)`` (one row per feature, broadcast as
    a single row); labels and other columns are untouched.  The noise is
    a seeded function of the row key, the column and the ``salt`` columns,
    so reruns agree.
    """
    sig = stddevs.where(F.col("feature").isin(list(columns))).groupBy().pivot("feature", list(columns)).agg(F.first("stddev"))
    sig = sig.select(F.lit(1).alias("_one"), *[F.col(c).alias(f"_sd_{c}") for c in columns])
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(sig), "_one", "left").drop("_one")
    m = F.col(magnitude)
    out = joined
    for c in columns:
        sd = F.col(f"_sd_{c}")
        noise = seeded_normal(seed, F.lit(c), *salt, F.col(key)) * F.lit(noise_ratio) * m * sd
        out = out.withColumn(c, F.col(c) + m * sd + noise)
    return out.drop(*[f"_sd_{c}" for c in columns])
