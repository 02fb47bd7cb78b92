"""Drift in how features go together, which no single feature shows.

A classifier learns to tell a batch's rows from the reference's.  If it does
better than chance on rows that it hasn't seen, the batch has drifted.  The
classifier is a linear discriminant on the features, their squares and
products, and marks of missing values, so it sees changed means, spreads and
correlations alike.  It is fitted on at most ``fit_rows`` rows of each side;
all held-out rows are scored and compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.constants import FEATURES
from driftwatch.operators import drift
from driftwatch.operators.ordered import running_sums
from driftwatch.operators.sampling import seeded_rank
from driftwatch.session import materialise

#: Rows of each side that a batch's classifier is fitted on, at most.
FIT_ROWS = 10_000
#: Values count at most this many standard deviations from the reference's mean.
REACH = 5.0


def halves(rows: DataFrame, group: str, key: str, features: Sequence[str], seed: int, fit_rows: int) -> tuple[DataFrame, DataFrame]:
    """A random half of each group, rounded down, held out; of the others at most ``fit_rows`` to fit on.

    Returns ``(group, key, values, held)`` and the groups' sizes.  Only keys are ranked.
    """
    keys = rows.select(group, key)
    sizes = materialise(keys.groupBy(group).agg(F.floor(F.count(F.lit(1)) / 2).cast("long").alias("n_held")))
    place = seeded_rank(keys, [group], seed, key).join(F.broadcast(sizes), group)
    used = place.where(F.col("_rank") <= F.col("n_held") + fit_rows).select(group, key, (F.col("_rank") <= F.col("n_held")).alias("held"))
    values = F.array(*[F.col(f).cast("double") for f in features]).alias("values")
    return materialise(rows.select(group, key, values).join(used, [group, key])), sizes


def terms(values: pd.Series, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Per row the standardised values, their squares and products, and marks of missing values."""
    raw = np.array(values.tolist(), dtype=float).reshape(len(values), len(mean))
    missing = np.isnan(raw)
    scaled = np.where(missing, 0.0, np.clip((raw - mean) / spread, -REACH, REACH))
    left, right = np.triu_indices(len(mean))
    return np.hstack([scaled, scaled[:, left] * scaled[:, right], missing])


def discriminant(batch: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Weights under which the two sides lie furthest apart for their spread.

    The fewer the rows, the more their covariance is drawn towards none.
    """
    both = np.vstack([batch, reference])
    scale = both.std(axis=0)
    scale[scale == 0] = 1.0
    gap = (batch.mean(axis=0) - reference.mean(axis=0)) / scale
    within = np.vstack([batch - batch.mean(axis=0), reference - reference.mean(axis=0)]) / scale
    rows, width = within.shape
    drawn = width / (width + rows)
    covariance = (1 - drawn) * (within.T @ within) / rows + drawn * np.eye(width)
    return np.linalg.solve(covariance, gap) / scale


def two_sample_auc(
    batch: DataFrame,
    reference: DataFrame,
    group: str = "week",
    key: str = "txn_id",
    reference_key: str = "ref_row_id",
    features: Sequence[str] = FEATURES,
    seed: int = 42,
    fit_rows: int = FIT_ROWS,
) -> DataFrame:
    """How well each batch can be told from the reference: ``(group, n_ref, n_batch, auc)``.

    ``auc`` is the share of held-out pairs in which the batch's row is scored
    likelier to be from the batch, ties counting half; NULL without pairs.  Rows must be unique per
    key.  Features that don't vary in the reference are left out.
    """
    known = drift.long_values(reference, [], features, drop_missing=True).groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread"), (F.min("value") < F.max("value")).alias("varies"))
    scales = {r.feature: (r.mean, r.spread) for r in known.where("varies").collect()}  # a row per feature
    features = [f for f in features if f in scales]
    mean, spread = np.array([scales[f] for f in features]).reshape(-1, 2).T

    ref, ref_size = halves(reference.withColumn("side", F.lit(0)), "side", reference_key, features, seed, fit_rows)
    rows, sizes = halves(batch, group, key, features, seed, fit_rows)
    sample = ref.where(~F.col("held")).orderBy(reference_key).select("values").toPandas()  # at most fit_rows
    ref_terms = terms(sample["values"], mean, spread)

    def fit(batch_rows: pd.DataFrame) -> pd.DataFrame:
        ordered = batch_rows.sort_values(key)
        weights = discriminant(terms(ordered["values"], mean, spread), ref_terms)
        return pd.DataFrame({group: ordered[group].iloc[:1].to_numpy(), "weights": [weights]})

    kind = batch.schema[group].dataType.simpleString()
    fitted = rows.where(~F.col("held")).groupBy(group).applyInPandas(fit, f"{group} {kind}, weights array<double>").orderBy(group).collect()  # one per batch
    names = np.array([r[group] for r in fitted])
    weights = np.array([r["weights"] for r in fitted]).reshape(len(fitted), ref_terms.shape[1]).T
    place = {name: i for i, name in enumerate(names)}

    def score_batch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            used = weights[:, frame[group].map(place).to_numpy(int)].T
            yield pd.DataFrame({group: frame[group], "score": (terms(frame["values"], mean, spread) * used).sum(axis=1).round(9)})

    def score_reference(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = (terms(frame["values"], mean, spread) @ weights).round(9)
            yield pd.DataFrame({group: np.tile(names, len(frame)), "score": scores.ravel()})

    schema = f"{group} {kind}, score double"
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    ours = rows.where("held").select(group, "values").mapInPandas(score_batch, schema).select("*", one.alias("b"), none.alias("r"))
    theirs = ref.where("held").select("values").mapInPandas(score_reference, schema).select("*", none.alias("b"), one.alias("r"))
    steps = ours.unionByName(theirs).groupBy(group, "score").agg(F.sum("b").alias("b"), F.sum("r").alias("r"))
    below = running_sums(steps, [group], "score", ["r"])
    won = below.groupBy(group).agg(F.sum(F.col("b").cast("double") * (F.col("cum_r") - F.col("r") / 2)).alias("won"))
    n_ref = ref_size.agg(F.coalesce(F.max("n_held"), F.lit(0)).alias("n")).first()["n"]
    pairs = F.col("n_held").cast("double") * F.lit(n_ref)
    return sizes.join(won, group, "left").select(
        group, F.lit(n_ref).cast("long").alias("n_ref"), F.col("n_held").alias("n_batch"), F.when(pairs > 0, F.col("won") / pairs).alias("auc")
    )
