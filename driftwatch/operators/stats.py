"""Two-sample drift tests per batch and column.

* Kolmogorov-Smirnov: largest gap between the two empirical CDFs and its
  asymptotic p-value (Smirnov 1948).
* First Wasserstein distance, also in reference standard deviations.
* Chi-square and Jensen-Shannon distance for categorical columns.
* A per-batch verdict over all monitored columns, each with its own test.

Both numeric tests compare a batch's empirical distribution function with
the reference's.  Reference and batch values are counted per value and split
into value ranges of limited size, so a feature or a batch holding most of the
rows is still spread over many tasks, a comparison needs no more memory where
there are more rows, and reference rows are never copied per batch.  A
small table says how many values of each side lie before a range; with it,
every range is compared by itself and the parts are put together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.session import materialise

KS_ALPHA = 0.05
WASSERSTEIN_THRESHOLD = 0.1
JS_THRESHOLD = 0.1
SD_FLOOR = 0.001
#: A value range holds at most 2 to this power counted values.
RANGE_BITS = 17


def value_ranges(counts: DataFrame, key: str, bits: int) -> DataFrame:
    """Stored ``counts`` with the number of their ``range``, ascending with the value; each holds at most ``2 ** bits`` rows.

    Equal values may fall on both sides of a border.
    """
    order = [F.col(key), F.col("value").asc_nulls_first()]
    # Within a partition the ids count its rows one by one, so their upper bits change after 2 ** bits rows.
    number = F.shiftright(F.monotonically_increasing_id(), bits)
    return materialise(counts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range", number))


def carried_counts(parts: pd.DataFrame, group: Sequence[str]) -> pd.DataFrame:
    """For one key and each of its value ranges: every side's values before the range and in all.

    ``parts`` has the values of each side in each range and the range's first
    value; sides are the reference (``batch`` false) and each batch.
    """
    side = ["batch", *group]
    ranges = parts.groupby("range")["first"].min().sort_index()
    follows = ranges[::-1].ffill().shift(1)[::-1]  # ranges without any value take no part
    wide = parts.groupby(["range", *side], dropna=False)["n"].sum().unstack("range", fill_value=0).reindex(columns=ranges.index, fill_value=0)
    before = wide.cumsum(axis=1) - wide
    out = before.stack().rename("before").reset_index()
    out["total"] = np.repeat(wide.sum(axis=1).to_numpy(), len(ranges))
    out["next"] = out["range"].map(follows)
    return out


def range_distances(points: pd.DataFrame, carried: pd.DataFrame, group: Sequence[str]) -> pd.DataFrame:
    """Per batch, the largest gap and the area between its distribution function F and the reference's G over one value range.

    F is constant between a batch's own values.  G only rises, so it crosses
    that constant at most once in between; the place is found by search.
    """
    group = list(group)
    batches = carried[carried["batch"]].reset_index(drop=True)
    out = batches[group].assign(n_batch=batches["total"], n_ref=0, gap=np.nan, area=np.nan)
    reference = carried[~carried["batch"]]
    n = int(reference["total"].sum())
    out["n_ref"] = n
    points = points[points["value"].notna()]
    if not n or not len(points) or not batches["total"].any():
        return out
    low, high = points["value"].min(), carried["next"].iloc[0]
    high = points["value"].max() if pd.isna(high) else high

    ref = points[~points["batch"]].sort_values("value")
    at = np.concatenate([[low], ref["value"]])
    upto = int(reference["before"].sum()) + np.concatenate([[0], ref["c"].cumsum()])
    share = upto / n
    below = np.concatenate([[0.0], np.cumsum(np.diff(at) * share[:-1])])  # area under G from the range's start

    def area(x: np.ndarray) -> np.ndarray:
        i = np.maximum(at.searchsorted(x, side="right") - 1, 0)
        return below[i] + (x - at[i]) * share[i]

    known = batches[batches["total"] > 0].rename_axis("b").reset_index()
    own = points[points["batch"]].merge(known[[*group, "b", "before"]], on=group).sort_values(["b", "value"])
    steps = pd.DataFrame({"b": np.concatenate([known["b"], own["b"]]), "start": np.concatenate([np.full(len(known), low), own["value"]]), "k": np.concatenate([known["before"], own["before"] + own.groupby("b")["c"].cumsum()])})
    steps = steps.sort_values(["b", "start", "k"])
    b, start = steps["b"].to_numpy(), steps["start"].to_numpy()
    end = np.where(np.append(b[1:] == b[:-1], False), np.append(start[1:], high), high)
    level = steps["k"].to_numpy() / out["n_batch"].to_numpy()[b]

    first, last = share[at.searchsorted(start, side="right") - 1], share[np.maximum(at.searchsorted(end, side="left") - 1, 0)]
    gap = np.where(end > start, np.maximum(np.abs(level - first), np.abs(level - last)), 0.0)
    over = share.searchsorted(level, side="right")  # from here on G lies above the level
    cross = np.clip(np.append(at, np.inf)[over], start, end)
    between = level * (2 * cross - start - end) + area(start) + area(end) - 2 * area(cross)
    sums = pd.DataFrame({"b": b, "gap": gap, "area": np.maximum(between, 0.0)}).groupby("b").agg({"gap": "max", "area": "sum"})
    out.loc[sums.index, ["gap", "area"]] = sums[["gap", "area"]]
    return out


def distances(ref_long: DataFrame, batch_long: DataFrame, group: Sequence[str] = ("week",), key: str = "feature") -> DataFrame:
    """``(group..., key, n_ref, n_batch, gap, area, sd_ref)`` for every (group, key) in the batches.

    ``gap`` is the largest difference of the two empirical distribution
    functions, ``area`` the integral of their absolute difference; both are
    NULL when a side has no values.  NaN counts as missing, like NULL.
    """
    group = list(group)
    types = {f.name: f.dataType for f in batch_long.schema.fields}
    value = F.when(~F.isnan("value"), F.col("value")).alias("value")
    ref = ref_long.select(F.lit(False).alias("batch"), *[F.lit(None).cast(types[g]).alias(g) for g in group], key, value)
    both = ref.unionByName(batch_long.select(F.lit(True).alias("batch"), *group, key, value))
    counts = both.groupBy("batch", *group, key, "value").agg(F.count("*").alias("c"))
    ranged = value_ranges(counts, key, RANGE_BITS)

    fields = ", ".join(f"`{g}` {types[g].simpleString()}" for g in group)
    name = f"`{key}` {types[key].simpleString()}"
    n = F.sum(F.when(F.col("value").isNotNull(), F.col("c")).otherwise(0)).alias("n")
    parts = ranged.groupBy(key, "range", "batch", *group).agg(n, F.min("value").alias("first"))

    def carry(rows: pd.DataFrame) -> pd.DataFrame:
        return carried_counts(rows, group).assign(**{key: rows[key].iloc[0]})

    def compare(points: pd.DataFrame, carried: pd.DataFrame) -> pd.DataFrame:
        return range_distances(points, carried, group).assign(**{key: carried[key].iloc[0]})

    carried = parts.groupBy(key).applyInPandas(carry, f"{name}, range long, batch boolean, {fields}, before long, total long, next double")
    compared = ranged.groupBy(key, "range").cogroup(carried.groupBy(key, "range")).applyInPandas(compare, f"{fields}, {name}, n_batch long, n_ref long, gap double, area double")
    whole = compared.groupBy(*group, key).agg(F.max("n_ref").alias("n_ref"), F.max("n_batch").alias("n_batch"), F.max("gap").alias("gap"), F.sum("area").alias("area"))
    spread = ref.groupBy(key).agg(F.stddev_pop("value").alias("sd_ref"))
    return whole.join(F.broadcast(spread), key, "left")


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample p-value: 2 sum (-1)^(k-1) exp(-2 k^2 lambda^2), clipped; 1 below lambda 0.2."""
    lam = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


def ks_test(alpha: float = KS_ALPHA) -> dict[str, Column]:
    """Statistic, p-value and verdict as columns over the result of :func:`distances`."""
    p = F.when(F.col("gap").isNotNull(), ks_p_value(F.col("gap"), F.col("n_ref").cast("double"), F.col("n_batch").cast("double")))
    return {"d": F.col("gap"), "p_value": p, "drifted": p < alpha}


def wasserstein_test(threshold: float = WASSERSTEIN_THRESHOLD, sd_floor: float = SD_FLOOR) -> dict[str, Column]:
    """First Wasserstein distance, raw and in reference standard deviations, and its verdict, over the result of :func:`distances`."""
    normalised = F.col("area") / F.greatest(F.lit(sd_floor), F.col("sd_ref"))
    return {"distance": F.col("area"), "normalised": normalised, "drifted": normalised >= threshold}


def ks_table(ref_long: DataFrame, batch_long: DataFrame, group: Sequence[str] = ("week",), key: str = "feature", alpha: float = KS_ALPHA) -> DataFrame:
    """KS statistic, p-value and verdict per (group, key); NULL when a side is empty."""
    found = distances(ref_long, batch_long, group, key)
    return found.select(*group, key, *[c.alias(name) for name, c in ks_test(alpha).items()], "n_ref", "n_batch")


def wasserstein_table(ref_long: DataFrame, batch_long: DataFrame, group: Sequence[str] = ("week",), key: str = "feature", threshold: float = WASSERSTEIN_THRESHOLD, sd_floor: float = SD_FLOOR) -> DataFrame:
    """First Wasserstein distance per (group, key), raw and over the reference sd; NULL when a side is empty."""
    found = distances(ref_long, batch_long, group, key)
    return found.select(*group, key, *[c.alias(name) for name, c in wasserstein_test(threshold, sd_floor).items()])


def category_counts(long: DataFrame, group: Sequence[str], key: str = "column") -> DataFrame:
    """Counts per (group, key, category) of non-NULL categories."""
    return long.where(F.col("category").isNotNull()).groupBy(*group, key, "category").agg(F.count(F.lit(1)).alias("cnt"))


def categorical_table(ref_cats: DataFrame, batch_cats: DataFrame, group: Sequence[str] = ("week",), key: str = "column", threshold: float = JS_THRESHOLD) -> DataFrame:
    """Chi-square, degrees of freedom and Jensen-Shannon distance per (group, key).

    Inputs are long ``(group..., key, category)`` tables.  Categories seen
    only in the reference contribute closed-form terms (a batch count of
    0), so no (batch x category) grid is built.
    """
    group = list(group)
    rc = category_counts(ref_cats, [], key).withColumnRenamed("cnt", "a")
    rtot = rc.groupBy(key).agg(F.sum("a").alias("nr"), F.count(F.lit(1)).alias("kr"))
    bc = category_counts(batch_cats, group, key).withColumnRenamed("cnt", "b")
    btot = bc.groupBy(*group, key).agg(F.sum("b").alias("nb"))
    cells = bc.join(btot, [*group, key]).join(rc, [key, "category"], "left").join(rtot, key, "left").withColumn(
        "a", F.coalesce("a", F.lit(0))
    )
    t = F.col("nr") + F.col("nb")
    e_r = F.col("nr") * (F.col("a") + F.col("b")) / t
    e_b = F.col("nb") * (F.col("a") + F.col("b")) / t
    chi_cell = (F.col("a") - e_r) ** 2 / e_r + (F.col("b") - e_b) ** 2 / e_b
    p = F.col("a") / F.col("nr")
    q = F.col("b") / F.col("nb")
    mid = (p + q) / 2
    js_cell = F.lit(0.5) * F.when(p > 0, p * F.log(p / mid)).otherwise(F.lit(0.0)) + F.lit(0.5) * q * F.log(q / mid)
    agg = cells.groupBy(*group, key).agg(
        F.sum(chi_cell).alias("_chi"),
        F.sum(js_cell).alias("_js"),
        F.sum("a").alias("_shared_a"),
        F.count_if(F.col("a") > 0).alias("_shared_k"),
        F.count(F.lit(1)).alias("_kb"),
        F.first("nr").alias("nr"),
        F.first("kr").alias("kr"),
        F.first("nb").alias("nb"),
    )
    ref_only_mass = F.col("nr") - F.col("_shared_a")
    chi = F.col("_chi") + F.col("nb") / F.col("nr") * ref_only_mass
    js_div = F.col("_js") + F.lit(0.5) * F.log(F.lit(2.0)) * ref_only_mass / F.col("nr")
    k = F.col("_kb") + F.col("kr") - F.col("_shared_k")
    has = F.coalesce(F.col("nr") > 0, F.lit(False)) & F.coalesce(F.col("nb") > 0, F.lit(False))
    scored = agg.select(
        *group,
        key,
        F.when(has, k).cast("int").alias("n_categories"),
        F.when(has, chi).alias("chi2"),
        F.when(has, k - 1).cast("int").alias("dof"),
        F.when(has, F.sqrt(F.greatest(js_div, F.lit(0.0)))).alias("js"),
    ).withColumn("drifted", F.col("js") >= threshold)
    return scored


def choose_tests(catalog: DataFrame, ref_distinct: DataFrame, max_levels: int = 5, ks_max_rows: int = 1000) -> DataFrame:
    """Test per monitored column: its override, else chi_square, ks or wasserstein.

    ``ref_distinct`` holds ``(column_name, n_distinct, n_values)`` of the
    reference.
    """
    c = catalog.where(F.col("monitored")).select(
        F.col("feature").alias("column_name"), "ordinal", "kind", "drift_test"
    ).join(ref_distinct, "column_name", "left")
    test = (
        F.when(F.col("drift_test").isNotNull(), F.lower(F.trim(F.col("drift_test"))))
        .when(F.col("kind") == "categorical", F.lit("chi_square"))
        .when(F.coalesce(F.col("n_distinct"), F.lit(0)) <= max_levels, F.lit("chi_square"))
        .when(F.coalesce(F.col("n_values"), F.lit(0)) <= ks_max_rows, F.lit("ks"))
        .otherwise(F.lit("wasserstein"))
    )
    return c.select("column_name", "ordinal", "kind", test.alias("test"))
