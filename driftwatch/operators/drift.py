"""Population Stability Index and the tables around it.

The reference profile (decile edges, per-bin counts and smoothed shares of
each feature) is tiny: at most ``n_bins`` rows per feature.  It is built
once and broadcast; batch values are binned with a fixed, unrolled
expression and counted with partial (map-side) aggregation, so the only
large shuffle in a drift job is the de-duplication of the batch rows.

Semantics kept from the monitored script:

* edges are the distinct linearly interpolated percentiles 0, 10, ..., 100
  of the reference; bins are [lo, hi) and the last one also holds hi;
* values outside the edges fall in no bin but stay in the denominator;
* shares are count / n + 0.0001 on both sides, never renormalised;
* fewer than two edges gives PSI 0.0, a batch with no values gives NULL.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwatch.constants import FEATURES, N_BINS, PSI_CRITICAL, PSI_WARNING, SHARE_EPS
from driftwatch.functions.columns import psi_status
from driftwatch.session import materialise


def feature_ordinal(features: Sequence[str] = FEATURES) -> Column:
    """1-based position of ``feature`` in reference order (the PSI tie-break)."""
    return F.array_position(F.array(*[F.lit(f) for f in features]), F.col("feature")).cast("int")


def long_values(df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES, drop_missing: bool = False) -> DataFrame:
    """Unpivot feature columns to ``(keys..., feature, value)``.

    NaN becomes NULL, so both count as missing.  With ``drop_missing`` the
    missing values are dropped per feature, never per row; otherwise they
    stay as NULL so every (key, feature) pair is still present.
    """
    wide = df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
    stacked = wide.unpivot(list(keys), list(features), "feature", "value")
    stacked = stacked.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    if drop_missing:
        stacked = stacked.where(F.col("value").isNotNull())
    return stacked


def first_holding(n: int, holds: Callable[[int], Column], found: Callable[[int], Column] = F.lit) -> Column:
    """``found(i)`` for the first of ``n`` ascending bounds whose condition ``holds``, or ``found(n)`` if none does.

    The bounds are halved again and again, so a value is compared with four of ten.
    """

    def search(low: int, high: int) -> Column:
        middle = (low + high) // 2
        return found(low) if low == high else F.when(holds(middle), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, n)


NO_REFERENCE = "the reference holds no rows; does this version exist?"
#: Rank accuracy of the rough quantiles, and how far around them the exact ones are looked for.
RANK_ACCURACY, RANK_MARGIN = 10_000, 0.001


def exact_deciles(ref_long: DataFrame, by: Sequence[str] = ("feature",), n_bins: int = N_BINS) -> DataFrame:
    """Decile edges per group with the number of reference values below each: ``(by..., edges, below, n_ref)``.

    Edges are the distinct linearly interpolated percentiles (NumPy's default),
    ascending; a group with no values gets empty lists.  A first pass finds
    rough quantiles with a sketch.  A second one counts the values near them one by
    one and all others in bulk, so the exact values at the wanted ranks are
    found without sorting the reference: about 2% of a large group's values,
    and all of a small one's, are looked at singly.
    """
    by = list(by)
    probabilities = [i / n_bins for i in range(n_bins + 1)]
    near = [max(0.0, p - RANK_MARGIN) for p in probabilities] + [min(1.0, p + RANK_MARGIN) for p in probabilities]
    clean = ref_long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    rough = clean.groupBy(*by).agg(F.count("value").alias("n"), F.percentile_approx("value", near, RANK_ACCURACY).alias("_q"))
    bounds = rough.select(*by, "n", *[F.try_element_at("_q", F.lit(i + 1)).alias(f"_q{i}") for i in range(len(near))])

    k, value = len(probabilities), F.col("value")
    upto = lambda i: value <= F.col(f"_q{i + k}")
    passed = first_holding(k, upto)
    single = (F.col("n") <= RANK_ACCURACY) | first_holding(k, upto, lambda i: value >= F.col(f"_q{i}") if i < k else F.lit(False))
    counts = clean.join(F.broadcast(bounds), by).groupBy(*by, "n", passed.alias("_slot"), F.when(single, value).alias("value")).agg(F.count("value").alias("_c"))
    before = Window.partitionBy(*by).orderBy("_slot", F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counts.withColumn("_upto", F.sum("_c").over(before)).withColumn("_under", F.col("_upto") - F.col("_c"))

    positions = F.array(*[F.lit(p) * (F.col("n") - 1) for p in probabilities])
    ranks = F.array_distinct(F.concat(F.transform(positions, lambda x: F.floor(x)), F.transform(positions, lambda x: F.ceil(x))))
    held = F.when(value.isNotNull(), F.filter(ranks, lambda r: (r >= F.col("_under")) & (r < F.col("_upto"))))
    at = F.transform(held, lambda r: F.struct(r.alias("rank"), F.struct("value", "_under", "_upto").alias("at")))
    found = placed.select(*by, "n", at.alias("_held")).groupBy(*by).agg(F.max("n").alias("n"), F.map_from_entries(F.flatten(F.collect_list("_held"))).alias("_at"))

    def edge(x: Column) -> Column:
        lo, hi = F.floor(x), F.ceil(x)
        vlo, vhi = F.try_element_at("_at", lo)["value"], F.try_element_at("_at", hi)["value"]
        return F.struct(F.when(vlo == vhi, vlo).otherwise((hi - x) * vlo + (x - lo) * vhi).alias("edge"), F.try_element_at("_at", lo).alias("lo"), F.try_element_at("_at", hi).alias("hi"))

    def with_count(e: Column) -> Column:
        below = F.when(e["edge"] == e["lo"]["value"], e["lo"]["_under"]).when(e["edge"] == e["hi"]["value"], e["hi"]["_under"]).otherwise(e["lo"]["_upto"])
        return F.struct(e["edge"].alias("edge"), below.alias("below"))

    edges = F.when(F.col("n") > 0, F.array_sort(F.array_distinct(F.transform(F.transform(positions, edge), with_count))))
    listed = found.select(*by, edges.alias("_e"), F.col("n").alias("n_ref"))
    none = {"edge": F.array().cast("array<double>"), "below": F.array().cast("array<long>")}
    return listed.select(*by, *[F.coalesce(F.col(f"_e.{c}"), none[c]).alias(name) for c, name in (("edge", "edges"), ("below", "below"))], "n_ref")


def exact_edges(ref_long: DataFrame, by: Sequence[str] = ("feature",), n_bins: int = N_BINS) -> DataFrame:
    """Decile edges per group, ``(by..., edges array<double>, n_ref)``; see :func:`exact_deciles`."""
    return exact_deciles(ref_long, by, n_bins).drop("below")


def profile_of_deciles(deciles: DataFrame, by: Sequence[str] = ("feature",), eps: float = SHARE_EPS) -> DataFrame:
    """Reference bins with counts and smoothed shares, as :func:`profile_from_edges`, without reading the reference again."""
    bins = deciles.where(F.size("edges") >= 2).select("*", F.explode(F.sequence(F.lit(1), F.size("edges") - 1)).alias("bin"))
    upto = F.when(F.col("bin") == F.size("edges") - 1, F.col("n_ref")).otherwise(F.element_at("below", F.col("bin") + 1))
    counted = bins.select(
        *by,
        "bin",
        F.element_at("edges", F.col("bin")).alias("lo"),
        F.element_at("edges", F.col("bin") + 1).alias("hi"),
        (upto - F.element_at("below", F.col("bin"))).alias("ref_count"),
        "n_ref",
    )
    return counted.withColumn("ref_share", F.col("ref_count") / F.col("n_ref") + F.lit(eps))


def approx_edges(
    ref_long: DataFrame,
    by: Sequence[str] = ("feature",),
    n_bins: int = N_BINS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Decile edges from ``percentile_approx`` with the exact minimum and maximum.

    Interior edges are reference values whose rank is within n / accuracy
    of the exact decile position; memory per group is bounded by the
    accuracy, not by the number of distinct values.
    """
    interior = [i / n_bins for i in range(1, n_bins)]
    ref_long = ref_long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    agg = ref_long.groupBy(*by).agg(
        F.percentile_approx("value", interior, accuracy).alias("_q"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
        F.count("value").alias("n_ref"),
    )
    edges = F.when(
        F.col("n_ref") > 0,
        F.array_sort(F.array_distinct(F.concat(F.array("_lo"), F.col("_q"), F.array("_hi")))),
    ).otherwise(F.array().cast("array<double>"))
    return agg.select(*by, edges.alias("edges"), "n_ref")


def with_edge_columns(edges: DataFrame, max_edges: int = N_BINS + 1) -> DataFrame:
    """Edges table with the list spread over ``_e1.._eN``, its length ``_k`` and last edge ``_last``.

    Where the list is shorter, its last edge is repeated.  Done once per feature on the small edges table, so the row-level
    binning after the broadcast join only compares doubles.
    """
    k = F.size("edges")
    last = F.when(k > 0, F.element_at("edges", F.greatest(k, F.lit(1))))
    return edges.select(
        "*",
        *[F.coalesce(F.try_element_at("edges", F.lit(j)), last).alias(f"_e{j}") for j in range(1, max_edges + 1)],
        k.alias("_k"),
        last.alias("_last"),
    ).drop("edges")


def bin_from_edge_columns(value: Column, max_edges: int = N_BINS + 1) -> Column:
    """Bin of ``value`` from the columns added by :func:`with_edge_columns`; NULL outside the edges."""
    k, last = F.col("_k"), F.col("_last")
    inside = first_holding(max_edges - 1, lambda i: value < F.col(f"_e{i + 1}"), lambda i: F.lit(i or None).cast("int"))
    return F.when(value.isNull() | (k < 2) | (value > last), F.lit(None).cast("int")).when(value == last, (k - 1).cast("int")).otherwise(inside)


def bin_number(value: Column, edges: list[float]) -> Column:
    """Bin of a value among a feature's few edges; 0 outside them, NULL when missing."""
    last = F.when(value == edges[-1], len(edges) - 1).when(value > edges[-1], 0) if edges else F.when(F.lit(True), 0)
    return F.when(value.isNotNull() & ~F.isnan(value), last.otherwise(first_holding(max(0, len(edges) - 1), lambda i: value < edges[i]))).cast("tinyint")


def _binned(long: DataFrame, edges: DataFrame, keys: Sequence[str], keep: Sequence[str], n_bins: int) -> DataFrame:
    """Join the broadcast edge columns on ``keys`` and add ``bin`` (NaN counts as missing)."""
    wide = with_edge_columns(edges.select(*keys, "edges"), n_bins + 1)
    clean = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return clean.join(F.broadcast(wide), list(keys)).select(*keep, bin_from_edge_columns(F.col("value"), n_bins + 1).alias("bin"))


def profile_from_edges(ref_long: DataFrame, edges: DataFrame, by: Sequence[str] = ("feature",), eps: float = SHARE_EPS, n_bins: int = N_BINS) -> DataFrame:
    """Reference bins with counts and smoothed shares, features with >= 2 edges only.

    ``(by..., bin, lo, hi, ref_count, n_ref, ref_share)``; every bin is
    present, including empty ones.  The edges side is one row per group
    and is broadcast.
    """
    by = list(by)
    usable = edges.where(F.size("edges") >= 2)
    binned = _binned(ref_long, usable, by, by, n_bins)
    counts = binned.where(F.col("bin").isNotNull()).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("ref_count"))
    grid = usable.select(
        *by,
        "n_ref",
        "edges",
        F.explode(F.sequence(F.lit(1), F.size("edges") - 1)).alias("bin"),
    ).select(
        *by,
        "bin",
        F.element_at("edges", F.col("bin")).alias("lo"),
        F.element_at("edges", F.col("bin") + 1).alias("hi"),
        "n_ref",
    )
    return (
        grid.join(counts, [*by, "bin"], "left")
        .select(
            *by,
            F.col("bin").cast("int").alias("bin"),
            "lo",
            "hi",
            F.coalesce("ref_count", F.lit(0)).cast("long").alias("ref_count"),
            F.col("n_ref").cast("long").alias("n_ref"),
        )
        .withColumn("ref_share", F.col("ref_count") / F.col("n_ref") + F.lit(eps))
    )


def reference_profile(ref_long: DataFrame, by: Sequence[str] = ("feature",), n_bins: int = N_BINS, eps: float = SHARE_EPS, approximate: bool = False) -> tuple[DataFrame, DataFrame]:
    """Edges and binned profile of a reference in long form.

    Returns ``(edges, profile)``; both are small and meant to be reused.
    A reference without rows, such as an unknown version, is an error.
    """
    if approximate:
        edges = materialise(approx_edges(ref_long, by, n_bins))
        profile = profile_from_edges(ref_long, edges, by, eps, n_bins)
    else:
        deciles = materialise(exact_deciles(ref_long, by, n_bins))
        edges, profile = deciles.drop("below"), profile_of_deciles(deciles, by, eps)
    if edges.isEmpty():
        raise ValueError(NO_REFERENCE)
    return edges, profile


def batch_bin_counts(batch_long: DataFrame, edges: DataFrame, group: Sequence[str], edge_keys: Sequence[str] = ("feature",), n_bins: int = N_BINS) -> DataFrame:
    """Per (group, feature, bin): count of non-missing batch values.

    Bin NULL collects values outside the edges.  Missing values produce a
    row with count 0 so that every (group, feature) pair stays present.
    Partial aggregation collapses hot groups before the shuffle.
    """
    edge_keys = list(edge_keys)
    extra = [k for k in edge_keys if k not in group]
    return (
        _binned(batch_long, edges, edge_keys, [*group, *extra, "value"], n_bins)
        .groupBy(*group, *extra, "bin")
        .agg(F.count("value").alias("cnt"))
    )


def _psi_term(c: Column, r: Column) -> Column:
    return (c - r) * F.log(c / r)


def psi_from_counts(counts: DataFrame, profile: DataFrame, edges: DataFrame, group: Sequence[str], edge_keys: Sequence[str] = ("feature",), eps: float = SHARE_EPS) -> DataFrame:
    """PSI per (group, feature) from batch bin counts and a reference profile.

    The terms of the feature's bins are summed in bin order, empty bins
    included.  No term is negative and equal shares give exactly zero, so
    neither is or does their sum.  Returns ``(group..., feature, psi, n_batch)``.
    """
    edge_keys = list(edge_keys)
    keys = [*group, *(k for k in edge_keys if k not in group)]
    per_bin = F.map_from_entries(F.collect_list(F.when(F.col("bin").isNotNull(), F.struct("bin", "cnt"))))
    batch = counts.groupBy(*keys).agg(F.sum("cnt").cast("long").alias("n_batch"), per_bin.alias("_cnt"))
    shares = profile.groupBy(*edge_keys).agg(F.array_sort(F.collect_list(F.struct("bin", "ref_share"))).alias("_ref"))

    def term(ref: Column) -> Column:
        share = F.coalesce(F.try_element_at("_cnt", ref["bin"]), F.lit(0)) / F.col("n_batch") + F.lit(eps)
        return _psi_term(share, ref["ref_share"])

    total = F.aggregate("_ref", F.lit(0.0), lambda acc, ref: acc + term(ref))
    psi = (
        F.when(F.coalesce(F.size("edges"), F.lit(0)) < 2, F.lit(0.0))
        .when(F.col("n_batch") == 0, F.lit(None).cast("double"))
        .otherwise(total)
    )
    return (
        batch.join(F.broadcast(edges.select(*edge_keys, "edges")), edge_keys, "left")
        .join(F.broadcast(shares), edge_keys, "left")
        .select(*keys, psi.alias("psi"), "n_batch")
    )


def psi_table(batch_long: DataFrame, ref_long: DataFrame, group: Sequence[str] = ("week",), n_bins: int = N_BINS, eps: float = SHARE_EPS, approximate: bool = False) -> DataFrame:
    """PSI of every feature per batch group against a reference, both in long form.

    The edges and the result are small and are written once to the
    checkpoint folder, so the batch rows are scanned exactly once however
    often the result is read.
    """
    edges, profile = reference_profile(ref_long, ("feature",), n_bins, eps, approximate)
    return psi_against(batch_long, edges, profile, group, n_bins, eps)


def psi_against(batch_long: DataFrame, edges: DataFrame, profile: DataFrame, group: Sequence[str] = ("week",), n_bins: int = N_BINS, eps: float = SHARE_EPS) -> DataFrame:
    """As :func:`psi_table`, against a reference profile that is already there."""
    counts = batch_bin_counts(batch_long, edges, list(group), ("feature",), n_bins)
    return materialise(psi_from_counts(counts, profile, edges, list(group), ("feature",), eps))


def bin_count_table(batch_long: DataFrame, edges: DataFrame, profile: DataFrame, group: Sequence[str] = ("week",), n_bins: int = N_BINS, eps: float = SHARE_EPS) -> DataFrame:
    """Every (group, feature with >= 2 edges, bin) with batch count and both shares.

    The grid is the product of the (group, feature) pairs present and the
    profile's bins of that feature: an equi-join on the feature whose size
    is the output's own.
    """
    group = list(group)
    counts = batch_bin_counts(batch_long, edges, group, ("feature",), n_bins)
    totals = counts.groupBy(*group, "feature").agg(F.sum("cnt").alias("n_batch"))
    in_bins = counts.where(F.col("bin").isNotNull()).select(*group, "feature", "bin", F.col("cnt").alias("batch_count"))
    grid = totals.join(F.broadcast(profile.select("feature", "bin", "lo", "hi", "ref_share")), "feature")
    filled = grid.join(in_bins, [*group, "feature", "bin"], "left").withColumn(
        "batch_count", F.coalesce("batch_count", F.lit(0)).cast("long")
    )
    w = Window.partitionBy(*group, "feature")
    return filled.select(
        *group,
        "feature",
        "bin",
        "lo",
        "hi",
        "batch_count",
        F.col("n_batch").cast("long").alias("n_batch"),
        F.when(F.col("n_batch") > 0, F.col("batch_count") / F.col("n_batch") + F.lit(eps)).alias("batch_share"),
        "ref_share",
        (F.col("n_batch") - F.sum("batch_count").over(w)).cast("long").alias("n_outside"),
    )


def drift_summary(psi: DataFrame, group: Sequence[str] = ("week",), warning: float = PSI_WARNING) -> DataFrame:
    """Largest non-NULL PSI (0.0 when none) and count of features strictly above ``warning``."""
    return psi.groupBy(*group).agg(
        F.coalesce(F.max("psi"), F.lit(0.0)).alias("max_psi"),
        F.count_if(F.col("psi") > F.lit(warning)).cast("int").alias("n_drifted"),
    )


def ranked_features(psi: DataFrame, group: Sequence[str] = ("week",)) -> DataFrame:
    """Features with a PSI, ranked per group by descending PSI, ties in reference order.

    PSIs are compared at 12 decimals: two features with the same bin
    shares can differ in the last bits depending on summation order, and
    they still count as a tie.
    """
    w = Window.partitionBy(*group).orderBy(F.round("psi", 12).desc(), F.col("_ord"))
    return (
        psi.where(F.col("psi").isNotNull())
        .withColumn("_ord", feature_ordinal())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .drop("_ord")
    )


def feature_drift_report(psi: DataFrame, group: Sequence[str] = ("week",), warning: float = PSI_WARNING, critical: float = PSI_CRITICAL) -> DataFrame:
    """Per group every feature ranked by PSI with its status, beside the group's summary."""
    group = list(group)
    summary = drift_summary(psi, group, warning)
    ranked = ranked_features(psi, group)
    return ranked.join(summary, group).select(
        *group,
        "rank",
        "feature",
        "psi",
        psi_status("psi", warning, critical).alias("status"),
        "max_psi",
        "n_drifted",
    )


def top_drifted(psi: DataFrame, k: int = 3, group: Sequence[str] = ("week",)) -> DataFrame:
    """The ``k`` highest-PSI features of each group (planned as a per-group top-k)."""
    return ranked_features(psi, group).where(F.col("rank") <= k).select(*group, "rank", "feature", "psi")
