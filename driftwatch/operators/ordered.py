"""Exact running aggregates in value order without sending a group to one task.

A window ``partitionBy(group).orderBy(value)`` sorts each whole group in a
single task, and one batch or feature can hold a third of all rows.  Here
the rows are range-partitioned by (group, order, tie-break) instead and
stored once with the number of their range:

1. totals per (group, range) are a small table, at most one row per group
   and range boundary; summed in range order they give each range's offset;
2. the running aggregate inside a range, combined with its offset, is the
   exact running aggregate over the whole group.

There is one path for every size: Spark balances the ranges, their number
follows ``spark.sql.shuffle.partitions``, and adaptive execution merges
small ones.  Sums and maxima are supported (both are associative).  Rows
must be distinct per (group, order value, tie-break columns).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from driftwatch.session import materialise

_AGG = {"sum": F.sum, "max": F.max}


def running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    measures: Mapping[str, str],
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    prefix: str = "cum_",
    totals: bool = False,
) -> DataFrame:
    """Adds ``<prefix><measure>``: the sum or max of the measure over rows at or before each row.

    ``measures`` maps a column to ``"sum"`` or ``"max"``.  "Before" is
    ascending ``order`` (descending with ``descending``) within ``group``,
    rows with equal ``order`` ranked by ``tiebreak``; NULL comes first, and
    NULL group keys form a group of their own.  ``df`` should be narrow: it
    is written once to the checkpoint folder.  With ``totals``,
    ``all_<measure>`` is the aggregate of the whole group on each of its rows.
    """
    by = [F.col(order).desc_nulls_first() if descending else F.col(order).asc_nulls_first(), *[F.col(t) for t in tiebreak]]
    key = F.struct(*[F.col(c) for c in group]) if group else F.struct(F.lit(0).alias("all"))
    ranged = materialise(df.withColumn("_g", key).repartitionByRange(F.col("_g"), *by).withColumn("_b", F.spark_partition_id()))

    parts = ranged.groupBy("_g", "_b").agg(*[_AGG[how](m).alias(f"_t_{m}") for m, how in measures.items()])
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = [_AGG[how](f"_t_{m}").over(Window.partitionBy("_g")).alias(f"all_{m}") for m, how in measures.items()] if totals else []
    offsets = parts.select("_g", "_b", *[_AGG[how](f"_t_{m}").over(before).alias(f"_o_{m}") for m, how in measures.items()], *whole)

    inside = Window.partitionBy("_g", "_b").orderBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.join(offsets, ["_g", "_b"])
    for m, how in measures.items():
        local = _AGG[how](m).over(inside)
        combined = local + F.coalesce(F.col(f"_o_{m}"), F.lit(0)) if how == "sum" else F.greatest(local, F.col(f"_o_{m}"))
        out = out.withColumn(f"{prefix}{m}", combined)
    return out.drop("_g", "_b", *[f"_o_{m}" for m in measures])


def running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    measures: Sequence[str],
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    prefix: str = "cum_",
    totals: bool = False,
) -> DataFrame:
    """Running sums of ``measures``; see :func:`running_aggregates`."""
    return running_aggregates(df, group, order, {m: "sum" for m in measures}, descending, tiebreak, prefix, totals)
