"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.rows import with_totals
from driftwatch.session import materialise


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links (a, b)``: root is the smallest node reachable.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours the smallest node it knows, then each node's smaller
    neighbours are tied to the smallest of them.  The number of links never
    grows, and about log(nodes) rounds suffice.  The links of a node with very
    many neighbours are dealt to several tasks.  Every round is written to the
    shared checkpoint folder.
    """
    edges = _distinct(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = _distinct(_tie_smaller(_tie_larger(edges)))
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.union(roots)


def _distinct(edges: DataFrame) -> DataFrame:
    return materialise(edges.where("node <> root").distinct())


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node")).toDF("u", "v")
    tied = with_totals(both, ["u"], "v", m=F.min("v")).where("v > u")
    return tied.select(F.col("v").alias("node"), F.least("m", "u").alias("root"))


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = with_totals(edges, ["node"], "root", m=F.min("root"))
    return least.select(F.explode(F.array("root", "node")).alias("node"), F.col("m").alias("root"))
