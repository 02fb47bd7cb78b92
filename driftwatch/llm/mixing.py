"""Mixing of sources to target weights: exact quotas, dealt to output shards by a splitting tree.

Each source's documents stand in one random order, repeated as often as its
target asks, and are taken until the target is met.  The taken stream is cut
into blocks of about equal size.  A binary tree then splits the blocks among
the output shards: at each node a multivariate hypergeometric draw decides
how many blocks of each source go left, which is how a shuffled deck would
fall.  Every node has its own seed, so a task can walk from the root to its
shard without seeing the others, and counts always add up to the quotas.
Within a shard the documents are shuffled locally.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.rows import named, others
from driftwatch.operators.ordered import running_sums
from driftwatch.session import materialise

FIELDS = ("mix_copy", "mix_shard", "mix_place")


def targets(sizes: Sequence[int], weights: Sequence[float] = (5, 2, 1), most: float = 3, share: float = 1.0) -> list[float]:
    """How much to take of each source: by weight (repeating), at most ``most`` times its size.

    What capped sources can't take is shared out again by weight until no
    source is above its cap.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    out, free, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while free:
        each = left / sum(weight[i] for i in free)
        full = {i for i in free if each * weight[i] > most * sizes[i]}
        for i in full or free:
            out[i] = float(most * sizes[i]) if full else each * weight[i]
        left -= sum(out[i] for i in full)
        free = free - full if full else set()
    return out


def source_targets(docs: DataFrame, size: str = "size", source: str = "source", weights: Sequence[float] = (5, 2, 1), most: float = 3, share: float = 1.0) -> DataFrame:
    """``(source, source_size, target)`` for every source, by code point, NULL last.

    One row per source passes through the driver: sources are data sets, not sites.
    """
    found = docs.groupBy(named(source).cast("string").alias("source")).agg(F.coalesce(F.sum(named(size)), F.lit(0)).cast("long").alias("n")).collect()
    rows = sorted(((r.source, r.n) for r in found), key=lambda r: (r[0] is None, r[0] or ""))
    wanted = targets([n for _, n in rows], weights, most, share)
    return docs.sparkSession.createDataFrame([(s, n, t) for (s, n), t in zip(rows, wanted)], "source string, source_size long, target double")


def shard_blocks(shard: int, shards: int, quotas: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each source that fall to ``shard``: a walk down the splitting tree."""
    low, high, first, count = 0, shards, np.zeros_like(quotas), quotas.copy()
    while high - low > 1:
        middle, total = (low + high) // 2, int(count.sum())
        take = total * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(count, take, method="marginals")
        if shard < middle:
            high, count = middle, left
        else:
            low, first, count = middle, first + left, count - left
    return first, count


def mix(
    docs: DataFrame,
    size: str = "size",
    key: str = "doc_id",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    share: float = 1.0,
    block_size: int = 1 << 14,
    shard_size: int = 1 << 24,
    seed: int = 7,
    content: Sequence[str] | None = None,
) -> DataFrame:
    """The mixed data set: rows of ``docs``, each as often as the mix takes it.

    ``mix_copy`` numbers a row's copies from 0, ``mix_shard`` is its output
    shard and ``mix_place`` its place there.  Sizes are whole numbers, NULL
    counting as 0.  Each source's taken sizes differ from its target by at
    most half of one document.  Every row is a document of its own, whether
    its key is missing, shared or repeated; a NULL source is a source of its
    own; a row of size 0 comes with its neighbours in the random order.  No
    rows give no rows.  The same rows and seed give the same result under any
    partitioning; rows count as the same when they agree in key, source and
    the columns ``content``, by default all.  Columns with the names in
    ``FIELDS`` are replaced.
    """
    spark = docs.sparkSession
    kept = others(docs, FIELDS)
    told = [named(c) for c in content] if content else [c for c in kept if "map<" not in docs.select(c).dtypes[0][1]]  # maps have no hash
    rows = materialise(
        docs.select(
            F.struct(*kept).alias("row"), named(source).cast("string").alias("source"), F.coalesce(named(size), F.lit(0)).cast("long").alias("n"),
            F.xxhash64(named(key).cast("string"), named(source).cast("string"), *told).alias("same"),
        ).withColumn("at", F.monotonically_increasing_id())
    )
    # Equal rows get places of their own in the random order: it follows from a row's rank among all, not from its content.
    ranked = running_sums(rows.select("at", "source", "n", "same", F.lit(1).alias("rank")), [], "same", ["rank"], tiebreak=["at"])
    units = materialise(ranked.select("at", "source", "n", F.xxhash64(F.lit(seed), "cum_rank").alias("order")))
    wanted = source_targets(units, "n", "source", weights, most, share).collect()
    if not wanted:
        return docs.select(*others(docs, FIELDS), F.lit(0).alias(FIELDS[0]), F.lit(0).alias(FIELDS[1]), F.lit(0).cast("long").alias(FIELDS[2]))

    plan = [(r.source, i, r.source_size, r.target) for i, r in enumerate(wanted)]
    plans = spark.createDataFrame(plan, "name string, number int, all long, target double")
    summed = running_sums(units, ["source"], "order", ["n"], tiebreak=["at"])
    # A copy is taken when its middle lies before the target in the repeated random order.
    place = "cum_n - n + copy * all"
    taken = (
        summed.join(plans, summed["source"].eqNullSafe(plans["name"]))
        .select("at", "number", "n", "cum_n", "all", "target", "order", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("copy"))
        .where(F.expr(f"{place} + n / 2D <= target and (all > 0 or copy = 0)"))
        .select("at", "order", "number", "copy", F.expr(f"({place}) div {block_size}").alias("block"))
    )

    quotas = np.array([math.floor(r.target / block_size) + 1 for r in wanted], np.int64)
    shards = max(1, math.ceil(sum(r.target for r in wanted) / shard_size))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_blocks(int(shard), shards, quotas, seed)
                number = np.repeat(np.arange(len(quotas)), count)
                block = np.arange(len(number)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
                yield pd.DataFrame({"number": number, "block": block, "mix_shard": shard})

    dealt = spark.range(shards).mapInPandas(deal, "number int, block long, mix_shard int")
    mixed = taken.join(dealt, ["number", "block"]).select("at", F.col("copy").alias("mix_copy"), "mix_shard", F.xxhash64(F.lit(seed), "order", "copy").alias("mix_place"))
    return rows.select("at", "row").join(mixed, "at").select("row.*", *FIELDS)


def shuffled(mixed: DataFrame) -> DataFrame:
    """The mix in its output order: a partition holds whole shards, each shuffled in itself."""
    return mixed.repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_place")
