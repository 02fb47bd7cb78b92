"""Exact nearest neighbours of 64-bit codes by incremental multi-index hashing.

A code is cut into four segments of 16 bits.  If two codes differ in at most
4r + j bits, then one of the first j + 1 segments differs in at most r bits or
one of the others in at most r - 1.  So the search looks up segments at
growing radii, one segment after the other, compares whole codes, and stops
as soon as the k-th distance found is no larger than the distance that the
look-ups so far prove complete.

The codes are spread over blocks, each with its own index; every query meets
every block, and the best k of all blocks are its answer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.rows import named
from driftwatch.session import materialise

SEGMENTS, BITS = 4, 16
FOUND = "query_id long, neighbor_id long, distance int"


def sign_code(vector: Column) -> Column:
    """A 64-bit code with the signs of a vector's first 64 components; NULL for a null or empty vector."""
    bit = F.transform(F.slice(vector, 1, 64), lambda x, i: F.when((x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.when(F.size(vector) > 0, F.aggregate(bit, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


@cache
def flips(radius: int) -> np.ndarray:
    """All 16-bit masks with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(BITS), radius)], np.int64)


class Index:
    """Codes of one block, listed by the value of each segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.codes, self.lists = ids[order], codes[order], []
        for s in range(SEGMENTS):
            part = self.segment(self.codes, s)
            self.lists.append((np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << BITS))])))

    @staticmethod
    def segment(codes, s: int):
        return ((codes >> np.uint64(BITS * s)) & np.uint64((1 << BITS) - 1)).astype(np.int64)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes, by distance, then id; fewer if there aren't k."""
        seen = np.zeros(len(self.codes), bool)
        within = np.zeros(64 + 2, np.int64)  # codes found, by distance
        for radius in range(BITS + 1):
            for s, (order, starts) in enumerate(self.lists):
                keys = self.segment(code, s) ^ flips(radius)
                low, size = starts[keys], starts[keys + 1] - starts[keys]
                keep = size > 0
                low, size = low[keep], size[keep]
                new = order[np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)]
                new = new[~seen[new]]
                seen[new] = True
                within += np.bincount(np.bitwise_count(self.codes[new] ^ code), minlength=len(within))
                if within[: SEGMENTS * radius + s + 1].sum() >= k:
                    break
            else:
                continue
            break
        found = np.flatnonzero(seen)
        distance = np.bitwise_count(self.codes[found] ^ code).astype(np.int64)
        best = np.argsort(distance, kind="stable")[:k]  # positions follow the ids, so ties do too
        return self.ids[found[best]], distance[best]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", code: str = "code", block_rows: int = 1 << 18) -> DataFrame:
    """``(query_id, rank, neighbor_id, distance)``: the k codes nearest to each query's, ties to smaller keys.

    Exact.  Queries meet the blocks in groups, so neither side has to fit one
    task.  Rows without a key or code are neither found nor answered;
    repeated rows count each, repeated queries once; with fewer than k codes
    all are listed.  No codes or no queries give no rows.
    """
    data = materialise(codes.where(named(key).isNotNull() & named(code).isNotNull()).select(named(key).cast("long").alias("id"), named(code).alias("code")))
    asked = queries.where(named(key).isNotNull() & named(code).isNotNull()).select(named(key).cast("long").alias("id"), named(code).alias("code")).distinct()
    blocks = max(1, math.ceil(data.count() / block_rows))
    groups = max(1, math.ceil(asked.count() / block_rows))
    # Rows are dealt by a hash of the key and a salt, so repeated keys and codes spread too.
    block = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(blocks)).cast("int")
    stored = data.select("id", "code", F.lit(False).alias("asks"), block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asking = asked.select("id", "code", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        ids, values = rows["id"].to_numpy(), rows["code"].to_numpy().view(np.uint64)
        index = Index(ids[~asks], values[~asks])
        out = [(i, *index.nearest(c, k)) for i, c in zip(ids[asks], values[asks])]
        return pd.DataFrame({
            "query_id": np.repeat([i for i, *_ in out], [len(n) for _, n, _ in out]).astype("int64"),
            "neighbor_id": np.concatenate([n for _, n, _ in out] or [[]]).astype("int64"), "distance": np.concatenate([d for *_, d in out] or [[]]).astype("int32"),
        })

    found = stored.unionByName(asking).groupBy("block", "group").applyInPandas(search, FOUND)
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbor_id"))), 1, k).alias("best"))  # k rows from each block
    ranked = best.select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.neighbor_id", "hit.distance")
