"""Near-duplicate documents by SimHash fingerprints, compared through vantage-point trees.

Two fingerprints that differ in at most d of 64 bits differ in at most d/2
bits of one half.  So there is one tree for each half.  A tree node holds a
vantage point and a radius: fingerprints within the radius go to one side,
the others to the other side.  By the triangle inequality a neighbour of x
can only lie across the boundary when x is within d/2 of it, so a
fingerprint lives in one shard and visits only the shards whose boundary it
is that near to.  Shards are searched with the same rule down to small
leaves, where all 64 bits are compared.

Each shard reports at most one link per fingerprint (a spanning forest of
all links that it finds), so a large group of near copies doesn't grow into
all of its pairs; connected components join the shards' answers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.components import components
from driftwatch.llm.rows import small_batches
from driftwatch.session import materialise

#: Shingles hashed at a time, which bounds memory for very long texts.
BLOCK = 1 << 14
#: Fingerprint pairs compared at a time.
PAIRS = 1 << 20


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; 0 without any word.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case.  Repeated shingles count each time; a text of fewer words is one
    shingle.  A bit is set when over half the shingles' XXH64 values set it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    ones = np.zeros(64, np.int64)
    for block in batched(shingles, BLOCK):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, block, repeat(42)), "<u8", len(block))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = 2 * ones > len(words) - k + 1
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


@dataclass(frozen=True)
class RoutingTree:
    """A complete binary tree over one half of the fingerprints; node i has children 2i + 1 and 2i + 2."""

    shift: int
    points: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    radii: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def half(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> np.uint64(self.shift)).astype(np.uint32)

    def visits(self, codes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and shards: every shard that may hold a code within ``reach`` of the row's half."""
        half, rows, at = self.half(codes), np.arange(len(codes)), np.zeros(len(codes), np.int64)
        for _ in range(int(math.log2(len(self.points) + 1))):
            gap = np.bitwise_count(half[rows] ^ self.points[at]).astype(np.int64) - self.radii[at]
            near, far = gap <= reach, gap > -reach
            rows, at = np.concatenate([rows[near], rows[far]]), np.concatenate([2 * at[near] + 1, 2 * at[far] + 2])
        return rows, at - len(self.points)


def routing_tree(sample: np.ndarray, shift: int, depth: int) -> RoutingTree:
    """Vantage points from ``sample``, each with the median distance as its radius."""
    tree = RoutingTree(shift, np.zeros(2**depth - 1, np.uint32), np.zeros(2**depth - 1, np.int64))
    parts = {0: tree.half(sample)}
    for node in range(len(tree.points)):
        codes = parts.pop(node)
        if len(codes):
            tree.points[node] = codes[len(codes) // 2]
            gaps = np.bitwise_count(codes ^ tree.points[node])
            tree.radii[node] = np.median(gaps)
            parts[2 * node + 1], parts[2 * node + 2] = codes[gaps <= tree.radii[node]], codes[gaps > tree.radii[node]]
        else:
            parts[2 * node + 1] = parts[2 * node + 2] = codes
    return tree


def near_pairs(half: np.ndarray, members: np.ndarray, probes: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of members and probes (positions in ``half``) that hold all pairs within ``reach`` of each other.

    A vantage point splits the members; probes go to each side that the
    triangle inequality leaves open.  Members that a point doesn't split are
    paired in blocks.
    """
    if not len(members) or not len(probes):
        return
    if len(members) > 256:
        point = half[members[len(members) // 2]]
        gaps = np.bitwise_count(half[members] ^ point).astype(np.int64)
        radius = int(np.median(gaps))
        inside = gaps <= radius
        if not inside.all():
            beyond = np.bitwise_count(half[probes] ^ point).astype(np.int64) - radius
            yield from near_pairs(half, members[inside], probes[beyond <= reach], reach)
            yield from near_pairs(half, members[~inside], probes[beyond > -reach], reach)
            return
    step = max(1, PAIRS // len(members))
    for i in range(0, len(probes), step):
        yield members, probes[i : i + step]


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the sets of ``a[i]`` and ``b[i]``; ``root`` gives the smallest position of each position's set."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (up := root[root]).tobytes() != root.tobytes():
            root[:] = up


def shard_links(shard: pd.DataFrame, distance: int) -> pd.DataFrame:
    """At most one link per fingerprint of a shard, which together connect all that are near each other."""
    half = RoutingTree(32 * int(shard["tree"].iloc[0])).half
    shard = shard.sort_values("code")
    codes, home = shard["code"].to_numpy().view(np.uint64), shard["home"].to_numpy()
    root = np.arange(len(codes))
    for members, probes in near_pairs(half(codes), np.flatnonzero(home), root.copy(), distance // 2):
        p, m = np.nonzero(np.bitwise_count(codes[probes][:, None] ^ codes[members][None, :]) <= distance)
        unite(root, members[m], probes[p])
    tied = np.flatnonzero(root != np.arange(len(codes)))
    return pd.DataFrame({"a": codes[tied].view(np.int64), "b": codes[root[tied]].view(np.int64)})


def near_links(codes: DataFrame, distance: int = 3, shard_rows: int = 1 << 15, max_depth: int = 14) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``codes (code)`` differing in at most ``distance`` bits.

    ``codes`` holds distinct fingerprints.  The trees' vantage points come
    from about 32 fingerprints per shard, at most 32 * 2**max_depth in all;
    the sample only places the boundaries, and every fingerprint is compared.
    """
    reach = distance // 2
    rows = codes.count()
    depth = min(max_depth, max(0, math.ceil(math.log2(max(1, rows) / shard_rows))))
    share = min(0.05, 32 * 2**depth / max(1, rows))
    picked = codes.where(F.pmod(F.xxhash64("code"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))).limit(64 << max_depth) if depth else codes.limit(0)
    sample = np.array(sorted(r.code for r in picked.collect()), np.int64).view(np.uint64)
    sample = np.random.default_rng(0).permutation(sample)
    trees = [routing_tree(sample, shift, depth) for shift in (0, 32)]

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            code = batch["code"].to_numpy().view(np.uint64)
            for number, tree in enumerate(trees):
                own, at_home = tree.visits(code, 0)
                home = np.empty(len(code), np.int64)
                home[own] = at_home
                row, shard = tree.visits(code, reach)
                later = shard >= home[row]  # of two shards that visit each other, the later one compares
                row, shard = row[later], shard[later]
                yield pd.DataFrame({"tree": number, "shard": shard, "code": code[row].view(np.int64), "home": shard == home[row]})

    routed = codes.mapInPandas(route, "tree int, shard long, code long, home boolean")
    return routed.groupBy("tree", "shard").applyInPandas(lambda shard: shard_links(shard, distance), "a long, b long")


def near_duplicate_groups(docs: DataFrame, distance: int = 3, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` for each row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest
    key reachable through fingerprints that differ in at most ``distance``
    bits.  Null and empty texts have fingerprint zero and are linked like any
    other.  Repeated rows are answered each; rows without a key get the
    smallest key of their group, NULL if there is none.  An empty table gives
    an empty result, and further columns of ``docs`` are ignored.
    """
    small_batches(docs.sparkSession)
    simhash = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle_words), na_action=None).astype("int64"), "long")
    prints = materialise(docs.select(F.col(key).alias("key"), simhash(F.coalesce(text, F.lit(""))).alias("code")))
    codes = materialise(prints.groupBy("code").agg(F.min("key").alias("first")))
    roots = components(near_links(codes.select("code"), distance)).withColumnRenamed("node", "code")
    grouped = materialise(codes.join(roots, "code", "left").select("code", "first", F.coalesce("root", "code").alias("root")))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(least, "root").select("code", "component_id")
    return prints.join(named, "code").select(F.col("key").alias(key), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")
