"""Near-duplicate documents by MinHash signatures from two permutations.

A document is the set of its word shingles, as 64-bit numbers.  The first
permutation scatters them over 32 bits; the second gives each a rank, and the
smallest rank is one coordinate of the signature.  All further coordinates
come from the same second permutation, shifted circularly by one place more
each time.  Two sets share a coordinate about as often as their Jaccard
similarity says.

Coordinates are joined into bands, and documents that share a band are
candidates.  In each bucket every member is compared with the bucket's first
one, so a group of many near copies costs one comparison each, not all pairs.
Only where that leaves a bucket in several components, members of different
components are compared with each other.  A link always needs the similarity
of the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.components import components
from driftwatch.llm.rows import named, small_batches, spread_join, with_totals
from driftwatch.session import materialise

#: A pair of similarity 0.85 misses all 24 bands of 4 coordinates once in fifty million times.
BANDS, ROWS = 24, 4
#: Shingles whose coordinates are computed at a time.
BLOCK = 1 << 15
#: Words whose numbers are remembered.
REMEMBERED = 200_000
ODD = np.random.default_rng(11).integers(1 << 62, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordNumbers(dict):
    """64-bit numbers of words, computed once for each word in memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number


def shingle_set(text: bytes | None, size: int, numbers: WordNumbers) -> np.ndarray:
    """Sorted numbers of the text's distinct shingles of ``size`` words, A-Z in lower case; fewer words form one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    single = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    count = len(words) - size + 1
    mixed = np.full(count, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * ODD[i % 8] + single[i : i + count]
    return np.unique(mixed * ODD[8])


def rank(places: np.ndarray) -> np.ndarray:
    """The second permutation: every 32-bit place has a rank of its own."""
    x = places ^ (places >> np.uint32(16))
    x *= np.uint32(0x7FEB352D)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0x846CA68B)
    x ^= x >> np.uint32(16)
    return x


def band_codes(sets: list[np.ndarray], bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit code per band for each of some sets that aren't empty."""
    out = np.zeros((len(sets), bands * rows), np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    places = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    places = ((places ^ (places >> np.uint64(32))) * ODD[9] >> np.uint64(32)).astype(np.uint32)  # the first permutation, of which 32 bits stay
    for shift in range(bands * rows):
        out[:, shift] = np.minimum.reduceat(rank(places + np.uint32(shift)), begins[:-1]) if sets else 0
    mixed = np.zeros((len(sets), bands), np.uint64)
    for i, column in enumerate(out.reshape(len(sets), bands, rows).transpose(2, 0, 1)):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * ODD[10] + (column + np.uint64(1)) * ODD[11 + i % 4]
    return mixed ^ (mixed >> np.uint64(32))


def long_lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(at, key, name, n, bands)`` per row of ``docs (at, key, text)``; equal sets have equal names."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            sets = [shingle_set(t, shingle_words, numbers) for t in batch.column("text").to_pylist()]
            codes = [np.zeros(0, np.uint64)] * len(sets)
            first = 0
            filled = [i for i, s in enumerate(sets) if len(s)]
            while first < len(filled):
                last, held = first, 0
                while last < len(filled) and (held == 0 or held + len(sets[filled[last]]) <= BLOCK):
                    held += len(sets[filled[last]])
                    last += 1
                for i, code in zip(filled[first:last], band_codes([sets[i] for i in filled[first:last]])):
                    codes[i] = code
                first = last
            names = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("at"), batch.column("key"), names, sizes, long_lists(codes)], ["at", "key", "name", "n", "bands"])

    return docs.mapInArrow(sketch, f"at long, key {docs.schema['key'].dataType.simpleString()}, name binary, n long, bands array<long>")


def whole_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(id, set (n, shingles))`` per row of ``docs (at, text)``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            sets = [shingle_set(t, shingle_words, numbers) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("at"), pa.array([len(s) for s in sets], pa.int64()), long_lists(sets)], ["id", "n", "shingles"])

    return docs.select("at", "text").mapInArrow(build, "id long, n long, shingles array<long>").select("id", F.struct("n", "shingles").alias("set"))


def similar(percent: int, a: str = "a", b: str = "b") -> Column:
    """Whether the sets in the structs ``a`` and ``b`` reach the similarity."""
    shared = F.size(F.array_intersect(f"{a}.shingles", f"{b}.shingles"))
    return 100 * shared >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n") - shared)


def first_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the members of each bucket and its first member."""
    pairs = members.where("id <> first_id").select("id", "first_id").distinct()
    full = pairs.join(sets.select("id", F.col("set").alias("a")), "id")
    full = spread_join(full, sets.select(F.col("id").alias("first_id"), F.col("set").alias("b")), "first_id", "id")
    return full.where(similar(percent)).select(F.col("id").alias("a"), F.col("first_id").alias("b"))


def missing_links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between members of different components in a block of one bucket.

    Guests are compared with the members at home.  Pairs that share an earlier
    band are left to that band's bucket, and members that a link has just
    joined aren't compared again.
    """
    band = int(block["band"].iloc[0])
    root = {c: c for c in block["root"]}

    def top(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    codes = np.stack(block["bands"].to_numpy())
    sizes, ids, roots = block["n"].to_numpy(), block["id"].to_numpy(), block["root"].to_numpy()
    sets = [np.sort(s) for s in block["shingles"]]
    home, found = np.flatnonzero(block["home"]), []
    for guest in np.flatnonzero(block["guest"]):
        fits = (roots[home] != roots[guest]) & (100 * np.minimum(sizes[home], sizes[guest]) >= percent * np.maximum(sizes[home], sizes[guest]))
        near = home[fits]
        near = near[~(codes[near, :band] == codes[guest, :band]).any(axis=1)]
        for other in near:
            x, y = top(roots[guest]), top(roots[other])
            if x != y:
                shared = len(np.intersect1d(sets[guest], sets[other], assume_unique=True))
                if 100 * shared >= percent * (sizes[guest] + sizes[other] - shared):
                    root[max(x, y)] = min(x, y)
                    found.append((ids[guest], ids[other]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def last_links(members: DataFrame, roots: DataFrame, sets: DataFrame, codes: DataFrame, percent: int, block_rows: int = 2000) -> DataFrame:
    """Links within buckets that the comparisons with first members left in several components.

    Members of a bucket's largest component stay at home in one of its blocks;
    those of its other components also visit all other blocks.
    """
    tied = members.join(roots, members["id"] == roots["node"], "left").select("band", "code", "id", F.coalesce("root", "id").alias("root"))
    open_ = with_totals(tied, ["band", "code"], "id", "low <> high and size > 2", low=F.min("root"), high=F.max("root"), size=F.count("*"))
    open_ = materialise(open_.drop("low", "high"))
    parts = open_.groupBy("band", "code", "root").agg(F.count("*").alias("held"))
    largest = parts.groupBy("band", "code").agg(F.max_by("root", F.struct("held", "root")).alias("largest"))
    blocks = F.ceil(F.col("size") / block_rows)
    seated = open_.join(largest, ["band", "code"]).select("*", (F.col("root") != F.col("largest")).alias("guest"), F.pmod(F.xxhash64("id"), blocks).alias("own"))
    visits = F.when(F.col("guest"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array("own"))
    dealt = seated.select("band", "code", "id", "root", "guest", "own", F.explode(visits).alias("block")).withColumn("home", F.col("own") == F.col("block"))
    rows = dealt.join(codes, "id").join(sets, "id").select("band", "code", "block", "id", "root", "guest", "home", "bands", "set.n", "set.shingles")
    return rows.groupBy("band", "code", "block").applyInPandas(lambda block: missing_links(block, percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, shingle_words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for each row of ``docs``.

    Words are runs of characters other than ASCII white space.  Documents are
    linked when their sets of distinct shingles share at least ``percent`` of
    their union; ``component_id`` is the smallest key reachable through links.
    Null and empty texts have no shingles and are linked with nothing, not
    even with each other.  Repeated rows are answered each; rows without a key
    get the smallest key of their component, NULL if there is none.  An empty
    table gives an empty result, and further columns of ``docs`` are ignored.
    """
    small_batches(docs.sparkSession)
    texts = materialise(docs.select(F.monotonically_increasing_id().alias("at"), named(key).alias("key"), named(text).cast("binary").alias("text")))
    made = materialise(sketches(texts, shingle_words))
    rows = materialise(with_totals(made.where("n > 0").select("at", "key", "name", "n", "bands"), ["name"], "at", id=F.min("at"), first=F.min("key")))
    single = rows.where("at = id")
    members = single.select("id", F.posexplode("bands").alias("band", "code"))
    members = materialise(with_totals(members, ["band", "code"], "id", "first_id <> last_id", first_id=F.min("id"), last_id=F.max("id")).drop("last_id"))
    candidates = texts.join(members.select(F.col("id").alias("at")).distinct(), "at", "left_semi")
    sets = materialise(whole_sets(candidates, shingle_words))  # built again for these alone: stored for all, they'd take more room than the texts
    links = materialise(first_links(members, sets, percent))
    further = last_links(members, components(links), sets, single.select("id", "bands"), percent)
    roots = components(links.union(further))
    grouped = single.select("id", "first").join(roots, F.col("id") == F.col("node"), "left").select("id", "first", F.coalesce("root", "id").alias("root"))
    answers = with_totals(grouped, ["root"], "id", component_id=F.min("first")).select("id", "component_id")
    full = spread_join(rows, answers, "id", "at").select("key", "n", "component_id")
    empty = made.where("n = 0").select("key", "n", F.col("key").alias("component_id"))
    return full.union(empty).select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id")
