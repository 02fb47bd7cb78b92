from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from driftwatch.llm import mixing


def test_targets_share_out_what_capped_sources_leave():
    assert mixing.targets([100, 100, 100]) == [187.5, 75.0, 37.5]
    out = mixing.targets([10, 1000, 1000])
    assert out[0] == 30 and sum(out) == pytest.approx(2010) and out[1] == pytest.approx(2 * out[2])
    assert mixing.targets([]) == [] and mixing.targets([0, 0]) == [0, 0]


def test_tree_deals_every_block_once():
    quotas = np.array([40, 7, 0, 300])
    parts = [mixing.shard_blocks(s, 9, quotas, 3) for s in range(9)]
    for i, quota in enumerate(quotas):
        assert sorted(b for first, count in parts for b in range(first[i], first[i] + count[i])) == list(range(quota))
    assert {int(count.sum()) for _, count in parts} <= {38, 39}


def test_mix_meets_targets_under_any_partitioning(spark):
    rnd = random.Random(6)
    rows = [(i, ["a", "b", None, "c"][i % 4 if i % 5 else 0], rnd.randrange(40)) for i in range(900)] + [(1000, "b", 0), (1001, "c", None), (1002, "a", 2000)]
    docs = spark.createDataFrame([(*r, "x", 3) for r in rows], "doc_id long, source string, size long, text string, mix_shard int")
    out = mixing.mix(docs.repartition(7), block_size=64, shard_size=3000).collect()
    again = mixing.mix(docs.repartition(2), block_size=64, shard_size=3000).collect()
    assert sorted(out) == sorted(again) if all(r.source for r in out) else Counter(map(str, out)) == Counter(map(str, again))
    assert max(Counter(r.doc_id for r in out).values()) <= 3
    for target in mixing.source_targets(docs).collect():
        taken = sum(r.size or 0 for r in out if r.source == target.source)
        assert abs(taken - target.target) <= (1000 if target.source == "a" else 20)
    shards = Counter()
    for r in out:
        shards[r.mix_shard] += r.size or 0
    assert len(shards) > 4


def test_rows_without_a_key_or_with_equal_content_are_split(spark):
    rows = [(None, "a", 10, f"text {i}") for i in range(300)] + [(7, "a", 10, "same") for _ in range(300)] + [(i, "b", 10, f"text {i}") for i in range(1000, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, text string")
    out = mixing.mix(docs.repartition(5), weights=(1, 9), share=0.5).collect()
    assert Counter(map(tuple, out)) == Counter(map(tuple, mixing.mix(docs.repartition(2), weights=(1, 9), share=0.5).collect()))
    for target in mixing.source_targets(docs, weights=(1, 9), share=0.5).collect():
        assert abs(sum(r.size for r in out if r.source == target.source) - target.target) <= 5
    taken = Counter(r.doc_id for r in out if r.source == "a")
    assert 40 <= taken[None] <= 90 and 40 <= taken[7] <= 90


def test_repeated_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (None, None, 3)], "doc_id long, source string, size long")
    assert sum(r.size for r in mixing.mix(docs).collect()) > 0
    assert mixing.mix(docs.limit(0)).count() == 0
