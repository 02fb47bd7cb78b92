"""Runs against a direct search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from driftwatch.llm import periodic_runs


def slow_runs(words, least=12):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(least, 2 * q) and not any(q % p == 0 and a <= start and end + q <= b for (a, b), p in found.items()):
                found[start, end + q] = q
            start = end + 1
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up(rnd):
    """Words with stretches that repeat, overlap and nest."""
    words = []
    for _ in range(rnd.randrange(1, 7)):
        block = [rnd.randrange(rnd.choice([1, 2, 3, 40])) for _ in range(rnd.randrange(1, 12))]
        words += (block * rnd.randrange(1, 9))[: rnd.randrange(1, 60)]
        if rnd.random() < 0.5:
            words += words[-rnd.randrange(1, 40) :] * rnd.randrange(1, 3)
        if rnd.random() < 0.3:
            words[rnd.randrange(len(words))] = 99
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_match_a_search_over_all_periods(seed):
    rnd = random.Random(seed)
    for _ in range(120):
        words = made_up(rnd)
        assert periodic_runs.find_runs(np.array(words)) == slow_runs(words), words


def test_long_and_nested_repetition():
    assert periodic_runs.find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    inner = [1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2]
    assert periodic_runs.find_runs(np.array(inner * 60)) == slow_runs(inner * 60)
    a, b = [1], [1, 2]
    while len(b) < 500:
        a, b = b, b + a
    assert periodic_runs.find_runs(np.array(b)) == slow_runs(b)


def test_rules_rebuild_the_text():
    words = [random.Random(5).randrange(4) for _ in range(500)]
    starts, rules = periodic_runs.re_pair(words)
    assert starts[0] == 0 and len(starts) < 250
    for left, right, places in rules:
        assert len({tuple(words[p : p + left + right]) for p in places}) == 1
        assert all(b - a >= left + right for a, b in zip(places, places[1:]))


def test_texts_of_a_table(spark):
    rows = [(1, "start " + "round we go " * 5 + "end"), (2, None), (3, ""), (4, "no run here"), (5, " x\n" * 13), (5, " x\n" * 13)]
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, collapsed string, starts int")
    out = periodic_runs.collapse_runs(docs)
    assert out.columns == ["doc_id", "text", "starts", "runs", "collapsed"]
    got = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in out.collect())
    twice = (5, [(0, 13, 1)], " x")
    assert got == [(1, [(1, 15, 3)], "start round we go end"), (2, [], ""), (3, [], ""), (4, [], "no run here"), twice, twice]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
