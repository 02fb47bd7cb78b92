"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from driftwatch.llm import circulant_minhash as minhash


def slow_components(texts: dict, percent=85, size=5):
    sets = {}
    for key, text in texts.items():
        words = [w.lower() for w in (text or "").split()]
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {k: (len(sets[k]), group[k]) for k in sets}


def chains(rnd):
    """Texts that drift away from a first one in small steps, so that ends of a chain are linked only through its middle."""
    vocabulary = [f"w{i}" for i in range(2000)]
    for _ in range(16):
        words = rnd.choices(vocabulary, k=rnd.choice([40, 120, 300]))
        yield " ".join(words)
        for _ in range(rnd.choice([0, 3, 14])):
            for _ in range(rnd.choice([1, 1, len(words) // 60 + 1])):
                words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
            yield " ".join(words)


def test_components_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(6)
    texts = [None, "", " ", "Few words", "few WORDS", "few word", "x " * 30_000, "x x x x x"] + list(chains(rnd))
    texts += texts[10:14]
    rnd.shuffle(texts)
    docs = spark.createDataFrame([(i, t, b"?", 3) for i, t in enumerate(texts)], "doc_id long, text string, name binary, n int").repartition(5)
    expected = slow_components(dict(enumerate(texts)))
    assert 12 < len({c for _, c in expected.values()}) < len(texts) - 20
    out = minhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == expected and len(out) == len(texts)


def test_members_left_apart_are_compared_in_blocks(spark):
    """A bucket whose members are near each other but not near the first one, in blocks of two rows."""
    base = set(range(100))
    members = {i: sorted((base - set(range(i * 6, i * 6 + 6))) | set(range(1000 + i * 6, 1006 + i * 6))) for i in range(1, 9)}
    members |= {10 + i: sorted(set(members[i]) - {99}) for i in members} | {0: list(range(5000, 5100))}
    rows = [(0, 7, i, 0) for i in members]
    sets = spark.createDataFrame([(i, (len(s), s)) for i, s in members.items()], "id long, set struct<n long, shingles array<long>>")
    codes = spark.createDataFrame([(i, [7]) for i in members], "id long, bands array<long>")
    nothing = spark.createDataFrame([], "node long, root long")
    bucket = spark.createDataFrame(rows, "band int, code long, id long, first_id long")
    links = minhash.last_links(bucket, nothing, sets, codes, 85, block_rows=2).collect()
    found = {frozenset((r.a, r.b)) for r in links}
    assert found >= {frozenset((i, 10 + i)) for i in range(1, 9)} and not any(0 in pair for pair in found)


def test_coordinates_agree_as_often_as_sets_do():
    values = np.random.default_rng(1).integers(1 << 63, size=1000, dtype=np.uint64)
    for shared in (200, 800):
        own = (1000 - shared) // 2
        codes = minhash.band_codes([values[: own + shared], values[own:]], bands=1500, rows=1)
        assert abs((codes[0] == codes[1]).mean() - shared / 1000) < 0.05


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "A b c d e f"), (7, "a b c d e f"), (None, None), (None, "alone")], "doc_id long, text string")
    out = sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in minhash.near_duplicates(docs).collect()))
    assert out == [(0, 0, 0), (0, 1, 0), (0, 2, 7), (7, 2, 7), (7, 2, 7)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
