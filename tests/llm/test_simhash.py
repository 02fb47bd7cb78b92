"""SimHash groups against a direct computation over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from driftwatch.llm import simhash


def slow_fingerprint(text, k=3):
    words = [w.lower() for w in (text or "").split()]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(codes: dict) -> dict:
    """The smallest key reachable from each key through codes at 3 or fewer differing bits."""
    group = {k: k for k in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("text", ["", None, " \n ", "One", "one TWO", "a b c a b c a b c", "x " * 40_000 + "y", "Ä ä ö B"])
def test_fingerprint_of_odd_texts(text):
    clean = None if text is None else text.replace(" ", "~").replace("Ä", "Ae")
    assert simhash.fingerprint(clean) % 2**64 == slow_fingerprint(clean)


def test_groups_match_a_comparison_of_all_pairs(spark):
    rnd = random.Random(3)
    vocabulary = ["w%d" % i for i in range(300)]
    texts = [None, "", "Same words here", "same WORDS here"]
    for _ in range(40):
        words = rnd.choices(vocabulary, k=200)
        texts.append(" ".join(words))
        for _ in range(rnd.choice([0, 1, 4])):
            words[rnd.randrange(200)] = "new"
            texts.append(" ".join(words))
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, code int").repartition(3)
    out = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    codes = {i: slow_fingerprint(t) for i, t, *_ in rows}
    expected = slow_groups(codes)
    assert len(set(expected.values())) < len(rows) - 20
    assert out == {i: (f"{codes[i]:016x}", expected[i]) for i in codes}


@pytest.mark.parametrize("distance", [3, 4, 7])
def test_links_connect_planted_neighbours_across_shards(spark, distance):
    rnd = random.Random(distance)
    codes = set()
    for _ in range(1500):
        code = rnd.getrandbits(64)
        codes.add(code)
        if rnd.random() < 0.3:
            for bit in rnd.sample(range(64), distance):
                code ^= 1 << bit
            codes.add(code)
    signed = [(c - 2**64 if c >> 63 else c,) for c in codes]
    links = simhash.near_links(spark.createDataFrame(signed, "code long"), distance, shard_rows=64).collect()
    found = {frozenset((r.a % 2**64, r.b % 2**64)) for r in links}
    listed = sorted(codes)
    near = {frozenset((a, b)) for i, a in enumerate(listed) for b in listed[i + 1 :] if (a ^ b).bit_count() <= distance}
    assert len(near) > 300
    component = {c: c for c in codes}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    for a, b in found:
        component[root(a)] = root(b)
    assert all(root(a) == root(b) for a, b in near)
    assert len({root(c) for c in codes}) == len(codes) - len(near)


def test_repeated_rows_missing_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (None, "quite another text")], "doc_id long, text string")
    out = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicate_groups(docs).collect())
    assert out == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
