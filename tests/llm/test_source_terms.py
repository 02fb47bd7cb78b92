"""Source divergences against a direct computation from the texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from driftwatch.llm import source_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def slow_rows(rows, min_docs, top):
    docs, uses = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        uses[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    kept = {lang: [t for t, n in found.items() if n >= min_docs] for lang, found in docs.items()}

    def shares(counts, terms):
        total = sum(counts[t] for t in terms)
        return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(terms)) for t in terms}

    out = set()
    for lang, source in uses:
        terms = kept[lang]
        p = shares(uses[lang, source], terms)
        pairs = []
        for other in {s for name, s in uses if name == lang} - {source}:
            q = shares(uses[lang, other], terms)
            pairs.append((-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in terms), other.encode()))
        q = shares(sum((c for (name, _), c in uses.items() if name == lang), Counter()), terms)
        own = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t.encode()) for t in terms if uses[lang, source][t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:top])):
            out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_divergences_match_a_direct_computation(spark):
    rnd = random.Random(1)
    words = ["the", "The", "ÄRGER", "ärger", "x1y", "don't", "日本", " ", "a", "zebra", "Zug", "_", "42"] + [f"w{c}" for c in "abcdefghij"]
    rows = [(rnd.choice(["en", "de", None]), rnd.choice(["a", "b", "B", "ü", None]), " ".join(rnd.choices(words, k=rnd.randrange(30)))) for _ in range(300)]
    rows += [("en", "a", None), ("en", "empty", ""), ("fr", "alone", "rare words only"), ("it", "s", None), ("it", "t", "12"), rows[0], rows[0], ("en", "long", "the end " * 50_000)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, source string, text string, n int, term string").repartition(7)
    out = source_terms.source_divergence(docs, 10, 4).collect()
    assert len(out) == len(set(map(tuple, out)))
    assert set(map(tuple, out)) == slow_rows(rows, 10, 4)


def test_counts_handed_on_early_give_the_same_result(spark, monkeypatch):
    rows = [("en", f"s{i % 3}", f"common word{i % 7} other") for i in range(200)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    fold = source_terms.stripes
    monkeypatch.setattr(source_terms, "stripes", lambda batches: fold(batches, 5))
    out = source_terms.source_divergence(docs).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    assert set(map(tuple, out)) == slow_rows(rows, 10, 10)


def test_no_documents(spark):
    assert source_terms.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
