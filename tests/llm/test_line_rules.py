from __future__ import annotations

import os
from collections import Counter

from driftwatch.llm import line_rules


def test_lines_fail_by_rule():
    assert line_rules.failed_rule("Home | News | Sports | About") == "navigation"
    assert line_rules.failed_rule("Copyright 2020. All rights reserved.") == "boilerplate"
    assert line_rules.failed_rule("BUY!! NOW!! or$$$ never") == "symbols"
    assert line_rules.failed_rule("Read more") == "punctuation"
    assert line_rules.failed_rule("It rained.") is None
    assert line_rules.failed_rule("") is line_rules.failed_rule(" \t") is None


def test_counts_of_odd_rows(spark):
    text = "\n".join(" ".join(f"{w}{i}" for w in "the river rose at night and nobody slept".split()) + " well." for i in range(7))
    rows = [(1, None), (2, ""), (3, text), (3, text), (4, text + "\nHome | News | About"), (5, "again and " * 3000), (6, text + "\n" + "Menu | Shop | Cart | Help\n" * 30)]
    docs = spark.createDataFrame([(*r, "old", 5) for r in rows], "doc_id long, text string, kept string, n_words int")
    out = [r.asDict() for r in line_rules.clean_lines(docs).orderBy("doc_id").collect()]
    assert [r["kept"] for r in out] == [False, False, True, True, True, False, False]
    assert [r["n_words"] for r in out][:2] == [0, 0]
    assert out[4]["clean_text"] == text and out[4]["removed_words"] == 5
    assert out[6]["n_dup_lines"] == 29 and out[5]["n_repeat_words"] == 6000
    assert out[2]["word_chars"] == sum(map(len, text.split()))
    assert line_rules.clean_lines(docs.limit(0)).count() == 0


def test_repeated_words_against_direct_count():
    words = "a b c d a b c x y z x y z x q".split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    assert line_rules.repeated_words(words) == len(covered)


def test_labelled_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = line_rules.clean_lines(docs, min_words=1).join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    share = {(r.quality, r.kept): r["count"] for r in judged}
    assert share.get((1, False), 0) <= 0.02 * share[(1, True)]
    assert share.get((0, True), 0) <= 0.4 * share[(0, False)]
