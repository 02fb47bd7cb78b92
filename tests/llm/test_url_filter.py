from __future__ import annotations

from pyspark.sql import functions as F

from driftwatch.llm import url_filter


def test_rules_and_parts_on_odd_addresses(spark):
    rows = [
        (1, None, "", "", None), (2, "no scheme/x", "", "", None), (3, "http://A.Example.ORG/es/Xy?q#r", "a.example.org", "/es/Xy", "example.org/es/"),
        (4, "https://example.org/en/17", "example.org", "/en/17", "example.org/en/1"), (5, "https://x.org", "x.org", "", None), (6, "https://x.org/", "x.org", "/", "org/"),
        (7, "x://evilcom/de/1", "evilcom", "/de/1", None), (8, "x://b.com/de/://c.org/fr", "b.com", "/de/://c.org/fr", "com/de/"), (8, "x://b.com/de/://c.org/fr", "b.com", "/de/://c.org/fr", "com/de/"),
        (9, "http://x.org#/es/", "x.org", "", None), (10, "http://" + "a" * 50_000 + ".com/fr/", "a" * 50_000 + ".com", "/fr/", "com/fr/"),
    ]
    pages = spark.createDataFrame([(r[0], r[1], "old", 1) for r in rows], "page_id long, url string, verdict string, features int")
    model = url_filter.train(url_filter.labelled_urls(spark))
    out = url_filter.filter_urls(pages, model).orderBy("page_id").collect()
    assert [(r.page_id, r.host, r.path, r.rule) for r in out] == [(r[0], *r[2:]) for r in rows]
    assert {r.rule: r.verdict for r in out if r.rule} == {"example.org/es/": "block", "example.org/en/1": "block", "org/": "allow", "com/de/": "block", "com/fr/": "allow"}
    assert {r.verdict for r in out} == {"allow", "block"} and out[0].features == 1
    assert url_filter.filter_urls(pages.limit(0), model).count() == 0


def test_accuracy_on_held_out_addresses(spark):
    rows = url_filter.labelled_urls(spark).withColumn("held_out", F.pmod(F.xxhash64("url"), F.lit(4)) == 0)
    model = url_filter.train(rows.where("not held_out"))
    judged = url_filter.filter_urls(rows.where("held_out"), model, rules=()).select("blocked", "verdict").collect()
    right = sum((r.verdict == "block") == (r.blocked == 1) for r in judged)
    assert len(judged) > 15 and right >= 0.7 * len(judged), (right, len(judged))
