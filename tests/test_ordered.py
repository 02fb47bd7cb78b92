"""Range-split running sums against a plain cumulative sum."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from driftwatch.operators.ordered import running_aggregates, running_sums


@pytest.fixture(autouse=True)
def many_ranges(spark):
    """Small rows spread over as many ranges as the session asks for."""
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[1], "false")
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def test_running_sums_split_into_many_ranges(spark):
    rnd = random.Random(5)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 500, "b": 3, "c": 1}[g]
        values = sorted(rnd.sample(range(100000), n))
        rows += [(g, float(v), rnd.randint(1, 9)) for v in values]
    df = spark.createDataFrame(rows, "g string, v double, c long").repartition(5)
    for ranges in ("40", "2"):
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        out = {(r.g, r.v): (r.cum_c, r.cum_m) for r in running_aggregates(
            df.withColumn("m", df.c), ["g"], "v", {"c": "sum", "m": "max"}
        ).collect()}
        for g in ("a", "b", "c"):
            total, best = 0, 0
            for _, v, c in sorted(r for r in rows if r[0] == g):
                total += c
                best = max(best, c)
                assert out[(g, v)] == (total, best)


def test_descending_with_tiebreak_and_no_group(spark):
    rows = [(float(i % 4), i) for i in range(40)]
    df = spark.createDataFrame(rows, "v double, id long").withColumn("one", F.lit(1))
    expected = sorted(rows, key=lambda t: (-t[0], t[1]))
    for ranges in ("13", "4"):
        spark.conf.set("spark.sql.shuffle.partitions", ranges)
        out = running_sums(df, [], "v", ["one"], descending=True, tiebreak=["id"]).collect()
        ranks = {r.id: r.cum_one for r in out}
        assert [ranks[i] for _, i in expected] == list(range(1, 41))


def test_null_groups_and_null_order_values_are_kept(spark):
    rows = [(None, None, 1), (None, 2.0, 4), ("a", 1.0, 8), ("a", None, 16)]
    out = running_sums(spark.createDataFrame(rows, "g string, v double, c long"), ["g"], "v", ["c"]).collect()
    assert {(r.g, r.v): r.cum_c for r in out} == {(None, None): 1, (None, 2.0): 5, ("a", None): 16, ("a", 1.0): 24}
