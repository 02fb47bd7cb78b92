from __future__ import annotations

import random

from pyspark.sql import functions as F

from driftwatch.llm import code_search


def test_matches_a_scan_of_all_codes(spark):
    rnd = random.Random(8)
    centres = [rnd.getrandbits(64) for _ in range(12)]
    codes = [rnd.choice(centres) ^ sum(1 << b for b in rnd.sample(range(64), rnd.randrange(12))) if i % 3 else rnd.getrandbits(64) for i in range(700)]
    codes += [codes[0]] * 40
    rows = [(i, c - 2**64 if c >> 63 else c, "x") for i, c in enumerate(codes)]
    data = spark.createDataFrame([*rows, (None, 3, "x"), (9000, None, "x")], "vec_id long, code long, distance string").repartition(4)
    asked = data.where("vec_id % 50 = 0")
    for size in (1 << 18, 200):
        out = {}
        for r in code_search.nearest_codes(data, asked, k=7, block_rows=size).orderBy("query_id", "rank").collect():
            out.setdefault(r.query_id, []).append((r.distance, r.neighbor_id))
        expected = {q: sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:7] for q in range(0, len(codes), 50)}
        assert out == expected


def test_few_and_no_rows(spark):
    data = spark.createDataFrame([(1, 5), (1, 5), (2, -1)], "vec_id long, code long")
    out = code_search.nearest_codes(data, data.where("vec_id = 1"), k=10).orderBy("rank").collect()
    assert [(r.neighbor_id, r.distance) for r in out] == [(1, 0), (1, 0), (2, 62)]
    assert code_search.nearest_codes(data.limit(0), data).count() == code_search.nearest_codes(data, data.limit(0)).count() == 0


def test_sign_codes(spark):
    rows = [(1, [1.0, -1.0, 0.0, 2.0]), (2, [-1.0] * 63 + [0.5, 9.0]), (3, []), (4, None), (5, [float("nan"), None, 1.0])]
    out = spark.createDataFrame(rows, "id int, v array<float>").select("id", code_search.sign_code(F.col("v")).alias("code")).orderBy("id").collect()
    assert [r.code for r in out] == [9, -(2**63), None, None, 4]
