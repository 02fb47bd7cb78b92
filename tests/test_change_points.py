"""Changed feature means found in a stream."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from driftwatch.constants import FEATURES
from driftwatch.streaming import change_points


def expected_alarms(rows, ref):
    """The test in its plain form, over all rows at once."""
    first = rows.sort_values("received_at", kind="stable").drop_duplicates("txn_id")
    out = {}
    for feature in FEATURES:
        known = ref[feature].dropna()
        b, s = known.mean(), known.std(ddof=0)
        if not s > 0:
            continue
        days = {d: v.dropna().to_numpy() for d, v in first.groupby(first["event_time"].dt.date)[feature]}
        days = {d: v for d, v in days.items() if len(v)}
        up, down = [0.0], [0.0]
        seen = []
        for day in sorted(days):
            seen.append(day)
            d = (days[day].sum() - len(days[day]) * b) / s
            up.append(max(0.0, up[-1] + d - 0.1 * len(days[day])))
            down.append(max(0.0, down[-1] - d - 0.1 * len(days[day])))
            for name, sums in (("up", up), ("down", down)):
                if sums[-1] > 100:
                    zero = max(i for i, v in enumerate(sums) if v == 0)
                    since = seen[zero:]
                    after = math.fsum(x for e in since for x in days[e]) / sum(len(days[e]) for e in since)
                    out[feature, day] = (name, since[0], pytest.approx(b), pytest.approx(after))
                    b, up, down, seen = after, [0.0], [0.0], []
                    break
    return out


def as_map(alarms):
    return {(r.feature, r.alarm_day): (r.direction, r.start_day, r.mean_before, r.mean_after) for r in alarms.collect()}


def test_order_of_arrival_and_restarts_change_nothing(spark, sf001, scratch_dir):
    prod = spark.read.parquet(f"{sf001}/prod_txns.parquet")
    ref = spark.read.parquet(f"{sf001}/reference_rows.parquet").where("ref_version = 1").toPandas()
    whole = as_map(change_points.watch_feature_means(spark, sf001))
    assert whole and whole == expected_alarms(prod.toPandas(), ref)

    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    for i in (2, 0, 1):  # parts in no order of time, each taken in by a new start of the stream
        prod.where(f"pmod(hash(txn_id, received_at), 3) = {i}").coalesce(1).write.parquet(f"{landing}/part-{i}")
        change_points.start(spark, f"{landing}/*", root).awaitTermination()
    assert as_map(change_points.alarms(spark, sf001, root)) == whole


def test_an_earlier_receipt_replaces_the_values_of_a_later_one(spark, scratch_dir):
    def row(txn, received, day, value):
        return (txn, dt.datetime(2024, 2, received), dt.datetime(2024, 1, day, 12), *[value] * len(FEATURES))

    schema = "txn_id long, received_at timestamp, event_time timestamp, " + ", ".join(f"{f} double" for f in FEATURES)
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/state"
    deliveries = [[row(1, 5, 3, 0.1), row(1, 5, 3, 0.1), row(2, 5, 3, 0.2), row(3, 5, 3, math.nan)], [row(1, 4, 2, 0.7), row(2, 6, 9, 9.0)], []]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/part-{i}")
        change_points.start(spark, f"{landing}/*", root).awaitTermination()
    totals = spark.read.parquet(f"{root}/totals")
    last = totals.agg({"epoch": "max"}).first()[0]
    left = totals.where(f"epoch = {last} and n <> 0 and feature = 'v1'").orderBy("day").collect()
    day = (dt.date(2024, 1, 2) - dt.date(1970, 1, 1)).days
    assert [(r.day, r.n, float(r.total)) for r in left] == [(day, 1, 0.7), (day + 1, 1, 0.2)]


def test_receipts_are_looked_up_with_one_join(spark):
    def receipts(rows):
        return spark.createDataFrame(rows, "txn_id long, received long, day long, values array<double>")

    stored = receipts([(1, 5, 3, [0.1]), (1, 4, 2, [0.7]), (2, 5, 3, [0.2]), (9, 1, 1, [0.9])])
    found = change_points.new_first_receipts(receipts([(1, 3, 1, [0.5]), (2, 6, 9, [9.0]), (3, 8, 4, [0.3]), (3, 7, 4, [0.4])]), stored)
    rows = {r["txn_id"]: (r["received"], r["day"], r["values"], r["replaced"]) for r in found.collect()}
    assert rows == {1: (3, 1, [0.5], (2, [0.7])), 3: (7, 4, [0.4], None)}
    assert "Python" not in found._jdf.queryExecution().toString()  # no call for each transaction


def test_a_shift_is_dated_from_where_it_began():
    days = [(day, 50, 50 * (0.0 if day < 20 else 1.5)) for day in range(40)]
    (alarm, direction, since, before, after), = change_points.mean_changes(days, 0.0, 1.0)
    assert (alarm, direction, since, before, after) == (21, "up", 20, 0.0, 1.5)
