"""A classifier that tells batches from the reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from driftwatch.operators import joint
from driftwatch.plans import stats_jobs

FEATURES = [f"v{i}" for i in range(1, 13)]


def table(rng, rows, key, week=None):
    data = pd.DataFrame(rng.standard_t(4, (rows, len(FEATURES))), columns=FEATURES).mask(rng.random((rows, len(FEATURES))) < 0.01)
    data[key] = range(rows)
    return data if week is None else data.assign(week=week)


def critical(r):
    return 0.5 + 1.645 * ((r.n_ref + r.n_batch + 1) / (12 * r.n_ref * r.n_batch)) ** 0.5


def test_a_changed_correlation_is_found_though_every_feature_keeps_its_values(spark):
    rng = np.random.default_rng(5)
    ref = table(rng, 5000, "ref_row_id")
    ref["v12"] = 0.0
    alike = table(rng, 5000, "txn_id", 1)
    tied = ref.rename(columns={"ref_row_id": "txn_id"}).assign(week=2)
    order = tied["v1"].fillna(0).argsort().to_numpy()
    tied.loc[order, "v2"] = np.sort(tied["v2"].to_numpy())  # the same values, ranked as those of v1
    few = table(rng, 3, "txn_id", 3)
    one = table(rng, 1, "txn_id", 4)
    batch = spark.createDataFrame(pd.concat([alike.assign(v12=0.0), tied, few, one]))

    def run(rows):
        return {r.week: r for r in joint.two_sample_auc(rows, spark.createDataFrame(ref), features=FEATURES, fit_rows=2000).collect()}

    out = run(batch)
    assert {w: (r.n_ref, r.n_batch) for w, r in out.items()} == {1: (2500, 2500), 2: (2500, 2500), 3: (2500, 1), 4: (2500, 0)}
    assert out[2].auc > 0.6 > critical(out[2]) and abs(out[1].auc - 0.5) < 0.05
    assert 0 <= out[3].auc <= 1 and out[4].auc is None
    again = run(batch.repartition(7))
    assert {w: r.auc for w, r in again.items()} == {w: pytest.approx(r.auc, abs=1e-6) for w, r in out.items()}


def test_every_week_gets_a_verdict(spark, sf001):
    out = stats_jobs.joint_drift(spark, sf001).toPandas()
    sizes = spark.read.parquet(f"{sf001}/prod_txns.parquet").groupBy("week").agg({"txn_id": "approx_count_distinct"}).count()
    assert len(out) == sizes and out["auc"].between(0, 1).all()
    assert out[out["week"] > 20]["drifted"].mean() > 0.5 > out[out["week"] < 14]["drifted"].mean()
    assert not out[out["max_psi"] >= 0.1]["joint_only"].any()
    with pytest.raises(ValueError, match="version"):
        stats_jobs.joint_drift(spark, sf001, ref_version=99)
