"""The model's decisions with a drifted feature put back to the reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from driftwatch.constants import FEATURES
from driftwatch.plans import impact


def restored_by_numpy(values: pd.Series, ref: pd.Series) -> np.ndarray:
    ranks = values.rank(method="average").fillna(1).to_numpy()
    return np.where(values.isna(), np.nan, np.percentile(ref.dropna(), 100 * (ranks - 0.5) / max(1, values.count())))


def test_values_take_the_place_they_have_in_the_reference(spark):
    rng = np.random.default_rng(1)
    ref = pd.DataFrame({"feature": ["a"] * 400 + ["b"] * 7, "value": [*rng.normal(size=200), *[0.5] * 200, 3.0, 1.0, 1.0, 2.0, 8.0, 9.0, np.nan]})
    values = pd.DataFrame({"week": [1] * 300 + [2] * 50 + [2] * 4, "feature": ["a"] * 350 + ["b"] * 4, "value": [*rng.normal(2, 3, 200).round(1), *[7.0] * 100, *rng.normal(size=50), 5.0, 5.0, -1.0, np.nan]})
    clean = "week, feature, if(isnan(value), null, value) as value".split(", ", 2)
    out = impact.put_back(spark.createDataFrame(values).selectExpr(*clean), spark.createDataFrame(ref).selectExpr(*clean[1:])).toPandas()
    found = out.set_index(["week", "feature", "value"])["restored"].to_dict()
    expected = {}
    for (week, feature), rows in values.groupby(["week", "feature"]):
        new = restored_by_numpy(rows["value"], ref[ref["feature"] == feature]["value"])
        expected |= {(week, feature, v): pytest.approx(r) for v, r in zip(rows["value"], new) if v == v}
    assert len(out) == len(found) and found == expected
