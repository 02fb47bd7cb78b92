"""Macro F1, average precision, alert boundaries and golden monitoring results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from driftwatch.operators import history, quality


def _rows(spark, labels, preds=None, scores=None):
    rows = [(1, y, p, s) for y, p, s in zip(labels, preds or [None] * len(labels), scores or [None] * len(labels))]
    return spark.createDataFrame(rows, "week int, target int, predicted int, score double")


@pytest.mark.parametrize(
    "labels,preds,expected",
    [
        ([0, 0, 0, 0, 1], [0, 0, 0, 1, 1], 0.761905),
        ([0] * 100, [0] * 100, 1.0),
        ([0] * 100, [0] * 99 + [1], 0.497487),
    ],
)
def test_macro_f1(spark, labels, preds, expected):
    assert quality.macro_f1(_rows(spark, labels, preds), ["week"]).collect()[0].f1 == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    "labels,scores,expected",
    [([0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8], 0.833333), ([1, 0, 1, 0], [0.5] * 4, 0.5), ([0, 0], [0.2, 0.3], 0.0)],
)
def test_average_precision(spark, labels, scores, expected):
    row = quality.average_precision(_rows(spark, labels, scores=scores), ["week"]).collect()[0]
    assert row.pr_auc == pytest.approx(expected, abs=1e-6)


def test_classification_report_rows(spark):
    out = {r.label: r for r in quality.classification_report(_rows(spark, [0, 0, 0, 0, 1], [0, 0, 0, 1, 1]), ["week"]).collect()}
    assert set(out) == {"Legit", "Fraud", "accuracy", "macro avg", "weighted avg"}
    assert out["Fraud"].precision == pytest.approx(0.5) and out["Fraud"].recall == 1.0 and out["Fraud"].support == 1
    assert out["Legit"].recall == pytest.approx(0.75) and out["Legit"].support == 4
    assert out["accuracy"].f1 == pytest.approx(0.8) and out["accuracy"].precision is None
    assert out["macro avg"].f1 == pytest.approx(0.761905, abs=1e-6)


# The twelve weekly results the original monitor published: week, f1, pr_auc, max_psi, n_drifted, status.
GOLDEN = [
    (1, 1.0, 1.0, 0.003638099303553427, 0, "OK"),
    (2, 1.0, 1.0, 0.0033150819522913644, 0, "OK"),
    (3, 0.9666165915539977, 1.0, 0.003582075321163153, 0, "OK"),
    (4, 0.9814313461159947, 0.9945054945054945, 0.005190409205845113, 0, "OK"),
    (5, 0.9373998397435898, 1.0, 0.10573090962021713, 1, "WARNING"),
    (6, 0.9209023460364165, 0.8824932012432013, 0.20070949452977893, 4, "CRITICAL"),
    (7, 0.9544953994848879, 0.9166666666666667, 0.40969687862995974, 4, "CRITICAL"),
    (8, 1.0, 1.0, 0.6510331636993714, 4, "CRITICAL"),
    (9, 0.9116144504481147, 0.9181985294117647, 1.1542432175225357, 4, "CRITICAL"),
    (10, 0.934632262900323, 0.9175654853620956, 1.686860159537506, 4, "CRITICAL"),
    (11, 0.9614382008606994, 0.9363905325443784, 2.2181623353537265, 4, "CRITICAL"),
    (12, 0.9284712883751538, 0.9379251700680271, 2.9578189881699886, 4, "CRITICAL"),
]


@pytest.fixture()
def golden(spark):
    import datetime as dt

    rows = [("fraud", w, f1, ap, psi, n, s, dt.datetime(2024, 6, 1)) for w, f1, ap, psi, n, s in GOLDEN]
    return spark.createDataFrame(
        rows, "model_name string, week int, f1 double, pr_auc double, max_psi double, n_drifted int, alert_status string, run_at timestamp"
    )


def test_golden_kpis_and_first_breach(spark, golden):
    k = history.latest_kpis(golden).collect()[0]
    assert k.week == 12 and k.f1 == pytest.approx(0.9285, abs=1e-4) and k.f1_delta == pytest.approx(-0.0330, abs=1e-4)
    assert round(k.max_psi, 3) == 2.958 and k.n_drifted == 4 and k.psi_status == "CRITICAL"
    firsts = {r.status: r for r in history.first_breach(golden).collect()}
    assert firsts["WARNING"].week == 5 and round(firsts["WARNING"].max_psi, 3) == 0.106
    assert firsts["CRITICAL"].week == 6 and round(firsts["CRITICAL"].max_psi, 3) == 0.201


def test_results_merge_is_order_free(spark, golden):
    import datetime as dt

    later = golden.where("week = 6").withColumn("f1", F.lit(0.5)).withColumn("run_at", F.lit(dt.datetime(2024, 7, 1)))
    once = history.current_results(golden.unionByName(later)).collect()
    split = history.current_results(history.current_results(later).unionByName(history.current_results(golden))).collect()
    assert sorted(once) == sorted(split)
    assert {r.week: r.f1 for r in once}[6] == 0.5
