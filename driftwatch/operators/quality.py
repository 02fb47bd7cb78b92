"""Model quality per batch from labels, decisions and scores.

Inputs are long tables with a grouping key (a week, a model, a segment),
``target`` and ``predicted`` or ``score``, so any model's output can be
evaluated.  Confusion counts are additive and computed with one partial
aggregation; average precision needs ordered running sums, done with
:mod:`driftwatch.operators.ordered` so a large batch is never sorted in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.constants import CLASS_NAMES
from driftwatch.operators.ordered import running_sums


def confusion_counts(df: DataFrame, group: Sequence[str], label: str = "target", pred: str = "predicted") -> DataFrame:
    """Per group: tp, fp, fn, tn and n for the positive class 1."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*group).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count(F.lit(1)).alias("n"),
    )


def _f1(tp: Column, fp: Column, fn: Column) -> Column:
    d = F.lit(2) * tp + fp + fn
    return F.when(d > 0, F.lit(2.0) * tp / d).otherwise(F.lit(0.0))


def macro_f1_expr(tp: Column | None = None, fp: Column | None = None, fn: Column | None = None, tn: Column | None = None) -> Column:
    """Mean of the per-class F1 over classes present among labels or predictions."""
    tp, fp, fn, tn = (c if c is not None else F.col(n) for c, n in ((tp, "tp"), (fp, "fp"), (fn, "fn"), (tn, "tn")))
    has1 = (tp + fp + fn) > 0
    has0 = (tn + fp + fn) > 0
    f1_1 = _f1(tp, fp, fn)
    f1_0 = _f1(tn, fn, fp)
    total = F.when(has1, f1_1).otherwise(F.lit(0.0)) + F.when(has0, f1_0).otherwise(F.lit(0.0))
    k = has1.cast("int") + has0.cast("int")
    return F.when(k > 0, total / k)


def macro_f1(df: DataFrame, group: Sequence[str], label: str = "target", pred: str = "predicted") -> DataFrame:
    """Per group: ``f1`` (macro) and ``n``."""
    c = confusion_counts(df, group, label, pred)
    return c.select(*group, macro_f1_expr().alias("f1"), "n")


def average_precision(df: DataFrame, group: Sequence[str], label: str = "target", score: str = "score") -> DataFrame:
    """Per group: ``pr_auc`` (average precision), ``n`` and ``n_pos``.

    Every distinct score is a threshold and tied scores form one step:
    AP = (1 / P) * sum over thresholds of pos_k * TP_k / flagged_k, where
    TP_k and flagged_k count rows with score >= the threshold.  0.0 when a
    group has no positive.
    """
    group = list(group)
    steps = df.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count(F.lit(1)).alias("tot")
    )
    cum = running_sums(steps, group, score, ["pos", "tot"], descending=True)
    contrib = cum.select(*group, (F.col("pos") * F.col("cum_pos") / F.col("cum_tot")).alias("_c"), "pos", "tot")
    agg = contrib.groupBy(*group).agg(
        F.sum("_c").alias("_s"), F.sum("pos").alias("n_pos"), F.sum("tot").alias("n")
    )
    return agg.select(
        *group,
        F.when(F.col("n_pos") > 0, F.col("_s") / F.col("n_pos")).otherwise(F.lit(0.0)).alias("pr_auc"),
        F.col("n").cast("long"),
        F.col("n_pos").cast("long"),
    )


def classification_report(df: DataFrame, group: Sequence[str], label: str = "target", pred: str = "predicted") -> DataFrame:
    """Per group five rows: the two classes, accuracy, macro and weighted averages."""
    group = list(group)
    c = confusion_counts(df, group, label, pred)

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def cls(name, tp, fp, fn, support):
        return F.struct(
            F.lit(name).alias("label"),
            ratio(tp, tp + fp).alias("precision"),
            ratio(tp, tp + fn).alias("recall"),
            _f1(tp, fp, fn).alias("f1"),
            support.cast("long").alias("support"),
        )

    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    legit = cls(CLASS_NAMES[0], tn, fn, fp, tn + fp)
    fraud = cls(CLASS_NAMES[1], tp, fp, fn, tp + fn)
    rows = c.select(*group, legit.alias("_l"), fraud.alias("_f"), "n", ((tp + tn) / n).alias("_acc"))

    def mean(field, weighted):
        a, b = F.col(f"_l.{field}"), F.col(f"_f.{field}")
        if not weighted:
            return (a + b) / 2
        wa, wb = F.col("_l.support"), F.col("_f.support")
        return (a * wa + b * wb) / F.col("n")

    def summary(name, weighted):
        return F.struct(
            F.lit(name).alias("label"),
            mean("precision", weighted).alias("precision"),
            mean("recall", weighted).alias("recall"),
            mean("f1", weighted).alias("f1"),
            F.col("n").cast("long").alias("support"),
        )

    accuracy = F.struct(
        F.lit("accuracy").alias("label"),
        F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        F.col("_acc").alias("f1"),
        F.col("n").cast("long").alias("support"),
    )
    report = F.array(F.col("_l"), F.col("_f"), accuracy, summary("macro avg", False), summary("weighted avg", True))
    return rows.select(*group, F.explode(report).alias("_r")).select(*group, "_r.*")


def label_counts(prod: DataFrame, first: DataFrame) -> DataFrame:
    """Per week: stored rows, distinct transactions, labelled transactions and fraud rate."""
    raw = prod.groupBy("week").agg(F.count(F.lit(1)).alias("n_rows"))
    lab = first.groupBy("week").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count("target").alias("n_labelled"),
        F.avg("target").alias("fraud_rate"),
    )
    return raw.join(lab, "week").select(
        F.col("week").cast("int"),
        F.col("n_rows").cast("long"),
        F.col("n_txn").cast("long"),
        F.col("n_labelled").cast("long"),
        F.col("fraud_rate").cast("double"),
    )
