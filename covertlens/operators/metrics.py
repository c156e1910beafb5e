"""Classifier evaluation as aggregates: confusion matrix, rates, ranking quality, threshold sweeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertlens.operators.ordered import class_histogram


def confusion_aggs(y: str = "y", pred: str = "pred") -> list[Column]:
    yc, pc = F.col(y), F.col(pred)
    return [
        F.sum(((yc == 0) & (pc == 0)).cast("long")).alias("tn"),
        F.sum(((yc == 0) & (pc == 1)).cast("long")).alias("fp"),
        F.sum(((yc == 1) & (pc == 0)).cast("long")).alias("fn"),
        F.sum(((yc == 1) & (pc == 1)).cast("long")).alias("tp"),
    ]


def _ratio0(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def rate_columns(tn: str = "tn", fp: str = "fp", fn: str = "fn", tp: str = "tp") -> list[Column]:
    """precision, recall, f1, fpr — each 0 when its denominator is 0."""
    TN, FP, FN, TP = F.col(tn), F.col(fp), F.col(fn), F.col(tp)
    return [
        _ratio0(TP, TP + FP).alias("precision"),
        _ratio0(TP, TP + FN).alias("recall"),
        _ratio0(2 * TP, 2 * TP + FP + FN).alias("f1"),
        _ratio0(FP, FP + TN).alias("fpr"),
    ]


def confusion_metrics(df: DataFrame, keys: list[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """keys, tn, fp, fn, tp, precision, recall, f1, fpr."""
    agg = df.groupBy(*keys).agg(*confusion_aggs(y, pred))
    return agg.select(*keys, "tn", "fp", "fn", "tp", *rate_columns())


def ranking_metrics(df: DataFrame, keys: list[str], score: str = "score", y: str = "y") -> DataFrame:
    """keys, n_positive, n_negative, pr_auc, roc_auc per group.

    pr_auc is step-wise average precision with tied scores grouped:
    Σ over distinct scores v (high→low) of (positives at v / P)·precision(score ≥ v);
    roc_auc = P(positive outscores negative), ties half.  Both NULL when a
    class is absent.  Exact, from the ordered histogram of scores.
    """
    hist = class_histogram(df.select(*keys, score, y), keys, score, F.col(y), {"p": 1, "q": 0})
    tp_ge = F.col("tot_p") - F.col("n_p_below")
    fp_ge = F.col("tot_q") - F.col("n_q_below")
    agg = hist.groupBy(*keys).agg(
        F.max("tot_p").cast("long").alias("n_positive"), F.max("tot_q").cast("long").alias("n_negative"),
        F.sum(F.when(F.col("n_p") > 0, F.col("n_p") * tp_ge / (tp_ge + fp_ge))).alias("_ap"),
        F.sum(F.col("n_p") * (F.col("n_q_below") + F.col("n_q") / 2.0)).alias("_u"))
    both = (F.col("n_positive") > 0) & (F.col("n_negative") > 0)
    return agg.select(
        *keys, "n_positive", "n_negative",
        F.when(both, F.col("_ap") / F.col("n_positive")).alias("pr_auc"),
        F.when(both, F.col("_u") / (F.col("n_positive").cast("double") * F.col("n_negative"))).alias("roc_auc"))


# The swept decision thresholds: k/100 for k = 5..95.
SWEEP_THRESHOLDS = [k / 100 for k in range(5, 96)]


def threshold_sweep(df: DataFrame, keys: list[str], score: str = "score", y: str = "y",
                    thresholds: list[float] | None = None) -> DataFrame:
    """Confusion counts and rates of ``score >= t`` for every swept t, per group.

    Each row is counted once, into the bucket b = number of thresholds ≤ its
    score (same ``>=`` on the same doubles); per group the ≤ len(t)+1 bucket
    counts are gathered into one bounded array and suffix-summed by
    higher-order functions.  No row is replicated per threshold.
    """
    cuts = thresholds or SWEEP_THRESHOLDS
    cut_arr = F.array(*[F.lit(float(t)) for t in cuts])
    b = F.size(F.filter(cut_arr, lambda t: F.col(score) >= t))
    buckets = df.select(*keys, b.alias("_b"), F.col(y).alias("_y")).groupBy(*keys, "_b").agg(
        F.sum("_y").cast("long").alias("_pos"), F.sum(1 - F.col("_y")).cast("long").alias("_neg"))
    per_key = buckets.groupBy(*keys).agg(F.collect_list(F.struct("_b", "_pos", "_neg")).alias("_h"))
    idx = per_key.select(*keys, "_h", F.posexplode(cut_arr).alias("_k", "threshold"))

    def above(field: str) -> Column:
        return F.aggregate(F.filter("_h", lambda e: e["_b"] > F.col("_k")), F.lit(0).cast("long"),
                           lambda acc, e: acc + e[field])

    def total(field: str) -> Column:
        return F.aggregate("_h", F.lit(0).cast("long"), lambda acc, e: acc + e[field])

    counts = idx.select(*keys, "threshold", above("_pos").alias("tp"), above("_neg").alias("fp"),
                        total("_pos").alias("_P"), total("_neg").alias("_N"))
    counts = counts.select(*keys, "threshold", (F.col("_N") - F.col("fp")).alias("tn"), "fp",
                           (F.col("_P") - F.col("tp")).alias("fn"), "tp")
    return counts.select(*keys, "threshold", "tn", "fp", "fn", "tp", *rate_columns())


def majority_baseline_f1(positive_rate: Column) -> Column:
    """F1 of always predicting the majority class: 2p/(1+p) when p ≥ 0.5, else 0."""
    return F.when(positive_rate >= 0.5, 2 * positive_rate / (1 + positive_rate)).otherwise(0.0)
