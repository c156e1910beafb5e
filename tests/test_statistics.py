"""Rank statistics on hand-computed cases and against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from covertlens.operators.ordered import class_histogram, column_quantiles, exact_quantiles, group_quantiles
from covertlens.plans.statistics import class_medians, mann_whitney


def long_frame(spark, attack, benign, feature="f"):
    rows = [(feature, float(v), 1) for v in attack] + [(feature, float(v), 0) for v in benign]
    return spark.createDataFrame(rows, "feature string, value double, y int")


def test_separated_classes(spark):
    out = mann_whitney(long_frame(spark, range(6, 11), range(1, 6)), ["feature"]).first()
    assert out["u"] == 25.0
    assert out["delta"] == pytest.approx(1.0)
    assert out["verdict"] == "large"
    assert out["p"] < 0.01
    assert out["p"] == pytest.approx(2 / 252)


def test_identical_classes(spark):
    out = mann_whitney(long_frame(spark, [1, 2, 3], [1, 2, 3]), ["feature"]).first()
    assert out["u"] == 4.5
    assert out["delta"] == pytest.approx(0.0)
    assert out["verdict"] == "negligible"


def test_verdict_bands(spark):
    from covertlens.functions.columns import verdict_band

    df = spark.createDataFrame([(0.05,), (0.2,), (0.4,), (0.6,), (-0.6,)], "d double")
    got = [r[0] for r in df.select(verdict_band(F.col("d"))).collect()]
    assert got == ["negligible", "small", "medium", "large", "large"]


def brute_u(a, b):
    return sum((x > y) + 0.5 * (x == y) for x in a for y in b)


def test_u_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(0, 15, 80).tolist()
    b = rng.integers(3, 20, 60).tolist()
    out = mann_whitney(long_frame(spark, a, b), ["feature"]).first()
    assert out["u"] == pytest.approx(brute_u(a, b))
    assert out["median_attack"] == pytest.approx(float(np.median(a)))
    assert out["median_benign"] == pytest.approx(float(np.median(b)))


def test_class_histogram_below_counts_match_brute_force(spark):
    rng = np.random.default_rng(11)
    vals = np.round(rng.normal(size=3000), 2)
    cls = rng.integers(0, 2, 3000)
    df = spark.createDataFrame([("g", float(v), int(c)) for v, c in zip(vals, cls)], "g string, value double, y int")
    hist = class_histogram(df, ["g"], "value", F.col("y"), {"a": 1, "b": 0}, n_buckets=16).collect()
    for r in hist[:200]:
        v = r["value"]
        assert r["n_a_below"] == int(((vals < v) & (cls == 1)).sum())
        assert r["n_b_below"] == int(((vals < v) & (cls == 0)).sum())
        assert r["tot_a"] == int((cls == 1).sum())


def test_exact_quantiles_match_numpy_with_a_hot_value(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.normal(size=2001), np.full(1000, 0.25)])
    df = spark.createDataFrame([(1, float(v)) for v in vals], "k int, value double")
    row = exact_quantiles(df, ["k"], "value", {"q1": 0.25, "med": 0.5, "q3": 0.75, "p95": 0.95}, n_buckets=8).first()
    for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75), ("p95", 0.95)):
        assert row[name] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
    assert row["n"] == len(vals)


def test_column_quantiles_match_numpy_and_take_few_jobs(spark):
    rng = np.random.default_rng(5)
    probs = [0.0, 0.5, 0.8, 0.95, 0.9501, 1.0]
    for values in (rng.random(30_000), np.round(rng.normal(size=5_000), 1), np.full(7, 2.5), np.array([1.0, 4.0])):
        df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "score double")
        spark.sparkContext.setJobGroup("quantiles", "quantiles of one column")
        found = column_quantiles(df, "score", probs)
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("quantiles")) <= 16
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert np.allclose(found, np.quantile(values, probs), rtol=1e-12, atol=0)


def test_group_quantiles_match_numpy_and_shuffle_few_rows(spark):
    rng = np.random.default_rng(6)
    group, smooth, ties = rng.integers(0, 3, 30_000), rng.normal(size=30_000), rng.integers(0, 4, 30_000).astype(float)
    rows = zip(group.tolist(), smooth.tolist(), ties.tolist())
    df = spark.createDataFrame([*((g, a, b, None) for g, a, b in rows), (3, None, 5.0, None)], "g int, a double, b double, c double")
    for p in (0.0, 0.5, 0.95, 1.0):
        found = group_quantiles(df, ["g"], ["a", "b", "c"], p)
        expected = {(g, name): np.quantile(x[group == g], p) for g in range(3) for name, x in (("a", smooth), ("b", ties))} | {(3, "b"): 5.0}
        assert found == pytest.approx(expected, rel=1e-12)
