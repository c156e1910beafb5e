"""Fold preprocessing and detectors on small synthetic frames (fast settings)."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from covertlens.detectors.prep import ALL, fit_params, transform

COLS = ["a", "b", "c"]


def synthetic(spark, n=300, seed=42, shift=0.0, folds=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) + shift
    y = (x[:, 0] + rng.normal(scale=1.5, size=n) > 1.0).astype(int)
    x[rng.choice(n, 15, replace=False), 0] = np.nan
    rows = [(i, i % folds, *[None if np.isnan(v) else float(v) for v in x[i]], int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "record_id long, fold int, a double, b double, c double, y int")


def test_leave_one_fold_out_params_match_pandas(spark):
    df = synthetic(spark)
    params = fit_params(df, COLS, "fold")
    pdf = df.toPandas()
    for f in range(4):
        train = pdf[pdf["fold"] != f]
        for c in COLS:
            med = float(train[c].median())
            filled = train[c].fillna(med)
            p = params[f][c]
            assert p.median == pytest.approx(med)
            assert p.mean == pytest.approx(filled.mean())
            assert p.std == pytest.approx(filled.std(ddof=0))


def test_scaler_means_differ_per_fold(spark):
    params = fit_params(synthetic(spark), COLS, "fold")
    means = {round(params[f]["a"].mean, 12) for f in params}
    assert len(means) == len(params)


def test_all_null_column_is_kept_with_zero(spark):
    df = synthetic(spark).withColumn("c", F.lit(None).cast("double"))
    params = fit_params(df, COLS, None)
    assert params[ALL]["c"].median == 0.0 and params[ALL]["c"].divisor == 1.0
    z = transform(df, params, COLS, fit_group=ALL)
    assert z.columns[-3:] == COLS
    assert z.where(F.col("a").isNull() | F.col("c").isNull()).count() == 0


def test_boosted_probabilities_and_importance(spark):
    from covertlens.detectors.boosted import BoostedDetector

    df = transform(synthetic(spark), fit_params(synthetic(spark), COLS, None), COLS, fit_group=ALL)
    model = BoostedDetector(trees=5, depth=3, pos_weight=2.0).fit(df, COLS)
    out = model.score(df).select("score", "pred").toPandas()
    assert ((out["score"] >= 0) & (out["score"] <= 1)).all()
    imp = model.importances()
    assert sum(imp.values()) == pytest.approx(1.0)
    assert max(imp, key=imp.get) == "a"


def test_smote_balances_and_interpolates(spark):
    from covertlens.detectors.smote import smote

    df = transform(synthetic(spark), fit_params(synthetic(spark), COLS, None), COLS, fit_group=ALL)
    out = smote(df.select("record_id", *COLS, "y"), COLS).toPandas()
    counts = out.groupby("y").size()
    assert counts.iloc[0] == counts.iloc[1]
    assert out.loc[~out["synthetic"], "record_id"].notna().all()
    assert out.loc[out["synthetic"], "record_id"].isna().all()
    real = df.select("record_id").count()
    assert (~out["synthetic"]).sum() == real


def test_nearest_neighbours_exact(spark):
    from covertlens.detectors.smote import nearest_neighbours

    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=(900, 3)), rng.integers(0, 6, (600, 3)), np.full((300, 3), 2.0), [[90.0, 0, 0]]])
    at, copies = np.unique(x, axis=0, return_counts=True)
    vectors = spark.createDataFrame([(v.tolist(), int(n), int(k % 7 > 0)) for k, (v, n) in enumerate(zip(at, copies, strict=True))],
                                    "at array<double>, copies long, made long")
    found = nearest_neighbours(vectors, 5, leaf_rows=64).collect()
    assert {tuple(r.at) for r in found} == {tuple(v) for k, v in enumerate(at) if k % 7}
    for r in found:
        want = np.sort(np.sqrt(((x - np.array(r.at)) ** 2).sum(axis=1)))[1:6]
        assert np.allclose([n[0] for n in r.near], want)
        assert np.allclose([np.linalg.norm(np.subtract(n[1:], r.at)) for n in r.near], want)


def test_smote_with_a_vector_that_most_rows_share(spark):
    from covertlens.detectors.smote import smote

    rows = [(i, *((1.0, 2.0, 3.0) if i < 30 else (float(i), 0.0, 0.0)), int(i < 40)) for i in range(140)]
    schema = "record_id long, a double, b double, c double, y int"
    out = smote(spark.createDataFrame(rows, schema), COLS).toPandas()
    made = out[out["synthetic"]]
    assert len(made) == 60 and (made["y"] == 1).all()
    shared = (made[COLS] == [1.0, 2.0, 3.0]).all(axis=1).sum()
    assert shared in (44, 45, 46)  # its 30 of 40 rows have only each other as neighbours
    with pytest.raises(ValueError):
        smote(spark.createDataFrame([*rows, (999, float("inf"), 0.0, 0.0, 1)], schema), COLS)


def test_smote_needs_six_minority_rows(spark):
    from covertlens.detectors.smote import smote

    df = spark.createDataFrame([(i, float(i), 0.0, 0.0, int(i < 3)) for i in range(20)],
                               "record_id long, a double, b double, c double, y int")
    with pytest.raises(ValueError):
        smote(df, COLS)


def test_space_tree_keeps_few_copies_of_its_sample():
    from covertlens.detectors.smote import SpaceTree

    x = np.random.default_rng(3).random((40_000, 8))
    tracemalloc.start()
    SpaceTree(x, 64)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 5 * x.nbytes
