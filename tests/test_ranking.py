"""Seeded ranks, exact-count samples, folds and hold-out splits."""

from __future__ import annotations

import warnings

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from covertlens.operators.ranking import (bounded_slices, class_rank, exact_sample, half_even_count, holdout_quotas,
                                          holdout_split, order_key, stratified_folds)


def frame(spark, n=5000, classes=3):
    return spark.createDataFrame([(i, i % classes) for i in range(n)], "record_id long, c int")


def test_bucketed_rank_equals_global_row_number(spark):
    df = frame(spark)
    ours = class_rank(df, ["c"], 42).select("record_id", "_rank")
    w = Window.partitionBy("c").orderBy(order_key(42, "record_id"), "record_id")
    ref = df.select("record_id", F.row_number().over(w).alias("_ref"))
    bad = ours.join(ref, "record_id").where(F.col("_rank") != F.col("_ref")).count()
    assert bad == 0


def test_exact_sample_counts_and_determinism(spark):
    df = frame(spark)
    targets = spark.createDataFrame([(0, 10), (1, 1667), (2, 0)], "c int, _target long")
    a = exact_sample(df, ["c"], targets, 42)
    counts = {r["c"]: r["count"] for r in a.groupBy("c").count().collect()}
    assert counts == {0: 10, 1: 1667}
    b = exact_sample(df, ["c"], targets, 42)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.select("record_id").distinct().count() == a.count()


def test_half_even_rounding():
    # counts of the published framing: x.5 rounds to the even neighbour
    assert half_even_count(0.25, 251670) == 62918
    assert half_even_count(0.25, 462858) == 115714
    assert half_even_count(0.25, 10) == 2


def test_folds_balanced_within_class(spark):
    df = frame(spark, 1003, 2).withColumnRenamed("c", "y")
    folds = stratified_folds(df, "y", 5, 42)
    sizes = folds.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        s = [r["count"] for r in sizes if r["y"] == y]
        assert len(s) == 5 and max(s) - min(s) <= 1


def test_fold_count_falls_back_with_warning(spark):
    df = spark.createDataFrame([(i, 0) for i in range(10)] + [(10, 1), (11, 1)], "record_id long, y int")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        folds = stratified_folds(df, "y", 5, 42)
    assert any("folds" in str(w.message) for w in caught)
    assert {r["fold"] for r in folds.collect()} == {0, 1}


def test_holdout_exact_size(spark):
    df = frame(spark, 39614, 2).withColumnRenamed("c", "y")
    split = holdout_split(df, "y", 0.2, 42)
    assert split.where("is_test").count() == 7923
    quotas = holdout_quotas({0: 19807, 1: 19807}, 0.2)
    assert sum(quotas.values()) == 7923
    assert all(abs(q - 0.2 * 19807) <= 1 for q in quotas.values())


def test_every_slice_has_a_partition_of_its_own(spark):
    dealt, slices = bounded_slices(frame(spark), "c", 500, 16, 42)
    places = dealt.select("slice", F.spark_partition_id().alias("at")).groupBy("slice", "at").count().collect()
    assert slices == 10
    assert sorted(r["at"] for r in places) == sorted(r["slice"] for r in places) == list(range(10))
    assert sum(r["count"] for r in places) == 5000
