"""How much the cascade's escalations move when its thresholds shift slightly."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.plans.cascade import ESCALATION_BUDGET, STAGE_RUNS
from covertlens.sources.scores import distinct_scores

BASE = {"cut": 62, "lower": 35, "upper": 65}  # hundredths
SHIFTS = range(-5, 6)
SHIFTED = ("cut double, lower double, upper double, passed long, escalated long, entered long, left_out long, change double, "
           "within_budget boolean")


def shifted_escalations(stages: DataFrame, budget: int = ESCALATION_BUDGET) -> DataFrame:
    """Passed and escalated records for every combination of shifted thresholds.

    ``stages`` has a row per record: ``isolation_score``, ``boosted_score``, ``boosted_pred`` and ``reconstruction_pred``.
    What a record does under all combinations depends only on how many of each threshold's settings it meets, so records
    are counted once in these few cells (at most 12 x 12 x 12 x 2), from which every combination is read.
    """
    settings = {name: [(at + shift) / 100 for shift in SHIFTS] for name, at in BASE.items()}

    def met(name: str, score: str) -> Column:
        meets = (lambda t: F.col(score) <= t) if name == "upper" else (lambda t: F.col(score) >= t)
        return sum(((~F.isnan(score) & meets(t)).cast("int") for t in settings[name]), F.lit(0))

    cells = stages.groupBy(met("cut", "isolation_score").alias("cut"), met("lower", "boosted_score").alias("lower"), met("upper", "boosted_score").alias("upper"),
                           (F.col("boosted_pred") != F.col("reconstruction_pred")).alias("disputed")).count().collect()
    cut, lower, upper, disputed, n = np.array([tuple(map(int, r)) for r in cells], np.int64).reshape(-1, 5).T

    def outcome(i: int, j: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        passed = cut > i  # the settings rise, so a score meets the lowest cuts first
        return passed, passed & ((disputed == 1) | (lower > j) & (upper >= len(SHIFTS) - k))

    middle = len(SHIFTS) // 2
    before = outcome(middle, middle, middle)[1]
    at_base = int(n[before].sum())
    rows = []
    for i, j, k in product(range(len(SHIFTS)), repeat=3):
        passed, escalated = outcome(i, j, k)
        total, entered, left = (int(n[x].sum()) for x in (escalated, escalated & ~before, before & ~escalated))
        rows.append((settings["cut"][i], settings["lower"][j], settings["upper"][k], int(n[passed].sum()), total, entered, left,
                     (entered + left) / at_base if at_base else None, total <= budget))
    return stages.sparkSession.createDataFrame(rows, SHIFTED)


def cascade_threshold_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shifted thresholds of the cascade over the stored runs of its three stages."""
    scores = distinct_scores(spark, data_dir, list(STAGE_RUNS.values()))
    wide = scores.groupBy("record_id").agg(F.count("*").alias("stages"), *[
        F.max(F.when(F.col("run_id") == run, F.col(column))).alias(f"{stage}_{column}") for stage, run in STAGE_RUNS.items() for column in ("score", "pred")])
    return shifted_escalations(wide.filter(F.col("stages") == len(STAGE_RUNS)))
