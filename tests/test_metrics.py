"""Evaluation metrics on hand-computed cases."""

from __future__ import annotations

import pytest

from covertlens.operators.metrics import confusion_metrics, ranking_metrics, threshold_sweep


def scored(spark, y, score, pred=None):
    pred = pred or [int(s >= 0.5) for s in score]
    return spark.createDataFrame([(1, int(a), float(b), int(c)) for a, b, c in zip(y, score, pred)],
                                 "run_id long, y int, score double, pred int")


def test_confusion_and_rates(spark):
    cells = [(0, 0)] * 5 + [(0, 1)] * 2 + [(1, 0)] * 3 + [(1, 1)] * 6  # (y, pred)
    df = scored(spark, [y for y, _ in cells], [0.5] * len(cells), [p for _, p in cells])
    r = confusion_metrics(df, ["run_id"]).first()
    assert (r["tn"], r["fp"], r["fn"], r["tp"]) == (5, 2, 3, 6)
    assert (r["precision"], r["recall"], r["f1"], r["fpr"]) == pytest.approx((6 / 8, 6 / 9, 12 / 17, 2 / 7))


def test_rates_without_attacks_are_zero(spark):
    r = confusion_metrics(scored(spark, [0] * 3, [0.3] * 3), ["run_id"]).first()
    assert r["precision"] == r["recall"] == r["f1"] == r["fpr"] == 0.0


# Four attacks, then three benign records; two attacks tie with a benign record.
TIED_Y = [1, 1, 1, 1, 0, 0, 0]
TIED_SCORES = [0.88, 0.61, 0.61, 0.33, 0.61, 0.47, 0.12]


def test_areas_count_ties(spark):
    k = ranking_metrics(scored(spark, TIED_Y, TIED_SCORES), ["run_id"]).first()
    # Falling scores with attacks: 1 of 1, then 3 of 4, then 4 of 6 records are attacks.
    assert k["pr_auc"] == pytest.approx(1 / 4 * 1 + 2 / 4 * 3 / 4 + 1 / 4 * 4 / 6)
    # Benign records beaten by each attack, a tie counting half.
    assert k["roc_auc"] == pytest.approx((3 + 2.5 + 2.5 + 1) / 12)


def test_areas_need_both_classes(spark):
    k = ranking_metrics(scored(spark, [0, 0, 0], [0.2, 0.2, 0.9]), ["run_id"]).first()
    assert (k["n_positive"], k["n_negative"], k["pr_auc"], k["roc_auc"]) == (0, 3, None, None)


def test_threshold_sweep_includes_scores_at_the_threshold(spark):
    rows = {round(100 * r["threshold"]): r for r in threshold_sweep(scored(spark, TIED_Y, TIED_SCORES), ["run_id"]).collect()}
    assert sorted(rows) == list(range(5, 96))
    counts = {t: tuple(rows[t][c] for c in ("tn", "fp", "fn", "tp")) for t in (12, 13, 61, 62, 89)}
    assert counts == {12: (0, 3, 0, 4), 13: (1, 2, 0, 4), 61: (2, 1, 1, 3), 62: (3, 0, 3, 1), 89: (3, 0, 4, 0)}
