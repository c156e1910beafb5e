"""The boosted detector on rows whose class follows a known rule."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from covertlens.detectors.boosted import BoostedDetector
from covertlens.detectors.prep import ALL, fit_params, transform


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)  # neither feature tells the class alone
    frame = pd.DataFrame({"record_id": range(3000), "a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "y": y})
    return spark.createDataFrame(frame)


def _accuracy(model, frame) -> float:
    return frame.sparkSession.createDataFrame(model.score(frame).toPandas()).selectExpr("avg(int(pred = y))").first()[0]


def test_held_out_rows_follow_the_rule(rows):
    train, test = rows.filter("record_id < 2000"), rows.filter("record_id >= 2000")
    model = BoostedDetector(trees=60, learning_rate=0.2, depth=4).fit(train, ["a", "b", "c"])
    assert _accuracy(model, test) > 0.93
    shares = model.importances()
    assert sum(shares.values()) == pytest.approx(1.0) and shares["c"] < min(shares["a"], shares["b"])
    again = BoostedDetector(trees=60, learning_rate=0.2, depth=4).fit(train.repartition(7), ["a", "b", "c"])
    assert again.nodes.equals(model.nodes)


def test_larger_frames_are_sampled_to_the_bound(rows):
    model = BoostedDetector(trees=40, learning_rate=0.2, depth=4, fit_rows=1000).fit(rows, ["a", "b", "c"])
    assert _accuracy(model, rows) > 0.85


def test_an_infinite_value_counts_as_missing(spark):
    values = [(k, float(k), 1) for k in range(9)] + [(9, float("inf"), 1), (10, float("-inf"), 1), (11, float("nan"), 1), (12, None, 1)]
    frame = spark.createDataFrame(values, "record_id long, a double, y int")
    params = fit_params(frame, ["a"], None)
    assert params[ALL]["a"].median == 4.0 and params[ALL]["a"].mean == pytest.approx(4.0)
    z = {r.record_id: r.a for r in transform(frame, params, ["a"], fit_group=ALL).collect()}
    assert z[4] == z[9] == z[10] == z[11] == z[12] == pytest.approx(0.0) and np.isfinite(list(z.values())).all()
