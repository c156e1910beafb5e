"""DeLong's test and shifted thresholds against direct computations."""

from __future__ import annotations

import random
import statistics

import pytest
from covertlens.plans.stability import shifted_escalations


def test_shifted_thresholds_equal_recounting(spark):
    draw = random.Random(2)
    grid = [k / 100 for k in range(25, 80)] + [float("nan")]
    rows = [(draw.choice(grid), draw.choice(grid), draw.randint(0, 1), draw.randint(0, 1)) for _ in range(400)]
    frame = spark.createDataFrame(rows, "isolation_score double, boosted_score double, boosted_pred int, reconstruction_pred int")

    def escalated(cut, lower, upper):
        return {k for k, (i, b, p, q) in enumerate(rows) if i >= cut and (lower <= b <= upper or p != q)}

    base = escalated(0.62, 0.35, 0.65)
    found = shifted_escalations(frame, budget=len(base)).collect()
    assert len(found) == 1331
    for r in found:
        here = escalated(r.cut, r.lower, r.upper)
        assert (r.escalated, r.entered, r.left_out, r.within_budget) == (len(here), len(here - base), len(base - here), len(here) <= len(base))
        assert r.passed == sum(i >= r.cut for i, *_ in rows) and r.change == pytest.approx(len(here ^ base) / len(base))
