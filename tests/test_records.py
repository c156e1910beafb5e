"""Named records, the tuned cascade that saves one, and reuse of stored transfer cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from covertlens.plans import detection
from covertlens.plans.ingest import eda_summary


def test_transfer_cells_are_fitted_once(spark, small_dir, monkeypatch):
    fits = []
    fitted = detection.fit_transfer
    monkeypatch.setattr(detection, "fit_transfer", lambda *a: fits.append(a[2]) or fitted(*a))
    first = detection._transfer_cells(spark, small_dir, "reconstruction", detection.SHARED_COLUMNS, "shared").collect()
    ablation = detection.transfer_ablation(spark, small_dir, ["reconstruction"]).collect()
    assert sorted(map(len, fits)) == [3, 3, 7, 7]
    assert {r["test_dataset"]: r["f1"] for r in first} == {r["test_dataset"]: r["f1_shared"] for r in ablation}


def test_summary_lists_dropped_columns(spark, small_dir):
    found = {r.dataset: r for r in eda_summary(spark, small_dir).collect()}
    assert found["lexical"].dropped_columns == ["labels_average", "longest_word", "lower", "sld", "subdomain", "timestamp"]
    assert found["flow"].n_features == 11 and len(found["flow"].dropped_columns) == 23 and found["lexical"].null_f4 is None
