"""Daily drift on a table worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from covertlens.functions.columns import capture_micros
from covertlens.plans.drift import capture_day, daily_drift


def test_days_are_compared_with_the_latest_earlier_day(spark):
    day = [dt.date(2024, 3, k) for k in (1, 4, 5, 6)]
    rows = [(day[0], 1.0, None), (day[0], 2.0, 1.0), (day[1], 2.0, None), (day[1], 3.0, None), (day[1], float("inf"), None), (day[1], None, None),
            (day[2], 3.0, 2.0), (None, 9.0, 9.0)]
    found = {(r.day, r.feature): r for r in daily_drift(spark.createDataFrame(rows, "day date, a double, b double"), ["a", "b"]).collect()}
    assert len(found) == 4
    a = found[day[1], "a"]
    assert (a.previous_day, a.n, a.n_previous) == (day[0], 3, 2) and a.d == pytest.approx(2 / 3)  # at 2: one of three, two of two
    assert found[day[2], "a"].previous_day == day[1] and found[day[2], "a"].d == pytest.approx(1 / 3)
    assert (found[day[1], "b"].n, found[day[1], "b"].n_previous, found[day[1], "b"].d) == (0, 1, None)
    assert found[day[2], "b"].d is None


def test_times_are_utc_in_any_session_zone(spark):
    texts = ["2024-03-01 23:59:59.999999", "2024-03-01T23:59:59.5", "03/01/2024 23:30:00.000001", "1709337599.25", "", "soon", None, "9" * 40]
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = frame.select("k", capture_day(F.col("t")).alias("day"), capture_micros(F.col("t")).alias("at")).orderBy("k").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.day for r in found] == [dt.date(2024, 3, 1)] * 4 + [None] * 4
    assert [r["at"] for r in found] == [1709337599999999, 1709337599500000, None, 1709337599250000, None, None, None, None]
