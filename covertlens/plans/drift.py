"""Distribution shift of features from one capture day to the next, which shows when a detector goes stale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertlens.detectors.cv import DATASET_COLUMNS
from covertlens.functions.columns import capture_micros
from covertlens.operators.ordered import ordered_counts
from covertlens.session import stored
from covertlens.sources.flows import HARD_SOURCES, labelled_flows, read_doh_flows
from covertlens.sources.lexical import labelled_lexical, read_dns_queries

DAY_MICROS = 86_400_000_000


def capture_day(text: Column) -> Column:
    """Calendar day, in UTC, of a capture time as raw text."""
    return F.date_from_unix_date(F.floor(capture_micros(text, slashes=True) / DAY_MICROS).cast("int"))


def daily_drift(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov distance of every column between each ``day`` and the latest day before it.

    A value is counted once per day and then stands in two comparisons, with the day
    before and with the day after, so no rows are paired.
    """
    values = rows.filter("day IS NOT NULL").select("day", *[F.col(c).cast("double").alias(c) for c in cols]).unpivot("day", cols, "feature", "value")
    counts = stored(values.groupBy("day", "feature", "value").agg(F.count("*").alias("n")), "daily-values")
    in_order = Window.orderBy("day")  # one row a day
    days = counts.select("day").distinct().select("day", F.lag("day").over(in_order).alias("previous_day"), F.lead("day").over(in_order).alias("next_day"))
    sizes = counts.groupBy("day", "feature").agg(F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("n"))
    known = counts.filter("value IS NOT NULL").join(F.broadcast(days), "day")
    here = known.filter("previous_day IS NOT NULL").select("day", "feature", "value", F.col("n").alias("now"), F.lit(0).cast("long").alias("then"))
    there = known.filter("next_day IS NOT NULL").select(F.col("next_day").alias("day"), "feature", "value", F.lit(0).cast("long").alias("now"), F.col("n").alias("then"))
    both = here.unionByName(there).groupBy("day", "feature", "value").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    ordered = ordered_counts(both, ["day", "feature"], "value", ["now", "then"])
    share = [F.try_divide(F.col(f"{c}_below") + F.col(c), F.col(f"_all_{c}")) for c in ("now", "then")]
    gaps = ordered.groupBy("day", "feature").agg(F.max(F.abs(share[0] - share[1])).alias("d"))
    before = sizes.select(F.col("day").alias("previous_day"), "feature", F.col("n").alias("n_previous"))
    return (sizes.join(F.broadcast(days.filter("previous_day IS NOT NULL")), "day").join(before, ["previous_day", "feature"])
            .join(gaps, ["day", "feature"], "left").select("day", "feature", "previous_day", "n", "n_previous", "d"))


def drift_over_capture_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drift of both datasets' features."""
    frames = {"lexical": (labelled_lexical(read_dns_queries(spark, data_dir), keep=["timestamp"]), "timestamp"),
              "flow": (labelled_flows(read_doh_flows(spark, data_dir), HARD_SOURCES, [F.col("TimeStamp")], one_per_flow=True), "TimeStamp")}
    parts = [daily_drift(rows.withColumn("day", capture_day(F.col(time))), DATASET_COLUMNS[dataset]).select(F.lit(dataset).alias("dataset"), "*")
             for dataset, (rows, time) in frames.items()]
    return parts[0].unionByName(parts[1])
