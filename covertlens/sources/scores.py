"""Stored detector scores joined to their run description and true labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covertlens.sources.flows import flow_labels
from covertlens.sources.lexical import lexical_labels

DETECTOR_SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("pred", T.IntegerType()),
])

SCORE_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("scored_dataset", T.StringType()),
    T.StructField("trained_dataset", T.StringType()),
    T.StructField("column_mode", T.StringType()),
    T.StructField("framing", T.StringType()),
    T.StructField("n_folds", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("decision_rule", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
])


def read_score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCORE_RUNS_SCHEMA).parquet(f"{data_dir}/score_runs.parquet")


def read_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stored scores; retried writes repeat rows exactly."""
    return spark.read.schema(DETECTOR_SCORES_SCHEMA).parquet(f"{data_dir}/detector_scores.parquet")


def distinct_scores(spark: SparkSession, data_dir: str, run_ids: list[int] | None = None) -> DataFrame:
    """One row per (run_id, record_id); the run filter reaches the Parquet scan."""
    df = read_detector_scores(spark, data_dir)
    if run_ids is not None:
        df = df.where(F.col("run_id").isin(*run_ids))
    return df.dropDuplicates(["run_id", "record_id"])


def record_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """(scored_dataset, record_id, y, attack_subclass) for both sources."""
    lex = lexical_labels(spark, data_dir).withColumn("scored_dataset", F.lit("lexical"))
    flow = (flow_labels(spark, data_dir)
            .withColumn("attack_subclass", F.lit(None).cast("string"))
            .withColumn("scored_dataset", F.lit("flow")))
    return lex.unionByName(flow)


def run_metadata(spark: SparkSession, data_dir: str) -> list:
    """The run table on the driver: one small row per scoring run (metadata, not data)."""
    return read_score_runs(spark, data_dir).orderBy("run_id").collect()


def labelled_scores(spark: SparkSession, data_dir: str, run_ids: list[int] | None = None,
                    dataset: str | None = None, cv_only: bool = False) -> DataFrame:
    """Stored scores with run description and true label.

    Columns: run_id, record_id, fold, score, pred, model, scored_dataset,
    trained_dataset, y, attack_subclass.  The run table is a small dimension
    (one row per scoring run) and is broadcast; the label join is a
    shuffle join on (scored_dataset, record_id), since both sides grow with
    the captures.
    """
    runs = read_score_runs(spark, data_dir).select(
        "run_id", "model", "scored_dataset", "trained_dataset", "n_folds")
    if dataset is not None:
        runs = runs.where(F.col("scored_dataset") == dataset)
    if cv_only:
        runs = runs.where(F.col("n_folds").isNotNull())
    if run_ids is not None:
        runs = runs.where(F.col("run_id").isin(*run_ids))
    scores = distinct_scores(spark, data_dir, run_ids)
    labels = record_labels(spark, data_dir)
    if dataset is not None:
        labels = labels.where(F.col("scored_dataset") == dataset)
    return (
        scores.join(F.broadcast(runs), "run_id")
        .join(labels, ["scored_dataset", "record_id"])
        .select("run_id", "record_id", "fold", "score", "pred", "model", "scored_dataset",
                "trained_dataset", "n_folds", "y", "attack_subclass")
    )
