"""Cross-validation harness: leakage-safe folds, concurrent fold fits, scored folds on disk.

Folds are independent Spark jobs, so they are submitted from a small driver
thread pool; Spark schedules their tasks side by side.  Every fold's scored
held-out rows are written as Parquet under the shared work folder, which
cuts lineage (a lost executor never replays a 400-tree fit) and lets every
metric be computed from one table.
"""

from __future__ import annotations

import concurrent.futures as cf
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.detectors.prep import ALL, fit_params, transform
from covertlens.operators.metrics import confusion_metrics, ranking_metrics
from covertlens.schema import SHARED_COLUMNS, UNIFIED_COLUMNS
from covertlens.session import new_output_path
from covertlens.sources.flows import flow_feature_frame
from covertlens.sources.lexical import lexical_frame
from covertlens.sources.scores import distinct_scores

# Cross-validated reference runs whose stored folds define the evaluation rows.
CV_RUNS = {"lexical": 4101, "flow": 4201}
DATASET_COLUMNS = {"lexical": SHARED_COLUMNS, "flow": UNIFIED_COLUMNS}
PARALLELISM_KEY = "spark.covertlens.fitParallelism"


def parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get(PARALLELISM_KEY, "8"))


def parallel_map(spark: SparkSession, fn: Callable, items: list) -> list:
    """Run ``fn`` over ``items`` from a driver thread pool (independent Spark jobs)."""
    workers = max(1, min(parallelism(spark), len(items)))
    if workers == 1:
        return [fn(x) for x in items]
    with cf.ThreadPoolExecutor(workers) as pool:
        return list(pool.map(fn, items))


def dataset_rows(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """(record_id, 11 unified features, y) of a dataset's labelled frame."""
    if dataset == "lexical":
        return lexical_frame(spark, data_dir).select("record_id", *UNIFIED_COLUMNS, "y")
    if dataset == "flow":
        return flow_feature_frame(spark, data_dir, "full")
    raise ValueError(f"unknown dataset {dataset!r}")


def cv_frame(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """The reference run's records with their stored fold: record_id, fold, 11 features, y."""
    folds = distinct_scores(spark, data_dir, [CV_RUNS[dataset]]).where(F.col("fold").isNotNull()).select(
        "record_id", "fold")
    return folds.join(dataset_rows(spark, data_dir, dataset), "record_id")


def cross_validate(frame: DataFrame, cols: list[str], make_detector: Callable[[int], object],
                   name: str, after_fit: Callable | None = None) -> tuple[DataFrame, dict]:
    """Fit preprocessing + detector per fold on the other folds; score the held-out fold.

    Returns the scored held-out rows (record_id, fold, y, score, pred) read back
    from Parquet, and the per-fold values returned by ``after_fit(fold, model,
    train)`` when given.
    """
    spark = frame.sparkSession
    frame = frame.select("record_id", "fold", *cols, "y")
    params = fit_params(frame, cols, "fold")
    folds = sorted(params)
    extras: dict = {}

    def one(f: int) -> str:
        train = transform(frame.where(F.col("fold") != f), params, cols, fit_group=f)
        test = transform(frame.where(F.col("fold") == f), params, cols, fit_group=f)
        model = make_detector(f).fit(train, cols)
        if after_fit is not None:
            extras[f] = after_fit(f, model, train)
        path = new_output_path(spark, f"{name}-fold{f}")
        model.score(test).select("record_id", "fold", "y", "score", "pred").write.parquet(path)
        return path

    paths = parallel_map(spark, one, folds)
    return spark.read.parquet(*paths), extras


def fit_transfer(source: DataFrame, target: DataFrame, cols: list[str], detector) -> DataFrame:
    """Fit preprocessing and detector on all source rows; score all target rows."""
    params = fit_params(source.select(*cols), cols, None)
    train = transform(source.select("record_id", *cols, "y"), params, cols, fit_group=ALL)
    test = transform(target.select("record_id", *cols, "y"), params, cols, fit_group=ALL)
    model = detector.fit(train, cols)
    spark = source.sparkSession
    path = new_output_path(spark, f"{getattr(detector, 'name', 'model')}-transfer")
    model.score(test).select("record_id", "y", "score", "pred").write.parquet(path)
    return spark.read.parquet(path)


FOLD_COLUMNS = ["fold", "n_rows", "n_positive", "tn", "fp", "fn", "tp", "precision", "recall", "f1", "fpr",
                "pr_auc", "roc_auc"]


def fold_metric_table(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per fold: n_rows, n_positive, confusion counts, rates, pr_auc, roc_auc."""
    k = [*(keys or []), "fold"]
    conf = confusion_metrics(scored, k)
    rank = ranking_metrics(scored, k).select(*k, "pr_auc", "roc_auc")
    sizes = scored.groupBy(*k).agg(F.count(F.lit(1)).cast("long").alias("n_rows"),
                                   F.sum("y").cast("long").alias("n_positive"))
    return sizes.join(conf, k).join(rank, k, "left").select(*(keys or []), *FOLD_COLUMNS)


def write_experiment(spark: SparkSession, name: str, per_fold: DataFrame, keys: list[str]) -> str:
    """One JSON record per experiment (keys): per-fold metrics plus their mean and spread."""
    metrics = ["precision", "recall", "f1", "fpr", "pr_auc", "roc_auc"]
    rec = per_fold.groupBy(*keys).agg(
        F.lit(name).alias("experiment"),
        F.sort_array(F.collect_list(F.struct(*FOLD_COLUMNS))).alias("per_fold"),
        *[F.avg(m).alias(f"mean_{m}") for m in metrics], *[F.stddev_pop(m).alias(f"std_{m}") for m in metrics])
    path = new_output_path(spark, f"{name}-experiment")
    rec.write.json(path)
    return path
