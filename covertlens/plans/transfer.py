"""Cross-source transfer: does a detector trained on one telemetry source work on the other?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.operators.metrics import confusion_metrics, majority_baseline_f1, ranking_metrics
from covertlens.plans.evaluation import METRICS
from covertlens.sources.scores import labelled_scores

CELL_COLUMNS = ["model", "train_dataset", "test_dataset", "method", "f1", "precision", "recall", "fpr",
                "pr_auc", "roc_auc", "baseline_f1"]


def cell_metrics(scored: DataFrame, keys: list[str], cv: bool) -> DataFrame:
    """Metrics of one transfer-matrix cell per group.

    cv cells average each metric over folds (nulls skipped); transfer cells
    use all rows.  baseline_f1 is the test rows' majority-class F1.
    """
    k = [*keys, "fold"] if cv else keys
    conf = confusion_metrics(scored, k)
    rank = ranking_metrics(scored, k).select(*k, "pr_auc", "roc_auc")
    per = conf.join(rank, k, "left")
    if cv:
        per = per.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in METRICS])
    base = scored.groupBy(*keys).agg(majority_baseline_f1(F.avg("y")).alias("baseline_f1"))
    return per.join(base, keys)


def transfer_cell_metrics(spark: SparkSession, data_dir: str, model: str = "boosted") -> DataFrame:
    """The boosted detector's 2×2 matrix from stored scores of in-domain (cv) and cross-trained runs."""
    scored = labelled_scores(spark, data_dir).where(F.col("model") == model)
    cv = cell_metrics(scored.where(F.col("n_folds").isNotNull() & F.col("fold").isNotNull()),
                      ["model", "trained_dataset", "scored_dataset"], cv=True).withColumn("method", F.lit("cv"))
    tr = cell_metrics(scored.where(F.col("n_folds").isNull()), ["model", "trained_dataset", "scored_dataset"],
                      cv=False).withColumn("method", F.lit("transfer"))
    cells = cv.unionByName(tr, allowMissingColumns=True)
    return cells.select("model", F.col("trained_dataset").alias("train_dataset"),
                        F.col("scored_dataset").alias("test_dataset"), "method",
                        *[F.col(m) for m in ["f1", "precision", "recall", "fpr", "pr_auc", "roc_auc"]],
                        "baseline_f1")
