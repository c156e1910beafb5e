"""Detector jobs: leakage-safe cross-validation, sensitivity sweeps, importance,
transfer between sources, the hold-out cascade and the leakage demonstration."""

from __future__ import annotations

import json
import time
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.detectors.attribution import explain
from covertlens.detectors.boosted import BoostedDetector
from covertlens.detectors.cv import (DATASET_COLUMNS, cross_validate, cv_frame, dataset_rows, fit_transfer,
                                     fold_metric_table, parallel_map, write_experiment)
from covertlens.detectors.isolation import IsolationForestDetector
from covertlens.detectors.prep import ALL, fit_params, params_rows, transform
from covertlens.detectors.reconstruction import ReconstructionDetector
from covertlens.operators.metrics import confusion_metrics, majority_baseline_f1, ranking_metrics
from covertlens.operators.ranking import holdout_split as _holdout
from covertlens.plans.audits import class_ratio
from covertlens.plans.cascade import funnel, route
from covertlens.schema import SHARED_COLUMNS, UNIFIED_COLUMNS, VOLUME_COLUMNS
from covertlens.session import new_output_path, stored
from covertlens.sources.lexical import lexical_frame

DATASETS = ["lexical", "flow"]
MODELS = ["boosted", "isolation", "neural", "reconstruction"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- fold preprocessing ---------------------------------------------------------------------------


def fold_preprocessing_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, fold and feature: training-row median, mean, population std and divisor."""
    rows = []
    for ds in DATASETS:
        cols = DATASET_COLUMNS[ds]
        params = fit_params(cv_frame(spark, data_dir, ds), cols, "fold")
        rows += [(ds, *r) for r in params_rows(params, cols)]
    return spark.createDataFrame(
        rows, "dataset string, fold int, feature string, median double, mean double, std double, divisor double")


def fold_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held-out row imputed and standardised with its own fold's training parameters."""
    parts = []
    for ds in DATASETS:
        frame = cv_frame(spark, data_dir, ds)
        params = fit_params(frame, UNIFIED_COLUMNS, "fold")
        z = transform(frame, params, UNIFIED_COLUMNS, group="fold")
        parts.append(z.select(F.lit(ds).alias("dataset"), "record_id", "fold",
                              *[F.col(c).alias(f"z_{i + 1}") for i, c in enumerate(UNIFIED_COLUMNS)]))
    return _union(parts)


# --- detector factory ------------------------------------------------------------------------------


def make_detector(name: str, frame: DataFrame | None = None, **overrides):
    """Detector by name with its default settings; an unknown name fails."""
    if name == "boosted":
        weight = class_ratio(frame)[2] if frame is not None else 1.0
        return BoostedDetector(pos_weight=weight, **overrides)
    if name == "isolation":
        return IsolationForestDetector(**overrides)
    if name == "reconstruction":
        return ReconstructionDetector(**overrides)
    if name == "neural":
        from covertlens.detectors.neural import NeuralDetector

        return NeuralDetector(**overrides)
    raise ValueError(f"unknown model {name!r}; expected one of {MODELS}")


def _cv_job(spark: SparkSession, data_dir: str, model: str, experiment: str,
            cols_for: Callable[[str], list[str]] = lambda ds: DATASET_COLUMNS[ds], **overrides) -> DataFrame:
    def one(ds: str) -> DataFrame:
        frame = cv_frame(spark, data_dir, ds).cache()
        cols = cols_for(ds)
        det = make_detector(model, frame, **overrides)
        scored, _ = cross_validate(frame, cols, lambda f: det, f"{experiment}-{ds}")
        per = fold_metric_table(scored).withColumn("dataset", F.lit(ds))
        frame.unpersist()
        return per

    per_fold = _union(parallel_map(spark, one, DATASETS))
    path = new_output_path(spark, f"{experiment}-folds")
    per_fold.write.parquet(path)
    out = spark.read.parquet(path)
    write_experiment(spark, experiment, out, ["dataset"])
    return out.select("dataset", *[c for c in out.columns if c != "dataset"])


def boosted_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated boosted detector on both datasets, metrics per fold."""
    return _cv_job(spark, data_dir, "boosted", "boosted_cv")


def isolation_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated isolation forest (labels unused), metrics per fold."""
    return _cv_job(spark, data_dir, "isolation", "isolation_cv")


def reconstruction_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated reconstruction detector (benign-only fit), metrics per fold."""
    return _cv_job(spark, data_dir, "reconstruction", "reconstruction_cv")


def neural_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated neural detector with oversampling and early stopping."""
    return _cv_job(spark, data_dir, "neural", "neural_cv")


DEPTHS = [3, 6, 9, 12]


def boosted_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold f1 and fpr of the cross-validated boosted detector per tree depth."""
    frames = {ds: stored(cv_frame(spark, data_dir, ds), f"depth-rows-{ds}") for ds in DATASETS}

    def one(job: tuple[str, int]) -> tuple[str, int, float, float]:
        ds, depth = job
        det = make_detector("boosted", frames[ds], depth=depth)
        scored, _ = cross_validate(frames[ds], DATASET_COLUMNS[ds], lambda f: det, f"depth{depth}-{ds}")
        per = confusion_metrics(scored, ["fold"])
        row = per.agg(F.avg("f1").alias("f1"), F.avg("fpr").alias("fpr")).first()
        return ds, depth, float(row["f1"]), float(row["fpr"])

    rows = parallel_map(spark, one, [(ds, d) for ds in DATASETS for d in DEPTHS])
    return spark.createDataFrame(rows, "dataset string, max_depth int, f1 double, fpr double")


def boosted_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain share of every feature in the boosted detector fitted on each full dataset."""
    def one(ds: str):
        cols = DATASET_COLUMNS[ds]
        frame = dataset_rows(spark, data_dir, ds).select("record_id", *cols, "y").cache()
        params = fit_params(frame, cols, None)
        train = transform(frame, params, cols, fit_group=ALL)
        model = make_detector("boosted", frame).fit(train, cols)
        frame.unpersist()
        imp = model.importances()
        order = sorted(cols, key=lambda c: (-imp[c], cols.index(c)))
        return [(ds, c, imp[c], order.index(c) + 1) for c in cols]

    rows = [r for part in parallel_map(spark, one, DATASETS) for r in part]
    return spark.createDataFrame(rows, "dataset string, feature string, importance double, rank int")


def shap_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to every record's log-odds of attack, by a boosted detector fitted on each full dataset."""
    def one(ds: str) -> DataFrame:
        cols = DATASET_COLUMNS[ds]
        frame = stored(dataset_rows(spark, data_dir, ds).select("record_id", *cols, "y"), f"explained-{ds}")
        params = fit_params(frame, cols, None)
        model = make_detector("boosted", frame).fit(transform(frame, params, cols, fit_group=ALL), cols)
        kept = frame.select("record_id", F.array(*cols).alias("values"), *cols)
        explained = explain(model, transform(kept, params, cols, fit_group=ALL))
        log_odds = F.col("base_value") + F.aggregate("attributions", F.lit(0.0), lambda total, a: total + a)
        each = explained.select("record_id", "base_value", log_odds.alias("log_odds"), F.posexplode(
            F.arrays_zip("values", "attributions")).alias("at", "each"))
        return each.select(F.lit(ds).alias("dataset"), "record_id", F.array(*map(F.lit, cols))[F.col("at")].alias("feature"),
                           F.col("each.values").alias("value"), F.col("each.attributions").alias("attribution"), "base_value",
                           "log_odds", (F.col("log_odds") >= 0).cast("int").alias("pred"))

    return _union(parallel_map(spark, one, DATASETS))


CONTAMINATIONS = [0.05, 0.1, 0.2, 0.3]


def sweep_contaminations(frame: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Mean fold recall, f1 and fpr of the isolation forest on ``frame`` per contamination setting."""
    def thresholds(f, model, train):
        return model.quantile_thresholds(train, [1.0 - c for c in CONTAMINATIONS])

    det = make_detector("isolation")
    scored, extras = cross_validate(frame, cols, lambda f: det, name, after_fit=thresholds)
    thr = frame.sparkSession.createDataFrame([(int(f), float(c), float(t)) for f, ts in extras.items()
                                              for c, t in zip(CONTAMINATIONS, ts)], "fold int, contamination double, thr double")
    preds = scored.join(F.broadcast(thr), "fold").withColumn("pred", (F.col("score") > F.col("thr")).cast("int"))
    per = confusion_metrics(preds, ["contamination", "fold"])
    return per.groupBy("contamination").agg(F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), F.avg("fpr").alias("fpr"))


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fold recall, f1 and fpr of the isolation forest per contamination setting.

    The forest does not depend on the contamination, so it is fitted once per
    fold; each setting only moves the threshold to the (1−c) quantile of the
    training scores.
    """
    def one(ds: str) -> DataFrame:
        frame = cv_frame(spark, data_dir, ds).cache()
        swept = sweep_contaminations(frame, DATASET_COLUMNS[ds], f"contamination-{ds}")
        frame.unpersist()
        return swept.withColumn("dataset", F.lit(ds))

    out = _union(parallel_map(spark, one, DATASETS))
    return out.select("dataset", "contamination", "recall", "f1", "fpr")


# --- transfer ----------------------------------------------------------------------------------------

_CELLS: dict[tuple, str] = {}  # where this application's transfer cells are stored


def _transfer_cells(spark: SparkSession, data_dir: str, model: str, cols: list[str], tag: str) -> DataFrame:
    """Transfer cells (lexical→flow, flow→lexical) of one model on ``cols``.

    Fitted once per application and folder of tables, then read from where they are stored.
    """
    key = (spark.sparkContext.applicationId, data_dir, model, tag)
    if key in _CELLS:
        return spark.read.parquet(_CELLS[key])
    frames = {ds: cv_frame(spark, data_dir, ds).cache() for ds in DATASETS}

    def one(direction):
        src, dst = direction
        det = make_detector(model, frames[src])
        scored = fit_transfer(frames[src], frames[dst], cols, det)
        return _cell(scored, False, model, src, dst, "transfer")

    cells = _union(parallel_map(spark, one, [("lexical", "flow"), ("flow", "lexical")]))
    path = new_output_path(spark, f"transfer-{model}-{tag}")
    cells.write.parquet(path)
    _CELLS[key] = path
    for f in frames.values():
        f.unpersist()
    return spark.read.parquet(path)


def join_one(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join two one-row frames side by side (on a constant key, never a cross product)."""
    return a.withColumn("_one", F.lit(1)).join(b.withColumn("_one", F.lit(1)), "_one").drop("_one")


def _cell(scored: DataFrame, by_fold: bool, model: str, src: str, dst: str, method: str) -> DataFrame:
    """One matrix cell: fold means (cv) or all-row metrics (transfer), plus the test baseline."""
    k = ["fold"] if by_fold else ["_all"]
    s = scored if by_fold else scored.withColumn("_all", F.lit(0))
    metrics = ["f1", "precision", "recall", "fpr", "pr_auc", "roc_auc"]
    per = confusion_metrics(s, k).join(ranking_metrics(s, k).select(*k, "pr_auc", "roc_auc"), k, "left")
    cell = per.agg(*[F.avg(m).alias(m) for m in metrics])
    base = s.agg(majority_baseline_f1(F.avg("y")).alias("baseline_f1"))
    return join_one(cell, base).select(
        F.lit(model).alias("model"), F.lit(src).alias("train_dataset"), F.lit(dst).alias("test_dataset"),
        F.lit(method).alias("method"), *metrics, "baseline_f1")


def transfer_matrix(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """2×2 in-domain (cv) / cross-source (transfer) matrix per detector on the 7 shared columns."""
    parts = []
    for model in models or MODELS:
        if model not in MODELS:
            raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")

        def cv_cell(ds: str, model=model) -> DataFrame:
            frame = cv_frame(spark, data_dir, ds).cache()
            det = make_detector(model, frame)
            scored, _ = cross_validate(frame, SHARED_COLUMNS, lambda f: det, f"matrix-{model}-{ds}")
            cell = _cell(scored, True, model, ds, ds, "cv")
            path = new_output_path(spark, f"matrix-{model}-{ds}")
            cell.write.parquet(path)
            frame.unpersist()
            return spark.read.parquet(path)

        parts += parallel_map(spark, cv_cell, DATASETS)
        parts.append(_transfer_cells(spark, data_dir, model, SHARED_COLUMNS, "shared"))
    return _union(parts)


def transfer_ablation(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Transfer F1 on the three volume columns against the shared-column cells."""
    parts = []
    for model in models or MODELS:
        shared = _transfer_cells(spark, data_dir, model, SHARED_COLUMNS, "shared").select(
            "model", "train_dataset", "test_dataset", F.col("f1").alias("f1_shared"))
        volume = _transfer_cells(spark, data_dir, model, VOLUME_COLUMNS, "volume").select(
            "model", "train_dataset", "test_dataset", F.col("f1").alias("f1_volume"))
        parts.append(shared.join(volume, ["model", "train_dataset", "test_dataset"]))
    out = _union(parts)
    return out.select("model", "train_dataset", "test_dataset", "f1_shared", "f1_volume",
                      (F.col("f1_volume") - F.col("f1_shared")).alias("delta"),
                      (F.col("f1_volume") > F.col("f1_shared")).alias("improved"))


# --- hold-out cascade --------------------------------------------------------------------------------


def cascade_run(spark: SparkSession, data_dir: str, test_frac: float = 0.2, seed: int = 42,
                contamination: float = 0.2, out_path: str | None = None) -> DataFrame:
    """Fit the three stages on a stratified hold-out split and route the test rows.

    Stage 2 and 3 score only stage-1 survivors (an explicit filter: Catalyst
    cannot push a filter below a Python scoring step).  Written as one JSON
    record with per-stage wall-clock timings.
    """
    cols = SHARED_COLUMNS
    frame = lexical_frame(spark, data_dir).select("record_id", *cols, "y")
    split = _holdout(frame, "y", test_frac, seed)
    path = new_output_path(spark, "cascade-split")
    split.write.parquet(path)
    split = spark.read.parquet(path)
    train_raw = split.where(~F.col("is_test")).drop("is_test").cache()
    test_raw = split.where(F.col("is_test")).drop("is_test")
    params = fit_params(train_raw, cols, None)
    train = transform(train_raw, params, cols, fit_group=ALL).cache()
    test = transform(test_raw, params, cols, fit_group=ALL)
    timings = {}

    def timed(name, fn):
        t = time.time()
        out = fn()
        timings[name] = round(time.time() - t, 3)
        return out

    def fit_stage(name):
        if name == "isolation":
            return timed("isolation_fit", lambda: make_detector("isolation", contamination=contamination).fit(train, cols))
        if name == "boosted":
            return timed("boosted_fit", lambda: make_detector("boosted", train_raw).fit(train, cols))
        return timed("reconstruction_fit", lambda: make_detector("reconstruction").fit(train, cols))

    iso, gbt, rec = parallel_map(spark, fit_stage, ["isolation", "boosted", "reconstruction"])
    stage1_path = new_output_path(spark, "cascade-stage1")
    timed("isolation_score", lambda: iso.score(test).select("record_id", *cols, "y", F.col("pred").alias("iso_pred"))
          .write.parquet(stage1_path))
    stage1 = spark.read.parquet(stage1_path)
    survivors = stage1.where(F.col("iso_pred") == 1)
    s2 = gbt.score(survivors).select("record_id", *cols, "y", "iso_pred", F.col("score").alias("p"),
                                     F.col("pred").alias("gbt_pred"))
    s3 = rec.score(s2).select("record_id", "y", "iso_pred", "p", "gbt_pred", F.col("pred").alias("rec_pred"))
    stage23_path = new_output_path(spark, "cascade-stage23")
    timed("survivor_score", lambda: s3.write.parquet(stage23_path))
    s3 = spark.read.parquet(stage23_path)
    discarded = stage1.where(F.col("iso_pred") != 1).select(
        "record_id", "y", "iso_pred", F.lit(0.0).alias("p"), F.lit(0).alias("gbt_pred"), F.lit(0).alias("rec_pred"))
    both = s3.unionByName(discarded)
    routed = route(both, F.col("iso_pred") == 1, F.col("p"), F.col("gbt_pred"), F.col("rec_pred"))
    f = funnel(routed).select("rows_in", "discarded", "passed", "confident", "escalated")
    m = confusion_metrics(routed.withColumn("_k", F.lit(0)), ["_k"], "y", "final_pred").select("f1", "recall", "fpr")
    result = join_one(f, m)
    out = out_path or new_output_path(spark, "cascade_run")
    result.withColumn("timings", F.lit(json.dumps(timings))).coalesce(1).write.json(out)
    train.unpersist()
    train_raw.unpersist()
    return spark.read.schema(result.schema.add("timings", "string")).json(out).drop("timings")


# --- leakage demonstration ---------------------------------------------------------------------------


def leakage_demonstration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated boosted F1 with and without an encoded second-level-name feature."""
    from covertlens.plans.identifiers import lexical_sld_rows, sld_codes

    names = lexical_sld_rows(spark, data_dir).select("record_id", "value")
    codes = sld_codes(names, "value")
    coded = names.join(codes, names["value"] == codes["_v"], "left").select(
        "record_id", F.coalesce(F.col("_code"), F.lit(-1)).cast("double").alias("sld_code"))
    frame = cv_frame(spark, data_dir, "lexical").join(coded, "record_id").cache()
    with_cols = [*SHARED_COLUMNS, "sld_code"]

    def variant(v: str):
        cols = with_cols if v == "with" else SHARED_COLUMNS
        det = make_detector("boosted", frame)
        scored, _ = cross_validate(frame.select("record_id", "fold", *cols, "y"), cols, lambda f: det,
                                   f"leakage-{v}")
        f1 = confusion_metrics(scored, ["fold"]).agg(F.avg("f1")).first()[0]
        return v, float(f1)

    def full():
        params = fit_params(frame.select(*with_cols), with_cols, None)
        train = transform(frame.select("record_id", *with_cols, "y"), params, with_cols, fit_group=ALL)
        return make_detector("boosted", frame).fit(train, with_cols).importances()["sld_code"]

    results = parallel_map(spark, lambda job: job(), [lambda: variant("without"), lambda: variant("with"), full])
    imp = results[2]
    frame.unpersist()
    rows = [("without", results[0][1], None), ("with", results[1][1], float(imp))]
    return spark.createDataFrame(rows, "variant string, mean_f1 double, sld_importance double")


# --- oversampling and training history -----------------------------------------------------------------


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and fold: standardised training rows plus synthetic minority rows (test rows untouched)."""
    from covertlens.detectors.smote import smote

    def one(job):
        ds, f, frame, params = job
        cols = DATASET_COLUMNS[ds]
        train = transform(frame.where(F.col("fold") != f), params, cols, fit_group=f)
        out = smote(train.select("record_id", *cols, "y"), cols)
        z = [F.col(c).alias(f"z_{i + 1}") if c in cols else F.lit(0.0).alias(f"z_{i + 1}")
             for i, c in enumerate(UNIFIED_COLUMNS)]
        path = new_output_path(spark, f"smote-{ds}-{f}")
        out.select(F.lit(ds).alias("dataset"), F.lit(int(f)).alias("fold"), "record_id", "y", "synthetic", *z) \
            .write.parquet(path)
        return path

    jobs = []
    for ds in DATASETS:
        frame = cv_frame(spark, data_dir, ds).cache()
        params = fit_params(frame, DATASET_COLUMNS[ds], "fold")
        jobs += [(ds, f, frame, params) for f in sorted(params)]
    paths = parallel_map(spark, one, jobs)
    return spark.read.parquet(*paths)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learning curves per epoch, from one full-data fit per dataset.

    neural: average precision on held-back rows; reconstruction: error on the benign training rows.
    Output: model, dataset, step, metric, value.
    """
    def one(job: tuple[str, str]) -> list[tuple]:
        ds, model = job
        cols = DATASET_COLUMNS[ds]
        frame = stored(dataset_rows(spark, data_dir, ds).select("record_id", *cols, "y"), "history-rows")
        train = transform(frame, fit_params(frame, cols, None), cols, fit_group=ALL)
        metric = {"neural": "val_pr_auc", "reconstruction": "train_mse"}[model]
        return [(model, ds, epoch, metric, value) for epoch, value in make_detector(model).fit(train, cols).history]

    rows = [r for part in parallel_map(spark, one, [(ds, m) for ds in DATASETS for m in ("neural", "reconstruction")]) for r in part]
    return spark.createDataFrame(rows, "model string, dataset string, step int, metric string, value double")
