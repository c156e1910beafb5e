"""Data-quality and class-balance audits over the raw and labelled frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covertlens.functions.columns import file_name
from covertlens.schema import FLOW_ONLY_COLUMNS, UNIFIED_COLUMNS
from covertlens.sources.flows import HARD_SOURCES, flow_feature_frame, labelled_flows, read_doh_flows
from covertlens.sources.lexical import lexical_frame, read_dns_queries


def _binary_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """lexical (one row per query) and flow (benign + malicious DoH, one per flow), with y."""
    return {
        "lexical": lexical_frame(spark, data_dir).select("record_id", "y"),
        "flow": flow_feature_frame(spark, data_dir, "full").select("record_id", "y"),
    }


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dataset and binary label with readable names."""
    parts = [df.groupBy("y").agg(F.count(F.lit(1)).alias("n")).withColumn("dataset", F.lit(name))
             for name, df in _binary_frames(spark, data_dir).items()]
    out = _union(parts)
    name = F.when(F.col("y") == 0, "benign").when(F.col("y") == 1, "attack").otherwise(F.col("y").cast("string"))
    return out.select("dataset", "y", name.alias("label_name"), "n")


def positive_rate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate and majority-class baseline F1 (2p/(1+p) when the majority is attack)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("positive_rate")).withColumn(
        "dataset", F.lit(name)) for name, df in _binary_frames(spark, data_dir).items()]
    out = _union(parts)
    p = F.col("positive_rate")
    majority = F.when(p >= 0.5, 1).otherwise(0)
    return out.select("dataset", "n", "positive_rate", majority.alias("majority_class"),
                      F.when(p >= 0.5, 2 * p / (1 + p)).otherwise(0.0).alias("baseline_f1"))


def class_ratio(df: DataFrame) -> tuple[int, int, float]:
    """(n_negative, n_positive, negatives/positives); fails when a class is absent."""
    r = df.agg(F.sum(1 - F.col("y")).alias("neg"), F.sum("y").alias("pos")).first()
    neg, pos = int(r["neg"] or 0), int(r["pos"] or 0)
    if neg == 0 or pos == 0:
        raise ValueError(f"class ratio needs both classes; got {neg} negative and {pos} positive rows")
    return neg, pos, neg / pos


def class_ratio_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative-to-positive ratio (the boosted detector's positive weight) per frame."""
    rows = []
    for name, df in _binary_frames(spark, data_dir).items():
        neg, pos, w = class_ratio(df)
        rows.append((f"{name}_full", neg, pos, w))
    return spark.createDataFrame(rows, "frame string, n_negative long, n_positive long, weight double")


def full_mode_empty_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the four flow-only columns are entirely empty, per dataset."""
    lex = lexical_frame(spark, data_dir)
    flow = flow_feature_frame(spark, data_dir, "full")
    parts = []
    for name, df in (("lexical", lex), ("flow", flow)):
        any_value = F.max(F.coalesce(*[F.col(c) for c in FLOW_ONLY_COLUMNS]).isNotNull().cast("int"))
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(any_value, F.lit(0)).alias("_any"))
                     .select(F.lit(name).alias("dataset"), "n_rows", (F.col("_any") == 0).alias("all_null")))
    return _union(parts)


def _raw_sources(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, str]]:
    lex = read_dns_queries(spark, data_dir)
    flow = read_doh_flows(spark, data_dir).drop("flow_class")
    return {"lexical": (lex, "query_id"), "flow": (flow, "flow_id")}


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct ids per raw source file, and the combined-file identity check.

    ``union_match`` (only for l1-doh.csv): its rows without capture_file and
    Label equal, as a multiset, the benign and malicious files' rows.  The
    multiset test is one grouped count over all columns — no row pairs.
    """
    parts = []
    for name, (df, id_col) in _raw_sources(spark, data_dir).items():
        parts.append(df.groupBy(file_name(F.col("capture_file")).alias("source")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(id_col).alias("n_ids"))
            .withColumn("dataset", F.lit(name)))
    counts = _union(parts)
    flow = _raw_sources(spark, data_dir)["flow"][0]
    src = file_name(F.col("capture_file"))
    value_cols = [c for c in flow.columns if c not in ("capture_file", "Label")]
    side = (flow.where(src.isin("l1-doh.csv", "l2-benign.csv", "l2-malicious.csv"))
            .withColumn("_combined", (src == "l1-doh.csv").cast("int")))
    diff = side.groupBy(*value_cols).agg(
        F.sum("_combined").alias("a"), F.sum(1 - F.col("_combined")).alias("b"))
    matched = diff.agg(F.coalesce(F.max((F.col("a") != F.col("b")).cast("int")), F.lit(0)).alias("_bad")).select(
        F.lit("flow").alias("dataset"), F.lit("l1-doh.csv").alias("source"), (F.col("_bad") == 0).alias("union_match"))
    return counts.join(matched, ["dataset", "source"], "left").select(
        "dataset", "source", "n_rows", "n_ids", "union_match")


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaNs and blank strings of every raw column per dataset and source file."""
    parts = []
    for name, (df, id_col) in _raw_sources(spark, data_dir).items():
        fields = [f for f in df.schema.fields if f.name not in (id_col, "capture_file")]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            c = F.col(f.name)
            aggs.append(F.sum(c.isNull().cast("long")).alias(f"_n{i}"))
            floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
            aggs.append((F.sum(F.isnan(c).cast("long")) if floating else F.lit(0).cast("long")).alias(f"_x{i}"))
            string = isinstance(f.dataType, T.StringType)
            aggs.append((F.sum(c.rlike(r"^\s*$").cast("long")) if string else F.lit(0).cast("long"))
                        .alias(f"_b{i}"))
        wide = df.groupBy(file_name(F.col("capture_file")).alias("source")).agg(*aggs)
        cells = [F.struct(F.lit(f.name).alias("column_name"), F.coalesce(F.col(f"_n{i}"), F.lit(0)).alias("n_null"),
                          F.coalesce(F.col(f"_x{i}"), F.lit(0)).alias("n_nan"),
                          F.coalesce(F.col(f"_b{i}"), F.lit(0)).alias("n_blank"))
                 for i, f in enumerate(fields)]
        parts.append(wide.select(F.lit(name).alias("dataset"), "source", F.col("_rows").alias("n_rows"),
                                 F.explode(F.array(*cells)).alias("c")).select("dataset", "source", "n_rows", "c.*"))
    out = _union(parts)
    return out.select("dataset", "source", "column_name", "n_rows", "n_null", "n_nan", "n_blank",
                      ((F.col("n_null") + F.col("n_nan") + F.col("n_blank")) / F.col("n_rows")).alias("missing_share"))


def hard_flow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_flows(read_doh_flows(spark, data_dir), HARD_SOURCES, one_per_flow=True)


def feature_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose exact feature vector occurs again or in both classes, per dataset and column mode.

    ``min_errors`` is the fewest errors that any detector on these columns can make.
    """
    parts = []
    for dataset, frame in (("lexical", lexical_frame(spark, data_dir)), ("flow", flow_feature_frame(spark, data_dir, "full"))):
        for mode, columns in (("F1_only", UNIFIED_COLUMNS[:3]), ("intersection", UNIFIED_COLUMNS[:7]), ("full", UNIFIED_COLUMNS)):
            vectors = frame.groupBy(*columns).agg(F.count("*").alias("n"), F.sum("y").alias("attacks"))
            fewer = F.least("attacks", F.col("n") - F.col("attacks"))
            parts.append(vectors.agg(
                F.lit(dataset).alias("dataset"), F.lit(mode).alias("column_mode"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                F.count("*").alias("n_vectors"), F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("n_repeated"),
                F.coalesce(F.sum(F.when(fewer > 0, F.col("n"))), F.lit(0)).alias("n_mixed"), F.coalesce(F.sum(fewer), F.lit(0)).alias("min_errors")))
    return _union(parts)
