"""Analysis frames shared by the statistics and audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.schema import SHARED_COLUMNS, UNIFIED_COLUMNS
from covertlens.sources.flows import flow_feature_frame
from covertlens.sources.lexical import lexical_frame

FEATURE_INDEX = {c: i for i, c in enumerate(UNIFIED_COLUMNS)}


def dataset_frames(spark: SparkSession, data_dir: str, flow_columns: list[str] | None = None,
                   lexical_columns: list[str] | None = None) -> dict[str, tuple[DataFrame, list[str]]]:
    """lexical (7 shared columns by default) and flow (benign+malicious DoH) frames.

    Returns dataset → (frame with record_id, features, y[, attack_subclass], feature list).
    """
    lex_cols = lexical_columns or SHARED_COLUMNS
    flow_cols = flow_columns or SHARED_COLUMNS
    lex = lexical_frame(spark, data_dir).select("record_id", *lex_cols, "y", "attack_subclass")
    flow = flow_feature_frame(spark, data_dir, "full").select("record_id", *flow_cols, "y")
    return {"lexical": (lex, list(lex_cols)), "flow": (flow, list(flow_cols))}


def long_values(df: DataFrame, features: list[str], ids: list[str], dataset: str | None = None) -> DataFrame:
    """Unpivot the feature columns to (ids..., feature, value), nulls kept."""
    out = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        ids, features, "feature", "value")
    if dataset is not None:
        out = out.withColumn("dataset", F.lit(dataset))
    return out


def both_long(spark: SparkSession, data_dir: str, flow_columns: list[str] | None = None,
              lexical_columns: list[str] | None = None, ids: tuple[str, ...] = ("y",)) -> DataFrame:
    """Long (dataset, ids..., feature, value) over both datasets, nulls dropped."""
    frames = dataset_frames(spark, data_dir, flow_columns, lexical_columns)
    parts = []
    for name, (df, cols) in frames.items():
        use = [i for i in ids if i in df.columns]
        part = long_values(df, cols, use, name)
        for i in ids:
            if i not in use:
                part = part.withColumn(i, F.lit(None).cast("string"))
        parts.append(part.select("dataset", *ids, "feature", "value"))
    out = parts[0].unionByName(parts[1])
    return out.where(F.col("value").isNotNull())


def feature_table(spark: SparkSession, spec: dict[str, list[str]]) -> DataFrame:
    """Small (dataset, feature, feature_pos) table listing the features each dataset reports."""
    rows = [(d, c, FEATURE_INDEX[c]) for d, cols in spec.items() for c in cols]
    return spark.createDataFrame(rows, "dataset string, feature string, feature_pos int")
