"""Flow source: one row per encrypted DNS-over-HTTPS flow with packet statistics.

The capture file decides the class: ``l2-benign.csv`` (benign DoH),
``l2-malicious.csv`` (exfiltrating DoH), ``l1-nondoh.csv`` (other HTTPS).
``l1-doh.csv`` repeats every benign and malicious flow and is never read as
data, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covertlens.functions.columns import file_name, flow_class, nan_to_null
from covertlens.schema import FLOW_STAT_SUFFIXES, UNIFIED_COLUMNS, SchemaViolation, validate_features

_LONG_STATS = {"PacketLengthMode"}

# Declared schema of the stored flow table.
DOH_FLOWS_SCHEMA = T.StructType(
    [
        T.StructField("flow_id", T.LongType()),
        T.StructField("capture_file", T.StringType()),
        T.StructField("SourceIP", T.StringType()),
        T.StructField("DestinationIP", T.StringType()),
        T.StructField("SourcePort", T.IntegerType()),
        T.StructField("DestinationPort", T.IntegerType()),
        T.StructField("TimeStamp", T.StringType()),
        T.StructField("Duration", T.DoubleType()),
        T.StructField("FlowBytesSent", T.LongType()),
        T.StructField("FlowSentRate", T.DoubleType()),
        T.StructField("FlowBytesReceived", T.LongType()),
        T.StructField("FlowReceivedRate", T.DoubleType()),
    ]
    + [
        T.StructField(f"{g}{s}", T.LongType() if f"{g}{s}" in _LONG_STATS else T.DoubleType())
        for g in ("PacketLength", "PacketTime", "ResponseTimeTime")
        for s in FLOW_STAT_SUFFIXES
    ]
    + [T.StructField("Label", T.StringType())]
)

HARD_SOURCES = ["benign", "malicious"]
EASY_SOURCES = ["benign", "malicious", "nondoh"]


def read_doh_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw flow table, read with its declared schema, with ``flow_class`` from its file."""
    raw = spark.read.schema(DOH_FLOWS_SCHEMA).parquet(f"{data_dir}/doh_flows.parquet")
    return raw.withColumn("flow_class", flow_class(F.col("capture_file")))


def flow_features() -> list:
    """Unified feature expressions over raw flow columns, in schema order."""
    var = nan_to_null(F.col("PacketLengthVariance"))
    exprs = {
        "vol_primary": nan_to_null(F.col("PacketLengthMean")),
        "vol_secondary": nan_to_null(F.col("PacketLengthMedian")),
        "vol_total": F.col("FlowBytesSent").cast("double"),
        "rand_entropy": nan_to_null(F.col("PacketLengthCoefficientofVariation")),
        "rand_dispersion": F.when(var > -1, F.log(F.lit(1.0) + var)),
        "struct_segments": F.col("PacketLengthMode").cast("double"),
        "struct_max_segment": nan_to_null(F.col("PacketLengthStandardDeviation")),
        "time_central": nan_to_null(F.col("PacketTimeMean")),
        "time_dispersion": nan_to_null(F.col("PacketTimeStandardDeviation")),
        "time_skew": nan_to_null(F.col("PacketTimeSkewFromMedian")),
        "disp_uniqueness": nan_to_null(F.col("FlowSentRate")),
    }
    return [exprs[c].alias(c) for c in UNIFIED_COLUMNS]


def labelled_flows(raw: DataFrame, sources: list[str], keep: list | None = None,
                   one_per_flow: bool = False) -> DataFrame:
    """Harmonised, labelled flow frame over the chosen source files.

    One row per (flow_id, file) — or per flow_id when ``one_per_flow`` — with
    ``flow_class`` and ``y`` = 1 for malicious flows only.
    """
    df = raw.where(F.col("flow_class").isin(*sources)).select(
        F.col("flow_id").alias("record_id"),
        *flow_features(),
        (F.col("flow_class") == "malicious").cast("int").alias("y"),
        F.col("flow_class"),
        *(keep or []),
    )
    return df.dropDuplicates(["record_id"] if one_per_flow else ["record_id", "flow_class"])


def flow_frame(spark: SparkSession, data_dir: str, sources: list[str] | None = None) -> DataFrame:
    """Labelled flow frame: record_id, 11 unified features, y, flow_class."""
    return labelled_flows(read_doh_flows(spark, data_dir), sources or EASY_SOURCES)


def flow_feature_frame(spark: SparkSession, data_dir: str, mode: str = "full") -> DataFrame:
    """(record_id, features of ``mode``, y) over benign and malicious DoH flows, one per flow."""
    from covertlens.schema import mode_columns

    df = labelled_flows(read_doh_flows(spark, data_dir), HARD_SOURCES, one_per_flow=True)
    return df.select("record_id", *mode_columns(mode), "y")


def flow_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every benign/malicious DoH flow: record_id, y (one row per flow_id)."""
    raw = read_doh_flows(spark, data_dir)
    return (
        raw.where(F.col("flow_class").isin(*HARD_SOURCES))
        .select(F.col("flow_id").alias("record_id"), (F.col("flow_class") == "malicious").cast("int").alias("y"))
        .dropDuplicates(["record_id"])
    )


def flow_identifier_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-framing classes with the five connection identifiers appended (leakage studies)."""
    keep = [
        F.col("SourceIP").alias("source_ip"),
        F.col("DestinationIP").alias("destination_ip"),
        F.col("SourcePort").alias("source_port"),
        F.col("DestinationPort").alias("destination_port"),
        F.col("TimeStamp").alias("time_stamp"),
    ]
    df = labelled_flows(read_doh_flows(spark, data_dir), HARD_SOURCES, keep=keep, one_per_flow=True)
    return df.drop("flow_class")


def validate_flows(df: DataFrame, check_rows: bool = True) -> DataFrame:
    if df.columns[:1] != ["record_id"]:
        raise SchemaViolation("labelled frame must start with record_id")
    validate_features(df.drop("record_id"), "full", extra=["y", "flow_class"], check_rows=check_rows)
    return df


def source_file(path_col: str = "capture_file"):
    return file_name(F.col(path_col))
