"""Lexical source: one row per captured plain-DNS query with name features.

The class label comes only from the folder of the capture file the row was
read from; the queried second-level name (``sld``) is an identifier that
leaks the class and is kept only in the opt-in leakage frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covertlens.functions.columns import lexical_subclass, nan_to_null, payload_type
from covertlens.schema import UNIFIED_COLUMNS, SchemaViolation, validate_features

# Declared schema of the stored lexical capture table.
DNS_QUERIES_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("capture_file", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("FQDN_count", T.IntegerType()),
    T.StructField("subdomain_length", T.IntegerType()),
    T.StructField("upper", T.IntegerType()),
    T.StructField("lower", T.IntegerType()),
    T.StructField("numeric", T.IntegerType()),
    T.StructField("entropy", T.DoubleType()),
    T.StructField("special", T.IntegerType()),
    T.StructField("labels", T.IntegerType()),
    T.StructField("labels_max", T.IntegerType()),
    T.StructField("labels_average", T.DoubleType()),
    T.StructField("longest_word", T.DoubleType()),
    T.StructField("sld", T.StringType()),
    T.StructField("len", T.IntegerType()),
    T.StructField("subdomain", T.IntegerType()),
])

LABEL_COLUMNS = ["y", "attack_subclass", "payload_type"]


def read_dns_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lexical table, read with its declared schema."""
    return spark.read.schema(DNS_QUERIES_SCHEMA).parquet(f"{data_dir}/dns_queries.parquet")


def lexical_features(raw: DataFrame) -> list:
    """Unified feature expressions over raw lexical columns, in schema order."""
    ratio = F.try_divide((F.col("numeric") + F.col("special") + F.col("upper")).cast("double"),
                         F.col("len").cast("double"))
    exprs = {
        "vol_primary": F.col("len").cast("double"),
        "vol_secondary": F.col("subdomain_length").cast("double"),
        "vol_total": F.col("FQDN_count").cast("double"),
        "rand_entropy": nan_to_null(F.col("entropy")),
        "rand_dispersion": F.when(F.col("len") != 0, ratio),
        "struct_segments": F.col("labels").cast("double"),
        "struct_max_segment": F.col("labels_max").cast("double"),
    }
    null = F.lit(None).cast("double")
    return [exprs.get(c, null).alias(c) for c in UNIFIED_COLUMNS]


def labelled_lexical(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Harmonised, labelled lexical frame over a raw lexical DataFrame.

    One row per distinct ``query_id`` (exact re-sent copies collapse): the
    projection runs before the de-duplication so only the unified columns are
    shuffled.  Rows from files outside the known class folders are not read.
    ``keep`` appends raw columns (the leakage frame uses it).
    """
    subclass = lexical_subclass(F.col("capture_file"))
    df = (
        raw.withColumn("attack_subclass", subclass)
        .where(F.col("attack_subclass").isNotNull())
        .select(
            F.col("query_id").alias("record_id"),
            *lexical_features(raw),
            (F.col("attack_subclass") != "benign").cast("int").alias("y"),
            F.col("attack_subclass"),
            payload_type(F.col("capture_file"), F.col("attack_subclass")).alias("payload_type"),
            *[F.col(c) for c in (keep or [])],
        )
    )
    return df.dropDuplicates(["record_id"])


def lexical_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lexical frame: record_id, 11 unified features, y, attack_subclass, payload_type."""
    return labelled_lexical(read_dns_queries(spark, data_dir))


def lexical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every lexical record: record_id, y, attack_subclass (one row per query_id)."""
    raw = read_dns_queries(spark, data_dir)
    subclass = lexical_subclass(F.col("capture_file"))
    return (
        raw.select(F.col("query_id").alias("record_id"), subclass.alias("attack_subclass"))
        .where(F.col("attack_subclass").isNotNull())
        .dropDuplicates(["record_id"])
        .select("record_id", (F.col("attack_subclass") != "benign").cast("int").alias("y"),
                "attack_subclass")
    )


def lexical_leakage_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled lexical frame plus ``leakage_sld`` exactly as stored.

    Deliberately outside the unified schema: :func:`validate_lexical` rejects it.
    """
    raw = read_dns_queries(spark, data_dir)
    return labelled_lexical(raw.withColumn("leakage_sld", F.col("sld")), keep=["leakage_sld"])


def validate_lexical(df: DataFrame, check_rows: bool = True) -> DataFrame:
    """Schema validation of a labelled lexical frame (key + 11 features + labels)."""
    if df.columns[:1] != ["record_id"]:
        raise SchemaViolation("labelled frame must start with record_id")
    validate_features(df.drop("record_id"), "full", extra=LABEL_COLUMNS, check_rows=check_rows)
    return df


def lexical_feature_frame(spark: SparkSession, data_dir: str, mode: str = "intersection") -> DataFrame:
    """(record_id, features of ``mode``, y, attack_subclass) for the statistics jobs."""
    from covertlens.schema import mode_columns

    return lexical_frame(spark, data_dir).select("record_id", *mode_columns(mode), "y", "attack_subclass")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if not df.limit(1).take(1):
        raise SchemaViolation(f"{what}: no input rows")
    return df
