"""Label-by-origin parsing, harmonisation and schema validation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from covertlens.functions.columns import flow_class, lexical_subclass, nan_to_null, payload_type
from covertlens.schema import MODES, SchemaViolation, UNIFIED_COLUMNS, mode_columns, validate_features
from covertlens.sources.lexical import labelled_lexical, lexical_leakage_frame, validate_lexical


def test_subclass_and_payload_from_path(spark):
    # made-up capture paths for the test
    paths = ["x/b1/heavy/attack/stateless_features-heavy_audio.pcap.csv",
             "x/b1/light/attack/stateless_features-light_compressed.pcap.csv",
             "x/b1/heavy/benign/stateless_features-benign_heavy_1.pcap.csv",
             "x/b1/benign/stateless_features-benign_2.pcap.csv",
             "x/elsewhere/file.csv"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rows = df.select(lexical_subclass(F.col("p")).alias("s")).select(
        "s", payload_type(F.lit(None), F.col("s")).alias("unused")).collect()
    got = [r["s"] for r in rows]
    assert got == ["heavy_attack", "light_attack", "benign", "benign", None]
    pay = df.select(payload_type(F.col("p"), lexical_subclass(F.col("p"))).alias("t")).collect()
    assert [r["t"] for r in pay] == ["audio", "compressed", None, None, None]


def test_flow_class_from_file(spark):
    df = spark.createDataFrame([("a/l2-benign.csv",), ("a/l2-malicious.csv",), ("a/l1-nondoh.csv",), ("a/l1-doh.csv",)],
                               "p string")
    assert [r[0] for r in df.select(flow_class(F.col("p"))).collect()] == ["benign", "malicious", "nondoh", "doh"]


def test_nan_becomes_null_infinity_kept(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.5,)], "x double")
    got = [r[0] for r in df.select(nan_to_null(F.col("x"))).collect()]
    assert got[0] is None and math.isinf(got[1]) and got[2] == 1.5


def test_modes_are_prefixes():
    assert mode_columns("full") == UNIFIED_COLUMNS
    assert mode_columns("intersection") == UNIFIED_COLUMNS[:7]
    assert mode_columns("F1_only") == UNIFIED_COLUMNS[:3]
    with pytest.raises(SchemaViolation):
        mode_columns("bogus")


def unified(spark, cols, rows=1):
    return spark.createDataFrame([tuple(1.0 for _ in cols)] * rows, ", ".join(f"{c} double" for c in cols))


def test_validation_rejects_bad_frames(spark):
    validate_features(unified(spark, UNIFIED_COLUMNS), "full")
    with pytest.raises(SchemaViolation):
        validate_features(unified(spark, list(reversed(UNIFIED_COLUMNS))), "full")
    with pytest.raises(SchemaViolation):
        validate_features(unified(spark, UNIFIED_COLUMNS[1:]), "full")
    with pytest.raises(SchemaViolation):
        validate_features(unified(spark, UNIFIED_COLUMNS, rows=0), "full")
    text = unified(spark, UNIFIED_COLUMNS).withColumn("vol_primary", F.lit("a"))
    with pytest.raises(SchemaViolation):
        validate_features(text, "full")
    nulls = unified(spark, UNIFIED_COLUMNS).withColumn("time_central", F.lit(None).cast("double"))
    validate_features(nulls, "full")


def test_lexical_frame_on_tables(spark, small_dir):
    from covertlens.sources.lexical import lexical_frame

    df = lexical_frame(spark, small_dir)
    validate_lexical(df)
    assert df.select("record_id").distinct().count() == df.count()
    assert df.where(F.coalesce(*[F.col(c) for c in UNIFIED_COLUMNS[7:]]).isNotNull()).count() == 0
    assert "attack_subclass" not in mode_columns("full")
    with pytest.raises(SchemaViolation):
        validate_lexical(lexical_leakage_frame(spark, small_dir))
