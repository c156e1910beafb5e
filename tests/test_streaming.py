"""Streaming ingestion survives stops and restarts without loss or duplicate rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from covertlens.sources.lexical import DNS_QUERIES_SCHEMA, labelled_lexical
from covertlens.streaming.ingest import capture_stream_ingest, streaming_flow_ingest


def land(spark, rows, folder, name):
    spark.createDataFrame(rows, DNS_QUERIES_SCHEMA).coalesce(1).write.mode("append").parquet(
        os.path.join(folder, name))


def test_lexical_stream_restarts_without_loss_or_duplicates(spark, small_dir, tmp_path):
    raw = spark.read.schema(DNS_QUERIES_SCHEMA).parquet(os.path.join(small_dir, "dns_queries.parquet"))
    rows = raw.orderBy("query_id").collect()
    half = len(rows) // 2
    landing = str(tmp_path / "landing")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    land(spark, rows[:half], landing, "dns_queries.parquet")
    first = capture_stream_ingest(spark, landing, table, ckpt).count()
    # the second batch repeats rows of the first one (re-sent copies) and brings the rest
    land(spark, rows[half:] + rows[:50], landing, "dns_queries.parquet")
    out = capture_stream_ingest(spark, landing, table, ckpt)
    # a restart with nothing new adds nothing
    again = capture_stream_ingest(spark, landing, table, ckpt)
    expected = labelled_lexical(raw)
    assert first > 0
    assert out.count() == expected.count() == again.count()
    assert out.select("record_id").distinct().count() == out.count()
    assert out.exceptAll(expected.select(*out.columns)).count() == 0


def test_flow_stream_matches_batch(spark, small_dir):
    from covertlens.plans.ingest import ingest_flows

    streamed = streaming_flow_ingest(spark, small_dir)
    batch = ingest_flows(spark, small_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch.select(*streamed.columns)).count() == 0
    assert streamed.where(F.col("flow_class") == "doh").count() == 0


def test_small_files_share_a_batch(spark, small_dir, tmp_path):
    raw = spark.read.schema(DNS_QUERIES_SCHEMA).parquet(os.path.join(small_dir, "dns_queries.parquet"))
    raw.repartition(6).write.parquet(str(tmp_path / "landing" / "dns_queries.parquet"))
    out = capture_stream_ingest(spark, str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt"))
    assert out.count() == labelled_lexical(raw).count()
    assert len([f for f in os.listdir(tmp_path / "ckpt" / "commits") if f.isdigit()]) == 1
