"""Continuous ingestion of capture rows into the labelled tables (Structured Streaming).

The stream applies the same harmonisation as the batch ingestion.  Exact
re-sent copies are removed by a keyed streaming de-duplication whose state
(the keys seen so far) lives in the checkpoint, so a copy arriving in a
later micro-batch — or after a restart — adds nothing.  No watermark is
used: late rows are kept, nothing is dropped for its timestamp.  The
Parquet file sink commits each micro-batch atomically through its own log,
so a restart resumes without loss or duplicate rows.

For very large key sets the RocksDB state-store provider keeps the seen keys
on local disk instead of the JVM heap; it is enabled unless the session
already names a provider.

A micro-batch takes as many new files as fit ``BATCH_BYTES``, one at least.  Every
batch opens the state of all its partitions and reports it to the driver, so a
batch per file would cost that again for each small file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from covertlens.session import new_output_path
from covertlens.sources.flows import DOH_FLOWS_SCHEMA, EASY_SOURCES, labelled_flows
from covertlens.sources.lexical import DNS_QUERIES_SCHEMA, labelled_lexical

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = 1 << 30


def stream_path(path: str) -> str:
    """A path the file stream source can watch: a folder as is, one file by an exact glob."""
    if os.path.isfile(path):
        parent, name = os.path.split(path)
        return os.path.join(parent, f"[{name[0]}]{name[1:]}")
    return path


def use_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get(STATE_PROVIDER_KEY, None):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def lexical_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    raw = (spark.readStream.schema(DNS_QUERIES_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
           .parquet(stream_path(source)))
    return labelled_lexical(raw)


def flow_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    from covertlens.functions.columns import flow_class
    from pyspark.sql import functions as F

    raw = (spark.readStream.schema(DOH_FLOWS_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
           .parquet(stream_path(source)))
    return labelled_flows(raw.withColumn("flow_class", flow_class(F.col("capture_file"))), EASY_SOURCES)


def start_ingest(frame: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the de-duplicated stream to ``table``; restart state lives in ``checkpoint``."""
    use_rocksdb(frame.sparkSession)
    writer = (frame.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table)


def run_to_completion(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def capture_stream_ingest(spark: SparkSession, data_dir: str, table: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Stream the lexical captures into the labelled table and return the table.

    Calling it again with the same ``table`` and ``checkpoint`` resumes: only
    files that arrived since are read and known query ids are skipped.
    """
    table = table or new_output_path(spark, "lexical_stream_table")
    checkpoint = checkpoint or new_output_path(spark, "lexical_stream_checkpoint")
    run_to_completion(start_ingest(lexical_stream(spark, os.path.join(data_dir, "dns_queries.parquet")),
                                   table, checkpoint))
    return spark.read.parquet(table)


def streaming_flow_ingest(spark: SparkSession, data_dir: str, table: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Stream the benign, malicious and non-DoH flow files into the labelled flow table."""
    table = table or new_output_path(spark, "flow_stream_table")
    checkpoint = checkpoint or new_output_path(spark, "flow_stream_checkpoint")
    run_to_completion(start_ingest(flow_stream(spark, os.path.join(data_dir, "doh_flows.parquet")),
                                   table, checkpoint))
    return spark.read.parquet(table)
