"""The incident list, kept current while detector scores stream in.

Every micro-batch adds its new alerts to a table of incident parts: one row per
run, name and incident within the batch.  ``current_incidents`` merges the parts
whenever it is read, so it shows incidents that are still open, and a late alert
that closes a gap joins the incidents on both sides of it.

Which alerts were seen is kept in the stream's checkpoint.  After a restart Spark
may repeat the last batch; it then writes the same rows under the same batch
number again, and readers count equal rows once.  Nothing is dropped for its age.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from covertlens.plans.incidents import incident_parts, incident_table, lexical_runs, merged_parts, query_facts
from covertlens.session import new_output_path, stored
from covertlens.sources.scores import DETECTOR_SCORES_SCHEMA
from covertlens.streaming.ingest import run_to_completion, stream_path, use_rocksdb

PARTS_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("name", T.StringType())]
                            + [T.StructField(c, T.LongType()) for c in ("first", "last", "n", "attacks", "chars", "batch")])


def start_incidents(spark: SparkSession, data_dir: str, table: str, checkpoint: str, files_per_batch: int = 100,
                    available_now: bool = True) -> StreamingQuery:
    """Add the alerts of ``detector_scores`` to the parts in ``table`` as they arrive.

    Runs and queries are read once, when the stream starts.
    """
    use_rocksdb(spark)
    queries = stored(query_facts(spark, data_dir), "query-facts")
    scores = (spark.readStream.schema(DETECTOR_SCORES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(stream_path(os.path.join(data_dir, "detector_scores.parquet"))))
    alerts = (scores.filter("pred = 1").join(F.broadcast(lexical_runs(spark, data_dir)), "run_id", "left_semi")
              .select("run_id", "record_id").dropDuplicates(["run_id", "record_id"]))

    def add(batch: DataFrame, number: int) -> None:
        parts = merged_parts(incident_parts(batch, queries)).withColumn("batch", F.lit(number).cast("long"))
        parts.select(PARTS_SCHEMA.names).write.mode("append").parquet(table)

    writer = alerts.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def current_incidents(spark: SparkSession, table: str) -> DataFrame:
    """All incidents as of the batches written so far, open ones included."""
    return incident_table(spark.read.schema(PARTS_SCHEMA).parquet(table).distinct())


def live_incidents(spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream all scores that are there into the incident list and return it.

    Calling it again with the same ``table`` and ``checkpoint`` goes on with the scores that arrived since.
    """
    table = table or new_output_path(spark, "incident_parts")
    checkpoint = checkpoint or new_output_path(spark, "incident_checkpoint")
    run_to_completion(start_incidents(spark, data_dir, table, checkpoint))
    return current_incidents(spark, table)
