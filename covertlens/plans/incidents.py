"""Incidents: alerts of one run on one name that follow each other closely.

Alerts are first summed per minute into parts.  Parts merge into incidents in any
order and any number of steps, so alerts of one day, one micro-batch or a whole
archive lead to the same incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertlens.functions.columns import capture_micros, lexical_subclass
from covertlens.session import stored
from covertlens.sources.lexical import read_dns_queries
from covertlens.sources.scores import distinct_scores, read_score_runs

GAP_MICROS = 3_600_000_000
CELL_MICROS = 24 * GAP_MICROS


def lexical_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that scored plain DNS queries: run_id."""
    return read_score_runs(spark, data_dir).filter("scored_dataset = 'lexical'").select("run_id").distinct()


def query_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an incident needs to know of each query: record_id, name, at (microseconds), attack, chars."""
    name = F.lower(F.regexp_replace(F.coalesce("sld", F.lit("")), r"^\s+|\s+$", ""))
    attack = (lexical_subclass(F.col("capture_file")) != "benign").cast("long")
    return read_dns_queries(spark, data_dir).dropDuplicates(["query_id"]).select(
        F.col("query_id").alias("record_id"), name.alias("name"), capture_micros(F.col("timestamp")).alias("at"),
        F.coalesce(attack, F.lit(0)).alias("attack"), F.col("subdomain_length").alias("chars"))


def incident_parts(alerts: DataFrame, queries: DataFrame) -> DataFrame:
    """Alerts (run_id, record_id) summed per run, name and minute, so a name with most of the traffic stays small."""
    return (alerts.join(queries, "record_id").groupBy("run_id", "name", F.floor(F.col("at") / 60_000_000).alias("minute"))
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), F.sum("attack").alias("attacks"), F.sum("chars").alias("chars"))
            .drop("minute"))


def merged_parts(parts: DataFrame) -> DataFrame:
    """Join parts that lie at most an hour apart; parts without a time form one incident per run and name."""
    order = Window.partitionBy("run_id", "name").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("first") - reached > GAP_MICROS).cast("int"), F.lit(1))
    incident = F.when(F.col("first").isNotNull(), F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (parts.withColumn("starts", starts).withColumn("incident", incident).groupBy("run_id", "name", "incident")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("attacks").alias("attacks"), F.sum("chars").alias("chars"))
            .drop("incident"))


def incident_table(parts: DataFrame) -> DataFrame:
    """Incidents as analysts read them."""
    return merged_parts(parts).select(
        "run_id", "name", F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("last").alias("ended_at"),
        F.col("n").alias("n_alerts"), F.col("attacks").alias("n_attack"), F.col("chars").alias("subdomain_chars"))


def _all_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = distinct_scores(spark, data_dir).filter("pred = 1").join(F.broadcast(lexical_runs(spark, data_dir)), "run_id", "left_semi")
    return incident_parts(alerts.select("run_id", "record_id"), query_facts(spark, data_dir))


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lexical run's alerts as incidents per second-level name.

    An alert more than an hour after the one before starts a new incident.
    Alerts without a time form one incident per run and name.
    """
    return incident_table(_all_parts(spark, data_dir))


def meeting_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents of different runs on one name that share an instant, as run_id, name, first, other_run, shared (microseconds).

    Incidents (run_id, name, first, last) are looked up by name and day, so a name
    with most incidents is spread over as many keys as it has days.  Two that
    share several days are paired on the day when the later one starts.  A run's
    own incidents lie apart, so pairs grow with the incidents and not with their square.
    """
    days = F.explode(F.sequence(F.floor(F.col("first") / CELL_MICROS), F.floor(F.col("last") / CELL_MICROS)))
    mine = incidents.select("run_id", "name", "first", "last", days.alias("day"))
    other = mine.select(F.col("run_id").alias("other_run"), "name", "day", F.col("first").alias("other_first"), F.col("last").alias("other_last"))
    later, sooner = F.greatest("first", "other_first"), F.least("last", "other_last")
    return (mine.join(other, ["name", "day"]).filter((F.col("run_id") != F.col("other_run")) & (later <= sooner) & (F.floor(later / CELL_MICROS) == F.col("day")))
            .select("run_id", "name", "first", "other_run", (sooner - later).alias("shared")))


def overlap_table(incidents: DataFrame, runs: list[int]) -> DataFrame:
    """Every incident against each other run of ``runs``: how many of its incidents it meets, and for how long."""
    met = meeting_incidents(incidents).groupBy("run_id", "name", "first", "other_run").agg(F.count("*").alias("n_met"), F.sum("shared").alias("shared"))
    others = F.explode(F.filter(F.array(*map(F.lit, runs)).cast("array<bigint>"), lambda r: r != F.col("run_id")))
    return (incidents.withColumn("other_run", others).join(met, ["run_id", "name", "first", "other_run"], "left")
            .select("run_id", "name", F.timestamp_micros("first").alias("started_at"), "other_run", F.timestamp_micros("last").alias("ended_at"),
                    F.col("attacks").alias("n_attack"), F.coalesce("n_met", F.lit(0)).alias("n_met"),
                    (F.coalesce("shared", F.lit(0)) / 1e6).alias("shared_seconds")))


def incident_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which incidents several detectors raise at the same time, and which only one of them sees."""
    incidents = stored(merged_parts(_all_parts(spark, data_dir).filter("first is not null")), "incidents")
    return overlap_table(incidents, sorted(r.run_id for r in lexical_runs(spark, data_dir).collect()))
