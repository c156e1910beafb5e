"""Mixing sources to target weights by repeating and leaving out documents.

Every document should be copied ``target / source size`` times on average.  The
whole part of that rate is certain.  The fractional parts are settled by
pivotal rounding: two documents trade probability, each weighted by its size so
that the expected number of words stays the same, until one of them is in or
out for certain; the other one meets the next document.  Blocks of about
``BLOCK`` documents are settled side by side, and the one document that each
leaves open goes on to the next level, a reduction tree whose root holds one
document per source.  A source thus misses its target by less than one
document, however its rows are spread over the cluster.

Null and empty texts have size 0 and are never taken.  Rows without a source
form a source of their own, ordered last.  Repeated rows are separate documents.
Draws come from hashes of ``doc_id``, so a rerun takes the same copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertlens.session import stored

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
BLOCK = 256
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words to take from each source of ``sizes`` (source, size).

    Sources in code-point order carry ``weights``, repeating, and share the size
    of all documents.  No target exceeds ``max_copies`` times its source; what
    that leaves over goes to the others by weight.  With the sources sorted by
    the share at which each reaches its limit, the share that fits is the
    largest one computed along that order.
    """
    every = Window.partitionBy()
    limits = every.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = every.orderBy("full_at", "place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n_docs"))
            .withColumn("place", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1)
            .withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * max_copies)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("share", (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(limits), F.lit(0)))
                        / F.sum("weight").over(rest))
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("weight") * F.max("share").over(every)))
            .select("source", "place", "source_size", "n_docs", "target"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _trade(state: Column, other: Column) -> Column:
    """Let the open document meet ``other``; one of the two is settled, the other stays open."""
    held = state["open"]
    ratio = other["size"] / held["size"]

    def moved(x: Column) -> Column:
        rises = other["draw"] * (x["up"] + x["down"]) < x["down"]
        change = F.when(rises, x["up"]).otherwise(-x["down"])
        return F.struct(_snap(held["p"] + change).alias("held"), _snap(other["p"] - change / ratio).alias("other"))

    def settled(p: Column) -> Column:
        a, b = held.withField("p", p["held"]), other.withField("p", p["other"])
        first = p["held"].isin(0.0, 1.0)
        return F.struct(F.array_append(state["done"], F.when(first, a).otherwise(b)).alias("done"),
                        F.when(first, b).otherwise(a).alias("open"))

    room = F.struct(F.least(1 - held["p"], other["p"] * ratio).alias("up"),
                    F.least(held["p"], (1 - other["p"]) * ratio).alias("down"))
    return _let(_let(room, moved), settled)


def _snap(p: Column) -> Column:
    return F.when(p < 1e-9, 0.0).when(p > 1 - 1e-9, 1.0).otherwise(p)


def _round_level(units: DataFrame, level: int) -> DataFrame:
    """Settle all but one of the documents in each block of ``units``."""
    block = F.pmod(F.xxhash64("doc_id", F.lit(level)), F.ceil(F.col("n_docs") / BLOCK ** level))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw"), F.lit(level)), F.lit(1 << 30)) / float(1 << 30)
    unit = F.struct((-F.col("size")).alias("order"), draw.alias("draw"), "doc_id", F.col("size").cast("double").alias("size"), "p")
    kind = "array<struct<order: bigint, draw: double, doc_id: bigint, size: double, p: double>>"
    blocks = (units.groupBy("place", "n_docs", block.alias("block")).agg(F.array_sort(F.collect_list(unit)).cast(kind).alias("units")))
    start = F.struct(F.slice("units", 1, 0).alias("done"), F.col("units")[0].alias("open"))
    traded = F.aggregate(F.slice("units", 2, F.size("units")), start, _trade)
    rows = F.array_append(F.transform(traded["done"], lambda u: F.struct(u.alias("unit"), F.lit(False).alias("open"))),
                          F.struct(traded["open"].alias("unit"), F.lit(True).alias("open")))
    return (blocks.select("place", "n_docs", F.explode(rows).alias("row"))
            .select("place", "n_docs", "row.unit.doc_id", F.col("row.unit.size").cast("long").alias("size"),
                    "row.unit.p", "row.open"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns doc_id, size, source_size, target and ``copies`` for every row.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, weights, max_copies), "source-targets")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
             .select("doc_id", "size", "place", "n_docs", (rate - F.floor(rate)).alias("p")))
    levels, most = 1, targets.agg(F.max("n_docs")).first()[0] or 0
    while BLOCK ** levels < most:
        levels += 1
    settled, open_units = units.filter("p = 0"), units.filter("p > 0")
    for level in range(1, levels + 1):
        rounded = stored(_round_level(open_units, level), "rounded-copies")
        last = F.lit(level == levels)
        settled = settled.unionByName(rounded.filter(~F.col("open") | last).withColumn("p", F.round("p")).drop("open"))
        open_units = rounded.filter("open").drop("open")
    totals = targets.select("place", "source_size", "target")
    whole = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    return (settled.join(totals, "place")
            .select("doc_id", "size", "source_size", "target", (whole + F.col("p")).cast("int").alias("copies")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, repeats counted."""
    mix = mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken; rows that share a ``doc_id`` equally often."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.min("copies").alias("copies")).filter("copies > 0")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return (rows.join(copies, rows["doc_id"].eqNullSafe(copies["taken_id"]))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
