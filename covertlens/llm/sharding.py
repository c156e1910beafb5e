"""Shards of nearly equal size that keep equal texts together.

Documents are ordered by the hash of their text, so copies are neighbours, and
the order is cut into contiguous shards whose largest is as small as possible.
The hash's upper 16 bits name 65,536 atomic groups; their sizes, a table of
fixed length whatever the corpus, are all that the driver sees.  It searches the
smallest capacity for which greedy filling needs no more than the wanted number
of shards, and cuts there.  A group so large that it sets the capacity gets a
shard of its own, and the search is repeated for the groups before and after it,
so that they spread evenly over all other shards.

Slots number the documents of a shard without gaps.  They are counted in cells
of ``doc_id`` hashes, so a shard or a text that holds most rows is numbered by
many tasks.  Null texts form one group of their own.  Repeated rows get separate
slots.  Other columns are not read.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertlens.session import stored

GROUP_BITS = 16
CELLS = 4096


def _greedy_cuts(ends: list[int], capacity: int) -> list[int]:
    """Index after the last group of each shard when shards are filled up to ``capacity``."""
    cuts = []
    start = at = 0
    while at < len(ends):
        at = bisect_right(ends, start + capacity, lo=at)
        start = ends[at - 1]
        cuts.append(at)
    return cuts


def _least_capacity(sizes: list[int], ends: list[int], n_shards: int) -> int:
    """Smallest capacity for which ``n_shards`` shards hold all groups."""
    low = max(max(sizes), -(-ends[-1] // n_shards))
    high = ends[-1]
    while low < high:
        middle = (low + high) // 2
        if len(_greedy_cuts(ends, middle)) <= n_shards:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(sizes: list[int], n_shards: int) -> list[int]:
    """Cut ordered groups into at most ``n_shards`` runs with the smallest largest run.

    A group that is the largest run by itself doesn't count for the others: their
    largest run is again as small as possible.  Sizes are positive.  Returns the
    index after the last group of each run.
    """
    ends = list(accumulate(sizes))
    if not ends:
        return []
    capacity = _least_capacity(sizes, ends, n_shards)
    if capacity > max(sizes) or len(sizes) == 1:
        return _greedy_cuts(ends, capacity)
    largest = sizes.index(capacity)
    sides = [(side, list(accumulate(side))) for side in (sizes[:largest], sizes[largest + 1:])]

    def largest_run(n_before: int) -> int:
        shares = (n_before, n_shards - 1 - n_before)
        return max(_least_capacity(*side, n) if side[0] else 0 for side, n in zip(sides, shares, strict=True))

    n_before = min(range(bool(sides[0][0]), n_shards - bool(sides[1][0])), key=largest_run)
    after = minimax_cuts(sides[1][0], n_shards - 1 - n_before)
    return [*minimax_cuts(sides[0][0], n_before), largest + 1, *(largest + 1 + cut for cut in after)]


def assign_shards(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    group = F.shiftrightunsigned(F.xxhash64("text"), 64 - GROUP_BITS)
    checksum = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32")
    rows = stored(docs.select("doc_id", size.alias("size"), checksum, group.alias("group")), "document-groups")
    groups = sorted(tuple(r) for r in rows.groupBy("group").agg(F.sum("size")).collect())
    cuts = minimax_cuts([s for _, s in groups], n_shards)
    starts = [groups[c][0] for c in cuts[:-1]]
    shard = sum(((F.col("group") >= s).cast("int") for s in starts), F.lit(0))
    placed = rows.withColumn("shard", shard).withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("shard", "cell").agg(F.count("*").alias("n"))
             .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("cell_start")))
    in_cell = Window.partitionBy("shard", "cell").orderBy("doc_id", "group", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(in_cell) - 1).join(cells, ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("cell_start") + F.col("place")).alias("slot")))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    shards = assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
