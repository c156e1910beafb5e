"""Near-duplicate documents by SimHash and a hierarchical index in Gray order.

Each document gets a 64-bit fingerprint, the bitwise majority of its shingles'
hashes.  Fingerprints link at ``MAX_BITS`` or fewer differing bits, and linked
documents, directly or through others, form a component.

The index finds every such link without comparing all pairs.  An *upper node*
is a mask and the bits that its fingerprints share under it.  Cutting the 64
bits into ``MAX_BITS + 2`` blocks, two linked fingerprints agree on at least two
of them, so they meet under one of the masks of two blocks.  A node with over
``NODE_SIZE`` members hands them to lower nodes: the remaining bits are cut again,
into ``MAX_BITS + 1`` parts of which one must agree, until every node is small
enough for one task.  Within a node the members are sorted by Gray rank, in
which neighbours differ in few bits; runs of ``FAN_OUT`` members share a masked
pattern, runs of runs another one, and two groups are compared further only
while the differences of their patterns stay within the limit.

Null and empty texts have fingerprint zero and link like any other.  Copies
share a fingerprint and are indexed once.  Repeated rows belong to the component
of their ``doc_id``.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.session import ship_package, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
NO_ID = -(1 << 63)
NODE_SIZE = 4096
FAN_OUT = 16
SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bitwise majority of the hashes of a text's word shingles."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    shingles = [joined[a:b - 1] for a, b in zip(starts, ends[shingle_words - 1:])] or [joined]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at:at + 65_536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the Gray order, where neighbours differ in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _index(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of (pattern, shared bits), from the Gray-sorted fingerprints up to one node."""
    all_set, all_clear = prints, ~prints
    levels = [(prints, ~np.zeros_like(prints))]
    while len(all_set) > 1:
        cuts = np.arange(0, len(all_set), FAN_OUT)
        all_set, all_clear = np.bitwise_and.reduceat(all_set, cuts), np.bitwise_and.reduceat(all_clear, cuts)
        levels.append((all_set, all_set | all_clear))
    return levels


def node_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of Gray-sorted fingerprints within ``max_bits``."""
    levels = _index(prints)
    a = b = np.zeros(1, np.int64)
    steps = np.arange(FAN_OUT)
    for pattern, shared in levels[-2::-1]:
        a = np.repeat((a[:, None] * FAN_OUT + steps)[:, :, None], FAN_OUT, 2).ravel()
        b = np.repeat((b[:, None] * FAN_OUT + steps)[:, None, :], FAN_OUT, 1).ravel()
        there = (a <= b) & (b < len(pattern))
        a, b = a[there], b[there]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & shared[a] & shared[b]) <= max_bits
        a, b = a[near], b[near]
    return a[a < b], b[a < b]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` members reaches over the links."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _run_links(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from members of whole nodes to their roots; ``ends`` closes each node."""
    starts = np.concatenate([[0], ends[:-1]])
    sizes = ends - starts
    end_of = np.repeat(ends, sizes)
    at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= FAN_OUT), sizes))
    left, right = [], []
    for step in range(1, FAN_OUT):
        at = at[at + step < end_of[at]]
        near = np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits
        left.append(at[near])
        right.append(at[near] + step)
    for start, end in zip(starts[sizes > FAN_OUT], ends[sizes > FAN_OUT], strict=True):
        a, b = node_links(prints[start:end], max_bits)
        root = _roots(end - start, a, b)
        member = np.flatnonzero(root != np.arange(end - start))
        left.append(start + root[member])
        right.append(start + member)
    return np.concatenate(left), np.concatenate(right)


def _masks(bits: int, parts: int, chosen: int) -> list[int]:
    """Masks of every ``chosen`` of ``parts`` even shares of the set bits."""
    places = [k for k in range(64) if bits >> k & 1]
    shares = [sum(1 << k for k in places[p * len(places) // parts:(p + 1) * len(places) // parts]) for p in range(parts)]
    return [sum(c) for c in combinations([s for s in shares if s], chosen)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _enter(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Put fingerprints under the upper nodes of ``masks``."""
    mask = F.explode(F.array(*(F.lit(_signed(m)).cast("long") for m in masks)))
    return (prints.select("print", "gray", mask.alias("mask"))
            .withColumn("shared", F.col("print").bitwiseAND(F.col("mask"))))


def print_links(prints: DataFrame, max_bits: int = MAX_BITS, node_size: int = NODE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits``.

    ``prints`` has columns print and gray.  In each node a member links to
    the node's smallest member it reaches, so that a crowd of near copies
    yields as many links as members, not as pairs.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy() for c in ("mask", "shared", "print")])
            held = np.concatenate([held, new], 1)
            ends = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(0)) + 1
            if len(ends):
                yield found(held[2, :ends[-1]], ends)
                held = held[:, ends[-1]:]
        if held.shape[1]:
            yield found(held[2], np.array([held.shape[1]]))

    def found(members: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        a, b = _run_links(members.view(np.uint64), ends, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(members[a]), pa.array(members[b])], ["a", "b"])

    ship_package(prints.sparkSession)
    everything = (1 << 64) - 1
    masks = _masks(everything, max_bits + 2, 2)
    nodes = _enter(prints, masks)
    key = ["mask", "shared"]
    out = None
    while True:
        large = stored(nodes.groupBy(*key).count().filter(F.col("count") > node_size).select(*key), "large-nodes")
        full = {r[0] for r in large.select("mask").distinct().collect()}
        small = nodes.join(large, key, "left_anti") if full else nodes
        part = small.repartition(*key).sortWithinPartitions(*key, "gray").mapInArrow(links, "a long, b long")
        out = part if out is None else out.unionByName(part)
        if not full:
            return out.distinct()
        lower = None
        for mask in sorted(full):
            shared = mask % (1 << 64)
            crowd = nodes.join(large.filter(F.col("mask") == mask), key, "left_semi")
            entered = _enter(crowd, [shared | m for m in _masks(everything ^ shared, max_bits + 1, 1)])
            lower = entered if lower is None else lower.unionByName(entered)
        nodes = stored(lower, "lower-nodes")


def connected(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node reaches, as (node, root).

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours.  Each step is
    a minimum and a join on the node, so a node with many neighbours is never
    gathered in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node <> root").distinct()
    edges, state = stored(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return edges
        state = now
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        wide = (both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
                .filter("node <> root").distinct())
        least = wide.groupBy("node").agg(F.min("root").alias("least"))
        tied = wide.join(least, "node")
        edges = stored(tied.select("node", F.col("least").alias("root"))
                       .unionByName(tied.select(F.col("root").alias("node"), F.col("least").alias("root")))
                       .filter("node <> root").distinct(), "links")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of every document: doc_id, text_id (a hash of the text), print, component_id."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_id"), pa.array(prints.view(np.int64)), pa.array(gray_rank(prints).view(np.int64))],
                ["doc_id", "text_id", "print", "gray"])

    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    marked = stored(texts.mapInArrow(fingerprints, "doc_id long, text_id long, print long, gray long"), "fingerprints")
    prints = stored(marked.groupBy("print", "gray").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected(print_links(prints, max_bits))
    placed = (prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
              .withColumn("root", F.coalesce("root", "print")))
    heads = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return (marked.join(placed.select("print", "root"), "print").join(heads, "root")
            .select("doc_id", "text_id", "print", "component_id"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each component.

    Rows that share their id and text become one.  Rows without an id go if
    their component has a document with one.  Only repeated rows are moved.
    """
    extra = (near_duplicates(docs).groupBy("doc_id", "text_id")
             .agg(F.bool_or(~F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("copy"), F.count("*").alias("n")).filter("copy or n > 1"))
    extra = stored(extra.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_id", "copy"), "extra-documents")
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_id"), F.struct("*").alias("row"))
    repeated = rows.join(extra.filter("not copy"), ["id", "text_id"], "left_semi").dropDuplicates(["id", "text_id"])
    return rows.join(extra, ["id", "text_id"], "left_anti").unionByName(repeated).select("row.*")
