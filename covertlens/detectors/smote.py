"""SMOTE oversampling of the minority class of (standardised) training rows.

Synthetic rows are x + u·(n − x), n one of x's k = 5 nearest minority rows.

Exact nearest neighbours without comparing all pairs:

1. equal rows become one *vector* with a number of copies, so a value that most
   rows share costs one search;
2. a tree of cuts, learned from at most ``TREE_ROWS`` vectors, divides space into
   leaves of about ``LEAF_ROWS`` vectors; the nearest rows within its own leaf
   give each vector a radius;
3. a vector then visits only the leaves whose members' bounds come nearer than
   its radius.

Each row gets ⌊need/n⌋ or ⌈need/n⌉ synthetic rows, spread evenly, so that the
classes end up exactly equal.  Only vectors that get any are searched for.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covertlens.session import ship_package, stored

K = 5
LEAF_ROWS = 1024
TREE_ROWS = 400_000
LEAST_SAMPLED = 256  # vectors of the tree's sample in a leaf; fewer would leave some leaves nearly empty
BUCKETS = 4096
BLOCK = 10_000
AT_ONCE = 256
_GROWING = threading.Lock()  # jobs that start side by side hold one sample at a time

# A neighbour is its distance followed by its coordinates.
_NEAR = "at array<double>, made long, near array<array<double>>"


class SpaceTree:
    """Cuts space into leaves with about equally many vectors."""

    def __init__(self, sample: np.ndarray, leaf_rows: int):
        nodes, todo = [], [sample]
        for own, x in enumerate(todo):  # grows as nodes are cut
            todo[own] = None  # only rows of nodes still to be cut stay in memory
            if len(x) <= leaf_rows:
                nodes.append((0, 0.0, own, own))
                continue
            middle = np.partition(x, len(x) // 2, axis=0)[len(x) // 2]
            below, upto = (x < middle).sum(0), (x <= middle).sum(0)
            before, after = np.minimum(below, len(x) - below), np.minimum(upto, len(x) - upto)
            balance = np.maximum(before, after)
            dim = int(np.where(2 * balance >= balance.max(), x.std(0), -1.0).argmax())
            values = x[:, dim]
            cut = middle[dim] if before[dim] >= after[dim] else values[values > middle[dim]].min()
            nodes.append((dim, cut, len(todo), len(todo) + 1))
            todo += [x[values < cut], x[values >= cut]]
        dims, cuts, low, high = zip(*nodes, strict=True)
        self.dim, self.cut, self.low, self.high = np.array(dims), np.array(cuts), np.array(low), np.array(high)

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        node, rows = np.zeros(len(x), np.int64), np.arange(len(x))
        while True:
            below = np.where(x[rows, self.dim[node]] < self.cut[node], self.low[node], self.high[node])
            if (below == node).all():
                return node
            node = below

    def set_bounds(self, leaves: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> None:
        """Take the bounds of each leaf's members, and derive those of the nodes above."""
        self.lower = np.full((len(self.dim), lower.shape[1]), np.inf)
        self.upper = -self.lower
        self.lower[leaves], self.upper[leaves] = lower, upper
        for node in np.flatnonzero(self.low != np.arange(len(self.low)))[::-1]:
            children = [self.low[node], self.high[node]]
            self.lower[node], self.upper[node] = self.lower[children].min(0), self.upper[children].max(0)

    def within(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (index into x, leaf) whose distance is below the radius."""
        row, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        rows, leaves = [], []
        while len(row):
            gap = np.maximum(np.maximum(self.lower[node] - x[row], x[row] - self.upper[node]), 0)
            near = np.sqrt((gap ** 2).sum(1)) < radius[row]
            row, node = row[near], node[near]
            leaf = self.low[node] == node
            rows.append(row[leaf])
            leaves.append(node[leaf])
            row, node = row[~leaf], node[~leaf]
            row, node = np.tile(row, 2), np.concatenate([self.low[node], self.high[node]])
        return np.concatenate(rows), np.concatenate(leaves)


def _coordinates(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _lists(values: list[np.ndarray], index: pd.Index) -> pd.Series:
    """A column of lists, also where it is empty."""
    return pd.Series([v.tolist() for v in values], index=index, dtype=object)


def _nearest(x: np.ndarray, members: np.ndarray, copies: np.ndarray, n: int) -> list[np.ndarray]:
    """The ``n`` nearest rows of each ``x``, nearest first; no more than ``n`` copies of a vector can count."""
    rows = np.repeat(members, np.minimum(copies, n), axis=0)
    out = []
    for start in range(0, len(x), AT_ONCE):
        part = x[start:start + AT_ONCE]
        dist = np.sqrt(sum((part[:, d, None] - rows[None, :, d]) ** 2 for d in range(x.shape[1])))
        best = np.argpartition(dist, n - 1, axis=1)[:, :n] if len(rows) > n else np.tile(np.arange(len(rows)), (len(part), 1))
        best = np.take_along_axis(best, np.take_along_axis(dist, best, 1).argsort(1), 1)
        out += list(np.concatenate([np.take_along_axis(dist, best, 1)[:, :, None], rows[best]], 2))
    return out


def nearest_neighbours(vectors: DataFrame, k: int = K, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """The k nearest rows of every vector that is to be made new rows from.

    ``vectors`` has distinct coordinates ``at``, the number of rows with them
    (``copies``) and of new rows (``made``).  Returns at, made and near, where
    one of a vector's own copies stands for the row itself and is left out.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    n = vectors.count()
    share = min(1.0, TREE_ROWS / max(n, 1))
    with _GROWING:
        sample = vectors.filter(F.pmod(F.xxhash64("at"), F.lit(1 << 30)) < int(share * (1 << 30))).select("at").toArrow()
        x = pc.list_flatten(sample["at"]).to_numpy().reshape(len(sample), -1)
        del sample
        dims = range(x.shape[1])
        tree = SpaceTree(x, max(int(leaf_rows * share), min(LEAST_SAMPLED, leaf_rows)))
        del x
    cuts = spark.sparkContext.broadcast(tree)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=cuts.value.leaf_of(_coordinates(batch["at"])))

    def own_leaf(members: pd.DataFrame) -> pd.DataFrame:
        wanted = members[members["made"] > 0]
        x = _coordinates(members["at"])
        near = _nearest(x[(members["made"] > 0).to_numpy()], x, members["copies"].to_numpy(), k + 1)
        return wanted[["at", "made"]].assign(near=_lists(near, wanted.index), leaf=wanted["leaf"])

    placed = stored(vectors.mapInPandas(place, "at array<double>, copies long, made long, leaf long"), "placed-vectors")
    first = stored(placed.groupBy("leaf").applyInPandas(own_leaf, f"{_NEAR}, leaf long"), "neighbours-in-leaf")

    bounds = placed.groupBy("leaf").agg(F.array(*(F.min(F.col("at")[d]) for d in dims)).alias("lower"),
                                        F.array(*(F.max(F.col("at")[d]) for d in dims)).alias("upper")).toPandas()
    tree.set_bounds(bounds["leaf"].to_numpy(), _coordinates(bounds["lower"]), _coordinates(bounds["upper"]))
    bounded = spark.sparkContext.broadcast(tree)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), AT_ONCE):
                part = batch.iloc[start:start + AT_ONCE]
                radius = np.array([near[k][0] if len(near) > k else np.inf for near in part["near"]])
                row, leaf = bounded.value.within(_coordinates(part["at"]), radius)
                other = leaf != part["leaf"].to_numpy()[row]
                row, leaf = row[other], leaf[other]
                yield pd.DataFrame({"at": part["at"].to_numpy()[row], "radius": radius[row], "leaf": leaf})

    def other_leaf(members: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        if visitors.empty:
            return visitors[["at"]].assign(made=0, near=_lists([], visitors.index))
        near = _nearest(_coordinates(visitors["at"]), _coordinates(members["at"]), members["copies"].to_numpy(), k + 1)
        near = [v[v[:, 0] < r] for v, r in zip(near, visitors["radius"], strict=True)]
        return visitors[["at"]].assign(made=0, near=_lists(near, visitors.index))

    visitors = first.select("at", "near", "leaf").mapInPandas(visit, "at array<double>, radius double, leaf long")
    second = (placed.select("leaf", "at", "copies").groupBy("leaf").cogroup(visitors.groupBy("leaf"))
              .applyInPandas(other_leaf, _NEAR).filter(F.size("near") > 0))
    found = F.array_sort(F.flatten(F.collect_list("near")))
    return first.drop("leaf").unionByName(second).groupBy("at").agg(F.max("made").alias("made"), F.slice(found, 2, k).alias("near"))


def _shared_out(vectors: DataFrame, n_rows: int, need: int, seed: int) -> DataFrame:
    """Give each vector its part of ``need`` new rows as ``made``, in proportion to its copies.

    Running totals are kept per hash bucket, so no task orders all vectors.
    """
    order = F.xxhash64(F.lit(seed), "at")
    vectors = stored(vectors.withColumn("bucket", F.pmod(order, F.lit(BUCKETS))), "minority-vectors")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (vectors.groupBy("bucket").agg(F.sum("copies").alias("n"))
              .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    running = F.sum("copies").over(Window.partitionBy("bucket").orderBy(order, "at").rowsBetween(Window.unboundedPreceding, 0))
    return (vectors.withColumn("running", running).join(F.broadcast(starts), "bucket").withColumn("upto", F.col("start") + F.col("running"))
            .selectExpr("at", "copies", f"CAST(upto AS DECIMAL(19)) * {need} div {n_rows} - "
                                        f"CAST(upto - copies AS DECIMAL(19)) * {need} div {n_rows} AS made"))


def _unit(*cols) -> "F.Column":
    return (F.abs(F.xxhash64(*cols)) % 1_000_000_007) / 1_000_000_007.0


def smote(train: DataFrame, cols: list[str], k: int = K, seed: int = 42) -> DataFrame:
    """Training rows plus synthetic minority rows until both classes are equal.

    Output: record_id (null for synthetic rows), y, synthetic, cols.
    Fails when the minority class has fewer than k + 1 rows, or features that
    are missing or infinite.
    """
    counts = {r["y"]: r["count"] for r in train.groupBy("y").count().collect()}
    real = train.select("record_id", "y", F.lit(False).alias("synthetic"), *cols)
    if len(counts) < 2:
        return real
    minority = min(counts, key=lambda c: (counts[c], c))
    n_min, n_maj = counts[minority], max(counts.values())
    need = n_maj - n_min
    if need == 0:
        return real
    if n_min < k + 1:
        raise ValueError(f"oversampling needs at least {k + 1} minority rows, got {n_min}")
    rows = train.filter(F.col("y") == minority).select(F.array(*(F.col(c).cast("double") for c in cols)).alias("at"))
    if rows.filter(~F.forall("at", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))).take(1):
        raise ValueError("oversampling needs features without missing or infinite values")
    vectors = stored(_shared_out(rows.groupBy("at").agg(F.count("*").alias("copies")), n_min, need, seed), "shared-out-vectors")
    near = nearest_neighbours(vectors, k)
    # A vector that most rows share gets most new rows; blocks let many tasks make them.
    blocks = (near.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("made") - 1, F.lit(BLOCK).cast("long"))))
              .repartition("at", "first"))
    new = (blocks.withColumn("j", F.explode(F.sequence("first", F.least(F.col("first") + BLOCK, F.col("made")) - 1)))
           .withColumn("n", F.col("near")[F.pmod(F.xxhash64(F.lit(seed), "at", "j"), F.lit(k)).cast("int")])
           .withColumn("u", _unit(F.lit(seed), F.col("at"), F.col("j"), F.lit("gap"))))
    synthetic = stored(new.select(
        F.lit(None).cast("long").alias("record_id"), F.lit(minority).cast("int").alias("y"), F.lit(True).alias("synthetic"),
        *((F.col("at")[d] + F.col("u") * (F.col("n")[d + 1] - F.col("at")[d])).alias(c) for d, c in enumerate(cols))), "synthetic-rows")
    made = synthetic.count()
    if made != need:
        raise RuntimeError(f"oversampling made {made} of {need} rows")
    return real.unionByName(synthetic)
