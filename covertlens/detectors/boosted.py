"""Gradient-boosted tree detector.

The training rows are dealt into slices of about ``fit_rows`` rows.  Each slice
grows its own trees from histograms of its rows, all slices side by side, and the
detector's log-odds are the mean of theirs.  So a task holds a bounded number of
rows, and more rows mean more tasks.  ``most_slices`` bounds the model: beyond that
many slices, training rows are sampled, each class in proportion.  Scoring reads
every row and runs on all executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from covertlens.detectors.trees import prepare_tree, sum_of_leaves
from covertlens.operators.ranking import bounded_slices
from covertlens.session import ship_package

NODES = "tree int, feature int, threshold double, left int, value double, gain double, weight double"
RIDGE = 1.0  # added to each leaf's curvature


def _best_splits(g: np.ndarray, h: np.ndarray, min_child: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, feature and bin of each node's best split; ``g`` and ``h`` are sums by node, feature and bin."""
    left_g, left_h = g.cumsum(2), h.cumsum(2)
    all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
    right_g, right_h = all_g - left_g, all_h - left_h
    gain = left_g ** 2 / (left_h + RIDGE) + right_g ** 2 / (right_h + RIDGE) - all_g ** 2 / (all_h + RIDGE)
    gain = np.where((left_h >= min_child) & (right_h >= min_child), gain, 0.0).reshape(len(g), -1)
    best = gain.argmax(1)
    return gain[np.arange(len(g)), best], best // g.shape[2], best % g.shape[2]


def grow_trees(x: np.ndarray, y: np.ndarray, weight: np.ndarray, settings: BoostedDetector) -> pd.DataFrame:
    """Nodes of all trees; a node's children are ``left`` and ``left + 1``, a leaf has feature -1."""
    rng = np.random.default_rng(settings.seed)
    n, p = x.shape
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, settings.max_bins + 1)[1:-1], method="lower")) for f in range(p)]
    binned = np.stack([np.searchsorted(c, x[:, f]) for f, c in enumerate(cuts)])  # by feature; bin b holds values up to cut b
    bins = max(map(len, cuts)) + 1
    margin, out, every = np.zeros(n), [], np.arange(n)
    for tree in range(settings.trees):
        chance = 1 / (1 + np.exp(-margin))
        g, h = weight * (chance - y), weight * chance * (1 - chance)
        rows = np.flatnonzero(rng.random(n) < settings.subsample)
        features = np.sort(rng.permutation(p)[:max(1, round(settings.colsample * p))])
        place = np.zeros(n, np.int64)  # every row's node, also of rows left out of the fit
        nodes = {name: [value] for name, value in (("feature", -1), ("threshold", 0.0), ("left", -1), ("gain", 0.0))}
        first = 0
        # Rows of the fit whose node is open, and what the sums need of them, side by side.
        own, own_g, own_h, own_bins = rows, g[rows], h[rows], [binned[f].take(rows) for f in features]
        for _ in range(settings.depth):
            open_nodes = len(nodes["left"]) - first
            at = place.take(own)
            if first and (at < first).any():
                kept = np.flatnonzero(at >= first)
                at, own, own_g, own_h = (part.take(kept) for part in (at, own, own_g, own_h))
                own_bins = [part.take(kept) for part in own_bins]
            if not open_nodes or not len(own):
                break
            sums = np.empty((2, open_nodes, len(features), bins))
            start = (at - first) * bins
            for k, own_bin in enumerate(own_bins):
                key = start + own_bin
                sums[0, :, k] = np.bincount(key, own_g, open_nodes * bins).reshape(open_nodes, bins)
                sums[1, :, k] = np.bincount(key, own_h, open_nodes * bins).reshape(open_nodes, bins)
            gain, feature, cut = _best_splits(*sums, settings.min_child)
            # A node that stays as it is is its own left child, and no bin lies above its cut.
            left, split_cut = np.arange(len(nodes["left"])), np.full(len(nodes["left"]), bins)
            split_feature = np.zeros(len(left), np.int64)
            for k in np.flatnonzero(gain > 1e-9):
                f = int(features[feature[k]])
                node, children = first + k, len(nodes["left"])
                nodes["feature"][node], nodes["threshold"][node] = f, float(cuts[f][cut[k]])
                nodes["left"][node], nodes["gain"][node] = children, float(gain[k])
                left[node], split_feature[node], split_cut[node] = children, f * n, cut[k]
                for name, value in (("feature", -1), ("threshold", 0.0), ("left", -1), ("gain", 0.0)):
                    nodes[name] += [value, value]
            above = binned.ravel().take(split_feature.take(place) + every) > split_cut.take(place)
            place = left.take(place) + above
            first = len(left)
        size, last = len(nodes["left"]), place.take(rows)
        held = np.bincount(last, weight[rows], size)
        for node in range(size - 1, -1, -1):  # children come after their parent
            if nodes["left"][node] >= 0:
                held[node] = held[nodes["left"][node]] + held[nodes["left"][node] + 1]
        value = -settings.learning_rate * np.bincount(last, g[rows], size) / (np.bincount(last, h[rows], size) + RIDGE)
        margin += value.take(place)
        out.append(pd.DataFrame({"tree": tree, **nodes, "value": value, "weight": held}))
    return pd.concat(out)


@dataclass
class BoostedDetector:
    """400 trees of depth 6, learning rate 0.05, row and column subsample 0.8 per tree.

    ``min_child`` is the least curvature of a child.  Positive rows carry
    ``pos_weight`` (negatives/positives of the whole frame).
    """

    trees: int = 400
    depth: int = 6
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample: float = 0.8
    min_child: float = 3.0
    seed: int = 42
    pos_weight: float = 1.0
    max_bins: int = 64
    fit_rows: int = 50_000
    most_slices: int = 16
    name: str = "boosted"

    def fit(self, train: DataFrame, cols: list[str]) -> BoostedModel:
        ship_package(train.sparkSession)
        dealt, slices = bounded_slices(train.select("record_id", *cols, "y"), "y", self.fit_rows, self.most_slices, self.seed)

        def grow(pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(["record_id", *cols])  # the same trees however the rows arrive
            y = pdf["y"].to_numpy(float)
            nodes = grow_trees(pdf[cols].to_numpy(float), y, np.where(y == 1, self.pos_weight, 1.0), self)
            return nodes.assign(tree=nodes["tree"] * slices + pdf["slice"].iloc[0], value=nodes["value"] / slices)[
                ["tree", "feature", "threshold", "left", "value", "gain", "weight"]]

        nodes = dealt.groupBy("slice").applyInPandas(grow, NODES).toPandas()
        return BoostedModel(nodes.sort_values("tree", kind="stable", ignore_index=True), cols)


class BoostedModel:
    def __init__(self, nodes: pd.DataFrame, cols: list[str]):
        self.cols = cols
        self.nodes = nodes
        self.trees = [{c: t[c].to_numpy() for c in ("feature", "threshold", "left", "value", "weight")} for _, t in nodes.groupby("tree")]

    def score(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add score = P(y=1) and pred = score ≥ threshold."""
        ship_package(df.sparkSession)
        trees = [prepare_tree(t["feature"], t["threshold"], t["left"], t["value"]) for t in self.trees]
        shared, cols = df.sparkSession.sparkContext.broadcast(trees), self.cols

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                yield pdf.assign(score=1 / (1 + np.exp(-sum_of_leaves(shared.value, pdf[cols].to_numpy(float)))))

        scored = df.mapInPandas(run, T.StructType([*df.schema.fields, T.StructField("score", T.DoubleType())]))
        return scored.withColumn("pred", (F.col("score") >= threshold).cast("int"))

    def importances(self) -> dict[str, float]:
        """Mean gain of each feature's splits, as shares of one."""
        splits = self.nodes[self.nodes["left"] >= 0].groupby("feature")["gain"].mean()
        return {c: float(splits.get(k, 0.0) / (splits.sum() or 1.0)) for k, c in enumerate(self.cols)}
