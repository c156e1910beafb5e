"""Benchmark passages in a corpus, also where they were edited.

Benchmark items are cut into windows of ``WINDOW`` characters, one every ``STEP``
characters.  A document leaks an item when one of its windows occurs within an
edit budget of a tenth of the window's length.  A verbatim quote as long as a
window is found wherever it begins: the nearest window starts at most half a step
away, which takes half of the budget.  By the q-gram lemma such an occurrence shares at least
``length - q + 1 - q * budget`` character q-grams with the window, and they all
lie in a band of neighbouring diagonals, one wider than the budget.  Shared
q-grams are counted in overlapping bands, of which one holds the whole
occurrence; bands that reach the bound are verified by an alignment that stays
within the band.

Case and runs of white space are ignored.  Documents and items may be null or
empty: they match nothing.  Items under ``SHORTEST`` characters are too common to
be a passage and aren't searched.  Repeated rows give repeated results.  Other
columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.session import ship_package, stored

Q = 8
WINDOW = 100
STEP = 10
SHORTEST = 24
BUDGET_SHARE = 0.1
BAND = int(WINDOW * BUDGET_SHARE) + 1
INDEX_CHARS = 800_000
SCAN_CHARS = 2_000_000
LEAKS = "doc_id long, item_id long, n_windows long, edits long"


def characters(text: str | None) -> np.ndarray:
    """Code points of a text without case and runs of white space."""
    return np.frombuffer(" ".join((text or "").lower().split()).encode("utf-32-le", "replace"), np.uint32)


def qgrams(chars: np.ndarray) -> np.ndarray:
    """Hash of the q-gram at each position, doubled up from single characters."""
    codes, base, length = chars.astype(np.uint64), 0x9E3779B97F4A7C15, 1
    while length < Q:
        codes = codes[:max(len(codes) - length, 0)] * np.uint64(base) + codes[length:]
        base, length = base * base % (1 << 64), 2 * length
    return codes


class WindowIndex:
    """The windows of a set of items, and where each q-gram occurs in them."""

    BITS = 22

    def __init__(self, items: list[tuple[int, str | None]]):
        texts, owners = [], []
        for item_id, text in items:
            chars = characters(text)
            if len(chars) >= SHORTEST:
                last = max(len(chars) - WINDOW, 0)
                for start in sorted({*range(0, last, STEP), last}):
                    texts.append(chars[start:start + WINDOW])
                    owners.append(item_id)
        self.owner = np.array(owners, np.int64)
        self.length = np.array([len(t) for t in texts], np.int64)
        # The budget leaves the lemma's bound at one q-gram or more.
        self.budget = np.minimum(self.length * BUDGET_SHARE, (self.length - Q) // Q).astype(np.int64)
        self.least = self.length - Q + 1 - Q * self.budget
        self.chars = np.zeros((len(texts), WINDOW), np.uint32)
        for k, t in enumerate(texts):
            self.chars[k, :len(t)] = t
        grams = [qgrams(t) for t in texts]
        codes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(codes, kind="stable")
        self.window = np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order]
        self.offset = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << self.BITS, bool)
        self.seen[self.codes >> np.uint64(64 - self.BITS)] = True

    def search(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verified occurrences in ``chars``: window, position (give or take a band) and edits."""
        grams = qgrams(chars)
        at = np.flatnonzero(self.seen[grams >> np.uint64(64 - self.BITS)])
        code = np.searchsorted(self.codes, grams[at])
        code[code == len(self.codes)] = 0
        exact = self.codes[code] == grams[at] if len(self.codes) else np.zeros(0, bool)
        at, code = at[exact], code[exact]
        n = self.count[code]
        entry = np.repeat(self.first[code] - np.cumsum(n) + n, n) + np.arange(n.sum())
        diagonal = np.repeat(at, n) - self.offset[entry] + 2 * WINDOW
        # A band overlaps the next one by half, so the halves are counted and neighbours added up.
        half, n = np.unique((self.window[entry] << 36) + diagonal // BAND, return_counts=True)
        shared = n + np.where(np.diff(half, append=-1) == 1, np.roll(n, -1), 0)
        first = np.diff(half, prepend=-1) != 1
        keys, shared = np.concatenate([half, half[first] - 1]), np.concatenate([shared, n[first]])
        window, band = keys >> 36, keys & ((1 << 36) - 1)
        enough = shared >= self.least[window]
        window, start = window[enough], band[enough] * BAND - 2 * WINDOW
        edits = np.concatenate([np.zeros(0, np.int64), *(self._align(chars, window[k:k + 20_000], start[k:k + 20_000])
                                                         for k in range(0, len(window), 20_000))])
        good = edits <= self.budget[window]
        return window[good], start[good], edits[good]

    def _align(self, chars: np.ndarray, window: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Fewest edits between each window and a stretch of ``chars`` on diagonals within two bands of ``start``."""
        steps = np.arange(2 * BAND)
        cost = np.zeros((len(window), 2 * BAND), np.int64)
        best = np.full(len(window), WINDOW, np.int64)
        for row in range(int(self.length[window].max(initial=0))):
            place = start[:, None] + row + steps
            there = np.where((place >= 0) & (place < len(chars)), chars[np.clip(place, 0, len(chars) - 1)], 0)
            left_out = np.pad(cost[:, 1:] + 1, ((0, 0), (0, 1)), constant_values=WINDOW)
            cost = np.minimum(cost + (there != self.chars[window, row][:, None]), left_out)
            cost = np.minimum.accumulate(cost - steps, 1) + steps
            ends = self.length[window] == row + 1
            best[ends] = cost[ends].min(1)
        return best


def _leaks_of(docs: DataFrame, items: list[tuple[int, str | None]]) -> DataFrame:
    """Leaks of one block of items, which every task holds as an index."""
    index = docs.sparkSession.sparkContext.broadcast(WindowIndex(items))
    gap = np.zeros(BAND, np.uint32)  # dearer to cross than any budget

    def scan(doc_ids: list[int], texts: list[np.ndarray]) -> pd.DataFrame:
        starts = np.cumsum([0, *(len(t) + BAND for t in texts)])
        window, at, edits = index.value.search(np.concatenate([x for t in texts for x in (t, gap)]))
        middle = at + index.value.length[window] // 2
        found = pd.DataFrame({"k": np.searchsorted(starts, middle, "right") - 1, "item_id": index.value.owner[window],
                              "window": window, "edits": edits})
        found = found.groupby(["k", "item_id"], as_index=False).agg(n_windows=("window", "nunique"), edits=("edits", "min"))
        found.insert(0, "doc_id", pd.array([doc_ids[k] for k in found.pop("k")], "Int64"))
        return found

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                texts.append(characters(text.as_py()))
                held += len(texts[-1])
                if held >= SCAN_CHARS:
                    yield pa.RecordBatch.from_pandas(scan(doc_ids, texts), preserve_index=False)
                    doc_ids, texts, held = [], [], 0
        if texts:
            yield pa.RecordBatch.from_pandas(scan(doc_ids, texts), preserve_index=False)

    return docs.select("doc_id", "text").mapInArrow(leaks, LEAKS)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which documents hold a passage of which items.

    Returns one row per document and item: the item's windows that occur and
    the fewest edits of one.  Items are searched in blocks of about
    ``INDEX_CHARS`` characters, so the index has the same size for any benchmark.
    """
    ship_package(docs.sparkSession)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + total // INDEX_CHARS
    out = None
    for k in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k)
        part = _leaks_of(docs, [tuple(r) for r in block.select("item_id", "text").collect()])
        out = part if out is None else out.unionByName(part)
    return out


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that leak into the documents."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no passage of ``items``; rows without an id stay."""
    leaks = stored(find_leaks(docs, items).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)
