"""Quality rules for documents, with an n-gram perplexity band per language.

A first pass counts the trigrams of bytes inside the words of every document,
by language; Spark adds the counts up.  From them comes one modified Kneser-Ney
model per language: sorted arrays of trigram ids and their log probabilities,
with back-off tables for what was never counted.  A trigram id has 24 bits, so a
language's model stays below 140 MB however large the corpus is.

A second pass scores every whole text and computes the plain rules.  Bits are
counted per letter, so marks between words add to them and not to the text.
Documents whose perplexity lies outside their language's band are rejected: too
high is markup, shouting or noise, too low is boilerplate.  The band is the
median plus and minus ``BAND_WIDTH`` times the distance between median and quartile, and at
least ``LEAST_WIDTH`` bits, so ordinary documents stay inside it.

Copies of a text are no new evidence: models and bands count each distinct text
of a language once, and every row gets its text's verdict.

Null texts count as empty; texts without words have no perplexity and fail the
plain rules.  Rows without a language share a model.  Repeated rows are judged
alike.  Other columns are not read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covertlens.session import ship_package, stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
BAND_WIDTH = 11.0
LEAST_WIDTH = 0.25
HELD_WORDS = 1_000_000
WORD_BITS = 19  # 2^19 words of 64 bits
GAP = 32  # the byte between words
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())

RULES = ("text_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
         "n_repeat_words long, bits double")


def _trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Trigram ids of all words, each closed by a gap, and where each word's ids begin."""
    text = np.frombuffer(b"  " + b"  ".join(words) + b"  ", np.uint8).astype(np.int64)
    ids = (text[:-2] << 16) + (text[1:-1] << 8) + text[2:]
    ids = ids[(text[1:-1] != GAP) | (text[2:] != GAP)]
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    return ids, np.cumsum(lengths) - lengths


class KneserNey:
    """Interpolated modified Kneser-Ney model of the trigrams of one language."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.int32), counts[order]
        pair, context = self.ids & 0xFFFF, self.ids >> 8
        followers = np.bincount(pair, minlength=1 << 16)  # symbols seen before each pair
        lower = np.flatnonzero(followers)
        single = np.bincount(lower & 0xFF, minlength=256)
        base = single / max(single.sum(), 1) * 0.99 + 0.01 / 256
        share, weight = self._discounted(followers, np.arange(1 << 16) >> 8, 256)
        self.pairs = share + weight[np.arange(1 << 16) >> 8] * base[np.arange(1 << 16) & 0xFF]
        share, self.weight = self._discounted(counts, context, 1 << 16)
        self.bits = -np.log2(share + self.weight[context] * self.pairs[pair]).astype(np.float32)

    @staticmethod
    def _discounted(counts: np.ndarray, context: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each count's discounted share of its context, and the mass that every context leaves."""
        once, twice, thrice, often = (max(int((counts == k).sum()), 1) for k in (1, 2, 3, 4))
        y = once / (once + 2 * twice)
        steps = np.clip([0, 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * often / thrice],
                        [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])
        discount = steps[np.minimum(counts, 3)]
        total = np.bincount(context, counts, n)
        left = np.where(total > 0, np.bincount(context, discount, n) / np.maximum(total, 1), 1.0)
        return (counts - discount) / np.maximum(total[context], 1), left

    def score(self, words: list[bytes]) -> np.ndarray:
        """Bits that the model needs for each word and the gap after it."""
        ids, starts = _trigrams(words)
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        unseen = -np.log2(self.weight[ids >> 8] * self.pairs[ids & 0xFFFF])
        return np.add.reduceat(np.where(self.ids[at] == ids, self.bits[at], unseen), starts)


def train(docs: DataFrame) -> dict[str | None, KneserNey]:
    """One model per language from the trigrams of all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str | None, Counter[bytes]] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                held.setdefault(lang, Counter()).update((text.as_py() or "").encode().split())
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from counted(held)
                held = {}
        yield from counted(held)

    def counted(held: dict[str | None, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, words in held.items():
            if words:
                ids, starts = _trigrams(list(words))
                each = np.repeat(np.fromiter(words.values(), np.int64, len(words)), np.diff([*starts, len(ids)]))
                seen, place = np.unique(ids, return_inverse=True)
                total = np.bincount(place, each).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                                  pa.array(total)], ["lang", "trigram", "n"])

    ship_package(docs.sparkSession)
    counts = (docs.select("lang", "text").mapInArrow(count, "lang string, trigram int, n long")
              .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas())
    return {None if lang is None or lang != lang else lang: KneserNey(x["trigram"].to_numpy(), x["n"].to_numpy())
            for lang, x in counts.groupby("lang", dropna=False)}


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    starts = np.flatnonzero(np.fromiter((counts[w] > 1 for w in windows), bool, len(windows)))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def measure(texts: DataFrame, models: dict[str | None, KneserNey]) -> DataFrame:
    """The plain rules' counts and the bits per letter of every whole text."""
    shared = texts.sparkSession.sparkContext.broadcast(models)

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, dict[bytes, float]] = {}
        for batch in batches:
            rows = []
            for text_id, lang, value in zip(batch.column("text_id").to_pylist(), batch.column("lang").to_pylist(),
                                            batch.column("text"), strict=True):
                text = value.as_py() or ""
                words = text.encode().split()
                bits = None
                if words:
                    scores = known.setdefault(lang, {})
                    new = [w for w in set(words) if w not in scores]
                    if len(scores) > HELD_WORDS:
                        scores.clear()
                        new = list(set(words))
                    if new:
                        scores.update(zip(new, shared.value[lang].score(new).tolist(), strict=True))
                    bits = sum(map(scores.__getitem__, words)) / max(len(text.encode().translate(None, NO_LETTERS)), 1)
                rows.append((text_id, lang, len(words), len(text) - sum(map(text.count, SPACES)),
                             sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words), bits))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)

    schema = pa.schema([("text_id", pa.int64()), ("lang", pa.string()), *((c, pa.int64()) for c in
                        ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), ("bits", pa.float64())])
    return texts.select("text_id", "lang", "text").mapInArrow(rules, RULES)


def each_text_once(rows: DataFrame) -> DataFrame:
    """``rows`` without the copies of a ``text_id``; texts without copies stay where they are.

    The ids that occur twice or more set bits of a table with a fixed size.  Only
    rows whose id has its bit set, by a copy or by chance, are shuffled and compared.
    """
    def word(text_id: str) -> Column:
        return F.shiftrightunsigned(text_id, 64 - WORD_BITS)

    repeated = rows.groupBy("text_id").agg(F.count("*").alias("n")).filter("n > 1")
    bits = repeated.groupBy(word("text_id").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(text_id & 63))")).alias("bits"))
    bits = stored(bits, "repeated-texts")
    marked = rows.join(F.broadcast(bits), word("text_id") == F.col("word"), "left")
    is_set = F.coalesce(F.expr("getbit(bits, int(text_id & 63))") == 1, F.lit(False))
    return marked.filter(~is_set).select(rows.columns).unionByName(marked.filter(is_set).select(rows.columns).dropDuplicates(["text_id"]))


def judge(docs: DataFrame) -> DataFrame:
    """The rules' counts for every document, ``base_failed``, and ``kept``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text.alias("text"), F.xxhash64(F.isnull("lang"), "lang", text).alias("text_id"))
    texts = each_text_once(rows.drop("doc_id"))
    measured = stored(measure(texts, train(texts)), "quality-rules")
    base_failed = ((F.col("n_words") < FEWEST_WORDS)
                   | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    judged = measured.withColumn("base_failed", base_failed)
    quartile = F.percentile_approx("bits", F.lit([0.25, 0.5, 0.75]), F.lit(10_000))
    bands = judged.filter(~base_failed).groupBy("lang").agg(quartile.alias("q"))
    width = [F.greatest(BAND_WIDTH * (F.col("q")[k + 1] - F.col("q")[k]), F.lit(LEAST_WIDTH)) for k in (0, 1)]
    bands = bands.select(F.col("lang").alias("band_lang"), (F.col("q")[1] - width[0]).alias("lower"),
                         (F.col("q")[1] + width[1]).alias("upper"))
    inside = F.col("bits").between(F.col("lower"), F.col("upper"))
    judged = (judged.join(stored(bands, "perplexity-bands"), F.col("lang").eqNullSafe(F.col("band_lang")), "left")
              .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))))
    return rows.select("doc_id", "text_id").join(judged, "text_id").select("doc_id", *judged.drop("text_id").columns)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return (judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    F.pow(F.lit(2.0), "bits").alias("perplexity")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass; rows that share a ``doc_id``, or have none, pass or fail together."""
    rejected = judge(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("rejected_id")).distinct()
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["rejected_id"]), "left_anti")
