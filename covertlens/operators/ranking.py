"""Seeded, reproducible row orders: exact-count samples, stratified folds, hold-out splits.

A row's position is the md5 of ``seed|record_id`` (hex, so string order is
numeric order), ties broken by record_id.  Ranks within a class are computed
without one giant window: the first three hex digits cut each class into 4096
hash buckets, bucket sizes (at most classes × 4096 rows, independent of the
data) are prefix-summed and broadcast, and ``row_number`` runs only inside a
(class, bucket).  A hot class is thereby spread over 4096 tasks.
"""

from __future__ import annotations

import math
import warnings
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEX_DIGITS = 3  # 16**3 = 4096 hash buckets per class


def order_key(seed: int, *cols: str) -> Column:
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def _with_key(df: DataFrame, seed: int, id_cols: list[str]) -> DataFrame:
    key = order_key(seed, *id_cols)
    return df.withColumn("_key", key).withColumn(
        "_bucket", F.conv(F.substring("_key", 1, HEX_DIGITS), 16, 10).cast("int"))


def _bucket_offsets(keyed: DataFrame, class_cols: list[str]) -> DataFrame:
    sizes = keyed.groupBy(*class_cols, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*class_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))


def class_rank(df: DataFrame, class_cols: list[str], seed: int, id_cols: list[str] | None = None) -> DataFrame:
    """Add ``_rank`` (1-based) of each row within its class in seeded hash order."""
    id_cols = id_cols or ["record_id"]
    keyed = _with_key(df, seed, id_cols)
    offsets = _bucket_offsets(keyed, class_cols)
    w = Window.partitionBy(*class_cols, "_bucket").orderBy("_key", *id_cols)
    return (keyed.join(F.broadcast(offsets.drop("_size")), [*class_cols, "_bucket"])
            .withColumn("_rank", F.col("_offset") + F.row_number().over(w))
            .drop("_key", "_bucket", "_offset"))


def exact_sample(df: DataFrame, class_cols: list[str], targets: DataFrame, seed: int,
                 id_cols: list[str] | None = None) -> DataFrame:
    """Keep exactly ``_target`` rows per class (``targets``: class_cols + _target).

    Only the one bucket per class that straddles the target is ranked; buckets
    wholly below it are kept and buckets above it dropped without sorting.
    """
    id_cols = id_cols or ["record_id"]
    keyed = _with_key(df, seed, id_cols)
    offsets = _bucket_offsets(keyed, class_cols).join(F.broadcast(targets), class_cols)
    j = keyed.join(F.broadcast(offsets), [*class_cols, "_bucket"])
    whole = j.where(F.col("_offset") + F.col("_size") <= F.col("_target"))
    edge = j.where((F.col("_offset") < F.col("_target")) & (F.col("_offset") + F.col("_size") > F.col("_target")))
    w = Window.partitionBy(*class_cols, "_bucket").orderBy("_key", *id_cols)
    edge = edge.withColumn("_r", F.col("_offset") + F.row_number().over(w)).where(
        F.col("_r") <= F.col("_target")).drop("_r")
    cols = [c for c in df.columns]
    return whole.select(*cols).unionByName(edge.select(*cols))


def half_even_count(frac: float, n: int) -> int:
    """round-half-even(frac·n) computed exactly (frac taken as its decimal text)."""
    return int(round(Fraction(str(frac)) * n))


def class_counts(df: DataFrame, class_cols: list[str]) -> list:
    """Row count per class on the driver (one small row per class)."""
    return df.groupBy(*class_cols).count().collect()


def bounded_sample(df: DataFrame, label: str, limit: int, seed: int) -> DataFrame:
    """All rows, or about ``limit`` of them with each class in proportion where there are more."""
    counts = {r[label]: r["count"] for r in class_counts(df, [label])}
    total = sum(counts.values())
    if total <= limit:
        return df
    quotas = [(c, -(-n * limit // total)) for c, n in counts.items()]
    targets = df.sparkSession.createDataFrame(quotas, f"{label} {dict(df.dtypes)[label]}, _target long")
    return exact_sample(df, [label], targets, seed)


def bounded_slices(df: DataFrame, label: str, slice_rows: int, most_slices: int, seed: int) -> tuple[DataFrame, int]:
    """Add ``slice``: rows dealt at random into slices of about ``slice_rows``; also returns how many slices there are.

    Every slice has a partition of its own, so that work on them runs side by side.  More than ``most_slices`` of
    them are not made; a larger frame is sampled, each class in proportion.
    """
    rows = bounded_sample(df, label, slice_rows * most_slices, seed)
    slices = min(most_slices, max(1, -(-rows.count() // slice_rows)))
    dealt = rows.withColumn("slice", F.pmod(F.xxhash64(F.lit(seed), "record_id"), F.lit(slices)).cast("int"))
    return dealt.repartitionById(slices, F.col("slice")), slices


def fold_count(smallest: int, k: int) -> int:
    if smallest < k:
        new_k = max(2, smallest)
        warnings.warn(f"smallest class has {smallest} rows < {k} folds; using {new_k} folds", stacklevel=2)
        return new_k
    return k


def stratified_folds(df: DataFrame, label: str, k: int, seed: int) -> DataFrame:
    """Add ``fold`` in 0..k−1: within each label value, (rank − 1) mod k.

    Fold sizes within a class therefore differ by at most one.  k drops to
    max(2, smallest class) with a warning when a class is smaller than k.
    """
    counts = class_counts(df, [label])
    k = fold_count(min(r["count"] for r in counts), k) if counts else k
    ranked = class_rank(df, [label], seed)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank")


def holdout_quotas(counts: dict, test_frac: float) -> dict:
    """Per-class test counts summing to exactly ceil(frac·n), each within one of frac·n_c."""
    frac = Fraction(str(test_frac))
    total = math.ceil(frac * sum(counts.values()))
    base = {c: math.floor(frac * n) for c, n in counts.items()}
    rest = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(frac * counts[c] - base[c]), str(c)))
    for c in order[:rest]:
        base[c] += 1
    return base


def holdout_split(df: DataFrame, label: str, test_frac: float, seed: int) -> DataFrame:
    """Add boolean ``is_test``: a stratified hold-out of exactly ceil(frac·n) rows."""
    counts = {r[label]: r["count"] for r in class_counts(df, [label])}
    quotas = holdout_quotas(counts, test_frac)
    spark = df.sparkSession
    q = spark.createDataFrame([(c, int(v)) for c, v in quotas.items()],
                              f"{label} {dict(df.dtypes)[label]}, _quota long")
    ranked = class_rank(df, [label], seed).join(F.broadcast(q), label)
    return ranked.withColumn("is_test", F.col("_rank") <= F.col("_quota")).drop("_rank", "_quota")
