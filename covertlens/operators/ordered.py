"""Ordered class histogram: per distinct value, class counts and counts below it.

Rank statistics (Mann-Whitney U, Kruskal-Wallis, KS), ranking metrics
(average precision, ROC area) and exact quantiles all reduce to this frame.

A plain ``Window.partitionBy(group).orderBy(value)`` would put every distinct
value of a feature into one task.  Instead the distinct values of each group
are cut into buckets at approximate percentiles; bucket totals (at most
``groups × n_buckets`` rows, independent of the data size) are prefix-summed
and broadcast, and the running sum is taken only inside (group, bucket).
The result is exact for any cut points — the approximation only balances the
buckets.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def cuts_below(cuts: str, value: str, n: int) -> Column:
    """How many of the ``n`` ascending numbers in the array ``cuts`` are less than ``value``.

    Every ``step``-th cut tells which stretch holds the place, so about 2·√n comparisons do instead of n.
    """
    step = max(1, math.isqrt(n))
    whole = sum(((F.col(cuts)[k - 1] < F.col(value)).cast("int") for k in range(step, n + 1, step)), F.lit(0)) * step
    return whole + F.size(F.filter(F.slice(cuts, whole + 1, step), lambda c: c < F.col(value)))


def _bucketed_prefix(counts: DataFrame, keys: list[str], value: str, count_cols: list[str],
                     n_buckets: int) -> DataFrame:
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = counts.groupBy(*keys).agg(
        F.percentile_approx(F.col(value), probs, 10 * n_buckets).alias("_cuts"))
    bucketed = counts.join(F.broadcast(cuts), keys, "inner").withColumn(
        "_bucket", cuts_below("_cuts", value, len(probs))).drop("_cuts")
    totals = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in count_cols])
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        *keys, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in count_cols],
        *[F.sum(f"_tot_{c}").over(whole).alias(f"_all_{c}") for c in count_cols])
    inner = (Window.partitionBy(*keys, "_bucket").orderBy(value)
             .rowsBetween(Window.unboundedPreceding, -1))
    return bucketed.join(F.broadcast(offsets), [*keys, "_bucket"]).select(
        *keys, value, *count_cols,
        *[(F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(inner), F.lit(0))).alias(f"{c}_below")
          for c in count_cols],
        *[F.col(f"_all_{c}") for c in count_cols])


def ordered_counts(counts: DataFrame, keys: list[str], value: str, count_cols: list[str],
                   n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``<c>_below`` = sum of ``c`` over strictly smaller values in the same group
    and ``_all_<c>``, its group total.

    ``counts`` must hold one row per (keys, value).
    """
    return _bucketed_prefix(counts, keys, value, count_cols, n_buckets)


def class_histogram(df: DataFrame, keys: list[str], value: str, cls: Column | None,
                    classes: dict[str, object] | None = None,
                    n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Ordered class histogram of ``value`` per group ``keys``.

    ``classes`` maps a count-column suffix to the class value (``cls == v``);
    with ``cls`` None a single count ``n_all`` is kept.  Output: keys, value,
    ``n_<c>``, ``n_<c>_below``, and the group totals ``tot_<c>``.  NULL values
    are dropped.  Partial aggregation collapses ties before any shuffle.
    """
    names = list(classes) if classes else ["all"]
    if classes:
        aggs = [F.sum(F.when(cls == v, 1).otherwise(0)).cast("long").alias(f"n_{k}") for k, v in classes.items()]
    else:
        aggs = [F.count(F.lit(1)).alias("n_all")]
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(*aggs)
    ordered = ordered_counts(counts, keys, value, [f"n_{k}" for k in names], n_buckets)
    return ordered.select(*keys, value, *[f"n_{k}" for k in names], *[f"n_{k}_below" for k in names],
                          *[F.col(f"_all_n_{k}").alias(f"tot_{k}") for k in names])


def quantile_parts(value: str, n: str, below: str, total: str, p: float, name: str) -> list[Column]:
    """Aggregates that locate the two order statistics around position p·(N−1).

    Used inside ``groupBy(keys).agg(...)`` over a class histogram; finish with
    :func:`quantile_finish`.
    """
    pos = F.lit(p) * (F.col(total) - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    hit_lo = (F.col(n) > 0) & (F.col(below) <= lo) & (lo < F.col(below) + F.col(n))
    hit_hi = (F.col(n) > 0) & (F.col(below) <= hi) & (hi < F.col(below) + F.col(n))
    return [
        F.max(F.when(hit_lo, F.col(value))).alias(f"_{name}_lo"),
        F.max(F.when(hit_hi, F.col(value))).alias(f"_{name}_hi"),
        F.max(pos - lo).alias(f"_{name}_frac"),
    ]


def quantile_finish(name: str) -> Column:
    lo, hi, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_frac")
    return (F.when((hi == lo) | (frac == 0), lo)
            .otherwise(lo + frac * (hi - lo))).alias(name)


def column_quantiles(df: DataFrame, value: str, probs: list[float]) -> list[float]:
    """Exact quantiles of one column, linearly interpolated, as numbers.

    Approximate percentiles on both sides of each position enclose it.  Values between them, about one in a
    thousand, are counted one by one, all others per gap between two bounds.  So two small jobs find what takes
    ``exact_quantiles`` a dozen stages; it steps in where a position lies outside its bounds.
    """
    margin, x = 2.5e-4, F.col(value)
    sides = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-margin, margin)]
    n, bounds = df.agg(F.count(value), F.percentile_approx(value, sides, 10_000)).first()
    if not n:
        raise ValueError(f"no quantiles of {value}: it has no values")
    enclosed = reduce(Column.__or__, [x.between(low, high) for low, high in zip(bounds[::2], bounds[1::2], strict=True)])
    gap = sum(((x > b).cast("int") for b in sorted(set(bounds))), F.lit(0))
    counted = (df.filter(x.isNotNull()).groupBy(gap.alias("gap"), F.when(enclosed, x).alias("value"))
               .agg(F.min(value).alias("least"), F.count("*").alias("n")).collect())
    counted.sort(key=lambda r: r["least"])
    ends = list(accumulate(r["n"] for r in counted))

    out = []
    for p in probs:
        position = p * (n - 1)
        low, high = (counted[bisect_right(ends, rank)]["value"] for rank in (math.floor(position), math.ceil(position)))
        if low is None or high is None:
            names = {f"q{k}": q for k, q in enumerate(probs)}
            return list(exact_quantiles(df.select(F.lit(0).alias("all"), value), ["all"], value, names).first()[2:])
        out.append(low + (position - math.floor(position)) * (high - low))
    return out


def group_quantiles(df: DataFrame, keys: list[str], cols: list[str], p: float) -> dict[tuple, float]:
    """Exact quantile of every column in every group, linearly interpolated: {(*group, column): number}.

    Works like ``column_quantiles``: only the values between two approximate percentiles, about one in two thousand, are
    told apart; those below and above are just counted.  So no large table is shuffled.  Groups without values are absent.
    """
    margin = 2.5e-4
    sides = [max(p - margin, 0.0), min(p + margin, 1.0)]
    df = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols])
    bounds = df.groupBy(*keys).agg(*[F.percentile_approx(c, sides, 10_000).alias(f"{c}_sides") for c in cols])
    known = {tuple(r[k] for k in keys): r for r in bounds.collect()}
    if not known:
        return {}
    near = df.join(F.broadcast(df.sparkSession.createDataFrame(list(known.values()), bounds.schema)), keys)

    def told_apart(c: str) -> Column:
        x, low, high = F.col(c), F.col(f"{c}_sides")[0], F.col(f"{c}_sides")[1]
        return F.when(x < low, float("-inf")).when(x > high, float("inf")).otherwise(x).alias(c)

    long = near.select(*keys, *map(told_apart, cols)).unpivot(keys, cols, "column", "value")
    counted = long.filter("value is not null").groupBy(*keys, "column", "value").agg(F.count("*").alias("n")).toPandas()
    out = {}
    for group, part in counted.sort_values("value").groupby([*keys, "column"]):
        values, ends = part["value"].to_numpy(), part["n"].cumsum().to_numpy()
        position = p * (int(ends[-1]) - 1)
        low, high = (float(values[ends.searchsorted(rank, "right")]) for rank in (math.floor(position), math.ceil(position)))
        least, most = known[group[:-1]][f"{group[-1]}_sides"]
        if low < least or high > most:  # a percentile was too far off
            exact = exact_quantiles(df.unpivot(keys, cols, "column", "value"), [*keys, "column"], "value", {"q": p})
            return {(*(r[k] for k in keys), r["column"]): r["q"] for r in exact.collect()}
        out[group] = low if low == high else low + (position - math.floor(position)) * (high - low)
    return out


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                    n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Distributed: no group's values are ever gathered into one task.  Output:
    keys, ``n`` (non-null values) and one column per entry of ``probs``.
    Groups without values are absent.
    """
    hist = class_histogram(df, keys, value, None, None, n_buckets)
    parts = []
    for name, p in probs.items():
        parts += quantile_parts(value, "n_all", "n_all_below", "tot_all", p, name)
    agg = hist.groupBy(*keys).agg(F.max("tot_all").alias("n"), *parts)
    return agg.select(*keys, "n", *[quantile_finish(name) for name in probs])
