"""Leakage-safe fold preprocessing: median imputation and population standardisation.

Infinite values count as missing.  Parameters of fold f are learned from the training rows only (all folds but
f).  They are computed for all folds together: two scans find every
leave-one-fold-out median exactly, and per-fold moments (count, mean, M2) are
combined on the driver by the parallel-axis rule, adding the imputed medians.
The transform is a plain column expression per feature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertlens.operators.ordered import group_quantiles

ALL = -1  # group id meaning "fit on all rows"


@dataclass(frozen=True)
class FeatureParams:
    median: float
    mean: float
    std: float

    @property
    def divisor(self) -> float:
        return self.std if self.std != 0 else 1.0


def finite(col: str) -> Column:
    """The column's value where it is a finite number, else null."""
    x = F.col(col).cast("double")
    return F.when(F.abs(x) < float("inf"), x)


def _long(df: DataFrame, cols: list[str], group: str | None) -> DataFrame:
    g = F.col(group) if group else F.lit(ALL)
    return df.select(g.cast("int").alias("_g"), *[finite(c).alias(c) for c in cols]).unpivot(
        ["_g"], cols, "feature", "value")


def fit_params(df: DataFrame, cols: list[str], group: str | None = "fold") -> dict[int, dict[str, FeatureParams]]:
    """Imputation and scaling parameters per held-out group.

    With ``group`` (e.g. the fold column) the parameters for group g are fitted
    on the rows of all other groups; without it, on all rows (key ``ALL``).
    A column with no value gets median 0 and stays in the frame.
    """
    long = _long(df, cols, group)
    mom = long.groupBy("_g", "feature").agg(
        F.count(F.lit(1)).alias("rows"), F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.var_pop("value").alias("var")).collect()
    groups = sorted({r["_g"] for r in mom})
    stats = {(r["_g"], r["feature"]): r for r in mom}
    medians = _medians(df, cols, groups, group)
    out: dict[int, dict[str, FeatureParams]] = {}
    for g in groups if group else [ALL]:
        out[g] = {}
        for c in cols:
            train = [stats.get((h, c)) for h in groups if (h != g or group is None)]
            train = [t for t in train if t is not None]
            rows = sum(t["rows"] for t in train)
            med = medians.get((g, c))
            med = 0.0 if med is None else float(med)
            n_tot, mean, m2 = 0, 0.0, 0.0
            for t in train:
                n = t["n"]
                if not n:
                    continue
                mu, var = float(t["mean"]), float(t["var"] or 0.0)
                new = n_tot + n
                delta = mu - mean
                mean += delta * n / new
                m2 += var * n + delta * delta * n_tot * n / new
                n_tot = new
            k = rows - n_tot
            if k > 0:
                new = n_tot + k
                delta = med - mean
                mean += delta * k / new
                m2 += delta * delta * n_tot * k / new
                n_tot = new
            std = math.sqrt(max(m2, 0.0) / n_tot) if n_tot else 0.0
            out[g][c] = FeatureParams(med, mean if n_tot else 0.0, std)
    return out


def _medians(df: DataFrame, cols: list[str], groups: list[int], group: str | None) -> dict[tuple[int, str], float]:
    """Each group's and column's median over the rows of all other groups, or over all rows."""
    held_out = F.lit(ALL)
    if group:
        held_out = F.explode(F.filter(F.array(*map(F.lit, groups)), lambda g: g != F.col(group)))
    return group_quantiles(df.select(held_out.alias("_g"), *[finite(c).alias(c) for c in cols]), ["_g"], cols, 0.5)


def z_expr(params: dict[int, dict[str, FeatureParams]], col: str, group: str | None = "fold") -> Column:
    """(coalesce(x, median) − mean) / divisor with the parameters of the row's group."""
    x = finite(col)

    def one(p: FeatureParams) -> Column:
        return (F.coalesce(x, F.lit(p.median)) - F.lit(p.mean)) / F.lit(p.divisor)

    if group is None or list(params) == [ALL]:
        return one(params[ALL][col])
    expr = None
    for g, ps in params.items():
        expr = F.when(F.col(group) == g, one(ps[col])) if expr is None else expr.when(F.col(group) == g, one(ps[col]))
    return expr


def transform(df: DataFrame, params: dict[int, dict[str, FeatureParams]], cols: list[str],
              group: str | None = "fold", fit_group: int | None = None, prefix: str = "") -> DataFrame:
    """Replace ``cols`` by their standardised values.

    ``group`` picks each row's own group's parameters (held-out rows of a
    fold); ``fit_group`` applies one group's parameters to every row (the
    training rows of that fold, or ``ALL``).
    """
    keep = [c for c in df.columns if c not in cols]
    if fit_group is not None:
        zs = [_apply(params[fit_group][c], c).alias(prefix + c) for c in cols]
    else:
        zs = [z_expr(params, c, group).alias(prefix + c) for c in cols]
    return df.select(*keep, *zs)


def _apply(p: FeatureParams, col: str) -> Column:
    return (F.coalesce(finite(col), F.lit(p.median)) - F.lit(p.mean)) / F.lit(p.divisor)


def params_rows(params: dict[int, dict[str, FeatureParams]], cols: list[str]) -> list[tuple]:
    return [(int(g), c, p.median, p.mean, p.std, p.divisor) for g, ps in sorted(params.items()) for c in cols
            for p in [ps[c]]]
