"""Per-feature statistics: which features separate attack from benign, how
they shift between sources, and which are redundant.

Every rank statistic here is a conditional aggregate over the ordered class
histogram (``operators.ordered``): ties are collapsed by a partial aggregate
before any shuffle and no feature's values meet in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from covertlens.functions.columns import is_finite, verdict_band
from covertlens.functions.pvalues import chi2_sf_udf, kolmogorov_sf_udf, mann_whitney_p_udf
from covertlens.operators.ordered import class_histogram, group_quantiles, quantile_finish, quantile_parts
from covertlens.plans.frames import FEATURE_INDEX, both_long, dataset_frames, feature_table, long_values
from covertlens.schema import SHARED_COLUMNS, UNIFIED_COLUMNS
from covertlens.session import ship_package, stored

UNTESTABLE_TWO_CLASS = "untestable (one class entirely NaN on this column)"


def two_class_rank_test(long: DataFrame, keys: list[str]) -> DataFrame:
    """Mann-Whitney U of y=1 against y=0 per group of a long (keys, value, y) frame.

    Output: keys, n_attack, n_benign, u, p, delta, verdict, median_attack,
    median_benign; groups where a class has no value are 'untestable' with
    NULL statistics.
    """
    ship_package(long.sparkSession)
    hist = class_histogram(long, keys, "value", F.col("y"), {"a": 1, "b": 0})
    t = F.col("n_a") + F.col("n_b")
    agg = hist.groupBy(*keys).agg(
        F.max("tot_a").alias("n_attack"),
        F.max("tot_b").alias("n_benign"),
        F.sum(F.col("n_a") * (F.col("n_b_below") + F.col("n_b") / 2.0)).alias("_u"),
        F.sum(t.cast("double") ** 3 - t).alias("_tie"),
        (F.max(t) > 1).alias("_ties"),
        *quantile_parts("value", "n_a", "n_a_below", "tot_a", 0.5, "median_attack"),
        *quantile_parts("value", "n_b", "n_b_below", "tot_b", 0.5, "median_benign"),
    )
    return agg


def finish_two_class(j: DataFrame, keys: list[str]) -> DataFrame:
    n_a = F.coalesce(F.col("n_attack"), F.lit(0)).cast("long")
    n_b = F.coalesce(F.col("n_benign"), F.lit(0)).cast("long")
    ok = (n_a > 0) & (n_b > 0)
    u = F.when(ok, F.col("_u"))
    delta = F.when(ok, 2.0 * F.col("_u") / (n_a.cast("double") * n_b.cast("double")) - 1.0)
    return j.select(
        *keys, n_a.alias("n_attack"), n_b.alias("n_benign"), u.alias("u"),
        F.when(ok, mann_whitney_p_udf(F.col("_u"), n_a, n_b, F.coalesce(F.col("_tie"), F.lit(0.0)),
                                      F.coalesce(F.col("_ties"), F.lit(False)))).alias("p"),
        delta.alias("delta"),
        F.when(ok, verdict_band(delta)).otherwise(F.lit(UNTESTABLE_TWO_CLASS)).alias("verdict"),
        F.when(ok, quantile_finish("median_attack")).alias("median_attack"),
        F.when(ok, quantile_finish("median_benign")).alias("median_benign"),
    )


def mann_whitney(long: DataFrame, keys: list[str]) -> DataFrame:
    """Mann-Whitney table over a long (keys, value, y) frame (groups with values only)."""
    return finish_two_class(two_class_rank_test(long, keys), keys)


def mann_whitney_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney U of attack vs benign per dataset and shared feature.

    u = Σ over attack values of (benign below + ½ benign equal); p two-sided
    (exact for min(n) ≤ 8 without ties, else normal with tie correction and
    continuity 0.5); Cliff's delta = 2u/(n_a·n_b) − 1 with its verdict band;
    exact class medians.
    """
    ship_package(spark)
    agg = two_class_rank_test(both_long(spark, data_dir), ["dataset", "feature"])
    feats = feature_table(spark, {"lexical": SHARED_COLUMNS, "flow": SHARED_COLUMNS})
    return finish_two_class(feats.join(agg, ["dataset", "feature"], "left"), ["dataset", "feature"])


def kruskal_wallis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kruskal-Wallis H across benign, heavy and light attacks per lexical feature.

    Mid-ranks come from the ordered histogram: midrank(v) = all below + (t+1)/2.
    H is tie-corrected; p is the chi-square upper tail with groups−1 degrees.
    """
    ship_package(spark)
    frames = dataset_frames(spark, data_dir)
    lex, cols = frames["lexical"]
    long = long_values(lex, cols, ["attack_subclass"]).where(F.col("value").isNotNull())
    groups = {"b": "benign", "h": "heavy_attack", "l": "light_attack"}
    hist = class_histogram(long, ["feature"], "value", F.col("attack_subclass"), groups)
    t = F.col("n_b") + F.col("n_h") + F.col("n_l")
    below = F.col("n_b_below") + F.col("n_h_below") + F.col("n_l_below")
    mid = below + (t + 1) / 2.0
    aggs = [
        F.sum(t.cast("double") ** 3 - t).alias("_tie"),
        *[F.max(f"tot_{g}").alias(f"_N_{g}") for g in groups],
        *[F.sum(F.col(f"n_{g}") * mid).alias(f"_R_{g}") for g in groups],
        *[F.sum(F.col(f"n_{g}") * (F.col("n_b_below") + F.col("n_b") / 2.0)).alias(f"_U_{g}") for g in ("h", "l")],
    ]
    for g in groups:
        aggs += quantile_parts("value", f"n_{g}", f"n_{g}_below", f"tot_{g}", 0.5, f"median_{g}")
    agg = hist.groupBy("feature").agg(*aggs)
    feats = feature_table(spark, {"lexical": cols}).drop("dataset")
    j = feats.join(agg, "feature", "left")
    n = {g: F.coalesce(F.col(f"_N_{g}"), F.lit(0)).cast("double") for g in groups}
    total = n["b"] + n["h"] + n["l"]
    nonempty = sum((F.when(n[g] > 0, 1).otherwise(0) for g in groups), F.lit(0))
    rsum = sum((F.when(n[g] > 0, F.col(f"_R_{g}") ** 2 / n[g]).otherwise(0.0) for g in groups), F.lit(0.0))
    h_raw = 12.0 / (total * (total + 1)) * rsum - 3.0 * (total + 1)
    denom = 1.0 - F.col("_tie") / (total ** 3 - total)
    testable = (n["b"] > 0) & (nonempty >= 2)
    h = F.when(testable & (denom > 1e-15), h_raw / denom)
    j = j.select(
        "feature", "feature_pos", h.alias("h"), (nonempty - 1).alias("_dof"),
        *[F.when(n[g] > 0, F.col(f"_U_{g}")).alias(f"_U_{g}") for g in ("h", "l")],
        *[F.when(n[g] > 0, quantile_finish(f"median_{g}")).alias(f"median_{g}") for g in groups],
        n["b"].alias("_nb"), n["h"].alias("_nh"), n["l"].alias("_nl"),
        F.when(testable, "ok").otherwise("untestable").alias("verdict"),
    )
    delta = {
        g: F.when((F.col(f"_n{g}") > 0) & (F.col("_nb") > 0),
                  2.0 * F.col(f"_U_{g}") / (F.col(f"_n{g}") * F.col("_nb")) - 1.0)
        for g in ("h", "l")
    }
    return j.select(
        "feature", "h",
        F.when(F.col("h").isNotNull(), chi2_sf_udf(F.col("h"), F.col("_dof"))).alias("p"),
        delta["h"].alias("delta_heavy"), delta["l"].alias("delta_light"),
        F.col("median_b").alias("median_benign"), F.col("median_h").alias("median_heavy"),
        F.col("median_l").alias("median_light"), "verdict",
    )


def _moments(long: DataFrame) -> DataFrame:
    n = F.count("value")
    g1 = F.skewness("value")
    return long.groupBy("dataset", "feature").agg(
        n.alias("n"), F.avg("value").alias("mean"),
        F.when(n >= 2, F.var_samp("value")).alias("var"),
        F.when((n >= 3) & (F.var_pop("value") > 0), g1 * F.sqrt(n * (n - 1.0)) / (n - 2.0)).alias("skew"),
    )


def ks_shift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS shift between lexical and flow per shared feature, with moments.

    d = max |F_lexical(v) − F_flow(v)| over the joint ordered histogram.
    """
    ship_package(spark)
    long = both_long(spark, data_dir)
    hist = class_histogram(long, ["feature"], "value", F.col("dataset"), {"l": "lexical", "f": "flow"})
    gap = F.abs((F.col("n_l_below") + F.col("n_l")) / F.col("tot_l") - (F.col("n_f_below") + F.col("n_f")) / F.col("tot_f"))
    ks = hist.groupBy("feature").agg(
        F.max(F.when((F.col("tot_l") > 0) & (F.col("tot_f") > 0), gap)).alias("d"),
        F.max("tot_l").alias("_nl"), F.max("tot_f").alias("_nf"))
    mom = _moments(long)
    lex = mom.where(F.col("dataset") == "lexical").select(
        "feature", F.col("mean").alias("mean_lexical"), F.col("var").alias("var_lexical"),
        F.col("skew").alias("skew_lexical"))
    flow = mom.where(F.col("dataset") == "flow").select(
        "feature", F.col("mean").alias("mean_flow"), F.col("var").alias("var_flow"),
        F.col("skew").alias("skew_flow"))
    feats = feature_table(spark, {"x": SHARED_COLUMNS}).drop("dataset")
    j = feats.join(ks, "feature", "left").join(lex, "feature", "left").join(flow, "feature", "left")
    rank = F.row_number().over(Window.orderBy(F.col("d").desc_nulls_last(), F.col("feature_pos")))
    return j.select(
        "feature", "d",
        F.when(F.col("d").isNotNull(), kolmogorov_sf_udf(F.col("d"), F.col("_nl"), F.col("_nf"))).alias("p"),
        "mean_lexical", "var_lexical", "skew_lexical", "mean_flow", "var_flow", "skew_flow",
        F.when(F.col("mean_lexical") != 0, F.col("mean_flow") / F.col("mean_lexical")).alias("scale_ratio"),
        rank.alias("shift_rank"),
    )


def pearson_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson r per dataset over rows where both values are finite.

    One aggregate per dataset computes every pair's count, co-moment and
    standard deviations on its own pairwise mask; |r| > 0.9 is redundant.
    """
    frames = dataset_frames(spark, data_dir, flow_columns=UNIFIED_COLUMNS)
    outs = []
    for name, (df, cols) in frames.items():
        pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
        aggs = []
        for k, (a, b) in enumerate(pairs):
            ok = is_finite(F.col(a)) & is_finite(F.col(b))
            x, y = F.when(ok, F.col(a)), F.when(ok, F.col(b))
            aggs += [F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias(f"n{k}"),
                     F.covar_pop(x, y).alias(f"c{k}"), F.stddev_pop(x).alias(f"sa{k}"),
                     F.stddev_pop(y).alias(f"sb{k}")]
        wide = df.agg(*aggs)
        cells = []
        for k, (a, b) in enumerate(pairs):
            r = F.when((F.col(f"n{k}") >= 2) & (F.col(f"sa{k}") > 0) & (F.col(f"sb{k}") > 0),
                       F.col(f"c{k}") / (F.col(f"sa{k}") * F.col(f"sb{k}")))
            r = F.when(r > 1.0, 1.0).when(r < -1.0, -1.0).otherwise(r)
            cells.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                  F.col(f"n{k}").alias("n_pairs"), r.alias("r")))
        outs.append(wide.select(F.explode(F.array(*cells)).alias("c")).select(
            F.lit(name).alias("dataset"), "c.*"))
    out = outs[0].unionByName(outs[1])
    return out.withColumn("redundant", F.coalesce(F.abs(F.col("r")) > 0.9, F.lit(False)))


def _vif_from_moments(cols: list[str], cov: np.ndarray) -> dict[str, float]:
    out = {}
    p = len(cols)
    for j in range(p):
        others = [k for k in range(p) if k != j]
        s_jj = cov[j, j]
        s_oo = cov[np.ix_(others, others)]
        s_oj = cov[others, j]
        beta, *_ = np.linalg.lstsq(s_oo, s_oj, rcond=None)
        r2 = float(s_oj @ beta) / s_jj
        resid = 1.0 - r2
        out[cols[j]] = float("inf") if resid <= 1e-12 else 1.0 / resid
    return out


def vif_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factor per dataset and feature.

    One Spark pass finds the usable columns (≥ 2 distinct finite values); a
    second aggregates the co-moment matrix over complete finite rows.  Only
    the p×p matrix (p ≤ 11) reaches the driver, where each VIF = 1/(1−R²) of
    the least-squares fit of a column on the others.
    """
    frames = dataset_frames(spark, data_dir, flow_columns=UNIFIED_COLUMNS)
    rows = []
    for name, (df, cols) in frames.items():
        rng = df.agg(*[F.min(F.when(is_finite(F.col(c)), F.col(c))).alias(f"lo_{c}") for c in cols],
                     *[F.max(F.when(is_finite(F.col(c)), F.col(c))).alias(f"hi_{c}") for c in cols]).first()
        usable = [c for c in cols if rng[f"lo_{c}"] is not None and rng[f"lo_{c}"] < rng[f"hi_{c}"]]
        vifs: dict[str, float] = {}
        if len(usable) >= 2:
            complete = df.where(F.expr(" AND ".join(
                f"({c} IS NOT NULL AND NOT isnan({c}) AND abs({c}) != double('inf'))" for c in usable)))
            pairs = [(a, b) for i, a in enumerate(usable) for b in usable[i:]]
            m = complete.agg(F.count(F.lit(1)).alias("n"),
                             *[F.covar_pop(a, b).alias(f"{a}__{b}") for a, b in pairs]).first()
            if m["n"] > len(usable):
                cov = np.zeros((len(usable), len(usable)))
                for a, b in pairs:
                    i, k = usable.index(a), usable.index(b)
                    cov[i, k] = cov[k, i] = m[f"{a}__{b}"]
                vifs = _vif_from_moments(usable, cov)
        for c in cols:
            if c in vifs:
                rows.append((name, c, float(vifs[c]), bool(vifs[c] > 10), None))
            else:
                rows.append((name, c, None, False, "not computed"))
    return spark.createDataFrame(rows, "dataset string, feature string, vif double, flagged boolean, note string")


def near_constant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share, exact distinct count and near-constant flag per dataset and column.

    Distinct counts are a two-stage aggregate over (dataset, feature, value),
    never one countDistinct per column expanded over all rows.
    """
    frames = dataset_frames(spark, data_dir, flow_columns=UNIFIED_COLUMNS, lexical_columns=UNIFIED_COLUMNS)
    parts = [long_values(df, cols, [], name) for name, (df, cols) in frames.items()]
    long = parts[0].unionByName(parts[1])
    nulls = long.groupBy("dataset", "feature").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("value").isNull().cast("long")).alias("_nulls"))
    distinct = (long.where(F.col("value").isNotNull()).select("dataset", "feature", "value").distinct()
                .groupBy("dataset", "feature").agg(F.count(F.lit(1)).alias("_nd")))
    j = nulls.join(distinct, ["dataset", "feature"], "left")
    nd = F.coalesce(F.col("_nd"), F.lit(0)).cast("long")
    return j.select("dataset", "feature", (F.col("_nulls") / F.col("_rows")).alias("null_fraction"),
                    nd.alias("n_distinct"), (nd <= 1).alias("near_constant"))


def _class_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return both_long(spark, data_dir, flow_columns=UNIFIED_COLUMNS).where(is_finite(F.col("value")))


def class_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median per dataset, class and feature (midpoint for even counts)."""
    rows = []
    for name, (frame, cols) in dataset_frames(spark, data_dir, flow_columns=UNIFIED_COLUMNS).items():
        values = stored(frame.select("y", *cols), f"{name}-values")  # read several times
        medians = group_quantiles(values, ["y"], cols, 0.5)
        for r in values.groupBy("y").agg(*[F.count(c).alias(c) for c in cols]).collect():
            rows += [(name, r["y"], c, r[c], medians.get((r["y"], c))) for c in cols]
    return spark.createDataFrame(rows, "dataset string, y int, feature string, n long, median double")


N_BINS = 50


def class_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-bin density histogram per dataset, class and feature, over each class's own range."""
    long = _class_long(spark, data_dir)
    keys = ["dataset", "y", "feature"]
    rng = long.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                  F.count(F.lit(1)).alias("total"))
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor((F.col("value") - F.col("lo")) / width * N_BINS).cast("int")
    binned = long.join(F.broadcast(rng), keys).select(
        *keys, F.when(width == 0, 0).when(F.col("value") == F.col("hi"), N_BINS - 1)
        .otherwise(F.least(raw_bin, F.lit(N_BINS - 1))).alias("bin"))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(*keys, "lo", "hi", "total", F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))).alias("bin"))
    j = grid.join(counts, [*keys, "bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return j.select(*keys, "bin", (F.col("lo") + F.col("bin") * width / N_BINS).alias("bin_lo"), n.alias("n"),
                    F.when(width != 0, n / (F.col("total") * width / N_BINS)).alias("density"))


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and Tukey whiskers per dataset, class and feature (finite values)."""
    long = _class_long(spark, data_dir)
    keys = ["dataset", "y", "feature"]
    hist = class_histogram(long, keys, "value", None)
    parts = []
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        parts += quantile_parts("value", "n_all", "n_all_below", "tot_all", p, name)
    q = hist.groupBy(*keys).agg(F.max("tot_all").alias("n"), *parts).select(
        *keys, "n", quantile_finish("q1"), quantile_finish("median"), quantile_finish("q3"))
    iqr = F.col("q3") - F.col("q1")
    w = hist.select(*keys, "value").join(F.broadcast(q), keys).groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("q1") - 1.5 * iqr, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(F.col("value") <= F.col("q3") + 1.5 * iqr, F.col("value"))).alias("whisker_hi"))
    return q.join(w, keys).select(*keys, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi")


DENSITY_BINS = 512
DENSITY_GRID = 200


def shift_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each shared feature, lexical against flow.

    Binned KDE: values are counted into 512 bins over the joint finite range
    (a Spark aggregate), then each side's bounded bin array is convolved with
    the kernel at 200 grid points by higher-order functions — the work after
    the scan does not grow with the rows.  Bandwidth: Scott's rule σ·n^(−1/5).
    Output: feature, dataset, point, x, density.
    """
    long = both_long(spark, data_dir).where(is_finite(F.col("value")))
    rng = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    side = long.groupBy("feature", "dataset").agg(F.count(F.lit(1)).alias("n"),
                                                  F.stddev_samp("value").alias("sd"))
    width = F.col("hi") - F.col("lo")
    binned = long.join(F.broadcast(rng), "feature").select(
        "feature", "dataset", "lo", "hi",
        F.when(width == 0, 0).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / width * DENSITY_BINS).cast("int"),
                    F.lit(DENSITY_BINS - 1))).alias("bin"))
    counts = binned.groupBy("feature", "dataset", "lo", "hi", "bin").agg(F.count(F.lit(1)).alias("c"))
    arr = counts.groupBy("feature", "dataset", "lo", "hi").agg(
        F.collect_list(F.struct("bin", "c")).alias("bins"))
    j = arr.join(side, ["feature", "dataset"])
    bw = F.greatest(F.coalesce(F.col("sd"), F.lit(0.0)) * F.pow(F.col("n"), -0.2),
                    F.when(width > 0, width / DENSITY_BINS).otherwise(F.lit(1.0)))
    pts = j.select("feature", "dataset", "lo", "hi", "n", "bins", bw.alias("h"),
                   F.explode(F.sequence(F.lit(0), F.lit(DENSITY_GRID - 1))).alias("point"))
    step = (F.col("hi") - F.col("lo")) / (DENSITY_GRID - 1)
    pts = pts.withColumn("x", F.col("lo") + F.col("point") * step)
    bwidth = (F.col("hi") - F.col("lo")) / DENSITY_BINS
    kernel = F.aggregate(
        "bins", F.lit(0.0),
        lambda acc, b: acc + b["c"] * F.exp(-0.5 * F.pow(
            (F.col("x") - (F.col("lo") + (b["bin"] + 0.5) * bwidth)) / F.col("h"), 2)))
    dens = kernel / (F.col("n") * F.col("h") * np.sqrt(2 * np.pi))
    return pts.select("feature", "dataset", "point", "x", dens.alias("density"))
