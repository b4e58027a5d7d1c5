"""Distributed statistics: moments, histograms, box statistics, correlation and
rank and independence tests. Each works over a whole table with optional low-
cardinality group keys ``by`` and returns a small DataFrame of results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.distributions import chi2_sf, erfc_p, t_two_sided_from_r
from carelens.operators.ranks import join_group_facts, join_groups, mid_ranks, percentiles, running_totals, value_counts


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


# ---------------------------------------------------------------- moments

def moments(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample std, and bias-corrected skewness G1 and excess kurtosis G2.

    G1 = g1 sqrt(n(n-1))/(n-2), G2 = ((n+1) g2 + 6)(n-1)/((n-2)(n-3)) from the
    population moments g1, g2; both are 0 for a constant column.
    """
    v = F.col(value).cast("double")
    agg = df.groupBy(*by).agg(
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.var_pop(v).alias("_vp"),
        F.skewness(v).alias("_g1"),
        F.kurtosis(v).alias("_g2"),
    )
    n = F.col("n").cast("double")
    const = F.col("_vp") == 0
    g1 = F.when(const, 0.0).otherwise(F.col("_g1"))
    g2 = F.when(const, 0.0).otherwise(F.col("_g2"))
    skew = F.when(n > 2, g1 * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(const & (n > 3), 0.0).when(n > 3, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return agg.select(*by, "n", "mean", "std", skew.alias("skewness"), kurt.alias("kurtosis"),
                      g1.alias("g1"), g2.alias("g2"))


def jarque_bera(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """JB = n/6 (g1^2 + g2^2/4) with p = exp(-JB/2) and a verdict p > 0.05."""
    m = moments(df, value, by)
    jb = F.col("n") / 6.0 * (F.col("g1") ** 2 + F.col("g2") ** 2 / 4.0)
    return m.select(*by, "n", jb.alias("statistic")).withColumn(
        "p_value", F.exp(-F.col("statistic") / 2.0)
    ).withColumn("is_normal", F.col("p_value") > 0.05)


# ---------------------------------------------------------------- histograms

def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = (), density: bool = False) -> DataFrame:
    """Equal-width bins from the minimum to the maximum, empty bins included.

    Bin i (1-based) holds lo_i <= v < hi_i; the last bin also holds its upper edge.
    A zero range is widened by 0.5 each way. Returns by..., bin, bin_lo, bin_hi, count;
    with ``density`` also the height that gives each group's bars a total area of one.
    """
    by = list(by)
    v = F.col(value).cast("double")
    rng = df.where(v.isNotNull()).groupBy(*by).agg(F.min(v).alias("_mn"), F.max(v).alias("_mx"))
    rng = rng.select(
        *by,
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )

    def edge(k: Column) -> Column:
        return F.col("_lo") + k.cast("double") * (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    staged = join_group_facts(df.where(v.isNotNull()).select(*by, v.alias("_v")), rng, by)
    raw = F.floor((F.col("_v") - F.col("_lo")) * F.lit(float(bins)) / (F.col("_hi") - F.col("_lo"))).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    fixed = (
        F.when((b0 < bins - 1) & (F.col("_v") >= edge(b0 + 1)), b0 + 1)
        .when((b0 > 0) & (F.col("_v") < edge(b0)), b0 - 1)
        .otherwise(b0)
    )
    counts = staged.select(*by, (fixed + 1).alias("bin")).groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = join_groups(grid, counts, [*by, "bin"], "left")
    rows = F.sum("count").over(Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0)))
    height = F.coalesce(F.col("count"), F.lit(0)) * F.lit(float(bins)) / (rows * (F.col("_hi") - F.col("_lo")))
    return out.select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("bin_lo"),
        edge(F.col("bin")).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        *([height.alias("density")] if density else []),
    )


# ---------------------------------------------------------------- box statistics

def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, q1, median, q3 (interpolated), whiskers at the furthest values within
    1.5 IQR of the quartiles, and the number of values outside the whiskers."""
    by = list(by)
    q = percentiles(df, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    v = F.col(value).cast("double")
    rows = df.where(v.isNotNull()).select(*by, v.alias("_v"))
    joined = join_group_facts(rows, q, by)
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    w = joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("whisker_hi"),
        F.count_if((F.col("_v") < lo_fence) | (F.col("_v") > hi_fence)).alias("outliers"),
    )
    return w


# ---------------------------------------------------------------- correlation

def pearson(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Pearson r over rows where both are non-NULL (NULL if either is constant),
    its two-sided p on n - 2 degrees of freedom, and n."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    agg = df.groupBy(*by).agg(
        F.regr_count(yd, xd).alias("n"),
        F.regr_sxy(yd, xd).alias("_sxy"),
        F.regr_sxx(yd, xd).alias("_sxx"),
        F.regr_syy(yd, xd).alias("_syy"),
    )
    r = F.try_divide(F.col("_sxy"), F.sqrt(F.col("_sxx") * F.col("_syy")))
    r = F.when((F.col("_sxx") > 0) & (F.col("_syy") > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
    return agg.select(*by, r.alias("r"), F.col("n").cast("bigint").alias("n")).withColumn(
        "p_value", t_two_sided_from_r(F.col("r"), F.col("n"))
    )


def spearman(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Spearman rho (Pearson r of mid-ranks) over complete pairs, with its
    two-sided p from Student t on n - 2 degrees of freedom, and n, per ``by`` group.

    Pairs are aggregated to distinct (x, y) with counts before ranking, so a
    value shared by many rows is one row of the rank tables. Several variable
    pairs are best tested at once by unpivoting them and passing the pair name in
    ``by``.
    """
    by = list(by)
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")
    )
    pair_counts = pairs.groupBy(*by, "_x", "_y").agg(F.count(F.lit(1)).alias("_w"))
    rx = mid_ranks(pairs, "_x", by).select(*by, "_x", F.col("rank").alias("_rx"), F.col("n").alias("_n"))
    ry = mid_ranks(pairs, "_y", by).select(*by, "_y", F.col("rank").alias("_ry"))
    joined = pair_counts.join(rx, [*by, "_x"]).join(ry, [*by, "_y"])
    m = (F.col("_n") + 1) / 2.0
    agg = joined.groupBy(*by).agg(
        F.sum(F.col("_w")).alias("n"),
        F.sum(F.col("_w") * (F.col("_rx") - m) * (F.col("_ry") - m)).alias("_sxy"),
        F.sum(F.col("_w") * (F.col("_rx") - m) ** 2).alias("_sxx"),
        F.sum(F.col("_w") * (F.col("_ry") - m) ** 2).alias("_syy"),
    )
    rho = F.when(
        (F.col("_sxx") > 0) & (F.col("_syy") > 0),
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy")))),
    )
    out = agg.select(*by, rho.alias("rho"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")).withColumn(
        "p_value", t_two_sided_from_r(F.col("rho"), F.col("n"))
    )
    if not by:
        out = df.sparkSession.range(1).select(F.lit(0).alias("_k")).join(out.withColumn("_k", F.lit(0)), "_k", "left").drop("_k")
    return out


# ---------------------------------------------------------------- rank tests

def mann_whitney(df: DataFrame, value: str, group: str, first: str, second: str | None = None,
                 by: Sequence[str] = ()) -> DataFrame:
    """Asymptotic Mann-Whitney U for the ``first`` group against ``second`` (or
    against every other non-NULL group), with tie and continuity corrections.

    U = R1 - n1(n1+1)/2; sigma^2 = n1 n2/12 (N + 1 - T/(N(N-1))), T = sum(t^3 - t);
    z = (|U - n1 n2/2| - 0.5)/sigma; p = min(1, erfc(z / sqrt 2)).
    """
    by = list(by)
    g = F.col(group)
    keep = g.isNotNull() if second is None else g.isin(first, second)
    rows = df.where(keep & F.col(value).isNotNull()).select(
        *by, F.col(value).cast("double").alias("_v"), (g == F.lit(first)).alias("_is1")
    )
    base = value_counts(rows, "_v", by, {"cnt1": F.col("_is1").cast("long")})
    ranked = running_totals(base, "_v", by, ("cnt",))
    rank = F.col("cnt_before") + (F.col("cnt") + 1) / 2.0
    cnt = F.col("cnt").cast("double")
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("cnt1") * rank).alias("_r1"),
        F.sum("cnt1").alias("n1"),
        F.sum("cnt").alias("_nn"),
        F.sum(cnt * cnt * cnt - cnt).alias("_t"),
    )
    n1 = F.col("n1").cast("double")
    nn = F.col("_nn").cast("double")
    n2 = nn - n1
    u = F.col("_r1") - n1 * (n1 + 1) / 2.0
    var = n1 * n2 / 12.0 * (nn + 1 - F.col("_t") / (nn * (nn - 1)))
    z = (F.abs(u - n1 * n2 / 2.0) - 0.5) / F.sqrt(var)
    return agg.select(
        *by,
        F.when((n1 > 0) & (n2 > 0), u).alias("statistic"),
        F.when((n1 > 0) & (n2 > 0) & (var > 0), erfc_p(z)).alias("p_value"),
        F.col("n1").cast("bigint").alias("n1"),
        n2.cast("bigint").alias("n2"),
    )


def kruskal_wallis(df: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Tie-corrected Kruskal-Wallis H across the non-NULL groups, with p from
    chi-square on k - 1 degrees of freedom, and k and N."""
    by = list(by)
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(
        *by, F.col(group).alias("_g"), F.col(value).cast("double").alias("_v")
    )
    ranks = mid_ranks(rows, "_v", by)
    per_cell = rows.groupBy(*by, "_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    joined = per_cell.join(ranks, on=[*by, "_v"], how="inner")
    per_group = joined.groupBy(*by, "_g").agg(F.sum(F.col("_c") * F.col("rank")).alias("_r"), F.sum("_c").alias("_ni"))
    ties = ranks.groupBy(*by).agg(
        F.sum(F.col("cnt").cast("double") ** 3 - F.col("cnt").cast("double")).alias("_t"),
        F.sum("cnt").alias("_nn"),
    )
    summed = per_group.groupBy(*by).agg(F.sum(F.col("_r") ** 2 / F.col("_ni")).alias("_s"), F.count(F.lit(1)).alias("k"))
    both = summed.join(ties, on=by, how="inner") if by else summed.crossJoin(ties)
    nn = F.col("_nn").cast("double")
    h0 = 12.0 / (nn * (nn + 1)) * F.col("_s") - 3 * (nn + 1)
    corr = 1 - F.col("_t") / (nn ** 3 - nn)
    h = F.when((F.col("k") > 1) & (corr > 0), h0 / corr)
    return both.select(*by, h.alias("statistic"), chi2_sf(h, F.col("k") - 1).alias("p_value"),
                       F.col("k").cast("int").alias("k"), F.col("_nn").cast("bigint").alias("n"))


# ---------------------------------------------------------------- independence

def chi_square(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Chi-square test of independence of ``a`` and ``b`` (non-NULL categories).

    Uses sum(O^2/E) - n, so unobserved cells need no grid. A 2x2 table gets Yates'
    correction: every cell then has the same |O - E| = d, and the statistic is
    (d - min(0.5, d))^2 * n^3 / (r1 r2 c1 c2). Returns chi2, dof, p_value,
    cramers_v and n; statistics are NULL when dof is 0.
    """
    by = list(by)
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(*by, F.col(a).alias("_a"), F.col(b).alias("_b"))
    cells = rows.groupBy(*by, "_a", "_b").agg(F.count(F.lit(1)).alias("_o"))
    ra = cells.groupBy(*by, "_a").agg(F.sum("_o").alias("_ra"))
    cb = cells.groupBy(*by, "_b").agg(F.sum("_o").alias("_cb"))
    tot = cells.groupBy(*by).agg(F.sum("_o").alias("n"))
    ra_s = ra.groupBy(*by).agg(F.count(F.lit(1)).alias("_r"), F.min("_ra").alias("_ra_min"), F.max("_ra").alias("_ra_max"))
    cb_s = cb.groupBy(*by).agg(F.count(F.lit(1)).alias("_c"), F.min("_cb").alias("_cb_min"), F.max("_cb").alias("_cb_max"))
    full = cells.join(ra, on=[*by, "_a"]).join(cb, on=[*by, "_b"])
    full = full.join(tot, on=by) if by else full.crossJoin(tot)
    e = F.col("_ra").cast("double") * F.col("_cb").cast("double") / F.col("n").cast("double")
    sums = full.groupBy(*by).agg(
        F.sum(F.col("_o").cast("double") ** 2 / e).alias("_s"),
        F.max(F.abs(F.col("_o") - e)).alias("_d"),
        F.first("n").alias("n"),
    )
    both = sums.join(ra_s, on=by).join(cb_s, on=by) if by else sums.crossJoin(ra_s).crossJoin(cb_s)
    n = F.col("n").cast("double")
    dof = (F.col("_r") - 1) * (F.col("_c") - 1)
    plain = F.col("_s") - n
    two_by_two = (F.col("_r") == 2) & (F.col("_c") == 2)
    d = F.col("_d")
    yates = (d - F.least(F.lit(0.5), d)) ** 2 * n ** 3 / (
        F.col("_ra_min").cast("double") * F.col("_ra_max").cast("double")
        * F.col("_cb_min").cast("double") * F.col("_cb_max").cast("double"))
    chi2 = F.when(dof > 0, F.when(two_by_two, yates).otherwise(F.greatest(plain, F.lit(0.0))))
    mins = F.least(F.col("_r"), F.col("_c")) - 1
    return both.select(
        *by,
        chi2.alias("chi2"),
        dof.cast("int").alias("dof"),
        chi2_sf(chi2, dof).alias("p_value"),
        F.when(dof > 0, F.sqrt(chi2 / (n * mins))).alias("cramers_v"),
        F.col("n").cast("bigint").alias("n"),
    )
