"""Reusable summaries: a describe table, two-way tables, category mixes of
cohorts, the most frequent value, and a pairwise correlation matrix.

Each returns a small long-form DataFrame (one row per variable, cell, category or
pair) computed by grouped aggregation, so nothing is pivoted on the driver and no
group's values are held in one place. Several columns are summarized at once by
unpivoting them into (variable, value) rows and grouping by the variable.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.ranks import percentiles
from carelens.operators.stats import moments

DESCRIBE_PERCENTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def unpivot(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """(by..., variable, value) rows, one per input row and column, values as double."""
    return df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in columns
    ])).alias("_u")).select(*by, "_u.variable", "_u.value")


def describe(df: DataFrame, columns: Sequence[str], probs: Mapping[str, float] = DESCRIBE_PERCENTILES) -> DataFrame:
    """Per column: count of non-NULL values, mean, sample standard deviation, min,
    the exact percentiles in ``probs``, max, interquartile range (when p25 and p75
    are asked for), bias-corrected skewness and excess kurtosis."""
    long = unpivot(df, columns).where(F.col("value").isNotNull())
    m = moments(long, "value", ["variable"])
    ext = long.groupBy("variable").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    q = percentiles(long, "value", dict(probs), ["variable"])
    out = m.join(ext, "variable").join(q, "variable")
    iqr = [(F.col("p75") - F.col("p25")).alias("iqr")] if {"p25", "p75"} <= set(probs) else []
    return out.select("variable", F.col("n").alias("count"), "mean", "std", "min", *probs, "max", *iqr,
                      "skewness", "kurtosis")


def crosstab(
    df: DataFrame,
    row: str,
    col: str,
    value: str | None = None,
    agg: str = "count",
    fill: float | None = None,
    normalize: bool = False,
) -> DataFrame:
    """Two-way table in long form: (row, col, cell). ``cell`` is the row count, or
    the ``sum``/``mean`` of ``value``. With ``fill``, every (row, col) pair seen in
    the data gets a cell (missing ones get ``fill``). With ``normalize``, ``pct`` is
    the cell's share of its row total. NULL keys are dropped."""
    if agg == "count":
        measure = F.count(F.lit(1))
    elif agg == "sum":
        measure = F.sum(F.col(value).cast("double"))
    elif agg == "mean":
        measure = F.avg(F.col(value).cast("double"))
    else:
        raise ValueError(f"agg must be count, sum or mean, not {agg!r}")
    keyed = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = keyed.groupBy(row, col).agg(measure.alias("cell"))
    if fill is not None:
        rows = cells.select(row).distinct()
        cols = cells.select(col).distinct()
        grid = rows.join(cols, how="cross")
        cells = grid.join(cells, [row, col], "left").select(row, col, F.coalesce("cell", F.lit(fill)).alias("cell"))
    if normalize:
        total = F.sum("cell").over(Window.partitionBy(row))
        cells = cells.withColumn("pct", F.try_divide(F.col("cell") * 100.0, total))
    return cells


def compare_mix(df: DataFrame, col: str, cohorts: Mapping[str, Column]) -> DataFrame:
    """Percentage distribution of ``col`` inside each named cohort (cohorts may
    overlap; a row joins every cohort whose condition it meets). NULL is a
    category of its own, and a category that a cohort lacks is reported as 0.
    Rows: (cohort, col, rows, pct)."""
    names = list(cohorts)
    member = F.filter(F.array(*[F.when(cond, F.lit(n)) for n, cond in cohorts.items()]), lambda x: x.isNotNull())
    exploded = df.select(F.explode(member).alias("cohort"), F.col(col))
    counts = exploded.groupBy("cohort", col).agg(F.count(F.lit(1)).alias("rows"))
    spark = df.sparkSession
    cohort_rows = spark.createDataFrame([(n,) for n in names], "cohort string")
    cats = counts.select(col).distinct()
    grid = cohort_rows.join(cats, how="cross")
    found = counts.select(F.col("cohort").alias("_cohort"), F.col(col).alias("_cat"), "rows")
    on = (F.col("cohort") == F.col("_cohort")) & F.col(col).eqNullSafe(F.col("_cat"))
    filled = grid.join(found, on, "left").select("cohort", col, F.coalesce("rows", F.lit(0)).alias("rows"))
    return filled.withColumn("pct", F.try_divide(
        F.col("rows") * 100.0, F.sum("rows").over(Window.partitionBy("cohort"))).cast("double"))


def peak(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """The most frequent non-NULL value of ``col`` (ties go to the smallest value)
    and its count, per ``by`` group."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias("_c"))
    best = F.min(F.struct(-F.col("_c"), F.col(col))).alias("_best")
    return counts.groupBy(*by).agg(best).select(
        *by, F.col(f"_best.{col}").alias(col), (-F.col("_best.col1")).alias("count"))


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` (diagonal included), each
    pair over the rows where both are non-NULL. NULL when either side is constant."""
    columns = list(columns)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"_xy{i}"), F.regr_sxx(y, x).alias(f"_xx{i}"), F.regr_syy(y, x).alias(f"_yy{i}")]
    one = df.agg(*aggs)
    entries = []
    for i, (a, b) in enumerate(pairs):
        xx, yy, xy = F.col(f"_xx{i}"), F.col(f"_yy{i}"), F.col(f"_xy{i}")
        r = F.when((xx > 0) & (yy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), xy / F.sqrt(xx * yy))))
        entries.append(F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"), r.alias("r")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("var_x"), F.lit(a).alias("var_y"), r.alias("r")))
    return one.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
