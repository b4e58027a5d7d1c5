"""Running totals, mid-ranks and exact percentiles without a single-task window.

A global running sum over sorted values would send every row to one task. Instead
the distinct values are cut into buckets at approximate quantiles (which only
affect balance, never the result), each bucket is scanned by its own window, and
each bucket's offset comes from a small table of bucket totals. Hot values do not
matter: values are aggregated to one row each before any window runs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import checkpoint_dir

DEFAULT_BUCKETS = 128


def join_groups(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on group columns, where NULL is a group like any other; without any, every row meets every row."""
    keys = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in by]
    other = right.select(*[F.col(c).alias(f"_key_{c}") for c in by], *[c for c in right.columns if c not in by])
    if not keys:
        return left.crossJoin(F.broadcast(other))
    return left.join(other, reduce(lambda a, b: a & b, keys), how).drop(*[f"_key_{c}" for c in by])


FEW_GROUPS = 10_000


def join_group_facts(rows: DataFrame, facts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Give every row its group's facts (``facts`` has one row per group).

    The facts are computed and counted first. If groups are few, as classes or age bands are, they
    are broadcast: a shuffle would gather all rows of a group in one place.
    """
    checkpoint_dir(facts.sparkSession)
    facts = facts.checkpoint()
    return join_groups(rows, F.broadcast(facts) if facts.count() <= FEW_GROUPS else facts, by)


def _window(by: Sequence[str]):
    return Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))


def running_totals(
    base: DataFrame,
    value: str,
    by: Sequence[str] = (),
    sums: Sequence[str] = ("cnt",),
    buckets: int = DEFAULT_BUCKETS,
    bucket: Column | None = None,
) -> DataFrame:
    """Exclusive prefix sums of ``sums`` in ascending ``value`` order within each ``by`` group.

    ``base`` holds one row per (by, value). Adds ``<s>_before`` (sum over rows with a
    smaller value in the group) and ``<s>_total`` (group total) for each column in
    ``sums``. ``by`` must have few distinct values (classes, cohorts, test groups).
    """
    by = list(by)
    if bucket is None:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = base.agg(F.percentile_approx(F.col(value).cast("double"), probs, 40 * buckets).alias("_bounds"))
        vd = F.col(value).cast("double")
        keyed = base.crossJoin(F.broadcast(bounds)).withColumn(
            "_bucket", F.coalesce(F.size(F.filter(F.col("_bounds"), lambda b: b < vd)), F.lit(0))
        ).drop("_bounds")
    else:
        keyed = base.withColumn("_bucket", bucket)

    in_bucket = Window.partitionBy(*by, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    scanned = keyed.select(
        "*", *[F.coalesce(F.sum(s).over(in_bucket), F.lit(0)).alias(f"_{s}_inb") for s in sums]
    )
    totals = scanned.groupBy(*by, "_bucket").agg(*[F.sum(s).alias(f"_{s}_b") for s in sums])
    before_bucket = _window(by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = _window(by)
    offsets = totals.select(
        *by,
        "_bucket",
        *[F.coalesce(F.sum(f"_{s}_b").over(before_bucket), F.lit(0)).alias(f"_{s}_off") for s in sums],
        *[F.sum(f"_{s}_b").over(whole).alias(f"{s}_total") for s in sums],
    )
    joined = join_groups(scanned, offsets, [*by, "_bucket"])
    return joined.select(
        *base.columns,
        *[(F.col(f"_{s}_off") + F.col(f"_{s}_inb")).alias(f"{s}_before") for s in sums],
        *[F.col(f"{s}_total") for s in sums],
    )


def value_counts(df: DataFrame, value: str, by: Sequence[str] = (), extra: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per (by, non-NULL value) with ``cnt`` rows and optional extra sums."""
    extra = dict(extra or {})
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("cnt"), *[F.sum(c).alias(n) for n, c in extra.items()])
    )


def mid_ranks(df: DataFrame, value: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per (by, value): ``cnt``, ``rank`` (average rank of its ties, 1-based) and group size ``n``."""
    ranked = running_totals(value_counts(df, value, by), value, by, ("cnt",), buckets)
    return ranked.select(
        *by,
        value,
        "cnt",
        (F.col("cnt_before") + (F.col("cnt") + 1) / 2.0).alias("rank"),
        F.col("cnt_total").alias("n"),
    )


def percentiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact linearly interpolated percentiles of ``value`` per ``by`` group.

    Same definition as ``percentile``/numpy's default: position p * (n - 1) between
    the two neighbouring order statistics. Returns one row per group holding a
    value, with a double column per entry of ``probs``. No group's values are ever
    held in one place: each value row checks whether it holds a target rank.
    """
    by = list(by)
    ranked = running_totals(value_counts(df, value, by), value, by, ("cnt",), buckets)
    n = F.col("cnt_total")
    lo_b = F.col("cnt_before")
    hi_b = F.col("cnt_before") + F.col("cnt")
    aggs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (n - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        v = F.col(value).cast("double")
        aggs.append(F.max(F.when((lo_b <= lo) & (lo < hi_b), v)).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when((lo_b <= hi) & (hi < hi_b), v)).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"_{name}_frac"))
    grouped = ranked.groupBy(*by).agg(*aggs)
    return grouped.select(
        *by,
        *[
            (F.col(f"_{k}_lo") + F.col(f"_{k}_frac") * (F.col(f"_{k}_hi") - F.col(f"_{k}_lo"))).alias(k)
            for k in probs
        ],
    )


def percentile_of(df: DataFrame, value: str, p: float, name: str = "q", by: Sequence[str] = ()) -> DataFrame:
    """Shorthand for a single percentile column ``name``."""
    return percentiles(df, value, {name: p}, by)
