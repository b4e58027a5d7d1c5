"""The preceding row of the same key in a total order, without a one-key window.

A plain ``lag`` over ``Window.partitionBy(key)`` sends all rows of a key to one
task; a single patient can hold a large share of all visits. Here rows are first
split into (key, time bucket) partitions, where the lag is taken locally. The
first row of each bucket takes the last row of the key's nearest earlier bucket,
found with a second lag over one row per (key, bucket). With calendar-day buckets
that table has at most one row per key and day (some 37,000 per century), so its
windows stay small however hot a key is, and a hot key's rows are spread over as
many partitions as it has active days. The result is exact for any bucketing
that is monotone in the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_bucket(ts: str) -> Column:
    """Months since 1970 of a timestamp column: monotone in time."""
    c = F.col(ts)
    return ((F.year(c) - 1970) * 12 + F.month(c) - 1).cast("int")


def day_bucket(ts: str) -> Column:
    """Days since 1970 of a timestamp column (UTC): monotone in time."""
    return F.unix_date(F.to_date(F.col(ts)))


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prefix + c`` for every ``c`` in ``carry``: the value in the preceding row.

    ``order`` must be a total order within each key, and ``bucket`` must never
    decrease along it. The first row of a key gets NULLs.
    """
    order = list(order)
    carry = list(carry)
    staged = df.withColumn("_bk", bucket)
    local = Window.partitionBy(key, "_bk").orderBy(*order)
    inner = staged.select(
        "*",
        F.lag(F.lit(1)).over(local).isNull().alias("_first_in_bucket"),
        *[F.lag(c).over(local).alias(f"_lp_{c}") for c in carry],
    )
    last_of_bucket = inner.groupBy(key, "_bk").agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(key).orderBy("_bk")
    carried = last_of_bucket.select(key, "_bk", F.lag("_last").over(across).alias("_bp"))
    joined = inner.join(carried, on=[key, "_bk"], how="left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_first_in_bucket"), F.col(f"_bp.{c}")).otherwise(F.col(f"_lp_{c}")).alias(prefix + c)
            for c in carry
        ],
    )


def with_highest_before(df: DataFrame, key: str, order: str, value: str, bucket: Column, name: str) -> DataFrame:
    """Adds ``name``: the highest ``value`` among the rows of the key that come earlier in ``order``.

    NULL values count for nothing, and the first row of a key gets NULL. ``order`` must be
    unique within each key. As above, each (key, bucket) is scanned by itself, and what earlier
    buckets reached comes from one row for each of them.
    """
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    staged = df.withColumn("_bk", bucket)
    local = staged.withColumn("_local", F.max(value).over(earlier(Window.partitionBy(key, "_bk").orderBy(order))))
    reached = staged.groupBy(key, "_bk").agg(F.max(value).alias("_reached"))
    carried = reached.select(key, "_bk", F.max("_reached").over(earlier(Window.partitionBy(key).orderBy("_bk"))).alias("_carried"))
    return local.join(carried, [key, "_bk"]).select(*df.columns, F.greatest("_local", "_carried").alias(name))
