"""Building blocks shared by the analysis jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.bands import age_group
from carelens.functions.dates import age_frozen_at_death, calendar_age, full_name
from carelens.session import checkpoint_dir
from carelens.sources.tables import Tables

ACUTE_CLASSES = ("emergency", "inpatient")


def visits(t: Tables, where: Column | None = None) -> DataFrame:
    """Visits once per id, optionally filtered first (copies are identical, so
    filtering before removing repeats gives the same rows and a smaller shuffle)."""
    if where is None:
        return t.encounters_once
    return t.encounters.where(where).dropDuplicates(["id"])


def patients_with_age(t: Tables) -> DataFrame:
    """Patients with ``age`` (day age frozen at death), ``age_group`` (reporting
    groups), ``calendar_age`` (completed years at the extract date) and ``patient_name``."""
    p = t.patients
    return p.select(
        "*",
        age_frozen_at_death("birthdate", "deathdate", t.as_of).alias("age"),
        calendar_age("birthdate", F.lit(t.as_of)).alias("calendar_age"),
        full_name().alias("patient_name"),
    ).withColumn("age_group", age_group("age"))


def dbl(c) -> Column:
    """Cast to double (money and means leave the library as doubles)."""
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def pct(num, den) -> Column:
    """100 * num / den, NULL on a zero or NULL denominator."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double") * 100.0, d.cast("double"))


def ratio(num, den) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def share_of_total(df: DataFrame, col: str, name: str = "pct") -> DataFrame:
    """Adds 100 * col / sum(col) over all rows; meant for small aggregated results."""
    total = F.sum(col).over(Window.partitionBy(F.lit(0)))
    return df.withColumn(name, pct(F.col(col), total))


def top_k(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows when ``k`` is None)."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def one_row_array(df: DataFrame, col: str, name: str = "_vals") -> DataFrame:
    """A single row holding the sorted distinct values of a low-cardinality column."""
    return df.where(F.col(col).isNotNull()).agg(F.array_sort(F.collect_set(col)).alias(name))


def complete_grid(rows: DataFrame, row_keys: Sequence[str], values: DataFrame, col_key: str) -> DataFrame:
    """Every (row keys, value) pair, where ``values`` is a one-row array of the
    categories of ``col_key``; the grid is as large as the filled result."""
    return rows.select(*row_keys).distinct().crossJoin(F.broadcast(values)).select(
        *row_keys, F.explode("_vals").alias(col_key)
    )


def literal_grid(spark, col: str, values: Sequence, extra: dict | None = None) -> DataFrame:
    """A small DataFrame of literal values (band labels, month numbers)."""
    rows = [(v,) for v in values]
    return spark.createDataFrame(rows, [col])


def patient_features(t: Tables) -> DataFrame:
    """Patients with the derived columns most reports start from: ``patient_name``,
    ``is_alive``, ``vital_status`` (Alive/Deceased), ``age`` and ``age_group``,
    ``coverage_gap`` (lifetime expenses minus coverage) and ``coverage_gap_pct``
    (the gap as a share of expenses, clipped to 0-100)."""
    gap = F.col("healthcare_expenses") - F.col("healthcare_coverage")
    share = F.try_divide(gap.cast("double") * 100.0, F.col("healthcare_expenses").cast("double"))
    return patients_with_age(t).select(
        "*",
        F.col("deathdate").isNull().alias("is_alive"),
        F.when(F.col("deathdate").isNull(), "Alive").otherwise("Deceased").alias("vital_status"),
        dbl(gap).alias("coverage_gap"),
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), share)).alias("coverage_gap_pct"),
    )


def encounter_features(t: Tables) -> DataFrame:
    """Visits once per id with fractional ``duration_hrs`` and ``los_days``, the
    start's ``year``, ``month``, ``year_month`` (yyyy-MM), ``dow`` (Monday = 0) and
    ``hour``, and ``out_of_pocket`` (cost minus coverage where both are known)."""
    micros = F.unix_micros("stop") - F.unix_micros("start")
    return visits(t).select(
        "*",
        (micros / F.lit(3_600_000_000.0)).alias("duration_hrs"),
        (micros / F.lit(86_400_000_000.0)).alias("los_days"),
        F.year("start").alias("year"), F.month("start").alias("month"),
        F.date_format("start", "yyyy-MM").alias("year_month"),
        F.weekday("start").alias("dow"), F.hour("start").alias("hour"),
        F.when(F.col("total_claim_cost").isNotNull() & F.col("payer_coverage").isNotNull(),
               dbl(F.col("total_claim_cost") - F.col("payer_coverage"))).alias("out_of_pocket"),
    )


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder (``spark.checkpoint.dir``)
    and read back, for an input that a report reads many times (each rank test
    reads its input several times). Later reads skip the joins that built it, and
    a lost executor re-reads the files instead of recomputing them."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
