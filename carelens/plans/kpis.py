"""Dashboard measures evaluated over the marts.

The measures are defined on the marts, not on the base tables, and several of
them are deliberately unweighted means of per-row means or sums of distinct
counts; recomputing them from the base tables would change their values.
Ratios are fractions unless stated.

``where`` filters (column -> value) apply to every mart that has the column,
standing in for dashboard slicers. ``by`` names a mart column and gives one row
per value of it; marts without that column contribute their overall value to
every row, as a dashboard table does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.ranks import join_groups
from carelens.plans import demographics, finance, marts, providers, treatments, utilization
from carelens.plans.common import materialize
from carelens.sources.tables import open_tables


def _div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


def _patients(spark: SparkSession, t) -> DataFrame:
    """Patient segments with the amounts and visit counts of the patient finance mart."""
    extra = finance.patient_financial_summary(spark, t).select("patient", "total_billed", "total_covered", "ed_visits", "inpatient_visits", "age_group", "gender", "race")
    return marts.patient_segments(spark, t).join(extra, "patient", "left")


BUILDERS = {
    "years": finance.financial_yearly_trends,
    "months": utilization.utilization_monthly,
    "patients": _patients,
    "payers": finance.payer_performance_detail,
    "organizations": providers.organization_performance,
    "medications": treatments.top_medication_costs,
    "demographics": demographics.demographics_summary,
    "counties": demographics.county_health_summary,
}


class Marts:
    """The marts behind the measures, each built when first asked for.

    With ``store`` each is written once, for measures that read it many times.
    """

    def __init__(self, spark: SparkSession, source, where: dict | None = None, store: bool = False):
        self.spark, self.tables, self.where, self.store = spark, open_tables(spark, source), where or {}, store
        self.built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.built:
            df = BUILDERS[name](self.spark, self.tables)
            for col, value in self.where.items():
                if col in df.columns:
                    df = df.where(F.col(col).isin(*value) if isinstance(value, (list, tuple, set)) else F.col(col) == value)
            self.built[name] = materialize(df) if self.store else df
        return self.built[name]


def _marts(spark: SparkSession, source, where: dict | None) -> Marts:
    return source if isinstance(source, Marts) else Marts(spark, source, where)


def _measure(by: str | None, *parts: tuple[DataFrame, list[Column]]) -> DataFrame:
    """Aggregate each mart, per value of ``by`` where it has that column, and put the results side by side."""
    grouped = [df.groupBy(by).agg(*aggs) for df, aggs in parts if by in df.columns]
    overall = [df.agg(*aggs) for df, aggs in parts if by not in df.columns]
    if by and not grouped:
        raise ValueError(f"none of these marts has a column {by!r}")
    if len(grouped) > 1:  # a value may be missing from some marts
        values = reduce(DataFrame.unionByName, [x.select(by) for x in grouped]).distinct()
        grouped = [reduce(lambda left, right: join_groups(left, right, [by], "left"), grouped, values)]
    return reduce(DataFrame.crossJoin, grouped + overall)


def _keys(by: str | None) -> list[str]:
    return [by] if by else []


def kpi_core_measures(spark: SparkSession, source, where: dict | None = None, by: str | None = None) -> DataFrame:
    """Headline measures: totals, coverage, latest growth, visits, patients,
    catastrophic share and uninsured patients."""
    m = _marts(spark, source, where)
    row = _measure(
        by,
        (m["years"], [F.sum("total_cost").alias("total_cost"), F.sum("total_covered").alias("total_covered"),
                      F.sum("total_oop").alias("total_oop"), (F.max_by("yoy_change", "year") / 100.0).alias("latest_yoy")]),
        (m["months"], [F.sum("encounters").cast("bigint").alias("total_encounters")]),
        (m["patients"], [F.countDistinct("patient").alias("total_patients"), F.count_if("is_catastrophic").alias("catastrophic_patients"),
                         F.avg("encounter_count").alias("avg_encounters_per_patient"), F.avg("total_oop").alias("avg_oop_per_patient")]),
        (m["payers"], [F.sum(F.when(F.col("name") == "NO_INSURANCE", F.col("unique_patients"))).cast("bigint").alias("uninsured_patients")]),
    )
    return row.select(
        *_keys(by), "total_cost", "total_covered", "total_oop", _div(F.col("total_covered"), F.col("total_cost")).alias("coverage_rate"),
        "latest_yoy", "total_encounters", _div(F.col("total_cost"), F.col("total_encounters")).alias("avg_cost_per_encounter"),
        "total_patients", "catastrophic_patients",
        _div(F.col("catastrophic_patients"), F.col("total_patients")).alias("catastrophic_rate"),
        "avg_encounters_per_patient", "avg_oop_per_patient", "uninsured_patients")


def kpi_trend_measures(spark: SparkSession, source, where: dict | None = None, by: str | None = None) -> DataFrame:
    """Trend measures: yearly patient sum, cost per patient, monthly utilization cost and its mean, mean hours."""
    m = _marts(spark, source, where)
    row = _measure(
        by,
        (m["years"], [F.sum("unique_patients").cast("bigint").alias("total_unique_patients_yearly"), F.sum("total_cost").alias("_cost")]),
        (m["patients"], [F.countDistinct("patient").alias("_patients")]),
        (m["months"], [F.sum("total_cost").alias("total_monthly_utilization_cost"), F.avg("avg_cost").alias("avg_monthly_utilization_cost"),
                       F.avg("avg_los_hrs").alias("avg_los_hours")]),
    )
    return row.select(*_keys(by), "total_unique_patients_yearly", _div(F.col("_cost"), F.col("_patients")).alias("cost_per_patient"),
                      "total_monthly_utilization_cost", "avg_monthly_utilization_cost", "avg_los_hours")


def kpi_payer_measures(spark: SparkSession, source, where: dict | None = None, by: str | None = None) -> DataFrame:
    """The eight payer measures over the payer detail mart."""
    row = _measure(by, (_marts(spark, source, where)["payers"], [
        F.sum("total_billed").alias("payer_total_billed"), F.sum("total_covered").alias("payer_total_covered"),
        F.avg("avg_cost").alias("payer_avg_cost"), F.avg("avg_oop").alias("payer_avg_oop"),
        F.avg("cost_per_patient").alias("payer_cost_per_patient"), F.sum("ed_visits").cast("bigint").alias("payer_ed_visits"),
        (F.avg("ed_rate") / 100.0).alias("payer_ed_rate")]))
    return row.select(*_keys(by), "payer_total_billed", "payer_total_covered", "payer_avg_cost", "payer_avg_oop",
                      _div(F.col("payer_total_covered"), F.col("payer_total_billed")).alias("payer_coverage_rate"),
                      "payer_cost_per_patient", "payer_ed_visits", "payer_ed_rate")


def kpi_organization_measures(spark: SparkSession, source, where: dict | None = None, by: str | None = None) -> DataFrame:
    """The six facility measures over the organization performance mart."""
    return _measure(by, (_marts(spark, source, where)["organizations"], [
        F.sum("encounters").cast("bigint").alias("organization_encounters"),
        F.sum("unique_patients").cast("bigint").alias("organization_patients"),
        F.sum("total_revenue").alias("organization_revenue"), F.avg("avg_cost").alias("organization_avg_cost"),
        F.sum("ed_visits").cast("bigint").alias("organization_ed_visits"),
        (F.avg("ed_rate") / 100.0).alias("organization_ed_rate")]))


def kpi_patient_measures(spark: SparkSession, source, where: dict | None = None, by: str | None = "oop_band") -> DataFrame:
    """The eleven patient measures over the patient segments mart, per out-of-pocket band unless ``by`` says otherwise."""
    row = _measure(by, (_marts(spark, source, where)["patients"], [
        F.sum("total_billed").alias("patient_total_billed"), F.sum("total_covered").alias("patient_total_covered"),
        F.sum("total_oop").alias("patient_total_oop"), F.avg("total_billed").alias("avg_patient_billed"),
        F.avg("total_covered").alias("avg_patient_covered"), F.avg("total_oop").alias("avg_patient_oop"),
        F.avg("ed_visits").alias("avg_ed_visits"), F.avg("inpatient_visits").alias("avg_inpatient_visits"),
        F.countDistinct(F.when(F.col("utilization_band") == "High Utilizer", F.col("patient"))).alias("high_utilizer_patients"),
        F.countDistinct("patient").alias("_patients")]))
    return row.select(*_keys(by), "patient_total_billed", "patient_total_covered", "patient_total_oop", "avg_patient_billed",
                      "avg_patient_covered", "avg_patient_oop", "avg_ed_visits", "avg_inpatient_visits",
                      _div(F.col("patient_total_oop"), F.col("patient_total_billed")).alias("patient_oop_pct"),
                      "high_utilizer_patients", _div(F.col("high_utilizer_patients"), F.col("_patients")).alias("high_utilizer_pct"))


def kpi_band_measures(spark: SparkSession, source, where: dict | None = None, by: str | None = "oop_band") -> DataFrame:
    """Distinct patients per out-of-pocket band."""
    return _measure(by, (_marts(spark, source, where)["patients"], [F.countDistinct("patient").alias("patients_by_oop_band")]))


def kpi_medication_measures(spark: SparkSession, source, where: dict | None = None, by: str | None = None) -> DataFrame:
    """The five medication measures over the fifty costliest medications."""
    return _measure(by, (_marts(spark, source, where)["medications"], [
        F.sum("total_cost").alias("medication_total_cost"), F.sum("prescriptions").cast("bigint").alias("medication_prescriptions"),
        F.sum("unique_patients").cast("bigint").alias("medication_unique_patients"),
        F.avg("avg_cost").alias("medication_avg_cost"), F.avg("avg_payer_covered").alias("medication_avg_payer_covered")]))


def kpi_population_measures(spark: SparkSession, source, where: dict | None = None, by: str | None = None) -> DataFrame:
    """The five population measures over the demographic and county marts."""
    m = _marts(spark, source, where)
    return _measure(
        by,
        (m["demographics"], [F.sum("patient_count").cast("bigint").alias("demographic_patients"),
                             (F.avg("mortality_rate") / 100.0).alias("demographic_mortality_rate")]),
        (m["counties"], [F.sum("patients").cast("bigint").alias("county_patients"), (F.avg("mortality_rate") / 100.0).alias("county_mortality_rate"),
                         F.avg("coverage_ratio").alias("county_coverage_ratio")]))


# Each group of measures, and the columns that the dashboard shows it by (None: overall).
MEASURE_GROUPS = {
    "core": (kpi_core_measures, [None, "year", "encounterclass"]),
    "trends": (kpi_trend_measures, [None, "year", "encounterclass"]),
    "payers": (kpi_payer_measures, [None, "name"]),
    "organizations": (kpi_organization_measures, [None, "name"]),
    "patients": (kpi_patient_measures, [None, "oop_band", "age_group"]),
    "bands": (kpi_band_measures, ["oop_band"]),
    "medications": (kpi_medication_measures, [None, "description"]),
    "population": (kpi_population_measures, [None, "age_group", "county"]),
}


def dashboard_kpis(spark: SparkSession, source, where: dict | None = None) -> DataFrame:
    """Every dashboard measure in long form, overall and by the columns of MEASURE_GROUPS.

    Columns: ``measure_group``, ``grouped_by`` (NULL: overall), ``group_value``,
    ``measure`` and ``value``. The marts are written once and read by all measures.
    """
    stored = Marts(spark, source, where, store=True)
    parts = []
    for group, (measures, groupings) in MEASURE_GROUPS.items():
        for by in groupings:
            df = measures(spark, stored, by=by)
            values = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in df.columns if c != by]))
            key = F.col(by) if by else F.lit(None)
            parts.append(df.select(F.lit(group).alias("measure_group"), F.lit(by).cast("string").alias("grouped_by"), key.cast("string").alias("group_value"), values.alias("_m"))
                         .select("measure_group", "grouped_by", "group_value", "_m.*"))
    return reduce(DataFrame.unionByName, parts)
