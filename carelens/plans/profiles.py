"""Profiles of patients, visits and clinicians: how values are distributed, how
cohorts differ in their make-up, and which columns move together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.dates import days_between
from carelens.operators.stats import box_stats, histogram
from carelens.operators.summaries import compare_mix, corr_matrix, crosstab, describe, peak
from carelens.plans import demographics, finance, utilization
from carelens.plans.common import encounter_features, materialize, patient_features, patients_with_age, visits
from carelens.sources.tables import open_tables

PATIENT_VALUES = ["age", "healthcare_expenses", "healthcare_coverage", "coverage_gap", "coverage_gap_pct"]
VISIT_VALUES = ["duration_hrs", "total_claim_cost", "payer_coverage", "out_of_pocket"]


def value_histograms(spark: SparkSession, source, bins: int = 50) -> DataFrame:
    """Histograms over all values, none cut off: days between acute visits, visits,
    emergency visits, out-of-pocket cost and its share of billed cost per patient, inpatient
    days, emergency cost, visits and stored utilization per clinician, and age by vital status
    and by cost cohort (the costliest fifth of patients against the others).

    Rows: ``measure``, ``group``, ``bin``, ``bin_lo``, ``bin_hi``, ``count``, ``density``.
    """
    t = open_tables(spark, source)
    everyone = F.lit("all")
    money = materialize(finance.patient_financial_summary(spark, t))
    acute = utilization.acute_sequence(t)
    people = patient_features(t)
    load = visits(t).where("provider IS NOT NULL").groupBy("provider").count()
    inpatient = visits(t, F.col("encounterclass") == "inpatient")
    emergency = visits(t, F.col("encounterclass") == "emergency")
    values = [
        (acute, "days_between_acute_visits", F.col("encounterclass"), F.col("days_since")),
        (money, "visits_per_patient", everyone, F.col("encounter_count")),
        (money, "ed_visits_per_patient", everyone, F.col("ed_visits")),
        (money, "out_of_pocket_per_patient", everyone, F.col("total_oop")),
        (money, "out_of_pocket_share", everyone, F.col("oop_pct")),
        (inpatient, "inpatient_days", everyone, days_between("start", "stop")),
        (emergency, "emergency_cost", everyone, F.col("total_claim_cost")),
        (load, "visits_per_clinician", everyone, F.col("count")),
        (t.providers, "clinician_utilization", everyone, F.col("utilization")),
        (people, "age", F.col("vital_status"), F.col("age")),
        (demographics.cost_cohort_members(t), "age_by_cost_cohort", F.col("cohort"), F.col("age")),
    ]
    long = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("measure"), group.alias("group"), value.cast("double").alias("value")) for df, name, group, value in values])
    return histogram(materialize(long.where("value IS NOT NULL")), "value", bins, ["measure", "group"], density=True)


def cohort_mixes(spark: SparkSession, source, min_acute: int = 5, min_ed: int = 4) -> DataFrame:
    """How cohorts differ: frequent acute users (``min_acute`` visits or more) against
    all acute patients and frequent emergency users (``min_ed``) against all emergency
    patients by age group and race, and uninsured against insured visits by class.

    Rows: ``attribute``, ``cohort``, ``value``, ``rows``, ``pct`` (of the cohort).
    """
    t = open_tables(spark, source)
    people = patients_with_age(t).select(F.col("id").alias("patient"), "age_group", "race")
    users = materialize(utilization.frequent_acute_users(spark, t, min_acute).join(people, "patient", "left").select("frequent", "ed_visits", "age_group", "race"))
    cohorts = {
        "acute patients": F.lit(True), "frequent acute users": F.col("frequent"),
        "emergency patients": F.col("ed_visits") > 0, "frequent emergency users": F.col("ed_visits") >= min_ed,
    }
    insured = {"uninsured visits": F.col("payer_name") == "NO_INSURANCE", "insured visits": F.col("payer_name") != "NO_INSURANCE"}

    def mix(df: DataFrame, attribute: str, groups: dict[str, Column]) -> DataFrame:
        return compare_mix(df, attribute, groups).select(F.lit(attribute).alias("attribute"), "cohort", F.col(attribute).alias("value"), "rows", "pct")

    return mix(users, "age_group", cohorts).unionByName(mix(users, "race", cohorts)).unionByName(mix(finance.matched_visits(t), "encounterclass", insured))


def frequent_user_comparison(spark: SparkSession, source, min_visits: int = 5) -> DataFrame:
    """Frequent acute users beside the other acute patients: patients, their share of
    patients, visits and cost, and mean visits, readmissions and cost per patient."""
    users = utilization.frequent_acute_users(spark, source, min_visits)
    sums = users.groupBy("frequent").agg(
        F.count("*").alias("patients"), F.sum("acute_visits").alias("acute_visits"), F.sum("total_cost").alias("total_cost"),
        F.avg("acute_visits").alias("mean_visits"), F.avg("readmissions_30d").alias("mean_readmissions"), F.avg("total_cost").alias("mean_cost"))
    share = lambda c: F.expr(f"try_divide(100D * {c}, sum({c}) OVER ())").alias(f"pct_{c}")  # over two rows
    return sums.select("*", share("patients"), share("acute_visits"), share("total_cost"))


def inpatient_days_boxes(spark: SparkSession, source) -> DataFrame:
    """Box statistics of inpatient days by age group and by gender: ``attribute``, ``value`` and the statistics."""
    t = open_tables(spark, source)
    stays = visits(t, F.col("encounterclass") == "inpatient").select("patient", days_between("start", "stop").alias("days"))
    people = patients_with_age(t).select(F.col("id").alias("patient"), F.expr(
        "explode(array(struct('age_group' AS attribute, age_group AS value), struct('gender' AS attribute, gender AS value)))").alias("of"))
    return box_stats(materialize(stays.join(people, "patient").select("of.*", "days")), "days", ["attribute", "value"])


def value_summaries(spark: SparkSession, source) -> DataFrame:
    """Count, mean, spread, percentiles and shape of the numeric columns of patients and visits."""
    t = open_tables(spark, source)
    people = describe(patient_features(t), PATIENT_VALUES).select(F.lit("patients").alias("table"), "*")
    return people.unionByName(describe(encounter_features(t), VISIT_VALUES).select(F.lit("visits").alias("table"), "*"))


def visit_correlations(spark: SparkSession, source) -> DataFrame:
    """Pearson correlation of every two numeric visit columns, the start's hour and year included."""
    return corr_matrix(encounter_features(open_tables(spark, source)), [*VISIT_VALUES, "hour", "year"])


def busiest_times(spark: SparkSession, source) -> DataFrame:
    """The hour, weekday (Monday = 0) and month with the most visits of each class: ``unit``, ``encounterclass``, ``value``, ``visits``."""
    rows = encounter_features(open_tables(spark, source))
    parts = [peak(rows, unit, ["encounterclass"]).select(F.lit(unit).alias("unit"), "encounterclass", F.col(unit).alias("value"), F.col("count").alias("visits")) for unit in ("hour", "dow", "month")]
    return reduce(DataFrame.unionByName, parts)


def class_by_weekday(spark: SparkSession, source) -> DataFrame:
    """Visits of each class on each weekday (Monday = 0), with the share of the class; absent pairs count 0."""
    return crosstab(encounter_features(open_tables(spark, source)), "encounterclass", "dow", fill=0, normalize=True).withColumnsRenamed({"cell": "visits"})
