"""Medications, procedures and prevention: spend, prescribing, polypharmacy,
procedures, immunization coverage and allergy prevalence."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.bands import MED_COUNT_EDGES, MED_COUNT_LABELS, right_closed
from carelens.operators.ranks import percentiles
from carelens.operators.stats import spearman
from carelens.plans.common import dbl, materialize, patients_with_age, pct, top_k
from carelens.plans.finance import patient_financial_summary
from carelens.sources.tables import open_tables


def _pop(t) -> DataFrame:
    return t.patients.agg(F.count(F.lit(1)).alias("_pop"))


def medication_spend(spark: SparkSession, source, k: int = 15) -> DataFrame:
    """The ``k`` medications with the highest total cost. Patient cost subtracts the
    summed per-dispense coverage from the all-dispense total, as the source does."""
    t = open_tables(spark, source)
    agg = t.medications.groupBy("description").agg(
        F.count(F.lit(1)).alias("prescriptions"), F.countDistinct("patient").alias("unique_patients"),
        F.sum("totalcost").alias("total_cost"), dbl(F.avg("totalcost")).alias("avg_cost"),
        F.sum("payer_coverage").alias("payer_covered"))
    agg = agg.withColumn("patient_cost", F.col("total_cost") - F.col("payer_covered"))
    return top_k(agg, k, F.desc_nulls_last("total_cost"), F.asc_nulls_last("description"))


MEDICATION_SPEND_SQL = """
SELECT description, count(*) AS prescriptions, count(DISTINCT patient) AS unique_patients,
       sum(totalcost)::DECIMAL(22,2) AS total_cost, avg(totalcost)::DOUBLE AS avg_cost,
       sum(payer_coverage)::DECIMAL(22,2) AS payer_covered, (sum(totalcost) - sum(payer_coverage))::DECIMAL(23,2) AS patient_cost
FROM medications GROUP BY 1 ORDER BY sum(totalcost) DESC NULLS LAST, description ASC NULLS LAST LIMIT 15
"""


def top_prescribed(spark: SparkSession, source, rank_by: str = "prescriptions", k: int = 15) -> DataFrame:
    """The ``k`` most prescribed medications (or most patients, with ``rank_by``)."""
    t = open_tables(spark, source)
    agg = t.medications.groupBy("description").agg(
        F.count(F.lit(1)).alias("prescriptions"), F.countDistinct("patient").alias("unique_patients"),
        F.avg("dispenses").cast("double").alias("avg_dispenses"), F.sum("totalcost").alias("total_cost"))
    return top_k(agg, k, F.desc(rank_by), F.asc_nulls_last("description"))


TOP_PRESCRIBED_SQL = """
SELECT description, count(*) AS prescriptions, count(DISTINCT patient) AS unique_patients,
       avg(dispenses)::DOUBLE AS avg_dispenses, sum(totalcost)::DECIMAL(22,2) AS total_cost
FROM medications GROUP BY 1 ORDER BY prescriptions DESC, description ASC NULLS LAST LIMIT 15
"""


def medication_reasons(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (medication, prescribing reason) pairs."""
    t = open_tables(spark, source)
    agg = t.medications.where(F.col("reasondescription").isNotNull()).groupBy(
        "description", F.col("reasondescription").alias("prescribed_for")).agg(
        F.count(F.lit(1)).alias("prescription_count"), dbl(F.avg("totalcost")).alias("avg_cost"))
    return top_k(agg, k, F.desc("prescription_count"), F.asc_nulls_last("description"), F.asc("prescribed_for"))


MEDICATION_REASONS_SQL = """
SELECT description, reasondescription AS prescribed_for, count(*) AS prescription_count, avg(totalcost)::DOUBLE AS avg_cost
FROM medications WHERE reasondescription IS NOT NULL GROUP BY 1, 2
ORDER BY prescription_count DESC, description ASC NULLS LAST, prescribed_for LIMIT 20
"""


def priciest_medications(spark: SparkSession, source, min_n: int = 10, k: int = 10) -> DataFrame:
    """Highest mean cost per prescription among medications prescribed ``min_n`` times or more."""
    t = open_tables(spark, source)
    agg = t.medications.groupBy("description").agg(
        F.count(F.lit(1)).alias("prescriptions"), dbl(F.avg("totalcost")).alias("avg_cost"),
        dbl(F.sum("totalcost")).alias("total_cost"))
    return top_k(agg.where(F.col("prescriptions") >= min_n), k, F.desc_nulls_last("avg_cost"), F.asc_nulls_last("description"))


PRICIEST_MEDICATIONS_SQL = """
SELECT description, count(*) AS prescriptions, avg(totalcost)::DOUBLE AS avg_cost, sum(totalcost)::DOUBLE AS total_cost
FROM medications GROUP BY 1 HAVING count(*) >= 10 ORDER BY avg_cost DESC NULLS LAST, description ASC NULLS LAST LIMIT 10
"""


def top_medication_costs(spark: SparkSession, source, k: int = 50) -> DataFrame:
    """The ``k`` medications with the highest total cost, with mean costs."""
    t = open_tables(spark, source)
    agg = t.medications.groupBy("description").agg(
        F.count(F.lit(1)).alias("prescriptions"), F.countDistinct("patient").alias("unique_patients"),
        dbl(F.sum("totalcost")).alias("total_cost"), dbl(F.avg("totalcost")).alias("avg_cost"),
        dbl(F.avg("base_cost")).alias("avg_base"), dbl(F.avg("payer_coverage")).alias("avg_payer_covered"))
    return top_k(agg, k, F.desc_nulls_last("total_cost"), F.asc_nulls_last("description"))


TOP_MEDICATION_COSTS_SQL = """
SELECT description, count(*) AS prescriptions, count(DISTINCT patient) AS unique_patients,
       sum(totalcost)::DOUBLE AS total_cost, avg(totalcost)::DOUBLE AS avg_cost, avg(base_cost)::DOUBLE AS avg_base,
       avg(payer_coverage)::DOUBLE AS avg_payer_covered
FROM medications GROUP BY 1 ORDER BY total_cost DESC NULLS LAST, description ASC NULLS LAST LIMIT 50
"""


def polypharmacy_patients(spark: SparkSession, source, now: _dt.datetime | None = None, min_meds: int = 5,
                          k: int = 15) -> DataFrame:
    """Patients with the most concurrent medication codes at ``now`` (default the
    extract date), with their sorted medication list."""
    t = open_tables(spark, source)
    now = now or _dt.datetime(t.as_of.year, t.as_of.month, t.as_of.day, tzinfo=_dt.timezone.utc)
    cur = t.medications.where(F.col("stop").isNull() | (F.col("stop") > F.lit(now)))
    per = cur.groupBy("patient").agg(F.countDistinct("code").alias("concurrent_meds"),
                                     F.array_sort(F.collect_set("description")).alias("_m"))
    p = patients_with_age(t).select(F.col("id").alias("patient"), "patient_name", "gender", F.col("calendar_age").alias("age"))
    rows = per.where(F.col("concurrent_meds") >= min_meds).join(p, "patient")
    return top_k(rows, k, F.desc("concurrent_meds"), F.asc("patient")).select(
        "patient", "patient_name", "gender", "age", "concurrent_meds", F.array_join("_m", " | ").alias("medications"))


POLYPHARMACY_PATIENTS_SQL = """
WITH c AS (SELECT * FROM medications WHERE stop IS NULL OR stop > TIMESTAMPTZ '2020-04-01 00:00:00+00'),
per AS (SELECT patient, count(DISTINCT code) AS concurrent_meds,
          string_agg(DISTINCT description, ' | ' ORDER BY description) AS medications FROM c GROUP BY 1)
SELECT per.patient, p.first || ' ' || p.last AS patient_name, p.gender,
       date_sub('year', p.birthdate, DATE '2020-04-01')::INTEGER AS age, concurrent_meds, medications
FROM per JOIN patients p ON p.id = per.patient WHERE concurrent_meds >= 5
ORDER BY concurrent_meds DESC, per.patient LIMIT 15
"""


def _open_counts(t) -> DataFrame:
    d = t.medications.where(F.col("stop").isNull()).select("patient", "description").distinct()
    return d.groupBy("patient").agg(F.count("description").alias("n"))


def polypharmacy_distribution(spark: SparkSession, source, threshold: int = 5) -> DataFrame:
    """Distinct open medications per patient who has any, and the share at ``threshold`` or more."""
    t = open_tables(spark, source)
    n = _open_counts(t)
    dist = n.groupBy(F.col("n").cast("bigint").alias("n_medications")).agg(F.count(F.lit(1)).alias("patients"))
    tot = n.agg(F.count(F.lit(1)).alias("patients_with_any"), F.count_if(F.col("n") >= threshold).alias("polypharmacy_patients"))
    return dist.crossJoin(tot).select("n_medications", "patients", "patients_with_any", "polypharmacy_patients",
                                      pct("polypharmacy_patients", "patients_with_any").alias("polypharmacy_pct"))


POLYPHARMACY_DISTRIBUTION_SQL = """
WITH n AS (SELECT patient, count(DISTINCT description) AS n FROM medications WHERE stop IS NULL GROUP BY 1),
t AS (SELECT count(*) AS a, count(*) FILTER (WHERE n >= 5) AS p FROM n)
SELECT n AS n_medications, count(*) AS patients, any_value(t.a) AS patients_with_any, any_value(t.p) AS polypharmacy_patients,
       100.0 * any_value(t.p) / any_value(t.a) AS polypharmacy_pct FROM n, t GROUP BY n
"""


def polypharmacy_cost(spark: SparkSession, source) -> DataFrame:
    """Patient total billed by band of open-medication count, and its rank
    correlation with the count (missing totals count as 0)."""
    t = open_tables(spark, source)
    n = _open_counts(t)
    billed = patient_financial_summary(spark, t).select("patient", "total_billed")
    rows = materialize(n.join(billed, "patient", "left").withColumn("band", right_closed("n", MED_COUNT_EDGES, MED_COUNT_LABELS)))
    b = rows.where(F.col("band").isNotNull())
    agg = b.groupBy("band").agg(F.count(F.lit(1)).alias("patients"), F.count("total_billed").alias("billed_patients"),
                                F.avg("total_billed").alias("mean_billed"))
    med = percentiles(b, "total_billed", {"median_billed": 0.5}, ["band"])
    sp = spearman(rows.withColumn("_b", F.coalesce("total_billed", F.lit(0.0))), "n", "_b").select(
        F.col("rho").alias("spearman_rho"), F.col("p_value").alias("spearman_p"))
    return agg.join(med, "band", "left").crossJoin(sp).select(
        "band", "patients", "billed_patients", "mean_billed", "median_billed", "spearman_rho", "spearman_p")


def top_procedures(spark: SparkSession, source, k: int = 15) -> DataFrame:
    """The ``k`` most performed procedures with patients and base cost."""
    t = open_tables(spark, source)
    agg = t.procedures.groupBy("description").agg(
        F.count(F.lit(1)).alias("procedure_count"), F.countDistinct("patient").alias("unique_patients"),
        dbl(F.avg("base_cost")).alias("avg_cost"), F.sum("base_cost").alias("total_cost"))
    return top_k(agg, k, F.desc("procedure_count"), F.asc_nulls_last("description"))


TOP_PROCEDURES_SQL = """
SELECT description, count(*) AS procedure_count, count(DISTINCT patient) AS unique_patients,
       avg(base_cost)::DOUBLE AS avg_cost, sum(base_cost)::DECIMAL(22,2) AS total_cost
FROM procedures GROUP BY 1 ORDER BY procedure_count DESC, description ASC NULLS LAST LIMIT 15
"""


def procedure_reasons(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (procedure, reason) pairs with mean base cost."""
    t = open_tables(spark, source)
    agg = t.procedures.where(F.col("reasondescription").isNotNull()).groupBy("description", "reasondescription").agg(
        F.count(F.lit(1)).alias("times_performed"), dbl(F.avg("base_cost")).alias("avg_cost"))
    return top_k(agg, k, F.desc("times_performed"), F.asc_nulls_last("description"), F.asc("reasondescription"))


PROCEDURE_REASONS_SQL = """
SELECT description, reasondescription, count(*) AS times_performed, avg(base_cost)::DOUBLE AS avg_cost
FROM procedures WHERE reasondescription IS NOT NULL GROUP BY 1, 2
ORDER BY times_performed DESC, description ASC NULLS LAST, reasondescription LIMIT 20
"""


def immunization_coverage(spark: SparkSession, source, k: int | None = None) -> DataFrame:
    """Per vaccine: patients vaccinated, population share and doses (all vaccines by default)."""
    t = open_tables(spark, source)
    agg = t.immunizations.groupBy("description").agg(
        F.countDistinct("patient").alias("patients_vaccinated"), F.count(F.lit(1)).alias("total_doses"))
    if k is not None:
        agg = top_k(agg, k, F.desc("patients_vaccinated"), F.asc_nulls_last("description"))
    return agg.crossJoin(_pop(t)).select("description", "patients_vaccinated",
                                         pct("patients_vaccinated", "_pop").alias("coverage_pct"), "total_doses")


IMMUNIZATION_COVERAGE_SQL = """
SELECT description, count(DISTINCT patient) AS patients_vaccinated,
       100.0 * count(DISTINCT patient) / (SELECT count(*) FROM patients) AS coverage_pct, count(*) AS total_doses
FROM immunizations GROUP BY 1
"""


def allergy_prevalence(spark: SparkSession, source) -> DataFrame:
    """Per allergy: patients affected and prevalence in the population."""
    t = open_tables(spark, source)
    agg = t.allergies.groupBy("description").agg(F.countDistinct("patient").alias("patients_affected"))
    return agg.crossJoin(_pop(t)).select("description", "patients_affected", pct("patients_affected", "_pop").alias("prevalence_pct"))


ALLERGY_PREVALENCE_SQL = """
SELECT description, count(DISTINCT patient) AS patients_affected,
       100.0 * count(DISTINCT patient) / (SELECT count(*) FROM patients) AS prevalence_pct
FROM allergies GROUP BY 1
"""
