"""Facilities and clinicians: visit volume, revenue, specialty mix and workload.

Facility and clinician tables grow with the data, so visits are aggregated per
facility or clinician id before they are joined to their dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.operators.ranks import percentiles
from carelens.plans.common import dbl, pct, ratio, share_of_total, top_k, visits
from carelens.sources.tables import open_tables


def _per_organization(t) -> DataFrame:
    return visits(t).where(F.col("organization").isNotNull()).groupBy(F.col("organization").alias("organization_id")).agg(
        F.count(F.lit(1)).alias("encounters"), F.countDistinct("patient").alias("unique_patients"),
        F.sum("total_claim_cost").alias("revenue"))


def _orgs(t) -> DataFrame:
    return t.organizations.select(F.col("id").alias("organization_id"), "name", "city")


def top_organizations(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` facilities (by id) with the most visits."""
    t = open_tables(spark, source)
    rows = _per_organization(t).join(_orgs(t), "organization_id")
    return top_k(rows, k, F.desc("encounters"), F.asc("organization_id")).select(
        "organization_id", "name", "city", F.col("encounters").alias("encounter_count"), "unique_patients",
        F.col("revenue").alias("total_revenue"))


TOP_ORGANIZATIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT o.id AS organization_id, o.name, o.city, count(*) AS encounter_count, count(DISTINCT e.patient) AS unique_patients,
       sum(e.total_claim_cost)::DECIMAL(22,2) AS total_revenue
FROM e JOIN organizations o ON o.id = e.organization GROUP BY 1, 2, 3
ORDER BY encounter_count DESC, organization_id LIMIT 10
"""


def facility_revenue(spark: SparkSession, source, min_n: int = 100, k: int = 15) -> DataFrame:
    """The ``k`` facilities with ``min_n`` or more visits that bill the most."""
    t = open_tables(spark, source)
    rows = _per_organization(t).where(F.col("encounters") >= min_n).join(_orgs(t), "organization_id")
    rows = rows.select("organization_id", F.col("name").alias("facility"), "city", "unique_patients",
                       F.col("encounters").alias("total_encounters"), dbl("revenue").alias("total_revenue"))
    rows = rows.withColumn("avg_revenue_per_encounter", ratio("total_revenue", "total_encounters")).withColumn(
        "revenue_per_patient", ratio("total_revenue", "unique_patients"))
    return top_k(rows, k, F.desc_nulls_last("total_revenue"), F.asc("organization_id"))


FACILITY_REVENUE_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT o.id AS organization_id, o.name AS facility, o.city, count(DISTINCT e.patient) AS unique_patients,
       count(*) AS total_encounters, sum(e.total_claim_cost)::DOUBLE AS total_revenue,
       sum(e.total_claim_cost)::DOUBLE / count(*) AS avg_revenue_per_encounter,
       sum(e.total_claim_cost)::DOUBLE / count(DISTINCT e.patient) AS revenue_per_patient
FROM e JOIN organizations o ON o.id = e.organization GROUP BY 1, 2, 3 HAVING count(*) >= 100
ORDER BY total_revenue DESC NULLS LAST, organization_id LIMIT 15
"""


def organization_performance(spark: SparkSession, source) -> DataFrame:
    """Per facility name (namesakes merged): visits, patients, cost, revenue and emergency share."""
    t = open_tables(spark, source)
    o = t.organizations.select(F.col("id").alias("organization"), "name")
    rows = visits(t).join(o, "organization", "inner")
    agg = rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("encounters"), F.countDistinct("patient").alias("unique_patients"),
        dbl(F.avg("total_claim_cost")).alias("avg_cost"), dbl(F.sum("total_claim_cost")).alias("total_revenue"),
        F.count_if(F.col("encounterclass") == "emergency").alias("ed_visits"),
        F.count_if(F.col("encounterclass") == "inpatient").alias("inpatient"))
    return agg.withColumn("ed_rate", pct("ed_visits", "encounters"))


ORGANIZATION_PERFORMANCE_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT o.name, count(*) AS encounters, count(DISTINCT e.patient) AS unique_patients, avg(e.total_claim_cost)::DOUBLE AS avg_cost,
       sum(e.total_claim_cost)::DOUBLE AS total_revenue, count(*) FILTER (WHERE encounterclass = 'emergency') AS ed_visits,
       count(*) FILTER (WHERE encounterclass = 'inpatient') AS inpatient,
       100.0 * count(*) FILTER (WHERE encounterclass = 'emergency') / count(*) AS ed_rate
FROM e JOIN organizations o ON o.id = e.organization GROUP BY o.name
"""


def specialty_mix(spark: SparkSession, source) -> DataFrame:
    """Clinicians per specialty with their share, and the stored utilization's mean and median."""
    t = open_tables(spark, source)
    pr = t.providers
    agg = share_of_total(pr.groupBy("speciality").agg(F.count(F.lit(1)).alias("provider_count")), "provider_count")
    u = pr.agg(F.avg("utilization").cast("double").alias("utilization_mean")).crossJoin(
        percentiles(pr, "utilization", {"utilization_median": 0.5}).select("utilization_median"))
    return agg.crossJoin(u).select("speciality", "provider_count", "pct", "utilization_mean", "utilization_median")


SPECIALTY_MIX_SQL = """
SELECT speciality, count(*) AS provider_count, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       (SELECT avg(utilization)::DOUBLE FROM providers) AS utilization_mean,
       (SELECT quantile_cont(utilization, 0.5) FROM providers) AS utilization_median
FROM providers GROUP BY 1
"""


def _provider_visits(t) -> DataFrame:
    return visits(t).where(F.col("provider").isNotNull()).groupBy(F.col("provider").alias("id")).agg(
        F.count(F.lit(1)).alias("load"))


def specialty_workload(spark: SparkSession, source) -> DataFrame:
    """Per specialty: clinicians (with or without visits), visits, visits per clinician."""
    t = open_tables(spark, source)
    rows = t.providers.select("id", "speciality").join(_provider_visits(t), "id", "left")
    agg = rows.groupBy("speciality").agg(F.count(F.lit(1)).alias("providers"),
                                         F.coalesce(F.sum("load"), F.lit(0)).cast("bigint").alias("total_encounters"))
    return agg.withColumn("encounters_per_provider", ratio("total_encounters", "providers"))


SPECIALTY_WORKLOAD_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
v AS (SELECT provider, count(*) AS n FROM e GROUP BY 1)
SELECT p.speciality, count(*) AS providers, coalesce(sum(v.n), 0) AS total_encounters,
       coalesce(sum(v.n), 0)::DOUBLE / count(*) AS encounters_per_provider
FROM providers p LEFT JOIN v ON v.provider = p.id GROUP BY 1
"""


def provider_load(spark: SparkSession, source, min_providers: int = 5, k: int = 10) -> DataFrame:
    """Median visits per active clinician, and the specialties with the highest mean load."""
    t = open_tables(spark, source)
    active = t.providers.select("id", "speciality").join(_provider_visits(t), "id", "inner")
    med = percentiles(active, "load", {"median_load": 0.5})
    agg = active.where(F.col("speciality").isNotNull()).groupBy("speciality").agg(
        F.count(F.lit(1)).alias("providers"), F.avg("load").alias("mean_load"))
    top = top_k(agg.where(F.col("providers") >= min_providers), k, F.desc("mean_load"), F.asc("speciality"))
    return top.crossJoin(med).select("speciality", "providers", "mean_load", "median_load")


PROVIDER_LOAD_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
v AS (SELECT provider, count(*) AS n FROM e GROUP BY 1),
a AS (SELECT p.speciality, v.n FROM providers p JOIN v ON v.provider = p.id)
SELECT speciality, count(*) AS providers, avg(n) AS mean_load, (SELECT quantile_cont(n, 0.5) FROM a) AS median_load
FROM a WHERE speciality IS NOT NULL GROUP BY 1 HAVING count(*) >= 5 ORDER BY mean_load DESC, speciality LIMIT 10
"""
