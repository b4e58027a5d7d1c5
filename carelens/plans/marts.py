"""Summary marts, the patient view and the star schema, and the jobs that write them.

Writers replace earlier output whole (see :mod:`carelens.sources.writers`). When
no destination is given, output goes under ``<spark.sql.warehouse.dir>/carelens``,
the warehouse location the cluster names.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.bands import OOP_EDGES, OOP_LABELS, UTILIZATION_EDGES, UTILIZATION_LABELS, left_closed, star_age_group
from carelens.functions.dates import calendar_age, days_between, hours_between
from carelens.functions.keywords import is_chronic
from carelens.operators.ranks import percentiles
from carelens.plans import demographics, finance, providers, treatments, utilization
from carelens.plans.common import ACUTE_CLASSES, dbl, patients_with_age, pct, ratio, visits
from carelens.sources.tables import open_tables
from carelens.sources.writers import default_destination, replace_tables


# ---------------------------------------------------------------- patient view

def patient_360(spark: SparkSession, source) -> DataFrame:
    """One row per patient: demographics, lifetime money, visit counts by class,
    visit cost and distinct codes of conditions, medications, procedures and
    allergies. Each child table is aggregated per patient before the joins, so no
    child row multiplies another."""
    t = open_tables(spark, source)
    p = t.patients.select(
        F.col("id").alias("patient_id"), F.concat("first", F.lit(" "), "last").alias("patient_name"), "gender", "race",
        "ethnicity", "city", "state", "county", calendar_age("birthdate", F.lit(t.as_of)).alias("age"),
        F.when(F.col("deathdate").isNull(), "Alive").otherwise("Deceased").alias("vital_status"),
        F.col("healthcare_expenses").alias("lifetime_expenses"), F.col("healthcare_coverage").alias("lifetime_coverage"),
        (F.col("healthcare_expenses") - F.col("healthcare_coverage")).alias("lifetime_out_of_pocket"))
    v = visits(t).groupBy(F.col("patient").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.count_if(F.col("encounterclass") == "emergency").alias("ed_visits"),
        F.count_if(F.col("encounterclass") == "inpatient").alias("inpatient_stays"),
        F.count_if(F.col("encounterclass") == "ambulatory").alias("ambulatory_visits"),
        F.sum("total_claim_cost").alias("total_encounter_cost"))
    c = t.conditions.groupBy(F.col("patient").alias("patient_id")).agg(
        F.countDistinct("code").alias("unique_conditions"),
        F.countDistinct(F.when(F.col("stop").isNull(), F.col("code"))).alias("active_chronic_conditions"))
    m = t.medications.groupBy(F.col("patient").alias("patient_id")).agg(F.countDistinct("code").alias("unique_medications"))
    pr = t.procedures.groupBy(F.col("patient").alias("patient_id")).agg(F.countDistinct("code").alias("unique_procedures"))
    a = t.allergies.groupBy(F.col("patient").alias("patient_id")).agg(F.countDistinct("code").alias("allergy_count"))
    out = p.join(v, "patient_id", "left").join(c, "patient_id", "left").join(m, "patient_id", "left") \
        .join(pr, "patient_id", "left").join(a, "patient_id", "left")
    zero = ["total_encounters", "ed_visits", "inpatient_stays", "ambulatory_visits", "unique_conditions",
            "active_chronic_conditions", "unique_medications", "unique_procedures", "allergy_count"]
    return out.select(
        "patient_id", "patient_name", "gender", "race", "ethnicity", "city", "state", "county", "age", "vital_status",
        "lifetime_expenses", "lifetime_coverage", "lifetime_out_of_pocket",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in zero[:4]], "total_encounter_cost",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in zero[4:]])


PATIENT_360_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
v AS (SELECT patient, count(*) AS total_encounters, count(*) FILTER (WHERE encounterclass = 'emergency') AS ed_visits,
        count(*) FILTER (WHERE encounterclass = 'inpatient') AS inpatient_stays,
        count(*) FILTER (WHERE encounterclass = 'ambulatory') AS ambulatory_visits,
        sum(total_claim_cost)::DECIMAL(22,2) AS total_encounter_cost FROM e GROUP BY 1),
c AS (SELECT patient, count(DISTINCT code) AS uc, count(DISTINCT code) FILTER (WHERE stop IS NULL) AS ac FROM conditions GROUP BY 1),
m AS (SELECT patient, count(DISTINCT code) AS n FROM medications GROUP BY 1),
pr AS (SELECT patient, count(DISTINCT code) AS n FROM procedures GROUP BY 1),
a AS (SELECT patient, count(DISTINCT code) AS n FROM allergies GROUP BY 1)
SELECT p.id AS patient_id, p.first || ' ' || p.last AS patient_name, p.gender, p.race, p.ethnicity, p.city, p.state, p.county,
       date_sub('year', p.birthdate, DATE '2020-04-01')::INTEGER AS age,
       CASE WHEN p.deathdate IS NULL THEN 'Alive' ELSE 'Deceased' END AS vital_status,
       p.healthcare_expenses AS lifetime_expenses, p.healthcare_coverage AS lifetime_coverage,
       (p.healthcare_expenses - p.healthcare_coverage)::DECIMAL(15,2) AS lifetime_out_of_pocket,
       coalesce(v.total_encounters, 0) AS total_encounters, coalesce(v.ed_visits, 0) AS ed_visits,
       coalesce(v.inpatient_stays, 0) AS inpatient_stays, coalesce(v.ambulatory_visits, 0) AS ambulatory_visits,
       v.total_encounter_cost, coalesce(c.uc, 0) AS unique_conditions, coalesce(c.ac, 0) AS active_chronic_conditions,
       coalesce(m.n, 0) AS unique_medications, coalesce(pr.n, 0) AS unique_procedures, coalesce(a.n, 0) AS allergy_count
FROM patients p LEFT JOIN v ON v.patient = p.id LEFT JOIN c ON c.patient = p.id LEFT JOIN m ON m.patient = p.id
LEFT JOIN pr ON pr.patient = p.id LEFT JOIN a ON a.patient = p.id
"""


# ---------------------------------------------------------------- dimensions and facts

def dim_patient(spark: SparkSession, source) -> DataFrame:
    """Patient dimension without names or identity numbers."""
    t = open_tables(spark, source)
    p = t.patients
    age = calendar_age("birthdate", F.coalesce(F.col("deathdate"), F.lit(t.as_of)))
    return p.select(
        F.col("id").alias("patient_id"), "birthdate", "deathdate", F.col("deathdate").isNull().cast("int").alias("is_alive"),
        age.alias("age"), "gender", "race", "ethnicity", F.coalesce("marital", F.lit("Unknown")).alias("marital_status"),
        "city", "county", "state", "zip", "lat", "lon", F.col("healthcare_expenses").alias("lifetime_expenses"),
        F.col("healthcare_coverage").alias("lifetime_coverage"), star_age_group(age).alias("age_group"),
        (F.col("healthcare_expenses") - F.col("healthcare_coverage")).alias("out_of_pocket"),
        F.when(F.col("healthcare_expenses") != 0, ratio("healthcare_coverage", "healthcare_expenses")).alias("coverage_ratio"))


DIM_PATIENT_SQL = """
WITH p AS (SELECT *, date_sub('year', birthdate, coalesce(deathdate, DATE '2020-04-01'))::INTEGER AS age FROM patients)
SELECT id AS patient_id, birthdate, deathdate, (deathdate IS NULL)::INTEGER AS is_alive, age, gender, race, ethnicity,
       coalesce(marital, 'Unknown') AS marital_status, city, county, state, zip, lat, lon,
       healthcare_expenses AS lifetime_expenses, healthcare_coverage AS lifetime_coverage,
       CASE WHEN age < 18 THEN '0-17' WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
            WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group,
       (healthcare_expenses - healthcare_coverage)::DECIMAL(15,2) AS out_of_pocket,
       healthcare_coverage::DOUBLE / nullif(healthcare_expenses::DOUBLE, 0) AS coverage_ratio
FROM p
"""

PUBLIC_PAYERS = ("Medicare", "Medicaid", "Dual Eligible")


def dim_payer(spark: SparkSession, source) -> DataFrame:
    """Payer dimension with payer type: Uninsured, Public or Commercial."""
    t = open_tables(spark, source)
    ptype = F.when(F.col("name") == "NO_INSURANCE", "Uninsured").when(F.col("name").isin(*PUBLIC_PAYERS), "Public").otherwise("Commercial")
    return t.payers.select(F.col("id").alias("payer_id"), F.col("name").alias("payer_name"), ptype.alias("payer_type"), "city",
                           F.col("state_headquartered").alias("state"), "amount_covered", "amount_uncovered", "revenue",
                           "unique_customers", "member_months")


DIM_PAYER_SQL = """
SELECT id AS payer_id, name AS payer_name,
       CASE WHEN name = 'NO_INSURANCE' THEN 'Uninsured' WHEN name IN ('Medicare', 'Medicaid', 'Dual Eligible') THEN 'Public'
            ELSE 'Commercial' END AS payer_type,
       city, state_headquartered AS state, amount_covered, amount_uncovered, revenue, unique_customers, member_months
FROM payers
"""

# Display order and labels of the six encounter classes.
CLASS_ORDER = (("wellness", "Wellness"), ("ambulatory", "Ambulatory"), ("outpatient", "Outpatient"),
               ("urgentcare", "Urgent Care"), ("emergency", "Emergency"), ("inpatient", "Inpatient"))
DIMENSION_ACUTE = ("emergency", "inpatient", "urgentcare")


def dim_encounter_class(spark: SparkSession, source) -> DataFrame:
    """The encounter classes with label, sort order and an acute flag (urgent care included)."""
    t = open_tables(spark, source)
    cls = t.encounters.where(F.col("encounterclass").isNotNull()).select("encounterclass").distinct()
    order = F.lit(None).cast("int")
    label = F.initcap("encounterclass")
    for i, (name, lab) in enumerate(CLASS_ORDER):
        order = F.when(F.col("encounterclass") == name, F.lit(i + 1)).otherwise(order)
        label = F.when(F.col("encounterclass") == name, F.lit(lab)).otherwise(label)
    return cls.select("encounterclass", label.alias("class_label"), order.cast("int").alias("sort_order"),
                      F.col("encounterclass").isin(*DIMENSION_ACUTE).cast("int").alias("is_acute"))


def fact_encounters(spark: SparkSession, source) -> DataFrame:
    """Visit fact, one row per visit id."""
    t = open_tables(spark, source)
    v = visits(t)
    oop = F.col("total_claim_cost") - F.col("payer_coverage")
    return v.select(
        F.col("id").alias("encounter_id"), F.date_format("start", "yyyyMMdd").cast("int").alias("date_key"),
        F.to_date("start").alias("start_date"), F.to_date("stop").alias("stop_date"), F.year("start").alias("start_year"),
        F.month("start").alias("start_month"), F.col("patient").alias("patient_id"), F.col("organization").alias("organization_id"),
        F.col("provider").alias("provider_id"), F.col("payer").alias("payer_id"), "encounterclass", "description",
        "total_claim_cost", "payer_coverage", oop.alias("out_of_pocket"), "base_encounter_cost",
        hours_between("start", "stop").alias("los_hours"), days_between("start", "stop").alias("los_days"),
        "reasoncode", "reasondescription")


FACT_ENCOUNTERS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT id AS encounter_id, strftime(start, '%Y%m%d')::INTEGER AS date_key, start::DATE AS start_date, stop::DATE AS stop_date,
       year(start)::INTEGER AS start_year, month(start)::INTEGER AS start_month, patient AS patient_id,
       organization AS organization_id, provider AS provider_id, payer AS payer_id, encounterclass, description,
       total_claim_cost, payer_coverage, (total_claim_cost - payer_coverage)::DECIMAL(13,2) AS out_of_pocket, base_encounter_cost,
       (epoch_us(stop) - epoch_us(start)) / 3600e6 AS los_hours, (epoch_us(stop) - epoch_us(start)) / 86400e6 AS los_days,
       reasoncode, reasondescription
FROM e
"""


def fact_conditions(spark: SparkSession, source) -> DataFrame:
    """Condition fact, one row per condition row, with 0/1 active and chronic flags."""
    t = open_tables(spark, source)
    return t.conditions.select(
        F.col("patient").alias("patient_id"), F.col("encounter").alias("encounter_id"), "code", "description",
        F.col("start").alias("onset_date"), F.col("stop").alias("resolved_date"),
        F.col("stop").isNull().cast("int").alias("is_active"), F.coalesce(is_chronic(), F.lit(False)).cast("int").alias("is_chronic"))


def fact_medications(spark: SparkSession, source) -> DataFrame:
    """Prescription fact, one row per prescription row."""
    t = open_tables(spark, source)
    return t.medications.select(
        F.col("patient").alias("patient_id"), F.col("payer").alias("payer_id"), F.col("encounter").alias("encounter_id"),
        "code", "description", F.to_date("start").alias("start_date"), F.to_date("stop").alias("stop_date"), "base_cost",
        "payer_coverage", "dispenses", "totalcost", "reasondescription")


FACT_MEDICATIONS_SQL = """
SELECT patient AS patient_id, payer AS payer_id, encounter AS encounter_id, code, description, start::DATE AS start_date,
       stop::DATE AS stop_date, base_cost, payer_coverage, dispenses, totalcost, reasondescription FROM medications
"""

DIM_DATE_START = _dt.date(1910, 1, 1)
DIM_DATE_END = _dt.date(2025, 12, 31)


def dim_date(spark: SparkSession, start: _dt.date = DIM_DATE_START, end: _dt.date = DIM_DATE_END) -> DataFrame:
    """One row per calendar day: parts, names, ISO week, weekend flag, July-June
    fiscal year (named by its ending year) and a yyyyMMdd key."""
    days = (end - start).days + 1
    d = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    return d.select(
        F.date_format("date", "yyyyMMdd").cast("int").alias("date_key"), "date", F.year("date").alias("year"),
        F.quarter("date").alias("quarter"), F.concat(F.lit("Q"), F.quarter("date")).alias("quarter_label"),
        F.month("date").alias("month"), F.date_format("date", "MMMM").alias("month_name"),
        F.date_format("date", "MMM").alias("month_short"), F.date_format("date", "MMM yyyy").alias("month_year"),
        F.date_format("date", "yyyy-MM").alias("year_month"), F.dayofmonth("date").alias("day"),
        F.weekday("date").alias("weekday"), F.date_format("date", "EEEE").alias("weekday_name"),
        F.weekofyear("date").alias("iso_week"), (F.weekday("date") >= 5).alias("is_weekend"),
        (F.year("date") + F.when(F.month("date") >= 7, 1).otherwise(0)).alias("fiscal_year"))


def build_star_schema(spark: SparkSession, source, dest: str | None = None) -> DataFrame:
    """Write the date, patient, payer and class dimensions and the visit,
    condition and prescription facts; return a manifest of written tables."""
    t = open_tables(spark, source)
    dest = (dest or default_destination(spark, "star")).rstrip("/")
    tables = {
        "dim_date": dim_date(spark), "dim_patient": dim_patient(spark, t), "dim_payer": dim_payer(spark, t),
        "dim_encounter_class": dim_encounter_class(spark, t), "fact_encounters": fact_encounters(spark, t),
        "fact_conditions": fact_conditions(spark, t), "fact_medications": fact_medications(spark, t),
    }
    return _write_all(spark, tables, dest, "parquet", "table_name")


def _write_all(spark: SparkSession, tables: dict, dest: str, fmt: str, label: str) -> DataFrame:
    rows = []
    for name, path in replace_tables(tables, dest, fmt).items():
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path) if fmt == "csv" else spark.read.parquet(path)
        rows.append((name, reader.count()))
    return spark.createDataFrame(rows, f"{label} string, row_count bigint")


def export_demographic_marts(spark: SparkSession, source, dest: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write the demographic summary, county summary and outlier marts."""
    t = open_tables(spark, source)
    dest = (dest or default_destination(spark, "marts", "demographic")).rstrip("/")
    marts = {"demographics_summary": demographics.demographics_summary(spark, t),
             "county_health_summary": demographics.county_health_summary(spark, t),
             "outlier_detection": demographics.iqr_outliers(spark, t)}
    return _write_all(spark, marts, dest, fmt, "mart_name")


def export_utilization_marts(spark: SparkSession, source, dest: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write the monthly utilization, organization performance and patient utilization marts."""
    t = open_tables(spark, source)
    dest = (dest or default_destination(spark, "marts", "utilization")).rstrip("/")
    marts = {"utilization_monthly": utilization.utilization_monthly(spark, t),
             "organization_performance": providers.organization_performance(spark, t),
             "patient_utilization": utilization.patient_utilization(spark, t)}
    return _write_all(spark, marts, dest, fmt, "mart_name")


def export_financial_marts(spark: SparkSession, source, dest: str | None = None, fmt: str = "csv") -> DataFrame:
    """Write the yearly trends, payer detail, patient finance and medication cost marts."""
    t = open_tables(spark, source)
    dest = (dest or default_destination(spark, "marts", "financial")).rstrip("/")
    marts = {"financial_yearly_trends": finance.financial_yearly_trends(spark, t),
             "payer_performance_detail": finance.payer_performance_detail(spark, t),
             "patient_financial_summary": finance.patient_financial_summary(spark, t),
             "top_medication_costs": treatments.top_medication_costs(spark, t)}
    return _write_all(spark, marts, dest, fmt, "mart_name")


# ---------------------------------------------------------------- dashboard marts

def patient_segments(spark: SparkSession, source) -> DataFrame:
    """Patient finance rows with their utilization, bands, sort keys and a catastrophic label."""
    t = open_tables(spark, source)
    pfs = finance.patient_financial_summary(spark, t).select("patient", "encounter_count", "total_oop", "is_catastrophic")
    pu = utilization.patient_utilization(spark, t).select("patient", "first_visit", "last_visit", "enc_per_year")
    rows = pfs.join(pu, "patient", "left")
    return rows.select(
        "patient", "encounter_count", "total_oop", "is_catastrophic", "first_visit", "last_visit", "enc_per_year",
        left_closed("encounter_count", UTILIZATION_EDGES, UTILIZATION_LABELS).alias("utilization_band"),
        left_closed("encounter_count", UTILIZATION_EDGES, UTILIZATION_LABELS, sort=True).cast("int").alias("utilization_band_sort"),
        left_closed("total_oop", OOP_EDGES, OOP_LABELS).alias("oop_band"),
        left_closed("total_oop", OOP_EDGES, OOP_LABELS, sort=True).cast("int").alias("oop_band_sort"),
        F.when(F.col("is_catastrophic"), "Catastrophic").otherwise("Non-Catastrophic").alias("catastrophic_label"))


def key_findings(spark: SparkSession, source) -> DataFrame:
    """One row of headline figures for a report: population, utilization, cost,
    conditions, medications, providers and coverage."""
    t = open_tables(spark, source)
    p = patients_with_age(t)
    pop = p.agg(F.count(F.lit(1)).alias("total_patients"), pct(F.count_if(F.col("gender") == "F"), F.count(F.lit(1))).alias("pct_female"),
                pct(F.count_if(F.col("deathdate").isNotNull()), F.count(F.lit(1))).alias("mortality_pct")).crossJoin(
        percentiles(p, "age", {"median_age": 0.5}))
    v = visits(t)
    vol = v.agg(F.count(F.lit(1)).alias("total_encounters"), dbl(F.sum("total_claim_cost")).alias("total_billed"),
                dbl(F.sum(finance.oop())).alias("_oop"), dbl(F.sum(F.when(finance.oop().isNotNull(), F.col("total_claim_cost")))).alias("_billed_known"))
    vol = vol.crossJoin(percentiles(v, "total_claim_cost", {"median_claim": 0.5})).select(
        "total_encounters", "total_billed", "median_claim", pct("_oop", "_billed_known").alias("oop_pct"))
    inp = v.where((F.col("encounterclass") == "inpatient") & F.col("stop").isNotNull()).select(days_between("start", "stop").alias("los"))
    los = percentiles(inp, "los", {"median_inpatient_los_days": 0.5})
    rr = utilization.readmission_rates(spark, t).where((F.col("group") == "all") & (F.col("window_days") == 30)).select(
        F.col("rate").alias("readmission_rate_30d"))
    peak = utilization.seasonality(spark, t).where("is_peak").select(F.col("month_name").alias("peak_month"))
    chronic = t.conditions.where(F.coalesce(is_chronic(), F.lit(False))).agg(F.countDistinct("patient").alias("chronic_patients"))
    poly = treatments.polypharmacy_distribution(spark, t).agg(F.max("polypharmacy_patients").alias("polypharmacy_patients"))
    prov = t.providers.agg(F.count(F.lit(1)).alias("providers"), F.countDistinct("speciality").alias("specialties"))
    gap = demographics.coverage_gap(spark, t).select("median_gap")
    row = pop
    for part in (vol, los, rr, peak, chronic, poly, prov, gap):
        row = row.join(part, F.lit(True), "left")
    return row
