"""Utilization: visit volumes, visit length, readmissions, emergency use and
seasonality.

Acute visits are emergency or inpatient ones. A readmission is an acute visit that
starts 0 to 30 days (inclusive, fractional) after the same patient's previous acute
visit ended; non-acute visits are removed before the previous visit is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.bands import AGE_GROUP_LABELS, ED_FREQUENCY_EDGES, ED_FREQUENCY_LABELS, right_closed
from carelens.functions.dates import days_between, hours_between, whole_days_between
from carelens.functions.keywords import LOWER_ACUITY_GROUPS, lower_acuity_rank
from carelens.operators.ranks import percentiles, running_totals, value_counts
from carelens.operators.sequence import day_bucket, with_previous
from carelens.operators.stats import box_stats, kruskal_wallis, mann_whitney, pearson, spearman
from carelens.plans.common import (
    ACUTE_CLASSES, complete_grid, dbl, materialize, one_row_array, patients_with_age, pct, share_of_total, top_k,
    visits,
)
from carelens.sources.tables import open_tables


# ---------------------------------------------------------------- readmissions

def acute_sequence(t, classes=ACUTE_CLASSES) -> DataFrame:
    """Acute visits with the same patient's preceding acute visit (id, class, stop)
    and the fractional days since that discharge."""
    acute = visits(t, F.col("encounterclass").isin(*classes)).select(
        "id", "patient", "encounterclass", "start", "stop", "total_claim_cost"
    )
    seq = with_previous(acute, "patient", ["start", "id"], ["id", "encounterclass", "stop"], day_bucket("start"))
    return seq.withColumn("days_since", days_between("prev_stop", "start"))


def readmission_gaps(spark: SparkSession, source) -> DataFrame:
    """Every acute visit with its previous acute discharge and the days since it."""
    t = open_tables(spark, source)
    s = acute_sequence(t)
    return s.select(
        "id", "patient", "encounterclass", "start", "stop",
        F.col("prev_id"), F.col("prev_encounterclass").alias("prev_class"),
        F.col("prev_stop").alias("prev_discharge"), "days_since",
    )


def readmission_summary(spark: SparkSession, source, days: float = 30) -> DataFrame:
    """Readmissions within ``days`` by class of the later visit, with their mean
    claim cost and mean gap in days. The flagship report."""
    t = open_tables(spark, source)
    s = acute_sequence(t).where(F.col("days_since").between(0, days))
    return s.groupBy(F.col("encounterclass").alias("readmit_type")).agg(
        F.count(F.lit(1)).alias("readmissions"),
        dbl(F.avg("total_claim_cost")).alias("avg_readmit_cost"),
        F.avg("days_since").alias("avg_days_between"),
    )


READMISSION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters WHERE encounterclass IN ('emergency', 'inpatient')),
g AS (
  SELECT encounterclass, total_claim_cost,
         (epoch_us(start) - epoch_us(lag(stop) OVER (PARTITION BY patient ORDER BY start, id))) / 86400e6 AS gap
  FROM e)
SELECT encounterclass AS readmit_type, count(*) AS readmissions,
       avg(total_claim_cost)::DOUBLE AS avg_readmit_cost, avg(gap) AS avg_days_between
FROM g WHERE gap BETWEEN 0 AND 30 GROUP BY 1
"""

READMISSION_GAPS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters WHERE encounterclass IN ('emergency', 'inpatient')),
g AS (
  SELECT id, patient, encounterclass, start, stop,
         lag(id) OVER w AS prev_id, lag(encounterclass) OVER w AS prev_class, lag(stop) OVER w AS prev_discharge
  FROM e WINDOW w AS (PARTITION BY patient ORDER BY start, id))
SELECT *, (epoch_us(start) - epoch_us(prev_discharge)) / 86400e6 AS days_since FROM g
"""


def readmission_rates(spark: SparkSession, source, windows=(7, 14, 30, 60, 90)) -> DataFrame:
    """Readmissions within each window as a count and a share of all acute visits,
    overall and per acute class."""
    t = open_tables(spark, source)
    s = acute_sequence(t)
    gap = F.col("days_since")
    aggs = [F.count(F.lit(1)).alias("acute_visits")] + [
        F.count_if(gap.between(0, w)).alias(f"w{w}") for w in windows
    ]
    per_class = s.groupBy(F.col("encounterclass").alias("group")).agg(*aggs)
    overall = per_class.agg(
        F.sum("acute_visits").alias("acute_visits"), *[F.sum(f"w{w}").alias(f"w{w}") for w in windows]
    ).select(F.lit("all").alias("group"), "*")
    both = overall.unionByName(per_class)
    stacked = both.select(
        "group", "acute_visits",
        F.explode(F.array(*[F.struct(F.lit(w).alias("window_days"), F.col(f"w{w}").alias("readmissions"))
                            for w in windows])).alias("_w"),
    )
    return stacked.select(
        "group", F.col("_w.window_days").cast("int").alias("window_days"),
        F.col("acute_visits").cast("bigint").alias("acute_visits"),
        F.col("_w.readmissions").cast("bigint").alias("readmissions"),
        pct(F.col("_w.readmissions"), F.col("acute_visits")).alias("rate"),
    )


READMISSION_RATES_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters WHERE encounterclass IN ('emergency', 'inpatient')),
g AS (SELECT encounterclass,
        (epoch_us(start) - epoch_us(lag(stop) OVER (PARTITION BY patient ORDER BY start, id))) / 86400e6 AS gap
      FROM e),
x AS (SELECT 'all' AS "group", gap FROM g UNION ALL SELECT encounterclass, gap FROM g),
w AS (SELECT unnest([7, 14, 30, 60, 90]) AS window_days)
SELECT "group", window_days::INTEGER AS window_days, count(*) AS acute_visits,
       count(*) FILTER (WHERE gap BETWEEN 0 AND window_days) AS readmissions,
       100.0 * count(*) FILTER (WHERE gap BETWEEN 0 AND window_days) / count(*) AS rate
FROM x, w GROUP BY 1, 2
"""


def frequent_acute_users(spark: SparkSession, source, min_visits: int = 5) -> DataFrame:
    """Per patient with an acute visit: acute and emergency visits, 30-day
    readmissions, acute cost, and whether they reach ``min_visits``."""
    t = open_tables(spark, source)
    s = acute_sequence(t)
    return s.groupBy("patient").agg(
        F.count(F.lit(1)).alias("acute_visits"),
        F.count_if(F.col("encounterclass") == "emergency").alias("ed_visits"),
        F.count_if(F.col("days_since").between(0, 30)).alias("readmissions_30d"),
        dbl(F.sum("total_claim_cost")).alias("total_cost"),
    ).withColumn("frequent", F.col("acute_visits") >= min_visits)


FREQUENT_ACUTE_USERS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters WHERE encounterclass IN ('emergency', 'inpatient')),
g AS (SELECT patient, encounterclass, total_claim_cost,
        (epoch_us(start) - epoch_us(lag(stop) OVER (PARTITION BY patient ORDER BY start, id))) / 86400e6 AS gap
      FROM e)
SELECT patient, count(*) AS acute_visits, count(*) FILTER (WHERE encounterclass = 'emergency') AS ed_visits,
       count(*) FILTER (WHERE gap BETWEEN 0 AND 30) AS readmissions_30d, sum(total_claim_cost)::DOUBLE AS total_cost,
       count(*) >= 5 AS frequent
FROM g GROUP BY patient
"""


def class_transitions(spark: SparkSession, source) -> DataFrame:
    """How often a patient's next visit is of each class, given the current class."""
    t = open_tables(spark, source)
    v = visits(t).select("id", "patient", "start", "encounterclass")
    s = with_previous(v, "patient", ["start", "id"], ["id", "encounterclass"], day_bucket("start"))
    pairs = s.where(F.col("prev_id").isNotNull()).groupBy(
        F.col("prev_encounterclass").alias("from_class"), F.col("encounterclass").alias("to_class")
    ).agg(F.count(F.lit(1)).alias("transitions"))
    out_of = F.sum("transitions").over(Window.partitionBy("from_class"))
    return pairs.withColumn("pct", pct(F.col("transitions"), out_of))


CLASS_TRANSITIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
g AS (SELECT encounterclass AS to_class, lag(encounterclass) OVER w AS from_class, lag(id) OVER w AS prev_id
      FROM e WINDOW w AS (PARTITION BY patient ORDER BY start, id)),
c AS (SELECT from_class, to_class, count(*) AS transitions FROM g WHERE prev_id IS NOT NULL GROUP BY 1, 2)
SELECT *, 100.0 * transitions / sum(transitions) OVER (PARTITION BY from_class) AS pct FROM c
"""


# ---------------------------------------------------------------- volumes

def class_summary(spark: SparkSession, source) -> DataFrame:
    """Per class: visits, share of all visits, mean and total claim cost."""
    t = open_tables(spark, source)
    agg = visits(t).groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        dbl(F.avg("total_claim_cost")).alias("avg_cost"),
        dbl(F.sum("total_claim_cost")).alias("total_cost"),
    )
    return share_of_total(agg, "encounter_count").select("encounterclass", "encounter_count", "pct", "avg_cost", "total_cost")


CLASS_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT encounterclass, count(*) AS encounter_count, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       avg(total_claim_cost)::DOUBLE AS avg_cost, sum(total_claim_cost)::DOUBLE AS total_cost
FROM e GROUP BY 1
"""


def yearly_volume(spark: SparkSession, source) -> DataFrame:
    """Per start year: visits, distinct patients and total claim cost."""
    t = open_tables(spark, source)
    return visits(t).groupBy(F.year("start").alias("year")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("patient").alias("unique_patients"),
        dbl(F.sum("total_claim_cost")).alias("total_cost"),
    )


YEARLY_VOLUME_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT year(start)::INTEGER AS year, count(*) AS encounters, count(DISTINCT patient) AS unique_patients,
       sum(total_claim_cost)::DOUBLE AS total_cost
FROM e GROUP BY 1
"""


def class_mix_by_year(spark: SparkSession, source) -> DataFrame:
    """Per start year and class: visits, cost and share of the year's visits,
    with every class that occurs anywhere filled in for every year."""
    t = open_tables(spark, source)
    v = visits(t).withColumn("year", F.year("start"))
    cells = v.groupBy("year", "encounterclass").agg(
        F.count(F.lit(1)).alias("encounters"), dbl(F.sum("total_claim_cost")).alias("total_cost")
    )
    year_totals = cells.groupBy("year").agg(F.sum("encounters").alias("_year_visits"))
    grid = complete_grid(year_totals, ["year"], one_row_array(cells, "encounterclass"), "encounterclass")
    full = grid.join(cells, ["year", "encounterclass"], "left").join(year_totals, "year")
    return full.select(
        F.col("year").cast("int").alias("year"), "encounterclass",
        F.coalesce("encounters", F.lit(0)).cast("bigint").alias("encounters"),
        F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"),
        F.coalesce(pct(F.col("encounters"), F.col("_year_visits")), F.lit(0.0)).alias("pct_of_year"),
    )


CLASS_MIX_BY_YEAR_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
y AS (SELECT year(start) AS year, count(*) AS n FROM e GROUP BY 1),
c AS (SELECT DISTINCT encounterclass FROM e WHERE encounterclass IS NOT NULL),
cell AS (SELECT year(start) AS year, encounterclass, count(*) AS encounters, sum(total_claim_cost)::DOUBLE AS total_cost
         FROM e GROUP BY 1, 2)
SELECT y.year::INTEGER AS year, c.encounterclass, coalesce(cell.encounters, 0) AS encounters,
       coalesce(cell.total_cost, 0)::DOUBLE AS total_cost, coalesce(100.0 * cell.encounters / y.n, 0) AS pct_of_year
FROM y CROSS JOIN c LEFT JOIN cell ON cell.year = y.year AND cell.encounterclass = c.encounterclass
"""


def utilization_monthly(spark: SparkSession, source) -> DataFrame:
    """Per year, month and class: visits, patients, mean and total cost, mean hours."""
    t = open_tables(spark, source)
    v = visits(t)
    return v.groupBy(
        F.year("start").alias("year"), F.month("start").alias("month"), "encounterclass"
    ).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.countDistinct("patient").alias("unique_patients"),
        dbl(F.avg("total_claim_cost")).alias("avg_cost"),
        dbl(F.sum("total_claim_cost")).alias("total_cost"),
        F.avg(hours_between("start", "stop")).alias("avg_los_hrs"),
    )


UTILIZATION_MONTHLY_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT year(start)::INTEGER AS year, month(start)::INTEGER AS month, encounterclass, count(*) AS encounters,
       count(DISTINCT patient) AS unique_patients, avg(total_claim_cost)::DOUBLE AS avg_cost,
       sum(total_claim_cost)::DOUBLE AS total_cost, avg((epoch_us(stop) - epoch_us(start)) / 3600e6) AS avg_los_hrs
FROM e GROUP BY 1, 2, 3
"""


def patient_utilization(spark: SparkSession, source) -> DataFrame:
    """Per patient with a visit (and a patient record): visits, classes used, cost,
    first and last visit, age and age group, span in years and visits per year."""
    t = open_tables(spark, source)
    per = visits(t).groupBy("patient").agg(
        F.count(F.lit(1)).alias("total_enc"),
        F.countDistinct("encounterclass").alias("classes_used"),
        F.coalesce(dbl(F.sum("total_claim_cost")), F.lit(0.0)).alias("total_cost"),
        F.min("start").alias("first_visit"),
        F.max("start").alias("last_visit"),
    )
    p = patients_with_age(t).select(F.col("id").alias("patient"), "age", "age_group")
    joined = per.join(p, "patient", "inner")
    span = whole_days_between("first_visit", "last_visit") / 365.25
    return joined.select(
        "patient", "total_enc", "classes_used", "total_cost", "first_visit", "last_visit", "age", "age_group",
        span.alias("span_years"),
        (F.col("total_enc") / F.greatest(span, F.lit(0.1))).alias("enc_per_year"),
    )


PATIENT_UTILIZATION_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
per AS (SELECT patient, count(*) AS total_enc, count(DISTINCT encounterclass) AS classes_used,
          coalesce(sum(total_claim_cost), 0)::DOUBLE AS total_cost, min(start) AS first_visit, max(start) AS last_visit
        FROM e GROUP BY patient),
p AS (SELECT id, trunc((coalesce(deathdate, DATE '2020-04-01') - birthdate) / 365.25)::INTEGER AS age FROM patients),
j AS (SELECT per.*, p.age, floor((epoch_us(last_visit) - epoch_us(first_visit)) / 86400e6) / 365.25 AS span_years
      FROM per JOIN p ON p.id = per.patient)
SELECT patient, total_enc, classes_used, total_cost, first_visit, last_visit, age,
  CASE WHEN age > 0 AND age <= 18 THEN '0-17' WHEN age > 18 AND age <= 35 THEN '18-34'
       WHEN age > 35 AND age <= 50 THEN '35-49' WHEN age > 50 AND age <= 65 THEN '50-64'
       WHEN age > 65 AND age <= 80 THEN '65-79' WHEN age > 80 AND age <= 120 THEN '80+' END AS age_group,
  span_years, total_enc / greatest(span_years, 0.1) AS enc_per_year
FROM j
"""


def encounters_per_patient(spark: SparkSession, source) -> DataFrame:
    """Distribution of visits per patient, and the median yearly rate by age group."""
    t = open_tables(spark, source)
    per = visits(t).groupBy("patient").agg(F.count(F.lit(1)).alias("visits"))
    stats = per.agg(
        F.count(F.lit(1)).alias("patients"), F.avg("visits").alias("mean_visits"),
        F.min("visits").alias("min_visits"), F.max("visits").alias("max_visits"),
    )
    q = percentiles(per, "visits", {"median_visits": 0.5, "p95_visits": 0.95})
    overall = stats.crossJoin(q).select(
        F.lit("all").alias("group"), "patients", "mean_visits", F.col("min_visits").cast("bigint").alias("min_visits"),
        F.col("max_visits").cast("bigint").alias("max_visits"), "median_visits", "p95_visits",
        F.lit(None).cast("double").alias("median_visits_per_year"),
    )
    pu = patient_utilization(spark, t).where(F.col("age_group").isNotNull())
    by_group = pu.groupBy("age_group").agg(F.count(F.lit(1)).alias("patients")).join(
        percentiles(pu, "enc_per_year", {"median_visits_per_year": 0.5}, ["age_group"]), "age_group"
    )
    groups = by_group.select(
        F.col("age_group").alias("group"), "patients",
        F.lit(None).cast("double").alias("mean_visits"), F.lit(None).cast("bigint").alias("min_visits"),
        F.lit(None).cast("bigint").alias("max_visits"), F.lit(None).cast("double").alias("median_visits"),
        F.lit(None).cast("double").alias("p95_visits"), "median_visits_per_year",
    )
    return overall.unionByName(groups)


def top_encounter_types(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` most frequent visit descriptions with their mean cost."""
    t = open_tables(spark, source)
    agg = visits(t).groupBy("description").agg(
        F.count(F.lit(1)).alias("encounter_count"), dbl(F.avg("total_claim_cost")).alias("avg_cost")
    )
    return top_k(agg, k, F.desc("encounter_count"), F.asc_nulls_last("description"))


TOP_ENCOUNTER_TYPES_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT description, count(*) AS encounter_count, avg(total_claim_cost)::DOUBLE AS avg_cost
FROM e GROUP BY 1 ORDER BY encounter_count DESC, description ASC NULLS LAST LIMIT 10
"""


def duration_by_class(spark: SparkSession, source) -> DataFrame:
    """Per class, over finished visits: count and mean length in hours."""
    t = open_tables(spark, source)
    v = visits(t, F.col("stop").isNotNull())
    return v.groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("encounter_count"), F.avg(hours_between("start", "stop")).alias("avg_hours")
    )


DURATION_BY_CLASS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters WHERE stop IS NOT NULL)
SELECT encounterclass, count(*) AS encounter_count, avg((epoch_us(stop) - epoch_us(start)) / 3600e6) AS avg_hours
FROM e GROUP BY 1
"""


def los_by_reason(spark: SparkSession, source, min_n: int = 5) -> DataFrame:
    """Inpatient stays per admission reason with at least ``min_n`` stays."""
    t = open_tables(spark, source)
    v = visits(t, (F.col("encounterclass") == "inpatient") & F.col("reasondescription").isNotNull()
               & F.col("stop").isNotNull())
    agg = v.groupBy("reasondescription").agg(
        F.count(F.lit(1)).alias("admissions"), F.avg(hours_between("start", "stop")).alias("avg_hours"),
        dbl(F.avg("total_claim_cost")).alias("avg_cost"), dbl(F.sum("total_claim_cost")).alias("total_cost"),
    )
    return agg.where(F.col("admissions") >= min_n)


LOS_BY_REASON_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters
           WHERE encounterclass = 'inpatient' AND reasondescription IS NOT NULL AND stop IS NOT NULL)
SELECT reasondescription, count(*) AS admissions, avg((epoch_us(stop) - epoch_us(start)) / 3600e6) AS avg_hours,
       avg(total_claim_cost)::DOUBLE AS avg_cost, sum(total_claim_cost)::DOUBLE AS total_cost
FROM e GROUP BY 1 HAVING count(*) >= 5
"""


def los_stats(spark: SparkSession, source) -> DataFrame:
    """Length of stay in days: per class over positive stays, and over all inpatient stays."""
    t = open_tables(spark, source)
    v = visits(t).select("encounterclass", days_between("start", "stop").alias("los"))
    pos = v.where(F.col("los") > 0)
    q = percentiles(pos, "los", {"median": 0.5, "p25": 0.25, "p75": 0.75, "p95": 0.95}, ["encounterclass"])
    base = pos.groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("count"), F.avg("los").alias("mean"), F.stddev_samp("los").alias("std"),
        F.min("los").alias("min"), F.max("los").alias("max"),
    )
    per_class = base.join(q, "encounterclass").select(
        F.col("encounterclass").alias("group"), "count", "mean", "median", "std", "min", "max", "p25", "p75", "p95"
    )
    inp = v.where((F.col("encounterclass") == "inpatient") & F.col("los").isNotNull())
    qi = percentiles(inp, "los", {"median": 0.5})
    inp_row = inp.agg(F.count(F.lit(1)).alias("count"), F.avg("los").alias("mean"), F.max("los").alias("max")).crossJoin(qi)
    inp_row = inp_row.where(F.col("count") > 0).select(
        F.lit("inpatient_all").alias("group"), "count", "mean", "median", F.lit(None).cast("double").alias("std"),
        F.lit(None).cast("double").alias("min"), "max", *[F.lit(None).cast("double").alias(c) for c in ("p25", "p75", "p95")]
    )
    return per_class.unionByName(inp_row)


def los_drivers(spark: SparkSession, source) -> DataFrame:
    """Tests of what drives inpatient length of stay: rank and linear correlation
    with cost and diagnosis count, and rank tests by age group and gender."""
    t = open_tables(spark, source)
    inp = visits(t, (F.col("encounterclass") == "inpatient") & F.col("stop").isNotNull()).select(
        "id", "patient", "total_claim_cost", days_between("start", "stop").alias("los")
    )
    cond = t.conditions.groupBy(F.col("encounter").alias("id")).agg(F.count(F.lit(1)).alias("condition_count"))
    rows = inp.join(cond, "id", "left").withColumn("condition_count", F.coalesce("condition_count", F.lit(0)))
    rows = materialize(rows.withColumn("cost", dbl("total_claim_cost")).select("patient", "los", "cost", "condition_count"))
    long = rows.select(F.explode(F.array(
        F.struct(F.lit("spearman_conditions").alias("test"), F.col("los").alias("_a"), F.col("condition_count").cast("double").alias("_b")),
        F.struct(F.lit("spearman_cost").alias("test"), F.col("los").alias("_a"), F.col("cost").alias("_b")))).alias("_s")).select("_s.*")
    sps = spearman(long, "_a", "_b", ["test"]).select("test", F.col("rho").alias("statistic"), "p_value", "n")
    pc = pearson(rows, "los", "cost").select(F.lit("pearson_cost").alias("test"), F.col("r").alias("statistic"), "p_value", "n")
    p = patients_with_age(t).select(F.col("id").alias("patient"), "age_group", "gender")
    known = rows.join(p, "patient", "inner")
    kw = kruskal_wallis(known, "los", "age_group").select(
        F.lit("kruskal_age_group").alias("test"), "statistic", "p_value", "n")
    mw = mann_whitney(known, "los", "gender", "M", "F").select(
        F.lit("mann_whitney_gender").alias("test"), "statistic", "p_value", (F.col("n1") + F.col("n2")).alias("n"))
    return sps.unionByName(pc).unionByName(kw).unionByName(mw)


# ---------------------------------------------------------------- emergency use

def frequent_ed_visitors(spark: SparkSession, source, min_visits: int = 3) -> DataFrame:
    """Patients with at least ``min_visits`` emergency visits, with the sorted list of reasons."""
    t = open_tables(spark, source)
    ed = visits(t, F.col("encounterclass") == "emergency")
    per = ed.groupBy("patient").agg(
        F.count(F.lit(1)).alias("ed_visits"),
        F.sum("total_claim_cost").alias("total_ed_cost"),
        F.array_sort(F.collect_set("reasondescription")).alias("_reasons"),
    ).where(F.col("ed_visits") >= min_visits)
    p = patients_with_age(t).select(F.col("id").alias("patient"), "patient_name", "gender", F.col("calendar_age").alias("age"))
    return per.join(p, "patient", "inner").select(
        "patient", "patient_name", "gender", "age", "ed_visits", "total_ed_cost",
        F.when(F.size("_reasons") > 0, F.array_join("_reasons", " | ")).alias("ed_reasons"),
    )


FREQUENT_ED_VISITORS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters WHERE encounterclass = 'emergency'),
per AS (SELECT patient, count(*) AS ed_visits, sum(total_claim_cost) AS total_ed_cost,
          string_agg(DISTINCT reasondescription, ' | ' ORDER BY reasondescription) AS ed_reasons
        FROM e GROUP BY patient HAVING count(*) >= 3)
SELECT per.patient, p.first || ' ' || p.last AS patient_name, p.gender,
       date_sub('year', p.birthdate, DATE '2020-04-01')::INTEGER AS age, ed_visits,
       total_ed_cost::DECIMAL(22,2) AS total_ed_cost, ed_reasons
FROM per JOIN patients p ON p.id = per.patient
"""


def ed_profile(spark: SparkSession, source, k: int = 8) -> DataFrame:
    """Emergency visits by year and age group, their median cost, and the top reasons."""
    t = open_tables(spark, source)
    ed = visits(t, F.col("encounterclass") == "emergency")
    by_year = ed.groupBy(F.year("start").cast("string").alias("label")).agg(F.count(F.lit(1)).alias("visits"))
    p = patients_with_age(t).select(F.col("id").alias("patient"), "age_group")
    by_age = ed.join(p, "patient", "inner").where(F.col("age_group").isNotNull()).groupBy(
        F.col("age_group").alias("label")).agg(F.count(F.lit(1)).alias("visits"))
    reasons = top_k(
        ed.where(F.col("reasondescription").isNotNull()).groupBy(F.col("reasondescription").alias("label"))
        .agg(F.count(F.lit(1)).alias("visits")), k, F.desc("visits"), F.asc("label"))
    med = ed.agg(F.count(F.lit(1)).alias("visits")).join(
        percentiles(ed, "total_claim_cost", {"value": 0.5}), F.lit(True), "left")
    none = F.lit(None).cast("double").alias("value")
    return (
        by_year.select(F.lit("year").alias("part"), "label", "visits", none)
        .unionByName(by_age.select(F.lit("age_group").alias("part"), "label", "visits", none))
        .unionByName(reasons.select(F.lit("reason").alias("part"), "label", "visits", none))
        .unionByName(med.select(F.lit("median_cost").alias("part"), F.lit(None).cast("string").alias("label"),
                                "visits", F.col("value").cast("double").alias("value")))
    )


def ed_frequency_bands(spark: SparkSession, source, high: int = 4) -> DataFrame:
    """Emergency users per band of emergency visit count, and those with ``high`` or more."""
    t = open_tables(spark, source)
    ed = visits(t, F.col("encounterclass") == "emergency")
    per = ed.groupBy("patient").agg(F.count(F.lit(1)).alias("n"))
    users = per.agg(F.count(F.lit(1)).alias("_users"), F.count_if(F.col("n") >= high).alias("_high"))
    banded = per.groupBy(right_closed("n", ED_FREQUENCY_EDGES, ED_FREQUENCY_LABELS).alias("band")).agg(
        F.count(F.lit(1)).alias("patients"))
    labels = spark.createDataFrame([(lab, i + 1) for i, lab in enumerate(ED_FREQUENCY_LABELS)], "band string, band_sort int")
    rows = labels.join(banded, "band", "left").crossJoin(users).select(
        "band", "band_sort", F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
        pct(F.coalesce("patients", F.lit(0)), F.col("_users")).alias("pct"))
    extra = users.select(F.lit(f"{high} or more").alias("band"), F.lit(7).alias("band_sort"),
                         F.col("_high").cast("bigint").alias("patients"), pct("_high", "_users").alias("pct"))
    return rows.unionByName(extra)


ED_FREQUENCY_BANDS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters WHERE encounterclass = 'emergency'),
per AS (SELECT patient, count(*) AS n FROM e GROUP BY patient),
b AS (SELECT * FROM (VALUES ('1 visit', 1, 0, 1), ('2 visits', 2, 1, 2), ('3 visits', 3, 2, 3),
        ('4-5 visits', 4, 3, 5), ('6-10 visits', 5, 5, 10), ('10+ visits', 6, 10, 100)) v(band, band_sort, lo, hi)),
u AS (SELECT count(*) AS users, count(*) FILTER (WHERE n >= 4) AS high FROM per)
SELECT band, band_sort::INTEGER AS band_sort, count(per.patient) AS patients, 100.0 * count(per.patient) / any_value(u.users) AS pct
FROM b CROSS JOIN u LEFT JOIN per ON per.n > b.lo AND per.n <= b.hi GROUP BY band, band_sort
UNION ALL SELECT '4 or more', 7, high, 100.0 * high / users FROM u
"""


def ed_diagnoses(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` conditions most often diagnosed during emergency visits."""
    t = open_tables(spark, source)
    ed_ids = visits(t, F.col("encounterclass") == "emergency").select(F.col("id").alias("encounter"))
    rows = t.conditions.join(ed_ids, "encounter", "left_semi")
    agg = rows.groupBy("description").agg(F.count(F.lit(1)).alias("diagnoses"), F.countDistinct("patient").alias("patients"))
    return top_k(agg, k, F.desc("diagnoses"), F.asc_nulls_last("description"))


ED_DIAGNOSES_SQL = """
SELECT description, count(*) AS diagnoses, count(DISTINCT patient) AS patients
FROM conditions WHERE encounter IN (SELECT id FROM encounters WHERE encounterclass = 'emergency')
GROUP BY 1 ORDER BY diagnoses DESC, description ASC NULLS LAST LIMIT 10
"""


def flag_avoidable_ed_visits(t, admit_within_days: float = 1.0, groups=LOWER_ACUITY_GROUPS) -> DataFrame:
    """Every emergency visit with its recorded reasons judged against the
    lower-acuity groups.

    A visit's reasons are its own reason and the diagnoses recorded at it. It is
    avoidable when it has at least one reason, every reason falls in a lower-acuity
    group, and the patient's next acute visit is not an inpatient stay starting
    within ``admit_within_days`` of the emergency discharge. ``lower_acuity_group``
    is the first group (in the listed order) that any reason falls in.

    Diagnoses are reduced to one row per visit before they meet the emergency
    visits, and the admission test reuses the bucketed previous-visit lookup, so no
    step holds all visits of one patient in one task.
    """
    ed = visits(t, F.col("encounterclass") == "emergency").select(
        "id", "patient", "start", "stop", "total_claim_cost", "reasondescription"
    )
    dx = t.conditions.where(F.col("encounter").isNotNull()).select(
        "encounter", lower_acuity_rank("description", groups).alias("_rank")
    ).groupBy("encounter").agg(
        F.count(F.lit(1)).alias("_n_dx"), F.count("_rank").alias("_n_low_dx"), F.min("_rank").alias("_dx_rank")
    )
    admitted = acute_sequence(t).where(
        (F.col("encounterclass") == "inpatient") & (F.col("prev_encounterclass") == "emergency")
        & F.col("days_since").between(0, admit_within_days)
    ).select(F.col("prev_id").alias("id"), F.lit(True).alias("admitted")).distinct()
    reason_rank = lower_acuity_rank("reasondescription", groups)
    labels = F.array(*[F.lit(name) for name, _ in groups])
    flagged = (
        ed.join(dx, ed["id"] == dx["encounter"], "left")
        .join(admitted, "id", "left")
        .select(
            "id", "patient", "start", "stop", "total_claim_cost", "reasondescription",
            (F.coalesce("_n_dx", F.lit(0)) + F.col("reasondescription").isNotNull().cast("int")).alias("_n"),
            (F.coalesce("_n_low_dx", F.lit(0)) + reason_rank.isNotNull().cast("int")).alias("_n_low"),
            F.least(reason_rank, F.col("_dx_rank")).alias("_rank"),
            F.coalesce("admitted", F.lit(False)).alias("admitted"),
        )
    )
    return flagged.select(
        "id", "patient", "start", "stop", "total_claim_cost", "reasondescription",
        F.when(F.col("_rank").isNotNull(), F.element_at(labels, F.col("_rank") + 1)).alias("lower_acuity_group"),
        "admitted",
        ((F.col("_n") > 0) & (F.col("_n_low") == F.col("_n")) & ~F.col("admitted")).alias("avoidable"),
    )


def avoidable_ed_visits(spark: SparkSession, source, admit_within_days: float = 1.0) -> DataFrame:
    """Avoidable emergency visits by lower-acuity group, with a closing
    ``all avoidable`` row: visits, patients, total and mean claim cost, and their
    shares of all emergency visits and emergency cost."""
    t = open_tables(spark, source)
    flagged = flag_avoidable_ed_visits(t, admit_within_days)
    hit = F.col("avoidable")
    # One pass: a rollup over the avoidable group (NULL for other visits) gives the
    # per-group rows and, as its grand total, the "all avoidable" row together with
    # the emergency totals that every share is taken of.
    rolled = flagged.select(
        F.when(hit, F.col("lower_acuity_group")).alias("_g"), "avoidable", "patient", "total_claim_cost"
    ).rollup("_g").agg(
        F.count_if(hit).alias("visits"), F.count_distinct(F.when(hit, F.col("patient"))).alias("patients"),
        dbl(F.sum(F.when(hit, F.col("total_claim_cost")))).alias("total_cost"),
        dbl(F.avg(F.when(hit, F.col("total_claim_cost")))).alias("avg_cost"),
        F.count(F.lit(1)).alias("_ed_visits"), F.sum("total_claim_cost").alias("_ed_cost"),
        F.grouping_id().alias("_level"),
    )
    kept = rolled.where((F.col("_level") == 1) | F.col("_g").isNotNull())
    every = Window.partitionBy(F.lit(0))
    return kept.select(
        F.when(F.col("_level") == 1, F.lit("all avoidable")).otherwise(F.col("_g")).alias("avoidable_group"),
        "visits", "patients", "total_cost", "avg_cost",
        pct("visits", F.max("_ed_visits").over(every)).alias("pct_of_ed_visits"),
        pct("total_cost", F.max("_ed_cost").over(every)).alias("pct_of_ed_cost"),
    )


def _lower_acuity_case(col: str) -> str:
    whens = " ".join(
        f"WHEN regexp_matches(lower({col}), '{'|'.join(keys)}') THEN {rank}"
        for rank, (_, keys) in enumerate(LOWER_ACUITY_GROUPS)
    )
    return f"CASE {whens} END"


_FLAGGED_ED_SQL = f"""
acute AS (SELECT DISTINCT * FROM encounters WHERE encounterclass IN ('emergency', 'inpatient')),
seq AS (
  SELECT encounterclass, lag(id) OVER w AS prev_id, lag(encounterclass) OVER w AS prev_class,
         (epoch_us(start) - epoch_us(lag(stop) OVER w)) / 86400e6 AS gap
  FROM acute WINDOW w AS (PARTITION BY patient ORDER BY start, id)),
admitted AS (SELECT DISTINCT prev_id AS id FROM seq
             WHERE encounterclass = 'inpatient' AND prev_class = 'emergency' AND gap BETWEEN 0 AND 1),
dx AS (SELECT encounter, count(*) AS n_dx, count(r) AS n_low, min(r) AS dx_rank
       FROM (SELECT encounter, {_lower_acuity_case('description')} AS r FROM conditions WHERE encounter IS NOT NULL)
       GROUP BY encounter),
ed AS (SELECT *, {_lower_acuity_case('reasondescription')} AS reason_rank
       FROM (SELECT DISTINCT * FROM encounters WHERE encounterclass = 'emergency')),
v AS (
  SELECT ed.patient, ed.total_claim_cost, year(ed.start)::INTEGER AS year,
         list_extract([{", ".join(repr(g) for g, _ in LOWER_ACUITY_GROUPS)}], least(reason_rank, dx_rank) + 1) AS grp,
         coalesce(n_dx, 0) + (reasondescription IS NOT NULL)::INT AS n,
         coalesce(n_low, 0) + (reason_rank IS NOT NULL)::INT AS n_low,
         admitted.id IS NOT NULL AS was_admitted
  FROM ed LEFT JOIN dx ON dx.encounter = ed.id LEFT JOIN admitted ON admitted.id = ed.id)"""

AVOIDABLE_ED_VISITS_SQL = f"""
WITH {_FLAGGED_ED_SQL},
tot AS (SELECT count(*) AS ed_visits, sum(total_claim_cost)::DOUBLE AS ed_cost FROM v),
a AS (SELECT * FROM v WHERE n > 0 AND n_low = n AND NOT was_admitted),
g AS (SELECT grp AS avoidable_group, count(*) AS visits, count(DISTINCT patient) AS patients,
             sum(total_claim_cost)::DOUBLE AS total_cost, avg(total_claim_cost)::DOUBLE AS avg_cost FROM a GROUP BY grp
      UNION ALL
      SELECT 'all avoidable', count(*), count(DISTINCT patient), sum(total_claim_cost)::DOUBLE,
             avg(total_claim_cost)::DOUBLE FROM a)
SELECT g.*, 100.0 * visits / nullif(ed_visits, 0) AS pct_of_ed_visits, 100.0 * total_cost / nullif(ed_cost, 0) AS pct_of_ed_cost
FROM g, tot
"""


def avoidable_ed_trends(spark: SparkSession, source, admit_within_days: float = 1.0) -> DataFrame:
    """Per start year: emergency visits and their cost, the avoidable ones among
    them, and the avoidable shares of visits and cost, to follow whether care
    moves to lower-acuity settings over time."""
    t = open_tables(spark, source)
    flagged = flag_avoidable_ed_visits(t, admit_within_days)
    hit = F.col("avoidable")
    return flagged.groupBy(F.year("start").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("ed_visits"), dbl(F.sum("total_claim_cost")).alias("ed_cost"),
        F.count_if(hit).alias("avoidable_visits"),
        dbl(F.sum(F.when(hit, F.col("total_claim_cost")))).alias("avoidable_cost"),
    ).select("year", "ed_visits", "ed_cost", "avoidable_visits", "avoidable_cost",
             pct("avoidable_visits", "ed_visits").alias("pct_avoidable_visits"),
             pct("avoidable_cost", "ed_cost").alias("pct_avoidable_cost"))


AVOIDABLE_ED_TRENDS_SQL = f"""
WITH {_FLAGGED_ED_SQL},
y AS (SELECT year, count(*) AS ed_visits, sum(total_claim_cost)::DOUBLE AS ed_cost,
             count(*) FILTER (WHERE n > 0 AND n_low = n AND NOT was_admitted) AS avoidable_visits,
             (sum(total_claim_cost) FILTER (WHERE n > 0 AND n_low = n AND NOT was_admitted))::DOUBLE AS avoidable_cost
      FROM v GROUP BY year)
SELECT *, 100.0 * avoidable_visits / nullif(ed_visits, 0) AS pct_avoidable_visits,
       100.0 * avoidable_cost / nullif(ed_cost, 0) AS pct_avoidable_cost
FROM y
"""


# ---------------------------------------------------------------- calendar patterns

def seasonality(spark: SparkSession, source) -> DataFrame:
    """Visits per calendar month over all years, with the peak month."""
    t = open_tables(spark, source)
    v = visits(t)
    agg = v.groupBy(F.month("start").alias("month_num")).agg(
        F.first(F.date_format("start", "MMMM")).alias("month_name"),
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(F.col("encounterclass") == "emergency").alias("ed_encounters"),
        F.count_if(F.col("encounterclass") == "inpatient").alias("inpatient_encounters"),
    )
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("encounters"), F.asc("month_num"))
    return agg.withColumn("is_peak", F.row_number().over(w) == 1).withColumn("month_num", F.col("month_num").cast("int"))


SEASONALITY_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
m AS (SELECT month(start)::INTEGER AS month_num, monthname(start) AS month_name, count(*) AS encounters,
        count(*) FILTER (WHERE encounterclass = 'emergency') AS ed_encounters,
        count(*) FILTER (WHERE encounterclass = 'inpatient') AS inpatient_encounters
      FROM e GROUP BY 1, 2)
SELECT *, row_number() OVER (ORDER BY encounters DESC, month_num) = 1 AS is_peak FROM m
"""


def seasonality_by_class(spark: SparkSession, source, classes=("emergency", "inpatient", "wellness", "ambulatory")) -> DataFrame:
    """Monthly visits and the peak month for each listed class."""
    t = open_tables(spark, source)
    v = visits(t, F.col("encounterclass").isin(*classes))
    agg = v.groupBy("encounterclass", F.month("start").cast("int").alias("month_num")).agg(
        F.count(F.lit(1)).alias("encounters"))
    w = Window.partitionBy("encounterclass").orderBy(F.desc("encounters"), F.asc("month_num"))
    return agg.withColumn("is_peak", F.row_number().over(w) == 1)


SEASONALITY_BY_CLASS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters WHERE encounterclass IN ('emergency', 'inpatient', 'wellness', 'ambulatory')),
m AS (SELECT encounterclass, month(start)::INTEGER AS month_num, count(*) AS encounters FROM e GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY encounterclass ORDER BY encounters DESC, month_num) = 1 AS is_peak FROM m
"""


def weekday_hour_volume(spark: SparkSession, source) -> DataFrame:
    """Visits by weekday (Monday 0) and hour of start, all 168 cells, with peaks."""
    t = open_tables(spark, source)
    v = visits(t)
    cells = v.groupBy(F.weekday("start").alias("dow"), F.hour("start").alias("hour")).agg(
        F.count(F.lit(1)).alias("encounters"))
    grid = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("dow"), (F.col("id") % 24).cast("int").alias("hour"))
    full = grid.join(cells, ["dow", "hour"], "left").withColumn("encounters", F.coalesce("encounters", F.lit(0)).cast("bigint"))
    day_tot = F.sum("encounters").over(Window.partitionBy("dow"))
    hour_tot = F.sum("encounters").over(Window.partitionBy("hour"))
    staged = full.withColumn("_d", day_tot).withColumn("_h", hour_tot)
    all_rows = Window.partitionBy(F.lit(0))
    peak_day = F.min_by("dow", F.struct(-F.col("_d"), F.col("dow"))).over(all_rows)
    peak_hour = F.min_by("hour", F.struct(-F.col("_h"), F.col("hour"))).over(all_rows)
    return staged.select("dow", "hour", "encounters", (F.col("dow") == peak_day).alias("day_is_peak"),
                         (F.col("hour") == peak_hour).alias("hour_is_peak"))


WEEKDAY_HOUR_VOLUME_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
g AS (SELECT d.dow, h.hour FROM range(7) d(dow), range(24) h(hour)),
c AS (SELECT (isodow(start) - 1) AS dow, hour(start) AS hour, count(*) AS n FROM e GROUP BY 1, 2),
f AS (SELECT g.dow::INTEGER AS dow, g.hour::INTEGER AS hour, coalesce(c.n, 0) AS encounters
      FROM g LEFT JOIN c ON c.dow = g.dow AND c.hour = g.hour),
pd AS (SELECT dow FROM f GROUP BY dow ORDER BY sum(encounters) DESC, dow LIMIT 1),
ph AS (SELECT hour FROM f GROUP BY hour ORDER BY sum(encounters) DESC, hour LIMIT 1)
SELECT f.dow, f.hour, f.encounters, f.dow = (SELECT dow FROM pd) AS day_is_peak,
       f.hour = (SELECT hour FROM ph) AS hour_is_peak FROM f
"""


def high_utilizer_share(spark: SparkSession, source, fraction: float = 0.10) -> DataFrame:
    """Share of all visits and cost held by the top ``fraction`` of patients by
    visit count (ties by patient id). Computed from running totals over visit
    counts, so the top set is never sorted in one task."""
    t = open_tables(spark, source)
    per = materialize(visits(t).groupBy("patient").agg(
        F.count(F.lit(1)).alias("visits"), F.coalesce(F.sum("total_claim_cost"), F.lit(0)).cast("double").alias("cost")))
    vc = value_counts(per.withColumn("_neg", -F.col("visits")), "_neg", (), {"vsum": F.col("visits"), "csum": F.col("cost")})
    rt = running_totals(vc, "_neg", (), ("cnt", "vsum", "csum"))
    k = F.floor(F.lit(fraction) * F.col("cnt_total"))
    cut = rt.where((F.col("cnt_before") < k) & (k <= F.col("cnt_before") + F.col("cnt"))).select(
        (-F.col("_neg")).alias("_v"), k.alias("_k"), F.col("cnt_before").alias("_above"),
        F.col("vsum_before").alias("_vab"), F.col("csum_before").alias("_cab"),
        F.col("vsum_total").alias("_vall"), F.col("csum_total").alias("_call"))
    tied = per.join(F.broadcast(cut), F.col("visits") == F.col("_v"))
    tied_rt = running_totals(
        value_counts(tied, "patient", (), {"csum": F.col("cost")}), "patient", (), ("cnt", "csum"),
        bucket=F.substring("patient", 1, 2))
    need = cut.select((F.col("_k") - F.col("_above")).alias("_m"))
    first_m = tied_rt.crossJoin(F.broadcast(need)).where(F.col("cnt_before") < F.col("_m")).agg(
        F.sum("csum").alias("_ctie"))
    tot = per.agg(F.count(F.lit(1)).alias("_p"), F.sum("visits").alias("_vall2"), F.sum("cost").alias("_call2"))
    res = tot.crossJoin(first_m).join(F.broadcast(cut), F.lit(True), "left")
    top = F.coalesce(F.col("_k"), F.lit(0))
    top_visits = F.coalesce(F.col("_vab") + (F.col("_k") - F.col("_above")) * F.col("_v"), F.lit(0))
    top_cost = F.coalesce(F.col("_cab") + F.coalesce(F.col("_ctie"), F.lit(0.0)), F.lit(0.0))
    return res.select(
        top.cast("bigint").alias("top_patients"),
        F.try_divide(top_visits.cast("double"), top.cast("double")).alias("mean_visits"),
        pct(top_visits, F.col("_vall2")).alias("share_of_visits"),
        F.when(F.col("_call2") != 0, pct(top_cost, F.col("_call2"))).alias("share_of_cost"),
    )


HIGH_UTILIZER_SHARE_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
per AS (SELECT patient, count(*) AS visits, coalesce(sum(total_claim_cost), 0)::DOUBLE AS cost FROM e GROUP BY patient),
r AS (SELECT *, row_number() OVER (ORDER BY visits DESC, patient) AS rn, count(*) OVER () AS p FROM per),
k AS (SELECT floor(0.10 * count(*)) AS k FROM per)
SELECT (SELECT k FROM k)::BIGINT AS top_patients,
       avg(visits) FILTER (WHERE rn <= (SELECT k FROM k))::DOUBLE AS mean_visits,
       100.0 * coalesce(sum(visits) FILTER (WHERE rn <= (SELECT k FROM k)), 0) / sum(visits) AS share_of_visits,
       CASE WHEN sum(cost) <> 0 THEN 100.0 * coalesce(sum(cost) FILTER (WHERE rn <= (SELECT k FROM k)), 0) / sum(cost) END AS share_of_cost
FROM r
"""


# ---------------------------------------------------------------- approximate aggregates

def approx_distinct_patients(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per start year and class (HyperLogLog++)."""
    t = open_tables(spark, source)
    agg = visits(t).groupBy(F.year("start").cast("int").alias("year"), "encounterclass").agg(
        F.count(F.lit(1)).alias("visits"), F.approx_count_distinct("patient", rsd).alias("_est"))
    return agg.select("year", "encounterclass", "visits", F.least("_est", "visits").cast("bigint").alias("patients_estimate"))


def approx_cost_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of claim cost per class."""
    t = open_tables(spark, source)
    v = visits(t).where(F.col("total_claim_cost").isNotNull())
    agg = v.groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(dbl("total_claim_cost"), [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("encounterclass", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
