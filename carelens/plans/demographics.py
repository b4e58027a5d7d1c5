"""Demographics, mortality and equity over the patient table.

Unless stated otherwise, age is the day age (whole years of elapsed days / 365.25)
frozen at death, and age groups are the right-closed reporting groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.bands import AGE_GROUP_LABELS, decade_band
from carelens.functions.dates import calendar_age, day_age
from carelens.operators.ranks import percentiles
from carelens.operators.stats import (
    chi_square, histogram, jarque_bera, kruskal_wallis, mann_whitney,
)
from carelens.plans.common import dbl, materialize, patients_with_age, pct, ratio, top_k, visits
from carelens.sources.tables import open_tables

def _alive():
    return F.col("deathdate").isNull()


def _vital(col="deathdate"):
    return F.when(F.col(col).isNull(), "Alive").otherwise("Deceased")


def population_summary(spark: SparkSession, source) -> DataFrame:
    """One row: patients alive and dead, age statistics, distinct places."""
    t = open_tables(spark, source)
    p = patients_with_age(t)
    agg = p.agg(
        F.count(F.lit(1)).alias("total_patients"), F.count_if(_alive()).alias("alive"), F.count_if(~_alive()).alias("deceased"),
        F.min("age").alias("age_min"), F.max("age").alias("age_max"), F.avg("age").alias("age_mean"),
        F.stddev_samp("age").alias("age_std"), F.countDistinct("state").alias("distinct_states"),
        F.countDistinct("county").alias("distinct_counties"), F.countDistinct("city").alias("distinct_cities"))
    med = percentiles(p, "age", {"age_median": 0.5})
    return agg.join(med, F.lit(True), "left").select(
        "total_patients", "alive", "deceased", "age_min", "age_max", "age_mean", "age_median", "age_std",
        "distinct_states", "distinct_counties", "distinct_cities")


_AGE_SQL = "trunc((coalesce(deathdate, DATE '2020-04-01') - birthdate) / 365.25)::INTEGER"
_GROUP_SQL = """CASE WHEN age > 0 AND age <= 18 THEN '0-17' WHEN age > 18 AND age <= 35 THEN '18-34'
       WHEN age > 35 AND age <= 50 THEN '35-49' WHEN age > 50 AND age <= 65 THEN '50-64'
       WHEN age > 65 AND age <= 80 THEN '65-79' WHEN age > 80 AND age <= 120 THEN '80+' END"""

POPULATION_SUMMARY_SQL = f"""
WITH p AS (SELECT *, {_AGE_SQL} AS age FROM patients)
SELECT count(*) AS total_patients, count(*) FILTER (WHERE deathdate IS NULL) AS alive,
       count(*) FILTER (WHERE deathdate IS NOT NULL) AS deceased, min(age) AS age_min, max(age) AS age_max,
       avg(age) AS age_mean, quantile_cont(age, 0.5) AS age_median, stddev_samp(age) AS age_std,
       count(DISTINCT state) AS distinct_states, count(DISTINCT county) AS distinct_counties,
       count(DISTINCT city) AS distinct_cities
FROM p
"""


def demographic_mix(spark: SparkSession, source) -> DataFrame:
    """Patient counts and shares by gender, by race, and by race and ethnicity."""
    t = open_tables(spark, source)
    p = t.patients
    parts = [("gender", F.col("gender")), ("race", F.col("race")),
             ("race_ethnicity", F.concat(F.col("race"), F.lit("/"), F.col("ethnicity")))]
    out = None
    for name, expr in parts:
        g = p.groupBy(expr.alias("value")).agg(F.count(F.lit(1)).alias("patient_count")).select(
            F.lit(name).alias("dimension"), "value", "patient_count")
        out = g if out is None else out.unionByName(g)
    return out.withColumn("pct", pct(F.col("patient_count"), F.sum("patient_count").over(Window.partitionBy("dimension"))))


DEMOGRAPHIC_MIX_SQL = """
WITH g AS (
  SELECT 'gender' AS dimension, gender AS value, count(*) AS patient_count FROM patients GROUP BY 2
  UNION ALL SELECT 'race', race, count(*) FROM patients GROUP BY 2
  UNION ALL SELECT 'race_ethnicity', race || '/' || ethnicity, count(*) FROM patients GROUP BY 2)
SELECT *, 100.0 * patient_count / sum(patient_count) OVER (PARTITION BY dimension) AS pct FROM g
"""


def age_distribution(spark: SparkSession, source) -> DataFrame:
    """Patients per decade of calendar age, and per age group and vital status."""
    t = open_tables(spark, source)
    p = patients_with_age(t)
    dec = p.groupBy(decade_band("calendar_age").alias("band")).agg(F.count(F.lit(1)).alias("patient_count")).select(
        F.lit("decade").alias("scheme"), "band", F.lit(None).cast("string").alias("vital_status"), "patient_count")
    grp = p.where(F.col("age_group").isNotNull()).groupBy(F.col("age_group").alias("band"), _vital().alias("vital_status")).agg(
        F.count(F.lit(1)).alias("patient_count")).select(F.lit("age_group").alias("scheme"), "band", "vital_status", "patient_count")
    return dec.unionByName(grp)


AGE_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT *, date_sub('year', birthdate, DATE '2020-04-01') AS cal, {_AGE_SQL} AS age FROM patients),
d AS (SELECT CASE WHEN cal >= 90 THEN '90+' WHEN cal < 10 THEN '0-9'
                  ELSE (floor(cal / 10) * 10)::INTEGER::VARCHAR || '-' || (floor(cal / 10) * 10 + 9)::INTEGER::VARCHAR END AS band FROM p),
g AS (SELECT {_GROUP_SQL} AS band, CASE WHEN deathdate IS NULL THEN 'Alive' ELSE 'Deceased' END AS vital_status FROM p)
SELECT 'decade' AS scheme, band, NULL::VARCHAR AS vital_status, count(*) AS patient_count FROM d GROUP BY band
UNION ALL SELECT 'age_group', band, vital_status, count(*) FROM g WHERE band IS NOT NULL GROUP BY 2, 3
"""


def vital_status_summary(spark: SparkSession, source) -> DataFrame:
    """Patients and mean calendar age (frozen at death) by vital status."""
    t = open_tables(spark, source)
    p = t.patients.withColumn("_age", calendar_age("birthdate", F.coalesce(F.col("deathdate"), F.lit(t.as_of))))
    return p.groupBy(_vital().alias("vital_status")).agg(
        F.count(F.lit(1)).alias("patient_count"), F.avg("_age").alias("avg_age"))


VITAL_STATUS_SUMMARY_SQL = """
SELECT CASE WHEN deathdate IS NULL THEN 'Alive' ELSE 'Deceased' END AS vital_status, count(*) AS patient_count,
       avg(date_sub('year', birthdate, coalesce(deathdate, DATE '2020-04-01'))) AS avg_age
FROM patients GROUP BY 1
"""


def top_places(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` city and state pairs with the most patients."""
    t = open_tables(spark, source)
    agg = t.patients.groupBy("city", "state").agg(F.count(F.lit(1)).alias("patient_count"))
    return top_k(agg, k, F.desc("patient_count"), F.asc_nulls_last("city"), F.asc_nulls_last("state"))


TOP_PLACES_SQL = """
SELECT city, state, count(*) AS patient_count FROM patients GROUP BY 1, 2
ORDER BY patient_count DESC, city ASC NULLS LAST, state ASC NULLS LAST LIMIT 10
"""


def top_counties(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` counties with the most patients and their share of all; patients without a county count only for the share."""
    counts = open_tables(spark, source).patients.groupBy("county").agg(F.count(F.lit(1)).alias("patient_count"))
    shares = counts.crossJoin(F.broadcast(counts.agg(F.sum("patient_count").alias("_all")))).where("county IS NOT NULL")
    return top_k(shares.select("county", "patient_count", pct("patient_count", "_all").alias("pct")), k, F.desc("patient_count"), F.asc("county"))


TOP_COUNTIES_SQL = """
SELECT county, count(*) AS patient_count, 100.0 * count(*) / (SELECT count(*) FROM patients) AS pct
FROM patients WHERE county IS NOT NULL GROUP BY 1 ORDER BY patient_count DESC, county LIMIT 10
"""


def age_at_death(spark: SparkSession, source, bins: int = 20) -> DataFrame:
    """Count, median and histogram of age at death among the deceased."""
    t = open_tables(spark, source)
    d = t.patients.where(~_alive()).select(day_age("birthdate", "deathdate").alias("age"))
    h = histogram(d, "age", bins)
    stats = d.agg(F.count(F.lit(1)).alias("deceased")).crossJoin(percentiles(d, "age", {"median_age": 0.5}))
    return h.crossJoin(stats).select("bin", "bin_lo", "bin_hi", F.col("count").alias("patients"), "deceased", "median_age")


def mortality_rate(spark: SparkSession, source) -> DataFrame:
    """Patients, deaths and mortality by age group, by race, and by both (zero-filled)."""
    t = open_tables(spark, source)
    p = patients_with_age(t)

    def agg(df, keys):
        return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), F.count_if(~_alive()).alias("deceased"))

    g = p.where(F.col("age_group").isNotNull())
    r = p.where(F.col("race").isNotNull())
    by_age = agg(g, ["age_group"]).select(F.lit("age_group").alias("grouping"), "age_group",
                                          F.lit(None).cast("string").alias("race"), "total", "deceased")
    by_race = agg(r, ["race"]).select(F.lit("race").alias("grouping"), F.lit(None).cast("string").alias("age_group"),
                                      "race", "total", "deceased")
    both = g.where(F.col("race").isNotNull())
    cells = agg(both, ["age_group", "race"])
    axes = both.agg(F.collect_set("age_group").alias("_g"), F.collect_set("race").alias("_r"))
    grid = axes.select(F.explode("_g").alias("age_group"), "_r").select("age_group", F.explode("_r").alias("race"))
    pair = grid.join(cells, ["age_group", "race"], "left").select(
        F.lit("age_group_race").alias("grouping"), "age_group", "race",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("deceased", F.lit(0)).cast("bigint").alias("deceased"))
    out = by_age.unionByName(by_race).unionByName(pair)
    return out.withColumn("mortality_rate", F.coalesce(pct("deceased", "total"), F.lit(0.0)))


MORTALITY_RATE_SQL = f"""
WITH p AS (SELECT *, {_AGE_SQL} AS age FROM patients),
q AS (SELECT *, {_GROUP_SQL} AS age_group, (deathdate IS NOT NULL)::INTEGER AS dead FROM p),
ag AS (SELECT 'age_group' AS grouping, age_group, NULL::VARCHAR AS race, count(*) AS total, sum(dead) AS deceased
       FROM q WHERE age_group IS NOT NULL GROUP BY 2),
rc AS (SELECT 'race', NULL::VARCHAR, race, count(*), sum(dead) FROM q WHERE race IS NOT NULL GROUP BY 3),
b AS (SELECT * FROM q WHERE age_group IS NOT NULL AND race IS NOT NULL),
grid AS (SELECT g.age_group, r.race FROM (SELECT DISTINCT age_group FROM b) g, (SELECT DISTINCT race FROM b) r),
pr AS (SELECT 'age_group_race', grid.age_group, grid.race, count(b.age) AS total, coalesce(sum(b.dead), 0) AS deceased
       FROM grid LEFT JOIN b ON b.age_group = grid.age_group AND b.race = grid.race GROUP BY 2, 3),
u AS (SELECT * FROM ag UNION ALL SELECT * FROM rc UNION ALL SELECT * FROM pr)
SELECT grouping, age_group, race, total, deceased::BIGINT AS deceased,
       coalesce(100.0 * deceased / nullif(total, 0), 0) AS mortality_rate FROM u
"""


def survival_curve(spark: SparkSession, source, max_age: int = 100) -> DataFrame:
    """For each age 0..max_age, the share alive or dying at that age or later,
    overall and per gender. Living patients survive every age."""
    t = open_tables(spark, source)
    p = t.patients.select("gender", "deathdate", day_age("birthdate", "deathdate").alias("_ad"))
    tagged = p.select(F.lit("all").alias("group"), "deathdate", "_ad").unionByName(
        p.where(F.col("gender").isNotNull()).select(F.col("gender").alias("group"), "deathdate", "_ad"))
    sizes = tagged.groupBy("group").agg(F.count(F.lit(1)).alias("_n"))
    deaths = tagged.where(F.col("deathdate").isNotNull()).groupBy(
        "group", F.least(F.greatest(F.col("_ad"), F.lit(-1)), F.lit(max_age + 1)).alias("age")).agg(
        F.count(F.lit(1)).alias("_d"))
    ages = t.spark.range(-1, max_age + 1).select(F.col("id").cast("int").alias("age"))
    grid = sizes.crossJoin(F.broadcast(ages))
    full = grid.join(deaths, ["group", "age"], "left")
    before = F.coalesce(F.sum("_d").over(Window.partitionBy("group").orderBy("age").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return full.select("group", "age", ((F.col("_n") - before) / F.col("_n")).alias("survival")).where(F.col("age") >= 0)


SURVIVAL_CURVE_SQL = """
WITH p AS (SELECT gender, deathdate, trunc((deathdate - birthdate) / 365.25) AS ad FROM patients),
t AS (SELECT 'all' AS "group", deathdate, ad FROM p UNION ALL SELECT gender, deathdate, ad FROM p WHERE gender IS NOT NULL),
a AS (SELECT range::INTEGER AS age FROM range(0, 101))
SELECT t."group", a.age, (count(*) FILTER (WHERE deathdate IS NULL OR ad >= a.age))::DOUBLE / count(*) AS survival
FROM t, a GROUP BY 1, 2
"""


def mortality_factors(spark: SparkSession, source) -> DataFrame:
    """Chi-square tests of vital status against gender, race, ethnicity and marital status."""
    t = open_tables(spark, source)
    p = t.patients
    cols = ["gender", "race", "ethnicity", "marital"]
    long = p.select(_vital().alias("_vital"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("variable"), F.coalesce(F.col(c), F.lit("Unknown")).alias("category")) for c in cols
    ])).alias("_x")).select("_x.variable", "_x.category", "_vital")
    res = chi_square(long, "category", "_vital", ["variable"])
    return res.select("variable", "chi2", "dof", F.when(F.col("dof") > 0, F.col("p_value")).alias("p_value"),
                      "cramers_v", F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"))


def expense_equity(spark: SparkSession, source) -> DataFrame:
    """Lifetime expenses and coverage by race, the median gap, and Kruskal-Wallis on expenses."""
    t = open_tables(spark, source)
    p = t.patients.where(F.col("race").isNotNull() & F.col("healthcare_expenses").isNotNull())
    agg = p.groupBy("race").agg(F.count(F.lit(1)).alias("patients"), dbl(F.avg("healthcare_expenses")).alias("mean_expenses"))
    q = percentiles(p, "healthcare_expenses", {"median_expenses": 0.5}, ["race"]).join(
        percentiles(p, "healthcare_coverage", {"median_coverage": 0.5}, ["race"]), "race", "left")
    kw = kruskal_wallis(p, "healthcare_expenses", "race").select(F.col("statistic").alias("kw_h"), F.col("p_value").alias("kw_p"))
    return agg.join(q, "race", "left").crossJoin(kw).select(
        "race", "patients", "mean_expenses", "median_expenses", "median_coverage",
        F.when(F.col("median_expenses") != 0, pct(F.col("median_expenses") - F.col("median_coverage"), F.col("median_expenses"))).alias("gap_pct"),
        "kw_h", "kw_p")


def _per_patient_visits(t) -> DataFrame:
    return visits(t).groupBy("patient").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("encounterclass") == "emergency").alias("ed_visits"),
        F.sum("total_claim_cost").alias("total_cost"))


def utilization_equity(spark: SparkSession, source) -> DataFrame:
    """Mean visits and emergency visits by race, and by age group and gender."""
    t = open_tables(spark, source)
    p = patients_with_age(t).select(F.col("id").alias("patient"), "race", "gender", "age_group")
    rows = _per_patient_visits(t).join(p, "patient", "inner")
    aggs = [F.count(F.lit(1)).alias("patients"), F.avg("visits").alias("mean_visits"), F.avg("ed_visits").alias("mean_ed_visits")]
    by_race = rows.where(F.col("race").isNotNull()).groupBy("race").agg(*aggs).select(
        F.lit("race").alias("grouping"), "race", F.lit(None).cast("string").alias("age_group"),
        F.lit(None).cast("string").alias("gender"), "patients", "mean_visits", "mean_ed_visits")
    by_ag = rows.where(F.col("age_group").isNotNull() & F.col("gender").isNotNull()).groupBy("age_group", "gender").agg(*aggs).select(
        F.lit("age_group_gender").alias("grouping"), F.lit(None).cast("string").alias("race"), "age_group", "gender",
        "patients", "mean_visits", "mean_ed_visits")
    return by_race.unionByName(by_ag)


UTILIZATION_EQUITY_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM encounters),
v AS (SELECT patient, count(*) AS visits, count(*) FILTER (WHERE encounterclass = 'emergency') AS ed FROM e GROUP BY 1),
p AS (SELECT id, race, gender, {_AGE_SQL} AS age FROM patients),
j AS (SELECT v.*, p.race, p.gender, {_GROUP_SQL} AS age_group FROM v JOIN p ON p.id = v.patient)
SELECT 'race' AS grouping, race, NULL::VARCHAR AS age_group, NULL::VARCHAR AS gender, count(*) AS patients,
       avg(visits) AS mean_visits, avg(ed) AS mean_ed_visits FROM j WHERE race IS NOT NULL GROUP BY race
UNION ALL
SELECT 'age_group_gender', NULL, age_group, gender, count(*), avg(visits), avg(ed)
FROM j WHERE age_group IS NOT NULL AND gender IS NOT NULL GROUP BY age_group, gender
"""


def _by_metric(rows: DataFrame, *keep: str) -> DataFrame:
    """A row per patient and metric (visits, emergency visits, total cost) with its ``value``."""
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("visits", "ed_visits", "total_cost")])
    return rows.select(*keep, F.inline(metrics))


def disparity_medians(spark: SparkSession, source) -> DataFrame:
    """Median visits, emergency visits and total cost per patient with a visit, by gender and by race.

    They tell in which direction, and how far, the groups of the rank tests differ.
    """
    t = open_tables(spark, source)
    groups = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("group")) for c in ("gender", "race")])
    p = t.patients.select(F.col("id").alias("patient"), F.inline(groups))
    long = materialize(_by_metric(_per_patient_visits(t).join(p.where("group IS NOT NULL"), "patient"), "dimension", "group"))
    by = ["metric", "dimension", "group"]
    return long.groupBy(*by).agg(F.count(F.lit(1)).alias("patients")).join(percentiles(long, "value", {"median": 0.5}, by), by, "left")


DISPARITY_MEDIANS_SQL = """
WITH e AS (SELECT DISTINCT id, patient, encounterclass, total_claim_cost FROM encounters),
v AS (SELECT patient, count(*) AS visits, count(*) FILTER (WHERE encounterclass = 'emergency') AS ed_visits, sum(total_claim_cost) AS total_cost
      FROM e GROUP BY 1),
m AS (SELECT patient, unnest(['visits', 'ed_visits', 'total_cost']) AS metric, unnest([visits::DOUBLE, ed_visits::DOUBLE, total_cost::DOUBLE]) AS value FROM v),
g AS (SELECT id, unnest(['gender', 'race']) AS dimension, unnest([gender, race]) AS "group" FROM patients)
SELECT metric, dimension, "group", count(*) AS patients, quantile_cont(value, 0.5) AS median
FROM m JOIN g ON g.id = m.patient WHERE "group" IS NOT NULL GROUP BY 1, 2, 3
"""


def disparity_tests(spark: SparkSession, source) -> DataFrame:
    """Mann-Whitney (M against F) and Kruskal-Wallis (across races) of per-patient
    visits, emergency visits and total cost."""
    t = open_tables(spark, source)
    p = t.patients.select(F.col("id").alias("patient"), "gender", "race")
    # One row per patient, read by every pass of both rank tests: written once.
    rows = materialize(_per_patient_visits(t).join(p, "patient", "inner"))
    long = _by_metric(rows, "gender", "race")
    mw = mann_whitney(long, "value", "gender", "M", "F", ["metric"]).select(
        "metric", F.lit("mann_whitney").alias("test"), "statistic", "p_value")
    kw = kruskal_wallis(long, "value", "race", ["metric"]).select(
        "metric", F.lit("kruskal_wallis").alias("test"), "statistic", "p_value")
    return mw.unionByName(kw)


def cost_cohort_members(t) -> DataFrame:
    """Patients with their ``cohort``: 'high' from the 80th percentile of lifetime expenses on, else 'other'."""
    p = patients_with_age(t)
    thr = percentiles(p, "healthcare_expenses", {"_thr": 0.8})
    return p.crossJoin(F.broadcast(thr)).withColumn(
        "cohort", F.when(F.col("healthcare_expenses") >= F.col("_thr"), "high").otherwise("other"))


def cost_cohorts(spark: SparkSession, source) -> DataFrame:
    """Split at the 80th percentile of lifetime expenses; size, median age,
    mortality, and gender and race mix of each cohort."""
    t = open_tables(spark, source)
    c = cost_cohort_members(t)
    size = c.groupBy("cohort").agg(F.count(F.lit(1)).alias("patients"), pct(F.count_if(~_alive()), F.count(F.lit(1))).alias("mortality_rate"))
    med = percentiles(c, "age", {"median_age": 0.5}, ["cohort"])
    allrows = size.join(med, "cohort", "left").select(
        "cohort", F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value"), "patients",
        F.lit(None).cast("double").alias("pct"), "median_age", "mortality_rate")
    out = allrows
    for dim in ("gender", "race"):
        g = c.where(F.col(dim).isNotNull()).groupBy("cohort", F.col(dim).alias("value")).agg(F.count(F.lit(1)).alias("patients"))
        g = g.join(size.select("cohort", F.col("patients").alias("_size")), "cohort").select(
            "cohort", F.lit(dim).alias("dimension"), "value", "patients", pct("patients", "_size").alias("pct"),
            F.lit(None).cast("double").alias("median_age"), F.lit(None).cast("double").alias("mortality_rate"))
        out = out.unionByName(g)
    return out


COST_COHORTS_SQL = f"""
WITH p AS (SELECT *, {_AGE_SQL} AS age FROM patients),
t AS (SELECT quantile_cont(healthcare_expenses::DOUBLE, 0.8) AS thr FROM p),
c AS (SELECT p.*, CASE WHEN healthcare_expenses >= t.thr THEN 'high' ELSE 'other' END AS cohort FROM p, t),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1)
SELECT cohort, 'all' AS dimension, NULL::VARCHAR AS value, count(*) AS patients, NULL::DOUBLE AS pct,
       quantile_cont(age, 0.5) AS median_age, 100.0 * count(*) FILTER (WHERE deathdate IS NOT NULL) / count(*) AS mortality_rate
FROM c GROUP BY cohort
UNION ALL SELECT c.cohort, 'gender', gender, count(*), 100.0 * count(*) / any_value(s.n), NULL, NULL
  FROM c JOIN s USING (cohort) WHERE gender IS NOT NULL GROUP BY c.cohort, gender
UNION ALL SELECT c.cohort, 'race', race, count(*), 100.0 * count(*) / any_value(s.n), NULL, NULL
  FROM c JOIN s USING (cohort) WHERE race IS NOT NULL GROUP BY c.cohort, race
"""


def cost_cohort_tests(spark: SparkSession, source) -> DataFrame:
    """Mann-Whitney on age (high cohort first) and chi-square on gender and race."""
    t = open_tables(spark, source)
    c = cost_cohort_members(t)
    mw = mann_whitney(c, "age", "cohort", "high", "other").select(
        F.lit("age").alias("variable"), F.lit("mann_whitney").alias("test"), "statistic", "p_value")
    out = mw
    for dim in ("gender", "race"):
        x = chi_square(c, "cohort", dim).select(F.lit(dim).alias("variable"), F.lit("chi_square").alias("test"),
                                                F.col("chi2").alias("statistic"), "p_value")
        out = out.unionByName(x)
    return out


def coverage_gap(spark: SparkSession, source) -> DataFrame:
    """Median lifetime coverage gap, and patients whose gap exceeds half their expenses."""
    t = open_tables(spark, source)
    p = t.patients.select((F.col("healthcare_expenses") - F.col("healthcare_coverage")).alias("gap"), "healthcare_expenses")
    raw = F.try_divide(F.col("gap").cast("double") * 100.0, F.col("healthcare_expenses").cast("double"))
    p = p.withColumn("gap_pct", F.when((F.col("healthcare_expenses").isNull()) | (F.col("healthcare_expenses") == 0), F.lit(None))
                     .otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0))))
    agg = p.agg(F.count_if(F.col("gap_pct") > 50).alias("patients_over_50"), F.count(F.lit(1)).alias("_n"))
    return agg.crossJoin(percentiles(p, "gap", {"median_gap": 0.5})).select(
        "median_gap", "patients_over_50", pct("patients_over_50", "_n").alias("share_over_50"))


COVERAGE_GAP_SQL = """
WITH p AS (SELECT healthcare_expenses - healthcare_coverage AS gap,
             CASE WHEN healthcare_expenses IS NULL OR healthcare_expenses = 0 THEN NULL
                  ELSE least(100, greatest(0, 100.0 * (healthcare_expenses - healthcare_coverage) / healthcare_expenses)) END AS gp
           FROM patients)
SELECT quantile_cont(gap::DOUBLE, 0.5) AS median_gap, count(*) FILTER (WHERE gp > 50) AS patients_over_50,
       100.0 * count(*) FILTER (WHERE gp > 50) / count(*) AS share_over_50 FROM p
"""


def _patient_numeric_long(t) -> DataFrame:
    p = patients_with_age(t)
    return p.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("variable"), F.col(n).cast("double").alias("value"))
        for n in ("age", "healthcare_expenses", "healthcare_coverage")])).alias("_v")).select("_v.*")


def iqr_outliers(spark: SparkSession, source) -> DataFrame:
    """Interquartile-range outlier summary for age, lifetime expenses and coverage."""
    t = open_tables(spark, source)
    long = _patient_numeric_long(t)
    q = percentiles(long, "value", {"q1": 0.25, "q3": 0.75}, ["variable"])
    q = q.select("variable", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr")).select(
        "*", (F.col("q1") - 1.5 * F.col("iqr")).alias("lower_bound"), (F.col("q3") + 1.5 * F.col("iqr")).alias("upper_bound"))
    counts = long.join(F.broadcast(q), "variable").groupBy("variable").agg(
        F.count_if((F.col("value") < F.col("lower_bound")) | (F.col("value") > F.col("upper_bound"))).alias("outlier_count"),
        F.count(F.lit(1)).alias("_n"))
    return q.join(counts, "variable").select("variable", "q1", "q3", "iqr", "lower_bound", "upper_bound", "outlier_count",
                                             pct("outlier_count", "_n").alias("outlier_pct"))


IQR_OUTLIERS_SQL = f"""
WITH p AS (SELECT {_AGE_SQL}::DOUBLE AS age, healthcare_expenses::DOUBLE AS e, healthcare_coverage::DOUBLE AS c FROM patients),
l AS (SELECT 'age' AS variable, age AS value FROM p UNION ALL SELECT 'healthcare_expenses', e FROM p
      UNION ALL SELECT 'healthcare_coverage', c FROM p),
q AS (SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY 1)
SELECT q.variable, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outlier_count,
       100.0 * count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) / count(*) AS outlier_pct
FROM l JOIN q USING (variable) GROUP BY q.variable, q1, q3
"""


def normality_tests(spark: SparkSession, source) -> DataFrame:
    """Jarque-Bera normality test of age, lifetime expenses and coverage."""
    t = open_tables(spark, source)
    return jarque_bera(_patient_numeric_long(t), "value", ["variable"]).select(
        "variable", "n", "statistic", "p_value", "is_normal")


def age_density(spark: SparkSession, source, points: int = 1000) -> DataFrame:
    """Gaussian kernel density of age on an evenly spaced grid (Scott's bandwidth).

    Ages are whole years, so the distinct ages with their counts form a short
    array (bounded by the human lifespan); every grid point folds over it.
    """
    t = open_tables(spark, source)
    p = patients_with_age(t).where(F.col("age").isNotNull())
    stats = p.agg(F.count(F.lit(1)).alias("n"), F.min("age").alias("mn"), F.max("age").alias("mx"),
                  F.stddev_samp("age").alias("s"))
    counts = p.groupBy("age").agg(F.count(F.lit(1)).alias("c")).agg(
        F.collect_list(F.struct(F.col("age").cast("double").alias("a"), F.col("c").cast("double").alias("c"))).alias("_ac"))
    head = stats.crossJoin(counts).where((F.col("n") >= 2) & (F.col("s") > 0)).select(
        "*", (F.col("s") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"), (F.col("mx") - F.col("mn")).alias("r"))
    grid = t.spark.range(points).select(F.col("id").cast("int").alias("point"))
    g = grid.crossJoin(F.broadcast(head))
    lo = F.col("mn") - F.col("r") / 2.0
    x = lo + F.col("point") * (2.0 * F.col("r")) / F.lit(float(points - 1))
    g = g.withColumn("x", x)
    dens = F.aggregate("_ac", F.lit(0.0), lambda acc, e: acc + e["c"] * F.exp(-F.pow((F.col("x") - e["a"]) / F.col("h"), 2) / 2.0))
    return g.select("point", "x", (dens / (F.col("n") * F.col("h") * F.sqrt(F.lit(2 * 3.141592653589793)))).alias("density"))


AGE_DENSITY_SQL = f"""
WITH p AS (SELECT {_AGE_SQL}::DOUBLE AS a FROM patients),
s AS (SELECT count(*) AS n, min(a) AS mn, max(a) AS mx, stddev_samp(a) AS sd FROM p),
h AS (SELECT *, sd * pow(n, -0.2) AS h, mx - mn AS r FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT range::INTEGER AS point, mn - r / 2 + range * (2 * r) / 999.0 AS x, h, n FROM h, range(1000))
SELECT point, any_value(x) AS x, sum(exp(-pow((x - a) / h, 2) / 2)) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM g, p GROUP BY point
"""


def sample_patients(spark: SparkSession, source, n: int = 500, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` patients without replacement: the patients
    with the smallest seeded hash of their id, independent of partitioning."""
    t = open_tables(spark, source)
    p = t.patients
    return p.orderBy(F.xxhash64(F.lit(seed), F.col("id")), F.col("id")).limit(n).select(
        "id", "birthdate", "deathdate", "gender", "race", "healthcare_expenses")


def demographics_summary(spark: SparkSession, source) -> DataFrame:
    """Every age group x gender x race cell: patients, mean age, mortality,
    mean expenses and coverage (NULL means for empty cells)."""
    t = open_tables(spark, source)
    p = patients_with_age(t)
    g = p.where(F.col("age_group").isNotNull())
    cells = g.groupBy("age_group", "gender", "race").agg(
        F.count(F.lit(1)).alias("patient_count"), F.avg("age").alias("avg_age"),
        pct(F.count_if(~_alive()), F.count(F.lit(1))).alias("mortality_rate"),
        dbl(F.avg("healthcare_expenses")).alias("avg_expenses"), dbl(F.avg("healthcare_coverage")).alias("avg_coverage"))
    axes = p.agg(F.collect_set("gender").alias("_g"), F.collect_set("race").alias("_r")).select(
        F.array(*[F.lit(x) for x in AGE_GROUP_LABELS]).alias("_a"), "_g", "_r")
    grid = axes.select(F.explode("_a").alias("age_group"), "_g", "_r").select(
        "age_group", F.explode("_g").alias("gender"), "_r").select("age_group", "gender", F.explode("_r").alias("race"))
    return grid.join(cells, ["age_group", "gender", "race"], "left").select(
        "age_group", "gender", "race", F.coalesce("patient_count", F.lit(0)).cast("bigint").alias("patient_count"),
        "avg_age", "mortality_rate", "avg_expenses", "avg_coverage")


DEMOGRAPHICS_SUMMARY_SQL = f"""
WITH p AS (SELECT *, {_AGE_SQL} AS age FROM patients),
q AS (SELECT *, {_GROUP_SQL} AS age_group FROM p),
grid AS (SELECT a.age_group, g.gender, r.race
         FROM (VALUES ('0-17'), ('18-34'), ('35-49'), ('50-64'), ('65-79'), ('80+')) a(age_group),
              (SELECT DISTINCT gender FROM p WHERE gender IS NOT NULL) g, (SELECT DISTINCT race FROM p WHERE race IS NOT NULL) r)
SELECT grid.age_group, grid.gender, grid.race, count(q.id) AS patient_count, avg(q.age) AS avg_age,
       100.0 * count(q.deathdate) / nullif(count(q.id), 0) AS mortality_rate,
       avg(q.healthcare_expenses)::DOUBLE AS avg_expenses, avg(q.healthcare_coverage)::DOUBLE AS avg_coverage
FROM grid LEFT JOIN q ON q.age_group = grid.age_group AND q.gender = grid.gender AND q.race = grid.race
GROUP BY 1, 2, 3
"""


def county_health_summary(spark: SparkSession, source) -> DataFrame:
    """Per county: patients, mean age, mortality, mean expenses and coverage, coverage ratio."""
    t = open_tables(spark, source)
    p = patients_with_age(t).where(F.col("county").isNotNull())
    agg = p.groupBy("county").agg(
        F.count(F.lit(1)).alias("patients"), F.avg("age").alias("avg_age"),
        pct(F.count_if(~_alive()), F.count(F.lit(1))).alias("mortality_rate"),
        dbl(F.avg("healthcare_expenses")).alias("avg_expenses"), dbl(F.avg("healthcare_coverage")).alias("avg_coverage"))
    return agg.withColumn("coverage_ratio", F.when(F.col("avg_expenses") != 0, pct("avg_coverage", "avg_expenses")))


COUNTY_HEALTH_SUMMARY_SQL = f"""
WITH p AS (SELECT *, {_AGE_SQL} AS age FROM patients WHERE county IS NOT NULL)
SELECT county, count(*) AS patients, avg(age) AS avg_age,
       100.0 * count(*) FILTER (WHERE deathdate IS NOT NULL) / count(*) AS mortality_rate,
       avg(healthcare_expenses)::DOUBLE AS avg_expenses, avg(healthcare_coverage)::DOUBLE AS avg_coverage,
       100.0 * avg(healthcare_coverage)::DOUBLE / nullif(avg(healthcare_expenses)::DOUBLE, 0) AS coverage_ratio
FROM p GROUP BY county
"""
