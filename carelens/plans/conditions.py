"""Conditions and risk: prevalence, chronic burden, comorbidity, onset ages and risk tiers.

Two notions are kept apart: a condition is *active* when its stop date is NULL,
and *chronic* when its lower-cased description contains one of the chronic
keywords, whatever its stop date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.bands import life_stage
from carelens.functions.dates import calendar_age, day_age_fraction
from carelens.functions.keywords import CHRONIC_KEYWORDS, ONSET_DESCRIPTIONS, ONSET_KEYWORDS, is_chronic
from carelens.operators.stats import box_stats
from carelens.plans.common import dbl, patients_with_age, pct, top_k, visits
from carelens.sources.tables import open_tables

def _active():
    return F.col("stop").isNull()


def _patient_count(t) -> DataFrame:
    return t.patients.agg(F.count(F.lit(1)).alias("_pop"))


def top_conditions(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """The ``k`` most recorded conditions with patients and population share."""
    t = open_tables(spark, source)
    agg = t.conditions.groupBy("description").agg(
        F.count(F.lit(1)).alias("diagnosis_count"), F.countDistinct("patient").alias("unique_patients"))
    top = top_k(agg, k, F.desc("diagnosis_count"), F.asc_nulls_last("description"))
    return top.crossJoin(_patient_count(t)).select(
        "description", "diagnosis_count", "unique_patients", pct("unique_patients", "_pop").alias("pct_of_patients"))


TOP_CONDITIONS_SQL = """
SELECT description, count(*) AS diagnosis_count, count(DISTINCT patient) AS unique_patients,
       100.0 * count(DISTINCT patient) / (SELECT count(*) FROM patients) AS pct_of_patients
FROM conditions GROUP BY 1 ORDER BY diagnosis_count DESC, description ASC NULLS LAST LIMIT 20
"""


def condition_status(spark: SparkSession, source) -> DataFrame:
    """Records and patients of open (no stop date) against resolved conditions."""
    t = open_tables(spark, source)
    return t.conditions.groupBy(F.when(_active(), "Active/Chronic").otherwise("Resolved").alias("status")).agg(
        F.count(F.lit(1)).alias("condition_count"), F.countDistinct("patient").alias("unique_patients"))


CONDITION_STATUS_SQL = """
SELECT CASE WHEN stop IS NULL THEN 'Active/Chronic' ELSE 'Resolved' END AS status, count(*) AS condition_count,
       count(DISTINCT patient) AS unique_patients FROM conditions GROUP BY 1
"""


def complex_patients(spark: SparkSession, source, k: int = 15) -> DataFrame:
    """The ``k`` patients with the most distinct condition codes."""
    t = open_tables(spark, source)
    per = t.conditions.groupBy("patient").agg(
        F.countDistinct("code").alias("unique_conditions"), F.count(F.lit(1)).alias("total_condition_records"))
    p = patients_with_age(t).select(F.col("id").alias("patient"), "patient_name", "gender", F.col("calendar_age").alias("age"))
    rows = per.join(p, "patient", "inner")
    return top_k(rows, k, F.desc("unique_conditions"), F.desc("total_condition_records"), F.asc("patient")).select(
        "patient", "patient_name", "gender", "age", "unique_conditions", "total_condition_records")


COMPLEX_PATIENTS_SQL = """
WITH per AS (SELECT patient, count(DISTINCT code) AS unique_conditions, count(*) AS total_condition_records
             FROM conditions GROUP BY 1)
SELECT per.patient, p.first || ' ' || p.last AS patient_name, p.gender,
       date_sub('year', p.birthdate, DATE '2020-04-01')::INTEGER AS age, unique_conditions, total_condition_records
FROM per JOIN patients p ON p.id = per.patient
ORDER BY unique_conditions DESC, total_condition_records DESC, per.patient LIMIT 15
"""


def conditions_by_age(spark: SparkSession, source) -> DataFrame:
    """Diagnosis counts per life stage (from current calendar age) and condition."""
    t = open_tables(spark, source)
    p = t.patients.select(F.col("id").alias("patient"), life_stage(calendar_age("birthdate", F.lit(t.as_of))).alias("life_stage"))
    rows = t.conditions.join(p, "patient", "inner")
    return rows.groupBy("life_stage", "description").agg(F.count(F.lit(1)).alias("diagnosis_count"))


CONDITIONS_BY_AGE_SQL = """
WITH p AS (SELECT id, date_sub('year', birthdate, DATE '2020-04-01') AS age FROM patients)
SELECT CASE WHEN age < 18 THEN 'Pediatric (0-17)' WHEN age < 40 THEN 'Young Adult (18-39)'
            WHEN age < 65 THEN 'Middle Age (40-64)' ELSE 'Senior (65+)' END AS life_stage,
       c.description, count(*) AS diagnosis_count
FROM conditions c JOIN p ON p.id = c.patient GROUP BY 1, 2
"""


def condition_cost(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """The ``k`` conditions whose diagnosis visits carry the most claim cost."""
    t = open_tables(spark, source)
    e = visits(t).select(F.col("id").alias("encounter"), "total_claim_cost")
    rows = t.conditions.join(e, "encounter", "inner")
    agg = rows.groupBy("description").agg(
        F.countDistinct("patient").alias("patients_affected"), F.countDistinct("encounter").alias("related_encounters"),
        dbl(F.sum("total_claim_cost")).alias("total_cost"), dbl(F.avg("total_claim_cost")).alias("avg_cost_per_encounter"))
    return top_k(agg, k, F.desc_nulls_last("total_cost"), F.asc_nulls_last("description"))


CONDITION_COST_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT c.description, count(DISTINCT c.patient) AS patients_affected, count(DISTINCT c.encounter) AS related_encounters,
       sum(e.total_claim_cost)::DOUBLE AS total_cost, avg(e.total_claim_cost)::DOUBLE AS avg_cost_per_encounter
FROM conditions c JOIN e ON e.id = c.encounter GROUP BY 1
ORDER BY total_cost DESC NULLS LAST, description ASC NULLS LAST LIMIT 20
"""


def active_prevalence(spark: SparkSession, source, min_patients: int = 10, k: int = 20) -> DataFrame:
    """Prevalence of still-active conditions among those with ``min_patients`` or more."""
    t = open_tables(spark, source)
    agg = t.conditions.where(_active()).groupBy("description").agg(F.countDistinct("patient").alias("patient_count"))
    top = top_k(agg.where(F.col("patient_count") >= min_patients), k, F.desc("patient_count"), F.asc_nulls_last("description"))
    return top.crossJoin(_patient_count(t)).select("description", "patient_count", pct("patient_count", "_pop").alias("prevalence_pct"))


ACTIVE_PREVALENCE_SQL = """
SELECT description, count(DISTINCT patient) AS patient_count,
       100.0 * count(DISTINCT patient) / (SELECT count(*) FROM patients) AS prevalence_pct
FROM conditions WHERE stop IS NULL GROUP BY 1 HAVING count(DISTINCT patient) >= 10
ORDER BY patient_count DESC, description ASC NULLS LAST LIMIT 20
"""

_CHRONIC_SQL = "regexp_matches(lower(description), '" + "|".join(CHRONIC_KEYWORDS) + "')"


def chronic_summary(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """Chronic (keyword rule) against acute or resolved records, and the top chronic conditions."""
    t = open_tables(spark, source)
    c = t.conditions.withColumn("_chronic", F.coalesce(is_chronic(), F.lit(False)))
    cat = c.groupBy(F.when(F.col("_chronic"), "Chronic").otherwise("Acute/Resolved").alias("label")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("patient").alias("unique_patients"),
        F.count_if(_active()).alias("active"))
    cat = cat.withColumn("record_pct", pct(F.col("records"), F.sum("records").over(Window.partitionBy(F.lit(0)))))
    top = c.where("_chronic").groupBy(F.col("description").alias("label")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("patient").alias("unique_patients"), F.count_if(_active()).alias("active"))
    top = top_k(top, k, F.desc("unique_patients"), F.asc("label"))
    return cat.select(F.lit("category").alias("part"), "label", "records", "unique_patients", "active", "record_pct").unionByName(
        top.select(F.lit("top_chronic").alias("part"), "label", "records", "unique_patients", "active",
                   F.lit(None).cast("double").alias("record_pct")))


CHRONIC_SUMMARY_SQL = f"""
WITH c AS (SELECT *, coalesce({_CHRONIC_SQL}, false) AS ch FROM conditions),
cat AS (SELECT CASE WHEN ch THEN 'Chronic' ELSE 'Acute/Resolved' END AS label, count(*) AS records,
          count(DISTINCT patient) AS unique_patients, count(*) FILTER (WHERE stop IS NULL) AS active FROM c GROUP BY 1),
top AS (SELECT description AS label, count(*) AS records, count(DISTINCT patient) AS unique_patients,
          count(*) FILTER (WHERE stop IS NULL) AS active FROM c WHERE ch GROUP BY 1
        ORDER BY unique_patients DESC, label LIMIT 10)
SELECT 'category' AS part, label, records, unique_patients, active, 100.0 * records / sum(records) OVER () AS record_pct FROM cat
UNION ALL SELECT 'top_chronic', label, records, unique_patients, active, NULL FROM top
"""


def comorbidity_pairs(spark: SparkSession, source, min_patients: int = 20, k: int = 20) -> DataFrame:
    """Pairs of active conditions held by one patient, counted by patients.

    Rows are first reduced to distinct (patient, description), and descriptions
    held by fewer than ``min_patients`` patients are dropped (no pair containing
    them can reach the threshold). Pairs per patient are then bounded by the
    patient's distinct active descriptions, not by their row count.
    """
    t = open_tables(spark, source)
    d = t.conditions.where(_active() & F.col("description").isNotNull()).select("patient", "description").distinct()
    frequent = d.groupBy("description").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_patients).select("description")
    d = d.join(frequent, "description", "left_semi")
    a = d.select("patient", F.col("description").alias("condition_1"))
    b = d.select("patient", F.col("description").alias("condition_2"))
    pairs = a.join(b, "patient").where(F.col("condition_1") < F.col("condition_2"))
    agg = pairs.groupBy("condition_1", "condition_2").agg(F.count(F.lit(1)).alias("co_occurrence_count"))
    return top_k(agg.where(F.col("co_occurrence_count") >= min_patients), k,
                 F.desc("co_occurrence_count"), F.asc("condition_1"), F.asc("condition_2"))


COMORBIDITY_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT patient, description FROM conditions WHERE stop IS NULL AND description IS NOT NULL)
SELECT a.description AS condition_1, b.description AS condition_2, count(*) AS co_occurrence_count
FROM d a JOIN d b ON a.patient = b.patient AND a.description COLLATE "binary" < b.description COLLATE "binary"
GROUP BY 1, 2 HAVING count(*) >= 20 ORDER BY co_occurrence_count DESC, condition_1, condition_2 LIMIT 20
"""


def comorbidity_matrix(spark: SparkSession, source, k: int = 8) -> DataFrame:
    """Symmetric patient counts among the ``k`` most common chronic conditions.

    Each patient's set of top conditions is packed into a bit mask, and each cell
    is a conditional count over the masks, so no pairs are materialised.
    """
    t = open_tables(spark, source)
    d = t.conditions.where(F.coalesce(is_chronic(), F.lit(False))).select("patient", "description").distinct()
    top = d.groupBy("description").agg(F.count(F.lit(1)).alias("_n"))
    top = top_k(top, k, F.desc("_n"), F.asc("description"))
    top = top.withColumn("_i", (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("_n"), F.asc("description"))) - 1))
    masks = d.join(F.broadcast(top.select("description", "_i")), "description").groupBy("patient").agg(
        F.bit_or(F.expr("shiftleft(CAST(1 AS BIGINT), _i)")).alias("_m"))

    def has(i: int) -> F.Column:
        return F.col("_m").bitwiseAND(F.lit(1 << i)) != 0

    cells = [F.lit(0).cast("bigint") if i == j else F.count_if(has(i) & has(j)).cast("bigint")
             for i in range(k) for j in range(k)]
    counts = masks.agg(F.array(*cells).alias("_cells"))
    names = top.agg(F.collect_list(F.struct("_i", "description")).alias("_names"))
    row = names.crossJoin(counts)
    grid = row.select(F.explode("_names").alias("a"), "_names", "_cells").select(
        "a", F.explode("_names").alias("b"), "_cells")
    return grid.select(F.col("a.description").alias("condition_a"), F.col("b.description").alias("condition_b"),
                       F.element_at("_cells", F.col("a._i") * k + F.col("b._i") + 1).alias("patients"))


COMORBIDITY_MATRIX_SQL = f"""
WITH d AS (SELECT DISTINCT patient, description FROM conditions WHERE coalesce({_CHRONIC_SQL}, false)),
top AS (SELECT description FROM d GROUP BY 1 ORDER BY count(*) DESC, description LIMIT 8),
t AS (SELECT d.* FROM d JOIN top USING (description))
SELECT a.description AS condition_a, b.description AS condition_b,
       CASE WHEN a.description = b.description THEN 0 ELSE
         (SELECT count(*) FROM t x JOIN t y ON x.patient = y.patient WHERE x.description = a.description AND y.description = b.description) END AS patients
FROM top a, top b
"""


def condition_cohort(spark: SparkSession, source, keyword: str = "diabetes") -> DataFrame:
    """Per description containing ``keyword``: patients, mean age and mean lifetime money."""
    t = open_tables(spark, source)
    c = t.conditions.where(F.lower("description").contains(keyword.lower()))
    p = t.patients.select(F.col("id").alias("patient"), calendar_age("birthdate", F.lit(t.as_of)).alias("_age"),
                          "healthcare_expenses", "healthcare_coverage")
    rows = c.join(p, "patient", "inner")
    return rows.groupBy("description").agg(
        F.countDistinct("patient").alias("patients"), F.avg("_age").alias("avg_age"),
        dbl(F.avg("healthcare_expenses")).alias("avg_total_expenses"), dbl(F.avg("healthcare_coverage")).alias("avg_total_coverage"),
        dbl(F.avg(F.col("healthcare_expenses") - F.col("healthcare_coverage"))).alias("avg_out_of_pocket"))


CONDITION_COHORT_SQL = """
SELECT c.description, count(DISTINCT c.patient) AS patients,
       avg(date_sub('year', p.birthdate, DATE '2020-04-01')) AS avg_age,
       avg(p.healthcare_expenses)::DOUBLE AS avg_total_expenses, avg(p.healthcare_coverage)::DOUBLE AS avg_total_coverage,
       avg(p.healthcare_expenses - p.healthcare_coverage)::DOUBLE AS avg_out_of_pocket
FROM conditions c JOIN patients p ON p.id = c.patient WHERE lower(c.description) LIKE '%diabetes%' GROUP BY 1
"""


def risk_tiers(spark: SparkSession, source, min_chronic: int = 3, k: int = 25) -> DataFrame:
    """Patients with ``min_chronic`` or more active condition codes, with visits, cost and a tier."""
    t = open_tables(spark, source)
    c = t.conditions.where(_active()).groupBy("patient").agg(F.countDistinct("code").alias("chronic_conditions"))
    v = visits(t).groupBy("patient").agg(
        F.count(F.lit(1)).alias("total_encounters"), F.count_if(F.col("encounterclass") == "emergency").alias("ed_visits"),
        F.sum("total_claim_cost").alias("total_cost"))
    p = patients_with_age(t).select(F.col("id").alias("patient"), "patient_name", "gender", F.col("calendar_age").alias("age"))
    rows = c.where(F.col("chronic_conditions") >= min_chronic).join(v, "patient").join(p, "patient")
    cc, e = F.col("chronic_conditions"), F.col("ed_visits")
    tier = (F.when((cc >= 5) & (e >= 3), "CRITICAL").when((cc >= 3) | (e >= 2), "HIGH").when(cc >= 2, "MODERATE").otherwise("LOW"))
    rows = rows.withColumn("risk_tier", tier)
    return top_k(rows, k, F.desc("chronic_conditions"), F.desc_nulls_last("total_cost"), F.asc("patient")).select(
        "patient", "patient_name", "gender", "age", "chronic_conditions", "total_encounters", "ed_visits", "total_cost", "risk_tier")


RISK_TIERS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
c AS (SELECT patient, count(DISTINCT code) AS chronic_conditions FROM conditions WHERE stop IS NULL GROUP BY 1),
v AS (SELECT patient, count(*) AS total_encounters, count(*) FILTER (WHERE encounterclass = 'emergency') AS ed_visits,
        sum(total_claim_cost)::DECIMAL(22,2) AS total_cost FROM e GROUP BY 1)
SELECT c.patient, p.first || ' ' || p.last AS patient_name, p.gender,
       date_sub('year', p.birthdate, DATE '2020-04-01')::INTEGER AS age, chronic_conditions, total_encounters, ed_visits, total_cost,
       CASE WHEN chronic_conditions >= 5 AND ed_visits >= 3 THEN 'CRITICAL' WHEN chronic_conditions >= 3 OR ed_visits >= 2 THEN 'HIGH'
            WHEN chronic_conditions >= 2 THEN 'MODERATE' ELSE 'LOW' END AS risk_tier
FROM c JOIN v USING (patient) JOIN patients p ON p.id = c.patient WHERE chronic_conditions >= 3
ORDER BY chronic_conditions DESC, total_cost DESC NULLS LAST, c.patient LIMIT 25
"""


def onset_age(spark: SparkSession, source, descriptions=ONSET_DESCRIPTIONS) -> DataFrame:
    """Calendar age at diagnosis for the named conditions, over all their records."""
    t = open_tables(spark, source)
    c = t.conditions.where(F.col("description").isin(*descriptions))
    p = t.patients.select(F.col("id").alias("patient"), "birthdate")
    rows = c.join(p, "patient", "inner").withColumn("_age", calendar_age("birthdate", "start"))
    return rows.groupBy("description").agg(
        F.countDistinct("patient").alias("patients"), F.avg("_age").alias("avg_onset_age"),
        F.min("_age").alias("min_onset_age"), F.max("_age").alias("max_onset_age"))


ONSET_AGE_SQL = """
SELECT c.description, count(DISTINCT c.patient) AS patients, avg(date_sub('year', p.birthdate, c.start)) AS avg_onset_age,
       min(date_sub('year', p.birthdate, c.start))::INTEGER AS min_onset_age,
       max(date_sub('year', p.birthdate, c.start))::INTEGER AS max_onset_age
FROM conditions c JOIN patients p ON p.id = c.patient
WHERE c.description IN ('Hypertension', 'Prediabetes', 'Diabetes', 'Body mass index 30+ - obesity (finding)',
                        'Hyperlipidemia', 'Chronic sinusitis (disorder)', 'Anemia (disorder)')
GROUP BY 1
"""


def first_onset(spark: SparkSession, source, keywords=ONSET_KEYWORDS) -> DataFrame:
    """Box statistics of age at each patient's first diagnosis matching each keyword
    (keywords are case-insensitive patterns)."""
    t = open_tables(spark, source)
    c = t.conditions.select("patient", "start", "description")
    tagged = c.select("patient", "start", F.explode(F.array(*[
        F.when(F.col("description").rlike("(?i)" + k), F.lit(k)) for k in keywords])).alias("keyword")).where(
        F.col("keyword").isNotNull())
    first = tagged.groupBy("keyword", "patient").agg(F.min("start").alias("_first"))
    p = t.patients.select(F.col("id").alias("patient"), "birthdate")
    ages = first.join(p, "patient", "inner").select("keyword", day_age_fraction("birthdate", "_first").alias("age"))
    return box_stats(ages, "age", ["keyword"]).select("keyword", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi")


def _chronic_counts(t) -> DataFrame:
    d = t.conditions.where(F.coalesce(is_chronic(), F.lit(False))).select("patient", "description").distinct()
    return d.groupBy("patient").agg(F.count(F.lit(1)).alias("n"))


def multimorbidity(spark: SparkSession, source) -> DataFrame:
    """Distinct chronic conditions per patient who has any: distribution, mean by
    age group, and the share with three or more."""
    t = open_tables(spark, source)
    n = _chronic_counts(t)
    dist = n.groupBy(F.col("n").cast("string").alias("label")).agg(F.count(F.lit(1)).alias("patients")).select(
        F.lit("distribution").alias("part"), "label", "patients", F.lit(None).cast("double").alias("value"))
    p = patients_with_age(t).select(F.col("id").alias("patient"), "age_group")
    by_age = n.join(p, "patient").where(F.col("age_group").isNotNull()).groupBy(F.col("age_group").alias("label")).agg(
        F.count(F.lit(1)).alias("patients"), F.avg("n").alias("value")).select(
        F.lit("age_group").alias("part"), "label", "patients", "value")
    three = n.agg(F.count_if(F.col("n") >= 3).alias("patients"), F.count(F.lit(1)).alias("_all")).select(
        F.lit("three_or_more").alias("part"), F.lit(None).cast("string").alias("label"), "patients",
        pct("patients", "_all").alias("value"))
    return dist.unionByName(by_age).unionByName(three)


MULTIMORBIDITY_SQL = f"""
WITH d AS (SELECT DISTINCT patient, description FROM conditions WHERE coalesce({_CHRONIC_SQL}, false)),
n AS (SELECT patient, count(*) AS n FROM d GROUP BY 1),
p AS (SELECT id, trunc((coalesce(deathdate, DATE '2020-04-01') - birthdate) / 365.25) AS age FROM patients),
g AS (SELECT n.n, CASE WHEN age > 0 AND age <= 18 THEN '0-17' WHEN age > 18 AND age <= 35 THEN '18-34'
       WHEN age > 35 AND age <= 50 THEN '35-49' WHEN age > 50 AND age <= 65 THEN '50-64'
       WHEN age > 65 AND age <= 80 THEN '65-79' WHEN age > 80 AND age <= 120 THEN '80+' END AS ag FROM n JOIN p ON p.id = n.patient)
SELECT 'distribution' AS part, n::VARCHAR AS label, count(*) AS patients, NULL::DOUBLE AS value FROM n GROUP BY n
UNION ALL SELECT 'age_group', ag, count(*), avg(n) FROM g WHERE ag IS NOT NULL GROUP BY ag
UNION ALL SELECT 'three_or_more', NULL, count(*) FILTER (WHERE n >= 3), 100.0 * count(*) FILTER (WHERE n >= 3) / count(*) FROM n
"""


def chronic_cost_burden(spark: SparkSession, source) -> DataFrame:
    """Lifetime expenses and coverage ratio by number of chronic conditions, including none."""
    t = open_tables(spark, source)
    n = _chronic_counts(t).withColumnRenamed("patient", "id")
    rows = t.patients.join(n, "id", "left").withColumn("n_chronic", F.coalesce("n", F.lit(0)).cast("bigint"))
    agg = rows.groupBy("n_chronic").agg(
        F.count(F.lit(1)).alias("patients"), dbl(F.avg("healthcare_expenses")).alias("mean_expenses"),
        F.sum("healthcare_coverage").alias("_c"), F.sum("healthcare_expenses").alias("_e"))
    return agg.select("n_chronic", "patients", "mean_expenses", pct("_c", "_e").alias("coverage_ratio"))


CHRONIC_COST_BURDEN_SQL = f"""
WITH d AS (SELECT DISTINCT patient, description FROM conditions WHERE coalesce({_CHRONIC_SQL}, false)),
n AS (SELECT patient, count(*) AS n FROM d GROUP BY 1)
SELECT coalesce(n.n, 0) AS n_chronic, count(*) AS patients, avg(p.healthcare_expenses)::DOUBLE AS mean_expenses,
       100.0 * sum(p.healthcare_coverage)::DOUBLE / nullif(sum(p.healthcare_expenses)::DOUBLE, 0) AS coverage_ratio
FROM patients p LEFT JOIN n ON n.patient = p.id GROUP BY 1
"""
