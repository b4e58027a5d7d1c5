"""Cost and payers: claim totals, payer performance, uninsured care, cost
concentration, out-of-pocket burden per patient, and the financial marts.

Cost is a visit's ``total_claim_cost``; out-of-pocket (oop()) is cost minus
``payer_coverage`` where both are known. The payer table is a fixed, tiny
dimension (one row per insurer), so it is broadcast to the visits.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.bands import AGE_GROUP_LABELS
from carelens.functions.dates import hours_between
from carelens.operators.ranks import join_groups, percentiles, running_totals, value_counts
from carelens.operators.stats import box_stats, histogram, mann_whitney, moments, pearson, spearman
from carelens.plans.common import (
    complete_grid, dbl, materialize, one_row_array, patients_with_age, pct, ratio, top_k, visits,
)
from carelens.sources.tables import open_tables

def oop():
    """Cost minus coverage where both are known."""
    return F.when(F.col("total_claim_cost").isNotNull() & F.col("payer_coverage").isNotNull(),
                  F.col("total_claim_cost") - F.col("payer_coverage"))


def _payers(t) -> DataFrame:
    """The insurer dimension (one row per payer; fixed and small, safe to broadcast)."""
    return F.broadcast(t.payers.select(F.col("id").alias("payer"), F.col("name").alias("payer_name"),
                                       "amount_covered"))


def matched_visits(t) -> DataFrame:
    """Visits whose payer is a known insurer, with the payer's name."""
    return visits(t).join(_payers(t), "payer", "inner")


def financial_totals(spark: SparkSession, source) -> DataFrame:
    """One row: visits, billed, covered, patient liability and median claim."""
    t = open_tables(spark, source)
    v = visits(t)
    tot = v.agg(F.count(F.lit(1)).alias("encounters"), F.sum("total_claim_cost").alias("total_billed"),
                F.sum("payer_coverage").alias("total_covered"))
    med = percentiles(v, "total_claim_cost", {"median_cost": 0.5})
    return tot.join(med, F.lit(True), "left").select(
        "encounters", "total_billed", "total_covered",
        (F.col("total_billed") - F.col("total_covered")).alias("patient_liability"), "median_cost")


FINANCIAL_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT count(*) AS encounters, sum(total_claim_cost)::DECIMAL(22,2) AS total_billed,
       sum(payer_coverage)::DECIMAL(22,2) AS total_covered,
       (sum(total_claim_cost) - sum(payer_coverage))::DECIMAL(23,2) AS patient_liability,
       quantile_cont(total_claim_cost::DOUBLE, 0.5) AS median_cost
FROM e
"""


def payer_performance(spark: SparkSession, source) -> DataFrame:
    """Per payer name: patients, visits, billed, covered, liability and ratios."""
    t = open_tables(spark, source)
    agg = matched_visits(t).groupBy("payer_name").agg(
        F.countDistinct("patient").alias("unique_patients"), F.count(F.lit(1)).alias("total_encounters"),
        F.sum("total_claim_cost").alias("_b"), F.sum("payer_coverage").alias("_c"),
        dbl(F.avg("total_claim_cost")).alias("avg_cost"))
    return agg.select(
        "payer_name", "unique_patients", "total_encounters", dbl("_b").alias("total_billed"),
        dbl("_c").alias("amount_covered"), dbl(F.col("_b") - F.col("_c")).alias("patient_liability"),
        pct("_c", "_b").alias("coverage_ratio_pct"), ratio("_b", "unique_patients").alias("cost_per_patient"),
        "avg_cost")


PAYER_PERFORMANCE_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT p.name AS payer_name, count(DISTINCT e.patient) AS unique_patients, count(*) AS total_encounters,
       sum(total_claim_cost)::DOUBLE AS total_billed, sum(payer_coverage)::DOUBLE AS amount_covered,
       (sum(total_claim_cost) - sum(payer_coverage))::DOUBLE AS patient_liability,
       100.0 * sum(payer_coverage) / nullif(sum(total_claim_cost), 0) AS coverage_ratio_pct,
       sum(total_claim_cost)::DOUBLE / nullif(count(DISTINCT e.patient), 0) AS cost_per_patient,
       avg(total_claim_cost)::DOUBLE AS avg_cost
FROM e JOIN payers p ON p.id = e.payer GROUP BY p.name
"""


def payer_performance_detail(spark: SparkSession, source) -> DataFrame:
    """Per payer name: visits, patients, billed and covered totals, mean and median
    cost, mean oop(), emergency and inpatient visits, and rates (unrounded)."""
    t = open_tables(spark, source)
    mv = matched_visits(t)
    agg = mv.groupBy(F.col("payer_name").alias("name")).agg(
        F.count(F.lit(1)).alias("encounters"), F.countDistinct("patient").alias("unique_patients"),
        F.sum("total_claim_cost").alias("_b"), F.sum("payer_coverage").alias("_c"),
        dbl(F.avg("total_claim_cost")).alias("avg_cost"), dbl(F.avg(oop())).alias("avg_oop"),
        F.count_if(F.col("encounterclass") == "emergency").alias("ed_visits"),
        F.count_if(F.col("encounterclass") == "inpatient").alias("inpatient"))
    med = percentiles(mv.withColumnRenamed("payer_name", "name"), "total_claim_cost", {"median_cost": 0.5}, ["name"])
    return agg.join(med, "name", "left").select(
        "name", "encounters", "unique_patients", dbl("_b").alias("total_billed"), dbl("_c").alias("total_covered"),
        "avg_cost", "median_cost", "avg_oop", "ed_visits", "inpatient", pct("_c", "_b").alias("coverage_rate"),
        pct("ed_visits", "encounters").alias("ed_rate"), ratio("_b", "unique_patients").alias("cost_per_patient"))


PAYER_PERFORMANCE_DETAIL_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT p.name, count(*) AS encounters, count(DISTINCT e.patient) AS unique_patients,
       sum(total_claim_cost)::DOUBLE AS total_billed, sum(payer_coverage)::DOUBLE AS total_covered,
       avg(total_claim_cost)::DOUBLE AS avg_cost, quantile_cont(total_claim_cost::DOUBLE, 0.5) AS median_cost,
       avg(total_claim_cost - payer_coverage)::DOUBLE AS avg_oop,
       count(*) FILTER (WHERE encounterclass = 'emergency') AS ed_visits,
       count(*) FILTER (WHERE encounterclass = 'inpatient') AS inpatient,
       100.0 * sum(payer_coverage) / nullif(sum(total_claim_cost), 0) AS coverage_rate,
       100.0 * count(*) FILTER (WHERE encounterclass = 'emergency') / count(*) AS ed_rate,
       sum(total_claim_cost)::DOUBLE / count(DISTINCT e.patient) AS cost_per_patient
FROM e JOIN payers p ON p.id = e.payer GROUP BY p.name
"""


def uninsured_cost(spark: SparkSession, source) -> DataFrame:
    """Visits under payers that cover nothing or are named as no insurance."""
    t = open_tables(spark, source)
    sel = t.payers.where(F.lower("name").contains("no insurance") | (F.col("amount_covered") == 0)).select(
        F.col("id").alias("payer"), F.col("name").alias("payer_name"))
    v = visits(t).join(F.broadcast(sel), "payer", "inner")
    agg = v.groupBy("payer_name").agg(
        F.countDistinct("patient").alias("patients"), F.count(F.lit(1)).alias("encounters"),
        F.sum("total_claim_cost").alias("_b"), F.sum("payer_coverage").alias("_c"))
    return agg.select("payer_name", "patients", "encounters", dbl("_b").alias("total_billed"),
                      dbl("_c").alias("covered"), dbl(F.col("_b") - F.col("_c")).alias("uncovered_cost"))


UNINSURED_COST_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
s AS (SELECT id, name FROM payers WHERE lower(name) LIKE '%no insurance%' OR amount_covered = 0)
SELECT s.name AS payer_name, count(DISTINCT patient) AS patients, count(*) AS encounters,
       sum(total_claim_cost)::DOUBLE AS total_billed, sum(payer_coverage)::DOUBLE AS covered,
       (sum(total_claim_cost) - sum(payer_coverage))::DOUBLE AS uncovered_cost
FROM e JOIN s ON s.id = e.payer GROUP BY s.name
"""


def uninsured_vs_insured(spark: SparkSession, source) -> DataFrame:
    """Uninsured (payer NO_INSURANCE) against insured visits, with a Mann-Whitney
    test on claim cost, uninsured first."""
    t = open_tables(spark, source)
    mv = matched_visits(t).withColumn(
        "group", F.when(F.col("payer_name") == "NO_INSURANCE", "uninsured").otherwise("insured"))
    agg = mv.groupBy("group").agg(F.count(F.lit(1)).alias("visits"), F.countDistinct("patient").alias("patients"))
    agg = agg.withColumn("pct_visits", pct(F.col("visits"), F.sum("visits").over(Window.partitionBy(F.lit(0)))))
    q = percentiles(mv, "total_claim_cost", {"cost_q1": 0.25, "cost_median": 0.5, "cost_q3": 0.75}, ["group"])
    mw = mann_whitney(mv, "total_claim_cost", "group", "uninsured", "insured").select(
        F.col("statistic").alias("mw_u"), F.col("p_value").alias("mw_p"))
    return agg.join(q, "group", "left").crossJoin(mw).select(
        "group", "visits", "pct_visits", "patients", "cost_q1", "cost_median", "cost_q3", "mw_u", "mw_p")


def cost_by_class(spark: SparkSession, source) -> DataFrame:
    """Per class: visits, total, mean, median and maximum cost, covered and oop() totals."""
    t = open_tables(spark, source)
    v = visits(t)
    agg = v.groupBy("encounterclass").agg(
        F.count(F.lit(1)).alias("encounters"), dbl(F.sum("total_claim_cost")).alias("total_cost"),
        dbl(F.avg("total_claim_cost")).alias("avg_cost"), dbl(F.max("total_claim_cost")).alias("max_cost"),
        dbl(F.sum("payer_coverage")).alias("total_covered"), dbl(F.sum(oop())).alias("total_out_of_pocket"))
    med = percentiles(v, "total_claim_cost", {"median_cost": 0.5}, ["encounterclass"])
    return join_groups(agg, med, ["encounterclass"], "left").select(
        "encounterclass", "encounters", "total_cost", "avg_cost", "median_cost", "max_cost", "total_covered",
        "total_out_of_pocket")


COST_BY_CLASS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT encounterclass, count(*) AS encounters, sum(total_claim_cost)::DOUBLE AS total_cost,
       avg(total_claim_cost)::DOUBLE AS avg_cost, quantile_cont(total_claim_cost::DOUBLE, 0.5) AS median_cost,
       max(total_claim_cost)::DOUBLE AS max_cost, sum(payer_coverage)::DOUBLE AS total_covered,
       sum(total_claim_cost - payer_coverage)::DOUBLE AS total_out_of_pocket
FROM e GROUP BY 1
"""


def cost_concentration(spark: SparkSession, source) -> DataFrame:
    """Moments of claim cost, the shares of the costliest 5% and 20% of claims, and
    the share of claims after the cheapest-first running sum reaches 80% of cost."""
    t = open_tables(spark, source)
    v = visits(t).where(F.col("total_claim_cost").isNotNull()).select(F.col("total_claim_cost").alias("x"))
    m = moments(v, "x")
    desc = running_totals(value_counts(v.withColumn("_neg", -F.col("x")), "_neg", (), {"xs": F.col("x")}),
                          "_neg", (), ("cnt", "xs"))

    def top_share(frac: float, name: str):
        k = F.floor(F.lit(frac) * F.col("cnt_total"))
        inside = (F.col("cnt_before") < k) & (k <= F.col("cnt_before") + F.col("cnt"))
        part = F.col("xs_before") + (k - F.col("cnt_before")) * (-F.col("_neg"))
        return F.coalesce(F.max(F.when(inside, part)), F.lit(0)).alias(name)

    tops = desc.agg(top_share(0.05, "_t5"), top_share(0.20, "_t20"))
    asc = running_totals(value_counts(v, "x", (), {"xs": F.col("x")}), "x", (), ("cnt", "xs"))
    target = F.col("xs_total") * F.lit(0.8)
    need = F.when(F.col("x") > 0, F.greatest(F.lit(1), F.ceil((target - F.col("xs_before")) / F.col("x")))).otherwise(F.lit(1))
    reach = asc.where(F.col("xs_before") + F.col("cnt") * F.col("x") >= target).agg(
        F.min(F.col("cnt_before") + need).alias("_k"), F.max("cnt_total").alias("_n"),
        F.max("xs_total").alias("_s"))
    s = v.agg(F.sum("x").alias("_sum"), F.count(F.lit(1)).alias("_cnt"))
    row = m.crossJoin(tops).crossJoin(s).join(reach, F.lit(True), "left")
    metrics = [
        ("count", F.col("n").cast("double")), ("mean", F.col("mean")), ("std", F.col("std")),
        ("skewness", F.col("skewness")), ("kurtosis", F.col("kurtosis")),
        ("top_5pct_share", pct(F.col("_t5"), F.col("_sum"))), ("top_20pct_share", pct(F.col("_t20"), F.col("_sum"))),
        ("pct_rows_after_target", pct(F.col("_cnt") - F.col("_k"), F.col("_cnt"))),
    ]
    return row.select(F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), c.cast("double").alias("value"))
                                          for k, c in metrics])).alias("_m")).select("_m.metric", "_m.value")


COST_CONCENTRATION_SQL = """
WITH x AS (SELECT total_claim_cost AS x FROM (SELECT DISTINCT * FROM encounters) WHERE total_claim_cost IS NOT NULL),
d AS (SELECT x, row_number() OVER (ORDER BY x DESC) AS rd, row_number() OVER (ORDER BY x) AS ra,
             sum(x) OVER (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM x),
t AS (SELECT count(*) AS n, sum(x) AS s FROM x),
k AS (SELECT min(ra) AS k FROM d, t WHERE run >= 0.8 * t.s)
SELECT * FROM (VALUES
  ('count', (SELECT n FROM t)::DOUBLE),
  ('mean', (SELECT avg(x)::DOUBLE FROM x)),
  ('std', (SELECT stddev_samp(x::DOUBLE) FROM x)),
  ('skewness', (SELECT skewness(x::DOUBLE) FROM x)),
  ('kurtosis', (SELECT kurtosis(x::DOUBLE) FROM x)),
  ('top_5pct_share', (SELECT 100.0 * coalesce(sum(x) FILTER (WHERE rd <= floor(0.05 * t.n)), 0) / t.s FROM d, t GROUP BY t.s)),
  ('top_20pct_share', (SELECT 100.0 * coalesce(sum(x) FILTER (WHERE rd <= floor(0.20 * t.n)), 0) / t.s FROM d, t GROUP BY t.s)),
  ('pct_rows_after_target', (SELECT 100.0 * (t.n - k.k) / t.n FROM t, k))
) v(metric, value)
"""


def concentration_curve(spark: SparkSession, source) -> DataFrame:
    """The share of all claim cost that the cheapest claims hold, at every whole percent of claims.

    Running totals over the distinct costs tell which points fall into each cost, so no
    claim is ranked by itself and every point is exact.
    """
    claims = open_tables(spark, source).encounters.select("id", F.col("total_claim_cost").alias("x")).distinct()
    totals = running_totals(value_counts(claims, "x", (), {"xs": F.col("x")}), "x", (), ("cnt", "xs"))
    low, high = F.expr("100 * cnt_before div cnt_total + 1"), F.expr("100 * (cnt_before + cnt) div cnt_total")
    points = totals.where(low <= high).withColumn("pct_claims", F.explode(F.sequence(low, high)))
    points = points.withColumn("claims", F.expr("(pct_claims * cnt_total + 99) div 100"))
    cost = (F.col("xs_before") + (F.col("claims") - F.col("cnt_before")) * F.col("x")).cast("decimal(22,2)")
    return points.select(F.col("pct_claims").cast("int").alias("pct_claims"), "claims", cost.alias("cost"), pct(cost, "xs_total").alias("pct_cost"))


CONCENTRATION_CURVE_SQL = """
WITH x AS (SELECT total_claim_cost AS x, row_number() OVER (ORDER BY total_claim_cost) AS k, count(*) OVER () AS n,
                  sum(total_claim_cost) OVER (ORDER BY total_claim_cost ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cost
           FROM (SELECT DISTINCT id, total_claim_cost FROM encounters) WHERE total_claim_cost IS NOT NULL)
SELECT p::INTEGER AS pct_claims, k AS claims, cost, 100.0 * cost / nullif((SELECT sum(x) FROM x), 0) AS pct_cost
FROM range(1, 101) r(p) JOIN x ON k = (p * n + 99) // 100
"""


def cost_growth(spark: SparkSession, source) -> DataFrame:
    """Per start year: visits, total and mean cost, and growth on the previous row."""
    t = open_tables(spark, source)
    agg = visits(t).groupBy(F.year("start").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("encounters"), F.sum("total_claim_cost").alias("_t"),
        dbl(F.avg("total_claim_cost")).alias("avg_cost"))
    prev = F.lag("_t").over(Window.partitionBy(F.lit(0)).orderBy("year"))
    return agg.select("year", "encounters", dbl("_t").alias("total_cost"), "avg_cost",
                      F.when(prev != 0, pct(F.col("_t") - prev, prev)).alias("yoy_growth_pct"))


COST_GROWTH_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
y AS (SELECT year(start)::INTEGER AS year, count(*) AS encounters, sum(total_claim_cost) AS t,
        avg(total_claim_cost)::DOUBLE AS avg_cost FROM e GROUP BY 1)
SELECT year, encounters, t::DOUBLE AS total_cost, avg_cost,
       100.0 * (t - lag(t) OVER (ORDER BY year)) / nullif(lag(t) OVER (ORDER BY year), 0) AS yoy_growth_pct
FROM y
"""


def financial_yearly_trends(spark: SparkSession, source) -> DataFrame:
    """Per start year over visits with a known payer: totals, mean and median cost,
    patients, cost per patient, coverage rate and change on the previous year."""
    t = open_tables(spark, source)
    ids = F.broadcast(t.payers.select(F.col("id").alias("payer")))
    v = visits(t).join(ids, "payer", "left_semi").withColumn("year", F.year("start").cast("int"))
    agg = v.groupBy("year").agg(
        F.sum("total_claim_cost").alias("_t"), dbl(F.avg("total_claim_cost")).alias("avg_cost"),
        F.sum("payer_coverage").alias("_c"), dbl(F.sum(oop())).alias("total_oop"),
        F.count(F.lit(1)).alias("encounters"), F.countDistinct("patient").alias("unique_patients"))
    med = percentiles(v, "total_claim_cost", {"median_cost": 0.5}, ["year"])
    prev = F.lag("_t").over(Window.partitionBy(F.lit(0)).orderBy("year"))
    return agg.join(med, "year", "left").select(
        "year", dbl("_t").alias("total_cost"), "avg_cost", "median_cost", dbl("_c").alias("total_covered"),
        "total_oop", "encounters", "unique_patients", ratio("_t", "unique_patients").alias("cost_per_patient"),
        pct("_c", "_t").alias("coverage_rate"),
        F.when(prev != 0, (ratio(F.col("_t"), prev) - 1) * 100.0).alias("yoy_change"))


FINANCIAL_YEARLY_TRENDS_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters WHERE payer IN (SELECT id FROM payers)),
y AS (SELECT year(start)::INTEGER AS year, sum(total_claim_cost) AS t, avg(total_claim_cost)::DOUBLE AS avg_cost,
        quantile_cont(total_claim_cost::DOUBLE, 0.5) AS median_cost, sum(payer_coverage)::DOUBLE AS total_covered,
        sum(total_claim_cost - payer_coverage)::DOUBLE AS total_oop, count(*) AS encounters,
        count(DISTINCT patient) AS unique_patients FROM e GROUP BY 1)
SELECT year, t::DOUBLE AS total_cost, avg_cost, median_cost, total_covered, total_oop, encounters, unique_patients,
       t::DOUBLE / unique_patients AS cost_per_patient, 100.0 * total_covered / nullif(t, 0) AS coverage_rate,
       100.0 * (t::DOUBLE / nullif(lag(t) OVER (ORDER BY year), 0) - 1) AS yoy_change
FROM y
"""


def patient_financial_summary(spark: SparkSession, source) -> DataFrame:
    """Per patient with a visit and a patient record: billed, covered and oop()
    totals, visit counts, demographics, oop() share and a catastrophic flag (oop() at
    or above the 95th percentile over all rows)."""
    t = open_tables(spark, source)
    per = visits(t).groupBy("patient").agg(
        F.coalesce(dbl(F.sum("total_claim_cost")), F.lit(0.0)).alias("total_billed"),
        F.coalesce(dbl(F.sum("payer_coverage")), F.lit(0.0)).alias("total_covered"),
        F.coalesce(dbl(F.sum(oop())), F.lit(0.0)).alias("total_oop"),
        F.count(F.lit(1)).alias("encounter_count"),
        F.count_if(F.col("encounterclass") == "emergency").alias("ed_visits"),
        F.count_if(F.col("encounterclass") == "inpatient").alias("inpatient_visits"))
    p = patients_with_age(t).select(F.col("id").alias("patient"), "age", "age_group", "gender", "race",
                                    dbl("healthcare_expenses").alias("healthcare_expenses"),
                                    dbl("healthcare_coverage").alias("healthcare_coverage"))
    rows = per.join(p, "patient", "inner")
    raw_pct = F.try_divide(F.col("total_oop") * 100.0, F.col("total_billed"))
    oop_pct = F.when(F.col("total_billed") == 0, F.lit(None)).when(raw_pct < 0, 0.0).when(raw_pct > 100, 100.0).otherwise(raw_pct)
    rows = rows.withColumn("oop_pct", oop_pct)
    p95 = percentiles(rows, "total_oop", {"_p95": 0.95})
    return rows.crossJoin(F.broadcast(p95)).select(
        "patient", "total_billed", "total_covered", "total_oop", "encounter_count", "ed_visits", "inpatient_visits",
        "age", "age_group", "gender", "race", "healthcare_expenses", "healthcare_coverage", "oop_pct",
        (F.col("total_oop") >= F.col("_p95")).alias("is_catastrophic"))


PATIENT_FINANCIAL_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
per AS (SELECT patient, coalesce(sum(total_claim_cost), 0)::DOUBLE AS total_billed,
          coalesce(sum(payer_coverage), 0)::DOUBLE AS total_covered,
          coalesce(sum(total_claim_cost - payer_coverage), 0)::DOUBLE AS total_oop, count(*) AS encounter_count,
          count(*) FILTER (WHERE encounterclass = 'emergency') AS ed_visits,
          count(*) FILTER (WHERE encounterclass = 'inpatient') AS inpatient_visits FROM e GROUP BY patient),
j AS (SELECT per.*, trunc((coalesce(p.deathdate, DATE '2020-04-01') - p.birthdate) / 365.25)::INTEGER AS age,
        p.gender, p.race, p.healthcare_expenses::DOUBLE AS healthcare_expenses,
        p.healthcare_coverage::DOUBLE AS healthcare_coverage FROM per JOIN patients p ON p.id = per.patient),
q AS (SELECT quantile_cont(total_oop, 0.95) AS p95 FROM j)
SELECT patient, total_billed, total_covered, total_oop, encounter_count, ed_visits, inpatient_visits, age,
  CASE WHEN age > 0 AND age <= 18 THEN '0-17' WHEN age > 18 AND age <= 35 THEN '18-34'
       WHEN age > 35 AND age <= 50 THEN '35-49' WHEN age > 50 AND age <= 65 THEN '50-64'
       WHEN age > 65 AND age <= 80 THEN '65-79' WHEN age > 80 AND age <= 120 THEN '80+' END AS age_group,
  gender, race, healthcare_expenses, healthcare_coverage,
  CASE WHEN total_billed = 0 THEN NULL ELSE least(100, greatest(0, 100.0 * total_oop / total_billed)) END AS oop_pct,
  total_oop >= q.p95 AS is_catastrophic
FROM j, q
"""


def oop_burden(spark: SparkSession, source) -> DataFrame:
    """oop() per patient: median, 90th percentile and median share overall, and mean
    and median by age group."""
    pfs = materialize(patient_financial_summary(spark, source))
    allq = percentiles(pfs, "total_oop", {"median_oop": 0.5, "p90_oop": 0.9}).crossJoin(
        percentiles(pfs, "oop_pct", {"median_oop_pct": 0.5}))
    overall = pfs.agg(F.count(F.lit(1)).alias("patients"), F.avg("total_oop").alias("mean_oop")).crossJoin(allq).select(
        F.lit("all").alias("group"), "patients", "mean_oop", "median_oop", "p90_oop", "median_oop_pct")
    g = pfs.where(F.col("age_group").isNotNull())
    per = g.groupBy("age_group").agg(F.count(F.lit(1)).alias("patients"), F.avg("total_oop").alias("mean_oop")).join(
        percentiles(g, "total_oop", {"median_oop": 0.5}, ["age_group"]), "age_group")
    return overall.unionByName(per.select(
        F.col("age_group").alias("group"), "patients", "mean_oop", "median_oop",
        F.lit(None).cast("double").alias("p90_oop"), F.lit(None).cast("double").alias("median_oop_pct")))


def catastrophic_profile(spark: SparkSession, source) -> DataFrame:
    """Patients at or above the 95th percentile of oop() against all patients with a visit."""
    pfs = materialize(patient_financial_summary(spark, source))
    p95 = percentiles(pfs, "total_oop", {"threshold": 0.95})
    cat = pfs.where("is_catastrophic")
    head = pfs.agg(F.count(F.lit(1)).alias("_all")).crossJoin(
        cat.agg(F.count(F.lit(1)).alias("catastrophic_total"), F.avg("age").alias("mean_age"),
                F.avg("encounter_count").alias("mean_visits"))).crossJoin(p95)
    g = pfs.where(F.col("age_group").isNotNull()).groupBy("age_group").agg(
        F.count_if("is_catastrophic").alias("catastrophic_patients"), F.count(F.lit(1)).alias("all_patients"))
    tot = Window.partitionBy(F.lit(0))
    g = g.withColumn("pct_of_catastrophic", pct(F.col("catastrophic_patients"), F.sum("catastrophic_patients").over(tot)))
    g = g.withColumn("pct_of_all", pct(F.col("all_patients"), F.sum("all_patients").over(tot)))
    return g.crossJoin(head).select(
        "age_group", "catastrophic_patients", "pct_of_catastrophic", "all_patients", "pct_of_all", "threshold",
        "catastrophic_total", pct("catastrophic_total", "_all").alias("share_pct"), "mean_age", "mean_visits")


def encounter_child_counts(spark: SparkSession, source) -> DataFrame:
    """For every visit id: diagnosis, procedure and prescription rows naming it."""
    t = open_tables(spark, source)
    ids = t.encounters.select("id").distinct()

    def per(df, name):
        return df.groupBy(F.col("encounter").alias("id")).agg(F.count(F.lit(1)).alias(name))

    out = (ids.join(per(t.conditions, "condition_count"), "id", "left")
           .join(per(t.procedures, "procedure_count"), "id", "left")
           .join(per(t.medications, "medication_count"), "id", "left"))
    return out.select("id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ("condition_count", "procedure_count", "medication_count")])


ENCOUNTER_CHILD_COUNTS_SQL = """
WITH i AS (SELECT DISTINCT id FROM encounters),
c AS (SELECT encounter, count(*) AS n FROM conditions GROUP BY 1),
p AS (SELECT encounter, count(*) AS n FROM procedures GROUP BY 1),
m AS (SELECT encounter, count(*) AS n FROM medications GROUP BY 1)
SELECT i.id, coalesce(c.n, 0) AS condition_count, coalesce(p.n, 0) AS procedure_count, coalesce(m.n, 0) AS medication_count
FROM i LEFT JOIN c ON c.encounter = i.id LEFT JOIN p ON p.encounter = i.id LEFT JOIN m ON m.encounter = i.id
"""


def cost_drivers(spark: SparkSession, source) -> DataFrame:
    """Pearson correlations among visit cost, patient age, visit duration and child
    counts, with Spearman rho and p for the pairs that contain cost."""
    t = open_tables(spark, source)
    kids = encounter_child_counts(spark, t).withColumnRenamed("condition_count", "n_conditions") \
        .withColumnRenamed("procedure_count", "n_procedures").withColumnRenamed("medication_count", "n_medications")
    p = patients_with_age(t).select(F.col("id").alias("patient"), "age")
    v = visits(t).select("id", "patient", dbl("total_claim_cost").alias("cost"),
                         hours_between("start", "stop").alias("duration_hrs"))
    names = sorted(["cost", "age", "duration_hrs", "n_conditions", "n_procedures", "n_medications"])
    rows = materialize(v.join(p, "patient", "left").join(kids, "id", "left").select(*names))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs = []
    for a, b in pairs:
        x, y = F.col(a).cast("double"), F.col(b).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"{a}|{b}|xy"), F.regr_sxx(y, x).alias(f"{a}|{b}|xx"),
                 F.regr_syy(y, x).alias(f"{a}|{b}|yy")]
    agg = rows.agg(*aggs)
    pearson_rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"),
                 F.when((F.col(f"`{a}|{b}|xx`") > 0) & (F.col(f"`{a}|{b}|yy`") > 0),
                        F.col(f"`{a}|{b}|xy`") / F.sqrt(F.col(f"`{a}|{b}|xx`") * F.col(f"`{a}|{b}|yy`"))).alias("pearson_r"))
        for a, b in pairs])).alias("_p")).select("_p.*")
    cost_pairs = [(a, b) for a, b in pairs if "cost" in (a, b)]
    long = rows.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("var_x"), F.lit(b).alias("var_y"), F.col(a).cast("double").alias("_a"),
                 F.col(b).cast("double").alias("_b")) for a, b in cost_pairs])).alias("_p")).select("_p.*")
    sp = spearman(long, "_a", "_b", ["var_x", "var_y"]).select(
        "var_x", "var_y", F.col("rho").alias("spearman_rho"), F.col("p_value").alias("spearman_p"))
    return pearson_rows.join(sp, ["var_x", "var_y"], "left")


def cost_by_class_age(spark: SparkSession, source) -> DataFrame:
    """Mean visit cost for every class and age group; empty cells stay NULL."""
    t = open_tables(spark, source)
    p = patients_with_age(t).select(F.col("id").alias("patient"), "age_group")
    # Summed per patient first, so the join sees one row per patient and class, however many visits.
    v = t.encounters.select("id", "patient", "encounterclass", "total_claim_cost").distinct().groupBy("patient", "encounterclass").agg(
        F.count(F.lit(1)).alias("n"), F.count("total_claim_cost").alias("known"), F.sum("total_claim_cost").alias("cost"))
    cells = v.join(p.where(F.col("age_group").isNotNull()), "patient").groupBy("encounterclass", "age_group").agg(
        F.sum("n").alias("visits"), ratio(F.sum("cost"), F.sum("known")).alias("avg_cost"))
    labels = spark.createDataFrame([(list(AGE_GROUP_LABELS),)], "_vals array<string>")
    grid = complete_grid(cells, ["encounterclass"], labels, "age_group")
    return join_groups(grid, cells, ["encounterclass", "age_group"], "left").select(
        "encounterclass", "age_group", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"), "avg_cost")


COST_BY_CLASS_AGE_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
p AS (SELECT id, trunc((coalesce(deathdate, DATE '2020-04-01') - birthdate) / 365.25) AS age FROM patients),
j AS (SELECT e.encounterclass, e.total_claim_cost,
        CASE WHEN age > 0 AND age <= 18 THEN '0-17' WHEN age > 18 AND age <= 35 THEN '18-34'
             WHEN age > 35 AND age <= 50 THEN '35-49' WHEN age > 50 AND age <= 65 THEN '50-64'
             WHEN age > 65 AND age <= 80 THEN '65-79' WHEN age > 80 AND age <= 120 THEN '80+' END AS age_group
      FROM e JOIN p ON p.id = e.patient),
k AS (SELECT * FROM j WHERE age_group IS NOT NULL),
g AS (SELECT c.encounterclass, l.age_group FROM (SELECT DISTINCT encounterclass FROM k) c,
        (VALUES ('0-17'), ('18-34'), ('35-49'), ('50-64'), ('65-79'), ('80+')) l(age_group))
SELECT g.encounterclass, g.age_group, count(k.age_group) AS visits, avg(k.total_claim_cost)::DOUBLE AS avg_cost
FROM g LEFT JOIN k ON k.encounterclass IS NOT DISTINCT FROM g.encounterclass AND k.age_group = g.age_group GROUP BY 1, 2
"""


def payer_revenue_share(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Billed amount and share for the ``k`` largest payers, plus one 'Other' row."""
    detail = payer_performance_detail(spark, source).select(F.col("name").alias("payer_name"), "total_billed")
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc("total_billed"), F.asc("payer_name"))
    ranked = detail.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_all", F.sum("total_billed").over(Window.partitionBy(F.lit(0))))
    top = ranked.where(F.col("_rn") <= k).select("payer_name", "total_billed", "_all")
    rest = ranked.agg(F.coalesce(F.sum(F.when(F.col("_rn") > k, F.col("total_billed"))), F.lit(0.0)).alias("total_billed"),
                      F.max("_all").alias("_all")).select(F.lit("Other").alias("payer_name"), "total_billed", "_all")
    return top.unionByName(rest).select("payer_name", "total_billed", pct("total_billed", "_all").alias("share_pct"))


PAYER_REVENUE_SHARE_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
d AS (SELECT p.name AS payer_name, sum(total_claim_cost)::DOUBLE AS total_billed FROM e JOIN payers p ON p.id = e.payer GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY total_billed DESC, payer_name) AS rn, sum(total_billed) OVER () AS s FROM d)
SELECT payer_name, total_billed, 100.0 * total_billed / s AS share_pct FROM r WHERE rn <= 5
UNION ALL
SELECT 'Other', coalesce(sum(total_billed) FILTER (WHERE rn > 5), 0), 100.0 * coalesce(sum(total_billed) FILTER (WHERE rn > 5), 0) / max(s) FROM r
"""


def payer_mix_by_year(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """Yearly cost share of the ``k`` payers with the most billed cost overall."""
    t = open_tables(spark, source)
    mv = matched_visits(t).withColumn("year", F.year("start").cast("int"))
    cells = mv.groupBy("year", "payer_name").agg(F.sum("total_claim_cost").alias("_c"))
    overall = cells.groupBy("payer_name").agg(F.sum("_c").alias("_t"))
    w = Window.partitionBy(F.lit(0)).orderBy(F.desc_nulls_last("_t"), F.asc("payer_name"))
    top = overall.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    years = cells.groupBy("year").agg(F.sum("_c").alias("_y"))
    grid = complete_grid(years, ["year"], top.agg(F.collect_list("payer_name").alias("_vals")), "payer_name")
    full = grid.join(cells, ["year", "payer_name"], "left").join(years, "year")
    return full.select("year", "payer_name", F.coalesce(pct(F.col("_c"), F.col("_y")), F.lit(0.0)).alias("share_pct"))


PAYER_MIX_BY_YEAR_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters),
m AS (SELECT year(e.start)::INTEGER AS year, p.name AS payer_name, e.total_claim_cost FROM e JOIN payers p ON p.id = e.payer),
top AS (SELECT payer_name FROM m GROUP BY 1 ORDER BY sum(total_claim_cost) DESC NULLS LAST, payer_name LIMIT 5),
y AS (SELECT year, sum(total_claim_cost) AS s FROM m GROUP BY 1),
c AS (SELECT year, payer_name, sum(total_claim_cost) AS s FROM m GROUP BY 1, 2)
SELECT y.year, top.payer_name, coalesce(100.0 * c.s / nullif(y.s, 0), 0) AS share_pct
FROM y CROSS JOIN top LEFT JOIN c ON c.year = y.year AND c.payer_name = top.payer_name
"""


def payer_enrollment(spark: SparkSession, source) -> DataFrame:
    """Per payer name and ownership: distinct enrolled patients and mean years enrolled."""
    t = open_tables(spark, source)
    pt = t.payer_transitions.join(_payers(t), "payer", "inner")
    return pt.groupBy("payer_name", "ownership").agg(
        F.countDistinct("patient").alias("patients"),
        F.avg((F.col("end_year") - F.col("start_year")).cast("double")).alias("avg_years_enrolled"))


PAYER_ENROLLMENT_SQL = """
SELECT p.name AS payer_name, t.ownership, count(DISTINCT t.patient) AS patients,
       avg(t.end_year - t.start_year)::DOUBLE AS avg_years_enrolled
FROM payer_transitions t JOIN payers p ON p.id = t.payer GROUP BY 1, 2
"""


def coverage_periods(spark: SparkSession, source) -> DataFrame:
    """Unbroken periods of insurance per patient, whatever the payer, and the uninsured years before each.

    A span insures every calendar year from its first to its last. Spans with the payer
    ``NO_INSURANCE``, with an unknown one, or that end before they start count for nothing.
    """
    t = open_tables(spark, source)
    spans = t.payer_transitions.where("end_year >= start_year").join(_payers(t).where("payer_name <> 'NO_INSURANCE'"), "payer").select(
        "patient", "start_year", "end_year", "payer").distinct()
    # Distinct spans are bounded by years and payers, so a patient's windows stay small.
    by_start = Window.partitionBy("patient").orderBy("start_year")
    covered = F.max("end_year").over(by_start.rangeBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.coalesce(F.col("start_year") > F.col("_covered") + 1, F.lit(True)), F.col("start_year"))
    placed = spans.withColumn("_covered", covered).withColumn("first_year", F.max(opens).over(by_start))
    periods = placed.groupBy("patient", "first_year").agg(F.max("end_year").alias("last_year"), F.countDistinct("payer").alias("payers"))
    before = F.lag("last_year").over(Window.partitionBy("patient").orderBy("first_year"))
    return periods.select("patient", "first_year", "last_year", (F.col("last_year") - F.col("first_year") + 1).alias("years"), "payers",
                          (F.col("first_year") - before - 1).alias("gap_years"))


COVERAGE_PERIODS_SQL = """
WITH y AS (SELECT DISTINCT t.patient, t.payer, unnest(range(t.start_year, t.end_year + 1))::INTEGER AS year
           FROM payer_transitions t JOIN payers p ON p.id = t.payer AND p.name <> 'NO_INSURANCE' WHERE t.end_year >= t.start_year),
d AS (SELECT patient, year, year - dense_rank() OVER (PARTITION BY patient ORDER BY year) AS run, payer FROM y),
p AS (SELECT patient, min(year) AS first_year, max(year) AS last_year, count(DISTINCT payer) AS payers FROM d GROUP BY patient, run)
SELECT patient, first_year, last_year, last_year - first_year + 1 AS years, payers,
       first_year - lag(last_year) OVER (PARTITION BY patient ORDER BY first_year) - 1 AS gap_years FROM p
"""


def cost_histograms(spark: SparkSession, source) -> DataFrame:
    """50 equal-width bins of positive claim cost and 40 bins of its base-10 log."""
    t = open_tables(spark, source)
    v = visits(t).where(F.col("total_claim_cost") > 0).select(dbl("total_claim_cost").alias("x"))
    raw = histogram(v, "x", 50).select(F.lit("raw").alias("kind"), "bin", F.col("bin_lo").alias("lo"),
                                        F.col("bin_hi").alias("hi"), "count")
    logs = histogram(v.select(F.log10("x").alias("x")), "x", 40).select(
        F.lit("log10").alias("kind"), "bin", F.col("bin_lo").alias("lo"), F.col("bin_hi").alias("hi"), "count")
    return raw.unionByName(logs)


def cost_box_by_class(spark: SparkSession, source) -> DataFrame:
    """Box statistics of positive claim cost per class."""
    t = open_tables(spark, source)
    v = visits(t).where(F.col("total_claim_cost") > 0)
    return box_stats(v, "total_claim_cost", ["encounterclass"]).select(
        "encounterclass", "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")


COST_BOX_BY_CLASS_SQL = """
WITH e AS (SELECT encounterclass, total_claim_cost::DOUBLE AS x FROM (SELECT DISTINCT * FROM encounters) WHERE total_claim_cost > 0),
q AS (SELECT encounterclass, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM e GROUP BY 1)
SELECT e.encounterclass, count(*) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM e JOIN q ON e.encounterclass IS NOT DISTINCT FROM q.encounterclass GROUP BY 1
"""


# ---------------------------------------------------------------- forecast

def cost_forecast(spark: SparkSession, source, fit_years: int | None = None, horizon: int = 3) -> DataFrame:
    """Yearly claim cost by payer and visit class, a least-squares line through
    its full calendar years, and its forecast ``horizon`` years on. The line starts with
    the first year that has a visit, or ``fit_years`` years before the extract's if given.

    The extract's own year is partial, so the fit ends the year before it. A year
    without visits for a payer and class counts as zero cost. Each (payer, class)
    with any visit in the fitted years gets one row per fitted year (``kind``
    'history', with ``actual_cost``) and per forecast year (``kind`` 'forecast').
    ``trend_cost`` is the line's value, floored at zero; ``slope`` is the change
    in cost per year and ``r2`` the share of yearly variance the line explains
    (1 for a constant series).

    The visits are reduced to one row per (payer, class, year) before anything
    else; the fit is a second aggregation over at most payers x classes x years
    rows, so the whole job is two partial aggregations and a broadcast of the
    insurer table.
    """
    t = open_tables(spark, source)
    last = t.as_of.year - 1
    first = last - fit_years + 1 if fit_years else None
    # A plain timestamp range reaches the Parquet scan (row groups outside it are
    # skipped) and is applied before repeated visits are removed.
    window = F.col("start") < F.lit(_dt.datetime(last + 1, 1, 1))
    if first:
        window &= F.col("start") >= F.lit(_dt.datetime(first, 1, 1))
    yearly = visits(t, window).join(_payers(t), "payer", "inner").withColumn(
        "year", F.year("start").cast("int")
    ).groupBy("payer_name", "encounterclass", "year").agg(F.sum("total_claim_cost").alias("_cost"))
    # One row per (payer, class) holding its yearly costs, then one row per year of
    # the fit and the forecast; the line is fitted with window sums over those
    # few rows, so the visits are read and aggregated once.
    pairs = yearly.groupBy("payer_name", "encounterclass").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "_cost"))).alias("_m"))
    history = F.col("year") <= F.lit(last)
    rows = pairs.select("payer_name", "encounterclass", "_m",
                        F.explode(F.sequence(F.lit(first) if first else F.array_min(F.map_keys("_m")), F.lit(last + horizon))).alias("year")).select(
        "payer_name", "encounterclass", "year",
        F.when(history, F.lit("history")).otherwise(F.lit("forecast")).alias("kind"),
        F.when(history, dbl(F.coalesce(F.try_element_at("_m", F.col("year")), F.lit(0)))).alias("actual_cost"))
    w = Window.partitionBy("payer_name", "encounterclass")
    x, y = F.when(history, F.col("year") - F.lit(last)), F.col("actual_cost")
    n = F.count(y).over(w)
    sx, sy = F.sum(x).over(w), F.sum(y).over(w)
    sxx = F.sum(x * x).over(w) - sx * sx / n
    sxy = F.sum(x * y).over(w) - sx * sy / n
    syy = F.sum(y * y).over(w) - sy * sy / n
    fitted = rows.select("*", sxx.alias("_sxx"), sxy.alias("_sxy"), syy.alias("_syy"),
                         (sx / n).alias("_mx"), (sy / n).alias("_my"))
    slope = F.try_divide(F.col("_sxy"), F.col("_sxx"))
    intercept = F.col("_my") - slope * F.col("_mx")
    return fitted.select(
        "payer_name", "encounterclass", "year", "kind", "actual_cost",
        F.greatest(intercept + slope * (F.col("year") - F.lit(last)), F.lit(0.0)).alias("trend_cost"),
        slope.alias("slope"),
        F.when(F.col("_sxx") > 0, F.when(F.col("_syy") > 0, F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy")))
               .otherwise(F.lit(1.0))).alias("r2"))


COST_FORECAST_SQL = """
WITH e AS (SELECT DISTINCT e.*, p.name AS payer_name FROM encounters e JOIN payers p ON p.id = e.payer),
y AS (SELECT payer_name, encounterclass, year(start)::INTEGER AS year, sum(total_claim_cost)::DOUBLE AS cost
      FROM e WHERE year(start) <= 2019 GROUP BY ALL),
s AS (SELECT g.payer_name, g.encounterclass, r.range::INTEGER AS year, coalesce(y.cost, 0)::DOUBLE AS actual_cost
      FROM (SELECT payer_name, encounterclass, min(year) AS first FROM y GROUP BY ALL) g JOIN range(1900, 2020) r ON r.range >= g.first
      LEFT JOIN y ON y.payer_name = g.payer_name AND y.encounterclass = g.encounterclass AND y.year = r.range),
l AS (SELECT payer_name, encounterclass, regr_slope(actual_cost, year) AS slope,
             regr_intercept(actual_cost, year) AS a, regr_r2(actual_cost, year) AS r2 FROM s GROUP BY ALL),
rows AS (SELECT payer_name, encounterclass, year, 'history' AS kind, actual_cost FROM s
         UNION ALL
         SELECT payer_name, encounterclass, r.range::INTEGER, 'forecast', NULL::DOUBLE FROM l CROSS JOIN range(2020, 2023) r)
SELECT rows.*, greatest(a + slope * year, 0.0) AS trend_cost, slope, r2
FROM rows JOIN l USING (payer_name, encounterclass)
"""
