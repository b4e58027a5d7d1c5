"""The course of a patient's care: episodes of acute visits, survival after a diagnosis,
and chronic conditions that no running care plan covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.dates import days_between
from carelens.functions.keywords import CHRONIC_KEYWORDS, is_chronic
from carelens.operators.sequence import day_bucket, with_highest_before, with_previous
from carelens.plans.common import ACUTE_CLASSES
from carelens.sources.tables import open_tables


def acute_episodes(spark: SparkSession, source, max_gap_hours: float = 24, readmission_days: float = 30) -> DataFrame:
    """Acute visits joined into episodes, so that a transfer is no readmission.

    A visit belongs to the patient's running episode if it starts at most ``max_gap_hours``
    after the latest end so far in it. One row per patient and episode: its bounds, visits by
    class, cost, the days since the previous episode ended, and whether that makes it a readmission.
    """
    acute = open_tables(spark, source).encounters.where(F.col("encounterclass").isin(*ACUTE_CLASSES)).select(
        "id", "patient", "start", F.greatest("start", "stop").alias("end"), "encounterclass", "total_claim_cost").distinct()
    # Visits with equal starts always share an episode, so they become one row before any window.
    starts = acute.groupBy("patient", "start").agg(
        F.max("end").alias("end"), F.count("*").alias("visits"), F.count_if(F.col("encounterclass") == "emergency").alias("ed_visits"),
        F.count_if(F.col("encounterclass") == "inpatient").alias("inpatient_visits"), F.sum("total_claim_cost").alias("cost"))
    timed = with_highest_before(starts, "patient", "start", "end", day_bucket("start"), "_last_end")
    gap = F.unix_micros("start") - F.unix_micros("_last_end")
    opening = timed.withColumn("_opens", F.when(F.coalesce(gap > max_gap_hours * 3_600_000_000, F.lit(True)), F.col("start")))
    placed = with_highest_before(opening, "patient", "start", "_opens", day_bucket("start"), "_opened_before")
    episodes = placed.groupBy("patient", F.coalesce("_opens", "_opened_before").alias("episode_start")).agg(
        F.max("end").alias("episode_end"), *[F.sum(c).alias(c) for c in ("visits", "ed_visits", "inpatient_visits")],
        F.sum("cost").cast("decimal(22,2)").alias("total_cost"))
    timeline = with_previous(episodes, "patient", ["episode_start"], ["episode_end"], day_bucket("episode_start"))
    since = days_between("prev_episode_end", "episode_start")
    return timeline.select(*episodes.columns, since.alias("days_since_previous"), F.coalesce(since <= readmission_days, F.lit(False)).alias("readmission"))


ACUTE_EPISODES_SQL = """
WITH v AS (SELECT DISTINCT id, patient, start, greatest(coalesce(stop, start), start) AS "end", encounterclass, total_claim_cost
           FROM encounters WHERE encounterclass IN ('emergency', 'inpatient')),
m AS (SELECT *, max("end") OVER (PARTITION BY patient ORDER BY start, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM v),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR start > before + INTERVAL 24 HOUR THEN 1 ELSE 0 END)
                OVER (PARTITION BY patient ORDER BY start, id) AS episode FROM m),
e AS (SELECT patient, min(start) AS episode_start, max("end") AS episode_end, count(*) AS visits,
             count(*) FILTER (WHERE encounterclass = 'emergency') AS ed_visits,
             count(*) FILTER (WHERE encounterclass = 'inpatient') AS inpatient_visits, sum(total_claim_cost) AS total_cost
      FROM n GROUP BY patient, episode),
d AS (SELECT *, (epoch_us(episode_start) - epoch_us(lag(episode_end) OVER (PARTITION BY patient ORDER BY episode_start))) / 86400e6 AS days_since_previous FROM e)
SELECT *, coalesce(days_since_previous <= 30, false) AS readmission FROM d
"""


def survival_after_diagnosis(spark: SparkSession, source) -> DataFrame:
    """Product-limit estimate of survival from the first diagnosis of each condition.

    The living count as under observation until the extract date. One row per condition code
    and number of days after which someone died: patients still at risk, deaths, and the share surviving.
    """
    t = open_tables(spark, source)
    first = t.conditions.groupBy("patient", "code").agg(F.min("start").alias("diagnosed"))
    followed = first.join(t.patients.select(F.col("id").alias("patient"), "deathdate"), "patient").select(
        "code", F.col("deathdate").isNotNull().alias("died"), F.datediff(F.coalesce("deathdate", F.lit(t.as_of)), "diagnosed").alias("days"))
    # One row per code and day: at most some 40,000 a century, however many patients.
    ends = followed.where("days >= 0").groupBy("code", "days").agg(F.count("*").alias("ended"), F.count_if("died").alias("deaths"))
    by_day = Window.partitionBy("code").orderBy("days")
    at_risk = F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing))
    steps = ends.select("code", "days", at_risk.alias("at_risk"), "deaths")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return steps.withColumn("survival", survival).where("deaths > 0")


SURVIVAL_AFTER_DIAGNOSIS_SQL = """
WITH f AS (SELECT patient, code, min(start) AS diagnosed FROM conditions GROUP BY 1, 2),
d AS (SELECT code, deathdate IS NOT NULL AS died, date_diff('day', diagnosed, coalesce(deathdate, DATE '2020-04-01')) AS days
      FROM f JOIN patients ON patient = patients.id),
e AS (SELECT code, days, count(*) FILTER (WHERE died) AS deaths, count(*) AS ended FROM d WHERE days >= 0 GROUP BY 1, 2),
r AS (SELECT code, days, deaths, sum(ended) OVER (PARTITION BY code ORDER BY days DESC) AS at_risk FROM e)
SELECT code, days::INTEGER AS days, at_risk::BIGINT AS at_risk, deaths,
       (SELECT product(1 - x.deaths / x.at_risk) FROM r x WHERE x.code = r.code AND x.days <= r.days) AS survival
FROM r WHERE deaths > 0
"""


def care_plan_outreach(spark: SparkSession, source) -> DataFrame:
    """Living patients with an open chronic condition for which no care plan is running.

    One row per patient and condition code: when it began, whether an earlier plan for it has
    ended, and the patient's last visit. Plans without a reason code cover nothing.
    """
    t = open_tables(spark, source)
    chronic = t.conditions.where(F.col("stop").isNull() & is_chronic()).groupBy("patient", "code").agg(F.min("start").alias("onset_date"))
    living = t.patients.where("deathdate IS NULL").select(F.col("id").alias("patient"))
    plans = t.careplans.where("reasoncode IS NOT NULL").groupBy("patient", F.col("reasoncode").alias("code")).agg(
        F.bool_or(F.col("stop").isNull()).alias("running"), F.bool_or(F.col("stop").isNotNull()).alias("ended"))
    open_cases = chronic.join(living, "patient", "left_semi").join(plans, ["patient", "code"], "left").where("running IS NULL OR NOT running")
    last = t.encounters.groupBy("patient").agg(F.max("start").alias("last_visit"))
    return open_cases.join(last, "patient", "left").select(
        F.col("patient").alias("patient_id"), "code", "onset_date", F.coalesce("ended", F.lit(False)).alias("had_plan"), "last_visit")


CARE_PLAN_OUTREACH_SQL = f"""
SELECT c.patient AS patient_id, c.code, min(c.start) AS onset_date,
       EXISTS (SELECT 1 FROM careplans k WHERE k.patient = c.patient AND k.reasoncode = c.code AND k.stop IS NOT NULL) AS had_plan,
       (SELECT max(e.start) FROM encounters e WHERE e.patient = c.patient) AS last_visit
FROM conditions c JOIN patients p ON p.id = c.patient AND p.deathdate IS NULL
WHERE c.stop IS NULL AND regexp_matches(lower(c.description), '{"|".join(CHRONIC_KEYWORDS)}')
  AND NOT EXISTS (SELECT 1 FROM careplans k WHERE k.patient = c.patient AND k.reasoncode = c.code AND k.stop IS NULL)
GROUP BY 1, 2
"""
