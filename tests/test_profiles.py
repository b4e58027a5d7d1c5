"""Profiles and grouped dashboard measures against DuckDB on the smallest extract."""

import os

import pytest

from carelens.plans import finance, kpis, profiles, utilization
from tests.helpers import duck_rows, same_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_histograms_hold_every_value_and_have_unit_area(spark, folder):
    rows = profiles.value_histograms(spark, folder, bins=10).toPandas()
    total = rows.groupby(["measure", "group"])["count"].sum()
    acute = duck_rows("SELECT count(DISTINCT id) - count(DISTINCT patient) AS n FROM encounters WHERE encounterclass IN ('emergency', 'inpatient')", folder)["n"][0]
    assert total["days_between_acute_visits"].sum() == acute
    assert total["age"].sum() == duck_rows("SELECT count(*) AS n FROM patients", folder)["n"][0]
    area = ((rows["bin_hi"] - rows["bin_lo"]) * rows["density"]).groupby([rows["measure"], rows["group"]]).sum()
    assert area.to_numpy() == pytest.approx(1)


def test_cohort_mixes(spark, folder):
    got = profiles.cohort_mixes(spark, folder).where("attribute = 'race' AND rows > 0").select("cohort", "value", "rows")
    want = duck_rows("""
        WITH u AS (SELECT patient, count(*) AS acute, count(*) FILTER (WHERE encounterclass = 'emergency') AS ed
                   FROM (SELECT DISTINCT * FROM encounters) WHERE encounterclass IN ('emergency', 'inpatient') GROUP BY 1),
        c AS (SELECT patient, unnest(['acute patients', CASE WHEN acute >= 5 THEN 'frequent acute users' END,
                 CASE WHEN ed > 0 THEN 'emergency patients' END, CASE WHEN ed >= 4 THEN 'frequent emergency users' END]) AS cohort FROM u)
        SELECT cohort, race AS value, count(*) AS rows FROM c LEFT JOIN patients p ON p.id = c.patient WHERE cohort IS NOT NULL GROUP BY ALL""", folder)
    assert not same_rows(got, want)


def test_frequent_users_and_others_add_up(spark, folder):
    rows = profiles.frequent_user_comparison(spark, folder, min_visits=2).toPandas()
    users = utilization.frequent_acute_users(spark, folder, 2).toPandas()
    assert rows["patients"].sum() == len(users)
    assert rows["pct_total_cost"].sum() == pytest.approx(100)
    assert rows.set_index("frequent")["mean_visits"][True] == pytest.approx(users[users["frequent"]]["acute_visits"].mean())


def test_inpatient_days_boxes(spark, folder):
    got = profiles.inpatient_days_boxes(spark, folder).where("attribute = 'gender'").select("value", "n", "median")
    want = duck_rows("""
        SELECT gender AS value, count(*) AS n, median((epoch_us(stop) - epoch_us(start)) / 86400e6) AS median
        FROM (SELECT DISTINCT * FROM encounters) e JOIN patients p ON p.id = e.patient
        WHERE encounterclass = 'inpatient' AND stop IS NOT NULL GROUP BY 1""", folder)
    assert not same_rows(got, want)


def test_summaries_and_correlations(spark, folder):
    visits = "(SELECT DISTINCT * FROM encounters)"
    got = profiles.value_summaries(spark, folder).where("variable IN ('total_claim_cost', 'healthcare_expenses')").select("table", "count", "mean", "p95")
    want = duck_rows(f"""
        SELECT 'visits' AS table, count(total_claim_cost) AS count, avg(total_claim_cost)::DOUBLE AS mean, quantile_cont(total_claim_cost::DOUBLE, 0.95) AS p95 FROM {visits}
        UNION ALL SELECT 'patients', count(healthcare_expenses), avg(healthcare_expenses)::DOUBLE, quantile_cont(healthcare_expenses::DOUBLE, 0.95) FROM patients""", folder)
    assert not same_rows(got, want)
    r = profiles.visit_correlations(spark, folder).where("var_x = 'total_claim_cost' AND var_y = 'payer_coverage'").first().r
    assert r == pytest.approx(duck_rows(f"SELECT corr(total_claim_cost, payer_coverage) AS r FROM {visits}", folder)["r"][0])


def test_visit_times(spark, folder):
    cells = "SELECT encounterclass, isodow(start) - 1 AS dow, count(*) AS visits FROM (SELECT DISTINCT * FROM encounters) GROUP BY ALL"
    assert not same_rows(profiles.class_by_weekday(spark, folder).where("visits > 0").select("encounterclass", "dow", "visits"), duck_rows(cells, folder))
    got = profiles.busiest_times(spark, folder).where("unit = 'dow'").select("encounterclass", "value", "visits")
    assert not same_rows(got, duck_rows(f"SELECT encounterclass, first(dow ORDER BY visits DESC, dow) AS value, max(visits) AS visits FROM ({cells}) GROUP BY 1", folder))


def test_measures_by_year_and_payer(spark, folder):
    years = finance.financial_yearly_trends(spark, folder).toPandas().set_index("year")
    core = kpis.kpi_core_measures(spark, folder, by="year").toPandas().set_index("year")
    overall = kpis.kpi_core_measures(spark, folder).first()
    known = core[core["total_cost"].notna()]
    assert known["total_cost"].to_dict() == pytest.approx(years["total_cost"].to_dict())
    assert core["total_encounters"].sum() == overall.total_encounters
    assert set(core["total_patients"]) == {overall.total_patients}  # that mart has no year
    payers = finance.payer_performance_detail(spark, folder).toPandas().set_index("name")
    assert kpis.kpi_payer_measures(spark, folder, by="name").toPandas().set_index("name")["payer_total_billed"].to_dict() == pytest.approx(payers["total_billed"].to_dict())
    with pytest.raises(ValueError):
        kpis.kpi_payer_measures(spark, folder, by="county")


def test_dashboard_has_all_measures(spark, folder):
    rows = kpis.dashboard_kpis(spark, folder).toPandas()
    assert rows["measure"].nunique() == 54
    bands = rows[rows["measure"] == "patients_by_oop_band"]
    assert bands["value"].sum() == rows[(rows["measure"] == "total_patients") & rows["grouped_by"].isna()]["value"].iloc[0]
