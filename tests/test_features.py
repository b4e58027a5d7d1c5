"""Derived patient and visit columns against DuckDB on the smallest extract."""

import os

import numpy as np

from carelens.plans.common import encounter_features, patient_features
from carelens.sources.tables import open_tables
from tests.helpers import duck_rows


def test_patient_features(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = patient_features(open_tables(spark, folder)).select(
        "id", "vital_status", "coverage_gap", "coverage_gap_pct").toPandas().set_index("id").sort_index()
    want = duck_rows("""
        SELECT id, CASE WHEN deathdate IS NULL THEN 'Alive' ELSE 'Deceased' END AS vital_status,
               (healthcare_expenses - healthcare_coverage)::DOUBLE AS coverage_gap,
               least(100.0, greatest(0.0, 100.0 * (healthcare_expenses - healthcare_coverage)
                     / nullif(healthcare_expenses, 0))) AS coverage_gap_pct
        FROM patients""", folder).set_index("id").sort_index()
    assert (got["vital_status"] == want["vital_status"]).all()
    assert np.allclose(got["coverage_gap"], want["coverage_gap"], equal_nan=True)
    assert np.allclose(got["coverage_gap_pct"].astype(float), want["coverage_gap_pct"].astype(float), equal_nan=True)


def test_encounter_features(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = encounter_features(open_tables(spark, folder)).select(
        "id", "duration_hrs", "year_month", "dow", "hour", "out_of_pocket").toPandas().set_index("id").sort_index()
    want = duck_rows("""
        SELECT DISTINCT id, (epoch_us(stop) - epoch_us(start)) / 3600e6 AS duration_hrs,
               strftime(start, '%Y-%m') AS year_month, isodow(start) - 1 AS dow, hour(start) AS hour,
               (total_claim_cost - payer_coverage)::DOUBLE AS out_of_pocket
        FROM encounters""", folder).set_index("id").sort_index()
    assert len(got) == len(want)
    assert np.allclose(got["duration_hrs"].astype(float), want["duration_hrs"].astype(float), equal_nan=True)
    assert (got["year_month"] == want["year_month"]).all()
    assert (got["dow"].to_numpy() == want["dow"].to_numpy()).all()
    assert (got["hour"].to_numpy() == want["hour"].to_numpy()).all()
    assert np.allclose(got["out_of_pocket"].astype(float), want["out_of_pocket"].astype(float), equal_nan=True)
