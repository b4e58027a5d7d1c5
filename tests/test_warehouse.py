"""The end-to-end build writes every table, returns the readmission summary, and
gives the same tables and rows when it is run again after a stop part-way."""

import os

from carelens.plans import utilization
from carelens.plans.warehouse import STEPS, build_analysis_warehouse
from carelens.sources.tables import open_tables
from carelens.sources.writers import current_version
from tests.helpers import same_rows

WRITTEN = [
    "warehouse/encounters", "warehouse/patients", "reports/load_report", "quality/constraint_audit",
    "quality/null_report", "patient_360", "star/fact_encounters", "star/dim_date",
    "reports/readmission_summary",
]
MARTS = {"demographic": 3, "utilization": 3, "financial": 4}


def _row_counts(spark, dest):
    return {p: open_tables(spark, f"{dest}/{p.split('/')[0]}" if "/" in p else dest).table(p.split("/")[-1]).count() for p in WRITTEN}


def test_build_then_resume_after_stop(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    dest = str(tmp_path / "build")
    first = build_analysis_warehouse(spark, source, dest).toPandas()
    assert not same_rows(utilization.readmission_summary(spark, source), first)
    assert {m: len(os.listdir(current_version(spark, f"{dest}/marts/{m}"))) for m in MARTS} == MARTS
    counts = _row_counts(spark, dest)

    # A stop after the marts step: the later steps have no marker yet.
    for step in STEPS[STEPS.index("star_schema"):]:
        os.remove(f"{dest}/_steps/{step}")
    again = build_analysis_warehouse(spark, source, dest)
    assert not same_rows(again, first)
    assert _row_counts(spark, dest) == counts

    # A finished build is not redone: no step is run a second time.
    star = current_version(spark, f"{dest}/star")
    assert not same_rows(build_analysis_warehouse(spark, source, dest), first)
    assert current_version(spark, f"{dest}/star") == star
