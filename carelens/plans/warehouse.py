"""The end-to-end build: load the extracts into warehouse tables, audit them,
write the patient view, the ten summary marts and the star schema, and report
30-day readmissions.

Every table is written whole through :mod:`carelens.sources.writers`
(a reader never sees a half-written table), and each finished step leaves a marker
under ``<dest>/_steps`` naming the source files it was built from. A rerun after a stop
at any point skips the steps whose marker names the same source and redoes the
rest, so it ends with the same tables and the same returned rows. Steps after the
load read the written warehouse tables, not the raw extracts; the data-quality
reports read the raw extracts, since repeated rows are what they report on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.plans import marts, quality, utilization
from carelens.sources.tables import Tables, open_tables
from carelens.sources.writers import default_destination, files_state, read_marker, replace_table, table_path, write_marker

STEPS = ("load", "quality", "patient_view", "marts", "star_schema", "readmission_report")

QUALITY_REPORTS = {
    "table_inventory": quality.table_inventory,
    "profile_tables": quality.profile_tables,
    "null_report": quality.null_report,
    "date_ranges": quality.date_ranges,
    "orphan_rows": quality.orphan_rows,
    "orphan_keys": quality.orphan_keys,
    "duplicate_keys": quality.duplicate_keys,
    "invalid_intervals": quality.invalid_intervals,
}


def _source_label(spark: SparkSession, source) -> str:
    root = source.root if isinstance(source, Tables) else str(source).rstrip("/")
    return f"{root} {files_state(spark, root)}"


def build_analysis_warehouse(spark: SparkSession, source, dest: str | None = None) -> DataFrame:
    """Run the whole build under ``dest`` and return the readmission summary
    (readmit_type, readmissions, avg_readmit_cost, avg_days_between)."""
    raw = open_tables(spark, source)
    dest = (dest or default_destination(spark, "analysis_warehouse")).rstrip("/")
    label = _source_label(spark, source)
    warehouse = f"{dest}/warehouse"

    def done(step: str) -> bool:
        return read_marker(spark, f"{dest}/_steps/{step}") == label

    def finish(step: str) -> None:
        write_marker(spark, f"{dest}/_steps/{step}", label)

    if not done("load"):
        report = quality.load_raw_extracts(spark, raw, warehouse)
        replace_table(report, f"{dest}/reports/load_report")
        finish("load")
    loaded = open_tables(spark, warehouse)

    if not done("quality"):
        for name, report in QUALITY_REPORTS.items():
            replace_table(report(spark, raw), f"{dest}/quality/{name}")
        audit = quality.constraint_audit(spark, raw, quarantine=f"{dest}/quality/quarantine")
        replace_table(audit, f"{dest}/quality/constraint_audit")
        finish("quality")

    if not done("patient_view"):
        replace_table(marts.patient_360(spark, loaded), f"{dest}/patient_360")
        finish("patient_view")

    if not done("marts"):
        marts.export_demographic_marts(spark, loaded, f"{dest}/marts/demographic")
        marts.export_utilization_marts(spark, loaded, f"{dest}/marts/utilization")
        marts.export_financial_marts(spark, loaded, f"{dest}/marts/financial")
        finish("marts")

    if not done("star_schema"):
        marts.build_star_schema(spark, loaded, f"{dest}/star")
        finish("star_schema")

    report_path = f"{dest}/reports/readmission_summary"
    if not done("readmission_report"):
        replace_table(utilization.readmission_summary(spark, loaded), report_path)
        finish("readmission_report")
    return spark.read.parquet(table_path(spark, report_path))
