"""carelens: analytics over synthetic health-record and claims extracts, on Spark.

The library reads the raw extracts (patients, visits with their claims, diagnoses,
prescriptions, procedures, observations, immunizations, allergies, payers, facilities,
clinicians and enrolment spans), audits them, and computes clinical, utilization and
financial analyses, summary marts, a star schema and dashboard measures.

Every query is a function ``query(spark, source, **params) -> DataFrame`` where
``source`` is a folder of Parquet extracts or an already opened
:class:`carelens.sources.tables.Tables` bundle. Results are lazy DataFrames.
"""

from carelens.sources.tables import Tables, open_tables

__all__ = ["Tables", "open_tables"]
