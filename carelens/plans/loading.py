"""Loading comma-separated exports into warehouse tables, with control totals to compare with the sender's."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.sources.schemas import EXTRACTS
from carelens.sources.text import read_csv_table
from carelens.sources.writers import default_destination, replace_tables


def control_totals(name: str, read: DataFrame, written: DataFrame) -> DataFrame:
    """One row: records read, and rows, NULL cells and characters of text in the written table."""
    texts = [F.coalesce(F.length(f.name), F.lit(0)) for f in written.schema.fields if isinstance(f.dataType, T.StringType)]
    nulls = [F.col(c).isNull().cast("int") for c in written.columns]
    total = lambda cells: F.coalesce(F.sum(reduce(lambda a, b: a + b, cells, F.lit(0)).cast("long")), F.lit(0))
    rows_read = read.agg(F.count("*").alias("rows_read"))
    return rows_read.crossJoin(written.agg(F.count("*").alias("rows_written"), total(nulls).alias("null_cells"), total(texts).alias("text_length"))).select(F.lit(name).alias("table_name"), "*")


def load_csv_extracts(spark: SparkSession, folder: str, dest: str | None = None) -> DataFrame:
    """Read the fifteen extracts ``<folder>/<name>.csv`` and write them as Parquet tables.

    The tables go to ``dest``, or else below the session's warehouse folder, where
    :func:`carelens.sources.tables.open_tables` finds them. They replace earlier ones all
    at once. Visits are kept once per id; everything else is unchanged. A value that does
    not fit its column or a record with another number of fields fails the load, and the
    earlier tables stay. Returns the control totals of each table.
    """
    dest = dest or default_destination(spark, "extracts")
    read = {name: read_csv_table(spark, folder, name) for name in EXTRACTS}
    paths = replace_tables(read | {"encounters": read["encounters"].dropDuplicates(["id"])}, dest)
    return reduce(DataFrame.unionByName, [control_totals(name, read[name], spark.read.parquet(paths[name])) for name in EXTRACTS])


def compare_row_counts(totals: DataFrame, expected: Mapping[str, int]) -> DataFrame:
    """Loaded tables beside the row counts that the sender announced: ``table_name``, ``rows_read``,
    ``rows_expected``, ``difference`` (read minus expected), ``complete``.

    Tables that are missing on either side are returned with NULL there and are not complete.
    """
    announced = totals.sparkSession.createDataFrame(list(expected.items()), "table_name string, rows_expected long")
    return totals.select("table_name", "rows_read").join(announced, "table_name", "full").select(
        "table_name", "rows_read", "rows_expected", (F.col("rows_read") - F.col("rows_expected")).alias("difference"),
        F.coalesce(F.col("rows_read") == F.col("rows_expected"), F.lit(False)).alias("complete"))
