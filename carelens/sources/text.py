"""Comma-separated extracts: the form in which health-record exports usually arrive.

:func:`read_csv_table` binds a file's columns by position to the extract's fixed
schema. It fails on a record with another number of fields and on a value that does
not fit its column, so a malformed export is caught at load time instead of turning
into NULLs downstream. :func:`csv_tables` opens a folder of such files as the same
bundle the Parquet queries take, so every query runs on CSV input unchanged, and
``loading.load_csv_extracts`` converts them into Parquet warehouse tables once.

Quoted fields may hold line breaks, so a file is read by one task: deliver large tables
as folders of many files.

:func:`discover_tables` is the exploratory reader: every ``*.csv`` in a folder with
types inferred from the data (an extra pass over it), and
:func:`parse_temporal` turns text columns into dates or UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.session import ensure_utc
from carelens.sources.schemas import EXTRACTS, SCHEMAS
from carelens.sources.tables import Tables
from carelens.sources.writers import path_exists

CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}

# How values of each type are written. Decimals may have more places than the column; they are rounded.
PATTERNS = {
    "int": r"^[+-]?[0-9]+$",
    "bigint": r"^[+-]?[0-9]+$",
    "decimal": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$",
}


def _csv_path(spark: SparkSession, folder: str, name: str) -> str:
    folder = folder.rstrip("/")
    candidate = f"{folder}/{name}.csv"
    return candidate if path_exists(spark, candidate) else f"{folder}/{name}"


def read_csv_table(spark: SparkSession, folder: str, name: str, strict: bool = True) -> DataFrame:
    """One extract, ``<folder>/<name>.csv`` (a file or a folder of parts), with its
    header row skipped and its columns bound by position to the declared schema.

    An empty field is NULL, a quoted empty one an empty string. With ``strict``, a value
    that does not fit its type or a record with another number of fields fails the read.
    Otherwise such values, and fields that a record lacks, become NULL."""
    ensure_utc(spark)
    fields = SCHEMAS[name].fields
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    # With a null mark that no file holds, only unquoted empty fields are NULL.
    reader = spark.read.options(**CSV_OPTIONS, nullValue="\0", mode="FAILFAST" if strict else "PERMISSIVE")
    rows = reader.schema(text).option("enforceSchema", "true").csv(_csv_path(spark, folder, name))
    return rows.select(*[_typed(name, f, strict).alias(f.name) for f in fields])


def _typed(table: str, field: T.StructField, strict: bool) -> Column:
    kind = field.dataType.simpleString()
    text = F.col(field.name)
    if kind == "string":
        return text
    value = F.when(text.rlike(PATTERNS[kind.split("(")[0]]), text.try_cast(field.dataType))
    if not strict:
        return value
    problem = F.raise_error(F.concat(F.lit(f"{table}.{field.name} holds no {kind}: "), text))
    return F.coalesce(value, F.when(text.isNotNull(), problem.cast(field.dataType)))


def csv_tables(spark: SparkSession, folder: str, strict: bool = True) -> Tables:
    """The extracts under ``folder`` as CSV files, opened as a query bundle."""
    bundle = Tables(spark, folder, validate=False)
    frames = {n: read_csv_table(spark, folder, n, strict) for n in EXTRACTS
              if path_exists(spark, _csv_path(spark, folder, n))}
    return bundle.with_frames(**frames)


def discover_tables(spark: SparkSession, folder: str, sampling_ratio: float = 1.0) -> dict[str, DataFrame]:
    """Every ``*.csv`` directly under ``folder``, named by file stem, with column
    types inferred from (a ``sampling_ratio`` share of) the rows. A file with only
    a header gives an empty table with text columns."""
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    fs = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    out = {}
    for status in statuses:
        path = status.getPath().toString()
        stem = status.getPath().getName()[: -len(".csv")]
        out[stem] = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "true")
                     .option("samplingRatio", sampling_ratio).csv(path))
    return dict(sorted(out.items()))


def parse_temporal(df: DataFrame, columns: dict[str, str], strict: bool = False) -> DataFrame:
    """Convert text columns to ``date`` or ``timestamp`` (read as UTC), per
    ``columns`` (name -> kind). Lenient mode turns unparseable text into NULL;
    strict mode fails on it."""
    ensure_utc(df.sparkSession)
    converted = {}
    for name, kind in columns.items():
        c = F.col(name).cast("string")
        if kind == "date":
            converted[name] = F.to_date(c) if strict else F.try_to_date(c)
        elif kind == "timestamp":
            converted[name] = F.to_timestamp(c) if strict else F.try_to_timestamp(c)
        else:
            raise ValueError(f"{name}: kind must be 'date' or 'timestamp', not {kind!r}")
    return df.withColumns(converted)
