"""The bundle of raw extracts that every query reads.

Tables are opened lazily, one Parquet file (or folder) per table, with the
declared schema checked against the file footer. Visits can arrive twice as exact
copies, so :attr:`Tables.encounters_once` keeps one row per visit id; the plain
``encounters`` table keeps every raw row for the data-quality reports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from carelens.session import ensure_utc
from carelens.sources.schemas import SCHEMAS, check_schema
from carelens.sources.writers import current_version, path_exists, table_path

# The extract date of the source data: no visit starts later.
AS_OF = _dt.date(2020, 4, 1)


class Tables:
    """Lazily opened raw extracts under one folder."""

    def __init__(self, spark: SparkSession, root: str, as_of: _dt.date = AS_OF, validate: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.as_of = as_of
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}
        ensure_utc(spark)

    def path(self, name: str) -> str:
        """Where a table can be read: a Parquet file or folder, or the current version of a written table."""
        root = current_version(self.spark, self.root)
        candidate = f"{root}/{name}.parquet"
        return candidate if path_exists(self.spark, candidate) else table_path(self.spark, f"{root}/{name}")

    def table(self, name: str) -> DataFrame:
        """One raw table with its declared columns, in declared order."""
        if name not in self._frames:
            df = self.spark.read.parquet(self.path(name))
            if self.validate and name in SCHEMAS:
                check_schema(name, df.schema)
                df = df.select(*[f.name for f in SCHEMAS[name].fields])
            self._frames[name] = df
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    @property
    def encounters_once(self) -> DataFrame:
        """Visits with one row per id; repeated ids are exact copies."""
        if "encounters_once" not in self._frames:
            self._frames["encounters_once"] = self.table("encounters").dropDuplicates(["id"])
        return self._frames["encounters_once"]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A bundle whose named tables are replaced by the given DataFrames."""
        other = Tables(self.spark, self.root, self.as_of, self.validate)
        other._frames = dict(self._frames)
        other._frames.pop("encounters_once", None)
        other._frames.update(frames)
        return other


def open_tables(spark: SparkSession, source) -> Tables:
    """Accept a folder path or an opened bundle."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, str(source))
