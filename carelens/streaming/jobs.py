"""Streaming jobs over visit extract files.

All three read the visit extracts as a file stream (any order, any batch sizes,
repeated ids and late rows included), keep their own progress in a checkpoint
folder so a restart resumes where it stopped, and publish each micro-batch's
results exactly once through :class:`carelens.streaming.batch_log.BatchLog`.
The batch-equivalent result is returned once all available input is processed.

The visit table takes changed visits: the row that arrived last counts for each id. The
two reports take every id once; Spark's own state, kept on disk between batches, tells
which ids are known, so a batch never reads the stored visits to find out.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions.dates import days_between
from carelens.operators.sequence import day_bucket, with_previous
from carelens.plans.common import ACUTE_CLASSES
from carelens.session import ensure_utc
from carelens.sources.schemas import SCHEMAS
from carelens.sources.writers import default_destination, oldest_file, path_exists
from carelens.streaming.batch_log import BatchLog

VISIT_SCHEMA = SCHEMAS["encounters"]


def visit_stream_path(spark: SparkSession, source: str) -> str:
    """The folder of visit extract files under ``source``; a single extract file
    ``encounters.parquet`` is matched through a one-file glob."""
    source = source.rstrip("/")
    folder = f"{source}/encounters"
    if path_exists(spark, folder):
        return folder
    if path_exists(spark, f"{source}/encounters.parquet"):
        return f"{source}/encounters.parque[t]"
    return source


def _run(spark: SparkSession, input_path: str, checkpoint: str, handler, max_files: int | None, prepare) -> None:
    reader = spark.readStream.schema(VISIT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = prepare(reader.parquet(input_path))
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _locations(spark: SparkSession, name: str, incoming: str, dest: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Where a job publishes its tables and keeps its progress.

    Without ``dest`` that is a folder below the warehouse folder that belongs to the source:
    a rerun resumes where the last one stopped. A source whose oldest file has been replaced
    is another source. Without ``checkpoint`` progress is kept inside ``dest``.
    """
    ensure_utc(spark)
    if dest is None:
        source = hashlib.sha256(f"{incoming} {oldest_file(spark, incoming)}".encode()).hexdigest()[:16]
        dest = default_destination(spark, "streams", f"{name}-{source}")
    dest = dest.rstrip("/")
    return dest, checkpoint or f"{dest}/_progress"


def _once(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["id"])


def _latest(visits: DataFrame) -> DataFrame:
    """The row of each visit that arrived last; ``arrived`` orders batches and files within them."""
    newest = F.max_by(F.struct(*[c for c in visits.columns if c != "id"]), F.struct("arrived")).alias("_row")
    return visits.groupBy("id").agg(newest).select("id", "_row.*").select(*visits.columns)


_ARRIVED_SCHEMA = T.StructType([*VISIT_SCHEMA.fields, T.StructField("arrived", T.StringType())])


def encounters_incremental_merge(spark: SparkSession, source, dest: str | None = None, checkpoint: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving visit extract files into the visit table by id, so the table holds
    each visit once, as it arrived last; returns the merged table.

    A batch is only added to the stored ones. Which row of an id counts is settled when the
    table is read, and for good whenever the folders of many batches are rewritten as one.
    """
    incoming = visit_stream_path(spark, str(source))
    dest, checkpoint = _locations(spark, "encounters_merged", incoming, dest, checkpoint)
    log = BatchLog(spark, dest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not log.committed(batch_id):
            arrived = F.concat(F.lit(f"{batch_id:012d} "), F.col("arrived"))
            log.commit(batch_id, {"visits": _latest(batch.withColumn("arrived", arrived))}, merge=_latest)

    written = F.concat_ws(" ", F.date_format("_metadata.file_modification_time", "yyyy-MM-dd HH:mm:ss.SSSSSS"), "_metadata.file_name")
    _run(spark, incoming, checkpoint, handle, max_files_per_trigger, lambda stream: stream.select("*", written.alias("arrived")))
    return _latest(log.read("visits", _ARRIVED_SCHEMA)).drop("arrived")


_KEY_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                            T.StructField("encounterclass", T.StringType()), T.StructField("patient", T.StringType())])
_MONTHLY_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
                                T.StructField("encounterclass", T.StringType()), T.StructField("encounters", T.LongType()),
                                T.StructField("unique_patients", T.LongType()),
                                T.StructField("total_cost", T.DecimalType(22, 2))])
_MONTH_GROUP = ["year", "month", "encounterclass"]


def _monthly_update(fresh: DataFrame, new_keys: DataFrame, current: DataFrame) -> DataFrame:
    """The current monthly table plus one batch: new visit ids add to counts and
    cost, (group, patient) pairs never seen before add to unique patients. One
    union and one aggregate, so the small current table is rebuilt in one pass."""
    zero, no_cost = F.lit(0).cast("bigint"), F.lit(None).cast("decimal(22,2)")
    visits = fresh.select(F.year("start").alias("year"), F.month("start").alias("month"), "encounterclass",
                          F.lit(1).cast("bigint").alias("encounters"), zero.alias("unique_patients"),
                          F.col("total_claim_cost").cast("decimal(22,2)").alias("total_cost"))
    patients = new_keys.select(*_MONTH_GROUP, zero.alias("encounters"), F.lit(1).cast("bigint").alias("unique_patients"),
                               no_cost.alias("total_cost"))
    return current.unionByName(visits).unionByName(patients).groupBy(*_MONTH_GROUP).agg(
        F.sum("encounters").cast("bigint").alias("encounters"),
        F.sum("unique_patients").cast("bigint").alias("unique_patients"),
        F.sum("total_cost").cast("decimal(22,2)").alias("total_cost"))


def utilization_monthly_stream(spark: SparkSession, source, dest: str | None = None, checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep monthly utilization per class current as visit files arrive.

    Each batch holds only visit ids not seen yet, and adds only (group, patient)
    pairs not stored yet, so no repeated id or patient counts twice however late it
    arrives. The published ``monthly`` table (one row per year, month and class,
    so small at any data size) is rebuilt from the previous one and the batch.
    """
    incoming = visit_stream_path(spark, str(source))
    dest, checkpoint = _locations(spark, "utilization_monthly", incoming, dest, checkpoint)
    log = BatchLog(spark, dest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        fresh = batch.select("start", "encounterclass", "patient", "total_claim_cost")
        keys = fresh.select(F.year("start").alias("year"), F.month("start").alias("month"), "encounterclass",
                            "patient").distinct()
        stored_keys = log.read("keys", _KEY_SCHEMA).alias("k").join(
            keys.select(F.col("patient").alias("_p")).distinct(), F.col("k.patient").eqNullSafe(F.col("_p")), "left_semi")
        same = [keys[c].eqNullSafe(stored_keys[c]) for c in (*_MONTH_GROUP, "patient")]
        new_keys = keys.join(stored_keys, same, "left_anti")
        monthly = _monthly_update(fresh, new_keys, log.read("monthly", _MONTHLY_SCHEMA))
        log.commit(batch_id, {"keys": new_keys, "monthly": monthly}, replace=("monthly",))

    _run(spark, incoming, checkpoint, handle, max_files_per_trigger, _once)
    return log.read("monthly", _MONTHLY_SCHEMA).select(
        *_MONTH_GROUP, "encounters", "unique_patients", F.col("total_cost").cast("double").alias("total_cost"))


_READMIT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("patient", T.StringType()), T.StructField("encounterclass", T.StringType()),
    T.StructField("prev_id", T.StringType()), T.StructField("days_between", T.DoubleType()),
    T.StructField("total_claim_cost", T.DoubleType()), T.StructField("_batch", T.LongType())])
_AFFECTED_SCHEMA = T.StructType([T.StructField("patient", T.StringType()), T.StructField("_batch", T.LongType())])


def _readmissions(acute: DataFrame, days: float) -> DataFrame:
    seq = with_previous(acute.select("id", "patient", "encounterclass", "start", "stop", "total_claim_cost"), "patient",
                        ["start", "id"], ["id", "stop"], day_bucket("start"))
    gap = days_between("prev_stop", "start")
    return seq.where(gap.between(0, days)).select(
        "id", "patient", "encounterclass", "prev_id", gap.alias("days_between"), F.col("total_claim_cost").cast("double").alias("total_claim_cost"))


def readmission_events_stream(spark: SparkSession, source, dest: str | None = None, checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None, days: float = 30) -> DataFrame:
    """Flag acute readmissions as visit files arrive, revising earlier flags.

    Each batch recomputes the readmissions of the patients who received a new
    acute visit, over all of their acute visits so far; the current flags of a
    patient are those of the latest batch that recomputed them.
    """
    incoming = visit_stream_path(spark, str(source))
    dest, checkpoint = _locations(spark, "readmission_events", incoming, dest, checkpoint)
    log = BatchLog(spark, dest)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        stored = log.read("acute", VISIT_SCHEMA)
        fresh = batch
        affected = fresh.select("patient").distinct()
        history = stored.join(affected, "patient", "left_semi").unionByName(fresh)
        rows = _readmissions(history, days).withColumn("_batch", F.lit(batch_id).cast("bigint"))
        log.commit(batch_id, {"acute": fresh, "readmissions": rows,
                              "affected": affected.withColumn("_batch", F.lit(batch_id).cast("bigint"))})

    acute = F.col("encounterclass").isin(*ACUTE_CLASSES)
    _run(spark, incoming, checkpoint, handle, max_files_per_trigger, lambda stream: _once(stream.where(acute)))
    latest = log.read("affected", _AFFECTED_SCHEMA).groupBy("patient").agg(F.max("_batch").alias("_batch"))
    return log.read("readmissions", _READMIT_SCHEMA).join(latest, ["patient", "_batch"], "inner").select(
        "id", "patient", "encounterclass", "prev_id", "days_between", "total_claim_cost")


# What each job holds once all input is read, for DuckDB over the raw visit table.
ENCOUNTERS_INCREMENTAL_MERGE_SQL = "SELECT DISTINCT * FROM encounters"

UTILIZATION_MONTHLY_STREAM_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters)
SELECT year(start)::INTEGER AS year, month(start)::INTEGER AS month, encounterclass, count(*) AS encounters,
       count(DISTINCT patient) AS unique_patients, sum(total_claim_cost)::DOUBLE AS total_cost
FROM e GROUP BY 1, 2, 3
"""

READMISSION_EVENTS_STREAM_SQL = """
WITH e AS (SELECT DISTINCT * FROM encounters WHERE encounterclass IN ('emergency', 'inpatient')),
g AS (
  SELECT id, patient, encounterclass, total_claim_cost, lag(id) OVER w AS prev_id,
         (epoch_us(start) - epoch_us(lag(stop) OVER w)) / 86400e6 AS days_between
  FROM e WINDOW w AS (PARTITION BY patient ORDER BY start, id))
SELECT id, patient, encounterclass, prev_id, days_between, total_claim_cost::DOUBLE AS total_claim_cost
FROM g WHERE days_between BETWEEN 0 AND 30
"""
