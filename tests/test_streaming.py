"""The streaming jobs over visit files that arrive in pieces: shuffled rows,
copies of the same visit in different files, and a restart partway through.
Once everything is read, each job must hold what its SQL statement gives over
the whole table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carelens.sources.schemas import SCHEMAS
from carelens.streaming import jobs
from carelens.streaming.batch_log import BatchLog
from tests.helpers import duck_rows, same_rows

JOBS = [
    (jobs.encounters_incremental_merge, jobs.ENCOUNTERS_INCREMENTAL_MERGE_SQL),
    (jobs.utilization_monthly_stream, jobs.UTILIZATION_MONTHLY_STREAM_SQL),
    (jobs.readmission_events_stream, jobs.READMISSION_EVENTS_STREAM_SQL),
]


@pytest.fixture(scope="module")
def pieces(spark, data_root):
    """Visit rows in six files: shuffled, with a tenth of all visits written a second
    time into a later file, so copies and late rows reach different batches."""
    folder = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(os.path.join(folder, "encounters.parquet"))
    again = raw.sample(fraction=0.1, seed=3)
    rows = raw.unionByName(again).withColumn("_piece", (F.rand(11) * 6).cast("int"))
    out = tempfile.mkdtemp(prefix="stream-pieces-")
    for i in range(6):
        rows.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{out}/piece-{i}")
    return folder, out


def _arrive(src: str, dst: str, pieces: range) -> None:
    os.makedirs(dst, exist_ok=True)
    for i in pieces:
        part = next(f for f in os.listdir(f"{src}/piece-{i}") if f.endswith(".parquet"))
        os.link(f"{src}/piece-{i}/{part}", f"{dst}/piece-{i}.parquet")


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_restart_gives_batch_result(spark, pieces, job, sql):
    folder, src = pieces
    run = tempfile.mkdtemp(prefix="stream-run-")
    incoming = f"{run}/incoming"
    _arrive(src, incoming, range(0, 3))
    job(spark, incoming, dest=f"{run}/out", max_files_per_trigger=1)
    _arrive(src, incoming, range(3, 6))
    result = job(spark, incoming, dest=f"{run}/out", max_files_per_trigger=2)
    problems = same_rows(result, duck_rows(sql, folder))
    assert not problems, problems
    again = job(spark, incoming, dest=f"{run}/out")
    assert not same_rows(again, duck_rows(sql, folder))


@pytest.mark.parametrize("most_folders", [50, 1])
def test_changed_visit_replaces_the_stored_one(spark, pieces, monkeypatch, most_folders):
    monkeypatch.setattr("carelens.streaming.jobs.BatchLog", lambda spark, root: BatchLog(spark, root, most_folders))
    folder, _ = pieces
    run = tempfile.mkdtemp(prefix="stream-run-")
    raw = spark.read.parquet(os.path.join(folder, "encounters.parquet")).dropDuplicates(["id"]).limit(20).cache()
    for k, cost in enumerate((1, 2, 3)):  # made-up corrections: every file repeats all visits at another cost
        raw.withColumn("total_claim_cost", F.lit(cost).cast("decimal(12,2)")).coalesce(1).write.parquet(f"{run}/parts/{k}")
        part = next(f for f in os.listdir(f"{run}/parts/{k}") if f.endswith(".parquet"))
        os.makedirs(f"{run}/incoming", exist_ok=True)
        os.link(f"{run}/parts/{k}/{part}", f"{run}/incoming/{k}.parquet")
        merged = jobs.encounters_incremental_merge(spark, f"{run}/incoming", f"{run}/out")
        assert merged.count() == 20 and merged.where(F.col("total_claim_cost") != cost).count() == 0


def test_default_progress_belongs_to_the_source(spark, pieces):
    _, src = pieces
    run = tempfile.mkdtemp(prefix="stream-run-")
    _arrive(src, f"{run}/incoming", range(0, 2))
    first = jobs.encounters_incremental_merge(spark, f"{run}/incoming").count()
    _arrive(src, f"{run}/incoming", range(2, 3))
    place = jobs._locations(spark, "encounters_merged", f"{run}/incoming", None, None)[0]
    assert jobs.encounters_incremental_merge(spark, f"{run}/incoming").count() > first
    log = BatchLog(spark, place)
    assert log.committed(1) and not log.committed(2)  # the second run took only the new file


def test_committed_batch_is_not_applied_twice(spark):
    log = BatchLog(spark, tempfile.mkdtemp(prefix="batch-log-"))
    schema = SCHEMAS["encounters"]
    assert not log.committed(0)
    log.commit(0, {"visits": spark.createDataFrame([], schema)})
    assert log.committed(0) and log.read("visits", schema).count() == 0
    assert not log.committed(1)
