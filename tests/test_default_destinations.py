"""Where jobs write on a cluster whose session names no warehouse folder."""

import pytest
from pyspark.sql import DataFrameWriter

from carelens.plans import loading, marts, warehouse
from carelens.sources.schemas import EXTRACTS, SCHEMAS
from carelens.streaming import jobs


class Stopped(Exception):
    """Ends a job where it begins to write."""


@pytest.fixture
def places(spark, tmp_path, monkeypatch) -> list[str]:
    """The places that jobs write to, on a session that looks like a cluster's."""
    found = []

    def stop(place):
        found.append(place)
        raise Stopped

    spark.sparkContext.setCheckpointDir(str(tmp_path / "shared"))
    monkeypatch.setattr(spark.sparkContext, "master", "spark://made-up-for-the-test:7077")
    monkeypatch.setattr(DataFrameWriter, "save", lambda writer, path, **options: stop(path))
    monkeypatch.setattr(jobs, "_run", lambda spark, incoming, checkpoint, *others: stop(checkpoint))
    return found


def below_shared_folder(spark, places: list[str]) -> bool:
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    return len(places) == 1 and places[0].startswith(f"{shared.rstrip('/')}/carelens/")


@pytest.mark.parametrize("job", [
    warehouse.build_analysis_warehouse,
    marts.build_star_schema,
    jobs.encounters_incremental_merge,
    marts.export_demographic_marts,
    marts.export_utilization_marts,
    marts.export_financial_marts,
    jobs.readmission_events_stream,
    jobs.utilization_monthly_stream,
])
def test_jobs_write_to_the_shared_folder(spark, data_root, places, job):
    with pytest.raises(Stopped):
        job(spark, f"{data_root}/sf0.001")
    assert below_shared_folder(spark, places)


def test_csv_exports_are_loaded_to_the_shared_folder(spark, places, tmp_path):
    for name in EXTRACTS:
        (tmp_path / f"{name}.csv").write_text(",".join(SCHEMAS[name].names) + "\n")
    with pytest.raises(Stopped):
        loading.load_csv_extracts(spark, str(tmp_path))
    assert below_shared_folder(spark, places)
