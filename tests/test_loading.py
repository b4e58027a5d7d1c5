"""Strict loading of comma-separated extracts, and whole replacement of written tables at any stop."""

import os

import pytest
from pyspark.sql import functions as F

from carelens.plans.loading import compare_row_counts, load_csv_extracts
from carelens.sources import writers
from carelens.sources.schemas import EXTRACTS, SCHEMAS
from carelens.sources.tables import open_tables
from carelens.sources.text import read_csv_table

# Made-up care plans: quotes, commas, a line break, outer spaces, an empty string beside a NULL, non-ASCII letters.
PLANS = [
    'c1,2019-01-02,,p1,e1,7,"Diet, ""low"" salt",5,',
    'c2,2019-01-02,2019-02-03,p1,e1,7," two\nlines ",,""',
    'c3,2019-01-02,,p2,e2,-8,Überwachung \\,5,x',
]


@pytest.fixture
def exported(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for name in EXTRACTS:
        (folder / f"{name}.csv").write_text(",".join(f.name for f in SCHEMAS[name].fields) + "\n")
    (folder / "careplans.csv").write_text("names,do,not,matter,,,,,\n" + "\n".join(PLANS) + "\n", encoding="utf-8")
    visit = "v1,2019-01-02T03:04:05.000006Z,2019-01-02 04:00:00,p1,,,,inpatient,3,,10.00,12.5,,,\n"
    (folder / "encounters.csv").write_text("header\n" + visit * 3)
    return folder


def test_load_keeps_every_value_and_counts_it(spark, exported, tmp_path):
    totals = {r.table_name: tuple(r)[1:] for r in load_csv_extracts(spark, str(exported), str(tmp_path / "out")).collect()}
    assert set(totals) == set(EXTRACTS) and totals["devices"] == (0, 0, 0, 0)
    loaded = open_tables(spark, str(tmp_path / "out"))
    plans = {r.id: r for r in loaded.careplans.collect()}
    assert plans["c1"].description == 'Diet, "low" salt' and plans["c1"].reasondescription is None and plans["c1"].stop is None
    assert plans["c2"].description == " two\nlines " and plans["c2"].reasondescription == "" and plans["c2"].reasoncode is None
    assert plans["c3"].description == "Überwachung \\" and plans["c3"].code == -8
    lengths = [len(str(x)) for r in plans.values() for x in (r.id, r.patient, r.encounter, r.description, r.reasondescription or "")]
    assert totals["careplans"] == (3, 3, 4, sum(lengths))
    assert totals["encounters"] == (3, 1, 7, len("v1p1inpatient"))
    assert loaded.encounters.select(F.unix_micros("start") % 1_000_000).first()[0] == 6


@pytest.mark.parametrize("bad", [
    "c4,2019-01-02,,p2,e2,8,one field too few,5",
    "c4,2019-01-02,,p2,e2,8,one field,too many,5,x",
    "c4,2019-13-02,,p2,e2,8,no such month,5,x",
    "c4,2019,,p2,e2,8,no day,5,x",
    "c4,2019-01-02,,p2,e2,8.5,no whole number,5,x",
    "c4,2019-01-02,,p2,e2,99999999999999999999,too large,5,x",
])
def test_bad_records_fail_and_leave_the_earlier_tables(spark, exported, tmp_path, bad):
    dest = str(tmp_path / "out")
    load_csv_extracts(spark, str(exported), dest)
    before = writers.current_version(spark, dest)
    with open(exported / "careplans.csv", "a") as file:
        file.write(bad + "\n")
    with pytest.raises(Exception):
        load_csv_extracts(spark, str(exported), dest)
    assert writers.current_version(spark, dest) == before and open_tables(spark, dest).careplans.count() == 3
    lenient = read_csv_table(spark, str(exported), "careplans", strict=False)
    assert lenient.count() == 4 and lenient.where("id = 'c4'").first().id == "c4"


def test_announced_row_counts(spark):
    totals = spark.createDataFrame([("patients", 3), ("payers", 10), ("devices", 1)], "table_name string, rows_read long")
    found = {r.table_name: (r.difference, r.complete) for r in compare_row_counts(totals, {"patients": 4, "payers": 10, "careplans": 2}).collect()}
    assert found == {"patients": (-1, False), "payers": (0, True), "devices": (None, False), "careplans": (None, False)}


class Stopped(Exception):
    pass


def test_a_stop_at_any_step_leaves_whole_tables(spark, tmp_path, monkeypatch):
    dest = f"file://{tmp_path}/marts"
    version = lambda k: {name: spark.range(k).withColumn("version", F.lit(k)) for name in ("a", "b", "c")}
    rows = lambda: [open_tables(spark, dest).table(name).count() for name in ("a", "b", "c")]
    writers.replace_tables(version(1), dest)
    # A table that fails while the others are already written.
    for name in ("a", "b", "c"):
        broken = version(2) | {name: spark.range(2).select(F.raise_error(F.lit("stopped")).cast("int").alias("id"))}
        with pytest.raises(Exception):
            writers.replace_tables(broken, dest)
        assert rows() == [1, 1, 1]
    # A stop just before the switch.
    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(writers, "publish", stop)
        with pytest.raises(Stopped):
            writers.replace_tables(version(3), dest)
    assert rows() == [1, 1, 1]
    writers.replace_tables(version(4), dest)
    assert rows() == [4, 4, 4] and len(os.listdir(tmp_path / "marts" / "_current")) >= 2
