"""CSV extracts read back exactly what was written, feed the same queries, and
fail or turn to NULL on bad values as asked."""

import pytest
from pyspark.sql import functions as F

from carelens.plans import utilization
from carelens.sources.tables import open_tables
from carelens.sources.text import csv_tables, discover_tables, parse_temporal, read_csv_table
from tests.helpers import same_rows

TABLES = ["patients", "encounters", "conditions", "payers"]


@pytest.fixture(scope="module")
def csv_folder(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv"))
    t = open_tables(spark, f"{data_root}/sf0.001")
    for name in TABLES:
        (t.table(name).write.option("header", True).option("escape", '"')
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{folder}/{name}.csv"))
    return folder


@pytest.mark.parametrize("name", TABLES)
def test_round_trip_is_exact(spark, data_root, csv_folder, name):
    original = open_tables(spark, f"{data_root}/sf0.001").table(name)
    back = read_csv_table(spark, csv_folder, name)
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_queries_run_on_csv_bundle(spark, data_root, csv_folder):
    expected = utilization.readmission_summary(spark, f"{data_root}/sf0.001").toPandas()
    assert not same_rows(utilization.readmission_summary(spark, csv_tables(spark, csv_folder)), expected)


def test_bad_value_fails_strict_and_nulls_lenient(spark, tmp_path):
    # A made-up payer extract whose revenue is not a number.
    path = tmp_path / "payers.csv"
    fields = ["id", "name"] + [""] * 5 + ["0", "0", "lots"] + ["0"] * 9
    path.write_text("header\n" + ",".join(fields) + "\n")
    with pytest.raises(Exception):
        read_csv_table(spark, str(tmp_path), "payers").collect()
    row = read_csv_table(spark, str(tmp_path), "payers", strict=False).collect()[0]
    assert row.revenue is None


def test_discover_and_parse_temporal(spark, tmp_path):
    # Made-up rows: one good and one bad timestamp, and a header-only file.
    (tmp_path / "visits.csv").write_text("id,start,n\na,2019-02-17T05:07:38Z,3\nb,not a time,4\n")
    (tmp_path / "empty.csv").write_text("id,start\n")
    found = discover_tables(spark, str(tmp_path))
    assert sorted(found) == ["empty", "visits"]
    assert found["empty"].count() == 0
    assert dict(found["visits"].dtypes)["n"] == "int"
    parsed = parse_temporal(found["visits"], {"start": "timestamp"}).orderBy("id").collect()
    assert parsed[0].start is not None and parsed[1].start is None
    with pytest.raises(Exception):
        parse_temporal(found["visits"], {"start": "timestamp"}, strict=True).collect()
    dates = parse_temporal(spark.createDataFrame([("2020-04-01",), ("x",)], "d string"), {"d": "date"})
    assert dates.where(F.col("d").isNull()).count() == 1
