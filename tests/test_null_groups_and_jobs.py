"""NULL as a group of its own, tables opened by URI, and jobs that write by default."""

import datetime as dt
import os
from decimal import Decimal as D

import numpy as np
import pytest

from carelens.plans import finance
from carelens.sources.schemas import SCHEMAS
from carelens.sources.tables import open_tables
from carelens.sources.writers import current_version, files_state, replace_table
from carelens.streaming import jobs


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base = open_tables(spark, os.path.join(data_root, "sf0.001"))
    patient, payer = base.patients.first().id, base.payers.first().id
    start = dt.datetime(2001, 5, 1)
    # Made-up visits: three without a class, two emergencies, all before 2010.
    costs = [(None, "10.00"), (None, "20.00"), (None, "60.00"), ("emergency", "5.00"), ("emergency", "7.00")]
    rows = [(f"v{k}", start, start + dt.timedelta(hours=1), patient, None, None, payer, kind, 1, "visit", None, D(cost), None, None, None) for k, (kind, cost) in enumerate(costs)]
    return base.with_frames(encounters=spark.createDataFrame(rows, SCHEMAS["encounters"]))


def test_visits_without_a_class_are_a_group(spark, tables):
    by_class = {r.encounterclass: r for r in finance.cost_by_class(spark, tables).collect()}
    assert by_class[None].median_cost == 20 and by_class["emergency"].median_cost == 6
    box = {r.encounterclass: (r.n, r.q1, r.median, r.q3) for r in finance.cost_box_by_class(spark, tables).collect()}
    assert box == {None: (3, 15, 20, 40), "emergency": (2, 5.5, 6, 6.5)}
    cells = [(r.encounterclass, r.visits) for r in finance.cost_by_class_age(spark, tables).collect() if r.visits]
    assert sorted(cells, key=str) == [("emergency", 2), (None, 3)] or sorted(n for _, n in cells) == [2, 3]


def test_forecast_uses_all_years(spark, tables):
    rows = finance.cost_forecast(spark, tables).where("encounterclass = 'emergency'").toPandas().sort_values("year")
    cost = np.array([12.0] + [0.0] * 18)
    assert list(rows.year) == list(range(2001, 2023)) and np.allclose(rows.actual_cost[:19], cost)
    assert np.allclose(rows.slope, np.polyfit(np.arange(19), cost, 1)[0])


def test_written_tables_open_by_uri(spark, tables, tmp_path):
    replace_table(tables.payers, f"file://{tmp_path}/payers")
    assert open_tables(spark, f"file://{tmp_path}").payers.count() == 10
    before = files_state(spark, f"file://{tmp_path}")
    replace_table(tables.payers.limit(3), f"file://{tmp_path}/payers")
    assert open_tables(spark, f"file://{tmp_path}").payers.count() == 3 and files_state(spark, f"file://{tmp_path}") != before


def test_streams_read_by_uri(spark, data_root, tmp_path):
    merged = jobs.encounters_incremental_merge(spark, f"file://{data_root}/sf0.001", dest=f"file://{tmp_path}/merged")
    assert merged.count() == open_tables(spark, f"{data_root}/sf0.001").encounters.select("id").distinct().count()
