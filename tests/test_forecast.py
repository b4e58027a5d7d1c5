"""The cost trend and forecast against numpy least squares on hand-made visits."""

import datetime as dt
import os
from decimal import Decimal as D

import numpy as np

from carelens.plans.finance import cost_forecast
from carelens.sources.schemas import SCHEMAS
from carelens.sources.tables import open_tables


def _visit(vid, year, payer, cls, cost):
    # Made-up visits for the test.
    s = dt.datetime(year, 6, 1)
    return (vid, s, s + dt.timedelta(hours=1), "p", None, None, payer, cls, 1, "visit",
            None, D(cost), None, None, None)


def test_forecast_matches_least_squares(spark, data_root):
    base = open_tables(spark, os.path.join(data_root, "sf0.001"))
    payer = base.payers.select("id", "name").orderBy("id").first()
    rows = []
    costs = {2012: "100.00", 2013: "180.00", 2016: "330.00", 2019: "500.00"}  # other years have no visit
    for i, (year, cost) in enumerate(costs.items()):
        rows.append(_visit(f"a{i}", year, payer.id, "emergency", cost))
    rows.append(_visit("a1", 2013, payer.id, "emergency", "180.00"))  # exact copy, counted once
    rows.append(_visit("late", 2020, payer.id, "emergency", "999.00"))  # partial extract year, not fitted
    rows.append(_visit("nobody", 2015, "no-such-payer", "emergency", "777.00"))  # unknown payer
    for year in range(2010, 2020):
        rows.append(_visit(f"w{year}", year, payer.id, "wellness", "50.00"))
    t = base.with_frames(encounters=spark.createDataFrame(rows, SCHEMAS["encounters"]))
    got = cost_forecast(spark, t, fit_years=10, horizon=3).toPandas()

    years = np.arange(2010, 2020)
    y = np.array([float(costs.get(int(v), 0)) for v in years])
    slope, intercept = np.polyfit(years - 2010, y, 1)
    em = got[got.encounterclass == "emergency"].sort_values("year")
    assert list(em.year) == list(range(2010, 2023))
    assert list(em.kind) == ["history"] * 10 + ["forecast"] * 3
    assert np.allclose(em.actual_cost.iloc[:10], y) and em.actual_cost.iloc[10:].isna().all()
    assert np.allclose(em.slope, slope)
    assert np.allclose(em.trend_cost, np.maximum(intercept + slope * (em.year - 2010), 0.0))
    r2 = np.corrcoef(years, y)[0, 1] ** 2
    assert np.allclose(em.r2, r2)
    wl = got[got.encounterclass == "wellness"]
    assert np.allclose(wl.slope, 0.0) and np.allclose(wl.r2, 1.0) and np.allclose(wl.trend_cost, 50.0)
    assert set(got.payer_name) == {payer.name}
