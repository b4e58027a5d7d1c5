"""The avoidable-visit rule on hand-made visits: each case below is one rule."""

import datetime as dt
import os

from carelens.plans.utilization import flag_avoidable_ed_visits
from carelens.sources.schemas import SCHEMAS
from carelens.sources.tables import open_tables


def _visit(vid, patient, cls, start, hours, cost, reason=None):
    # Made-up visits for the test.
    s = dt.datetime(2019, 1, 1) + dt.timedelta(days=start)
    return (vid, s, s + dt.timedelta(hours=hours), patient, None, None, None, cls, 1, "visit",
            None, cost, None, None if reason is None else 1, reason)


def test_avoidable_rule(spark, data_root):
    from decimal import Decimal as D

    visits = [
        _visit("sinus", "p1", "emergency", 0, 3, D("100.00"), "Viral sinusitis (disorder)"),
        _visit("sinus", "p1", "emergency", 0, 3, D("100.00"), "Viral sinusitis (disorder)"),  # exact copy
        _visit("mixed", "p1", "emergency", 10, 3, D("200.00"), "Acute bronchitis (disorder)"),
        _visit("admitted", "p2", "emergency", 0, 2, D("300.00"), "Sprain of ankle"),
        _visit("stay", "p2", "inpatient", 0.5, 48, D("900.00")),
        _visit("unknown", "p3", "emergency", 0, 1, D("50.00")),
        _visit("dx_only", "p3", "emergency", 20, 1, D("60.00")),
        _visit("late_stay_ed", "p4", "emergency", 0, 1, D("70.00"), "Otitis media"),
        _visit("late_stay", "p4", "inpatient", 5, 24, D("800.00")),
    ]
    conditions = [
        (dt.date(2019, 1, 11), None, "p1", "mixed", 1, "Hypertension"),
        (dt.date(2019, 1, 21), None, "p3", "dx_only", 2, "Urinary tract infection"),
    ]
    base = open_tables(spark, os.path.join(data_root, "sf0.001"))
    t = base.with_frames(
        encounters=spark.createDataFrame(visits, SCHEMAS["encounters"]),
        conditions=spark.createDataFrame(conditions, SCHEMAS["conditions"]),
    )
    got = {r.id: (r.avoidable, r.lower_acuity_group, r.admitted) for r in flag_avoidable_ed_visits(t).collect()}
    assert got == {
        "sinus": (True, "upper respiratory infection", False),
        "mixed": (False, "upper respiratory infection", False),  # one reason is not lower-acuity
        "admitted": (False, "minor injury", True),  # an inpatient stay follows within a day
        "unknown": (False, None, False),  # no recorded reason
        "dx_only": (True, "urinary tract infection", False),
        "late_stay_ed": (True, "ear or eye infection", False),  # the stay follows days later
    }
