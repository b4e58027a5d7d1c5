"""Episodes, survival, outreach, coverage, cost curve and readings against plain loops over made-up rows."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest

from carelens.plans import care_paths, finance
from carelens.sources.schemas import SCHEMAS
from carelens.sources.tables import open_tables

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
START = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return open_tables(spark, os.path.join(data_root, "sf0.001"))


def table(spark, name: str, rows: list[dict]):
    fields = [f.name for f in SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).repartition(4)


def test_episodes_match_a_loop(spark, tables):
    rng = random.Random(1)
    visits = []
    for k in range(600):
        start = START + HOUR * rng.randint(0, 24 * 700)
        stop = rng.choice([None, start - DAY, start + HOUR * rng.randint(0, 200)])
        # Half of all visits belong to one patient.
        visits.append(dict(id=f"v{k}", patient="hot" if k % 2 else f"p{k % 7}", start=start, stop=stop, total_claim_cost=rng.choice([None, D("10.50")]),
                           encounterclass=rng.choice(["emergency", "inpatient", "wellness"])))
    chain = [dict(id=f"c{k}", patient="chain", start=START + k * DAY, stop=START + k * DAY, encounterclass="emergency") for k in range(60)]
    inside = [dict(id="i0", patient="inside", start=START, stop=START + 90 * DAY, encounterclass="inpatient"),
              dict(id="i1", patient="inside", start=START + 40 * DAY, stop=START + 41 * DAY, encounterclass="emergency"),
              dict(id="i2", patient="inside", start=START + 91 * DAY, stop=None, encounterclass="emergency")]
    rows = visits + visits[:50] + chain + inside
    expected = {}
    for patient in {v["patient"] for v in rows}:
        own = sorted({v["id"]: v for v in rows if v["patient"] == patient and v["encounterclass"] != "wellness"}.values(), key=lambda v: v["start"])
        episodes = []
        for v in own:
            end = max(v["start"], v["stop"] or v["start"])
            if not episodes or v["start"] > episodes[-1][1] + DAY:
                episodes.append([v["start"], end, 0, None])
            last = episodes[-1]
            last[1], last[2] = max(last[1], end), last[2] + 1
            if v.get("total_claim_cost"):
                last[3] = (last[3] or 0) + v["total_claim_cost"]
        for before, e in zip([None, *episodes], episodes):
            gap = before and round((e[0] - before[1]) / DAY, 9)
            expected[patient, e[0]] = (e[1], e[2], e[3], gap, bool(before) and gap <= 30)
    found = care_paths.acute_episodes(spark, tables.with_frames(encounters=table(spark, "encounters", rows))).collect()
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert {(r.patient, utc(r.episode_start)): (utc(r.episode_end), r.visits, r.total_cost, r.days_since_previous and round(r.days_since_previous, 9), r.readmission) for r in found} == expected
    assert [r.visits for r in found if r.patient in ("chain", "inside")] in ([60, 3], [3, 60])


def test_survival_matches_a_loop(spark, tables):
    rng = random.Random(2)
    patients = {f"p{k}": rng.choice([None, START.date() - DAY * rng.randint(0, 400)]) for k in range(80)}
    rows = [dict(patient=rng.choice(list(patients)), code=rng.choice([1, 2]), start=START.date() - DAY * rng.randint(0, 300), description=rng.choice("ab")) for _ in range(200)]
    rows += [dict(patient="unknown", code=1, start=START.date()), dict(patient="p0", code=3, start=dt.date(2021, 1, 1))]
    expected = {}
    for code in (1, 2, 3):
        days = []
        for p, death in patients.items():
            own = [r["start"] for r in rows if r["patient"] == p and r["code"] == code]
            if own and (n := ((death or dt.date(2020, 4, 1)) - min(own)).days) >= 0:
                days.append((n, death is not None))
        share = 1.0
        for n in sorted({n for n, died in days if died}):
            at_risk, deaths = sum(m >= n for m, _ in days), days.count((n, True))
            share *= 1 - deaths / at_risk
            expected[code, n] = (at_risk, deaths, pytest.approx(share))
    people = table(spark, "patients", [dict(id=p, birthdate=dt.date(1950, 1, 1), deathdate=d) for p, d in patients.items()])
    found = care_paths.survival_after_diagnosis(spark, tables.with_frames(patients=people, conditions=table(spark, "conditions", rows))).collect()
    assert {(r.code, r.days): (r.at_risk, r.deaths, r.survival) for r in found} == expected


def test_outreach(spark, tables):
    day = START.date()
    ill = lambda patient, code, **more: dict(patient=patient, code=code, start=day, description="Asthma ") | more
    plan = lambda patient, code, stop: dict(id=f"{patient}{code}{stop}", patient=patient, reasoncode=code, start=day, stop=stop)
    t = tables.with_frames(
        patients=table(spark, "patients", [dict(id="alive"), dict(id="dead", deathdate=day), dict(id="new")]),
        conditions=table(spark, "conditions", [ill("alive", 1), ill("alive", 1, start=day - DAY, description="ASTHMA"), ill("alive", 2), ill("alive", 3), ill("dead", 1), ill("new", 4),
                                               ill("new", 5, stop=day), ill("new", 6, description="Sprain"), ill("new", 7, description=None)]),
        careplans=table(spark, "careplans", [plan("alive", 1, day), plan("alive", 2, None), plan("alive", 2, day), plan("alive", None, None), plan("new", 3, None)]),
        encounters=table(spark, "encounters", [dict(id=f"e{k}", patient="alive", start=START + k * DAY) for k in range(3)]))
    found = {(r.patient_id, r.code): (r.onset_date, r.had_plan, r.last_visit is not None) for r in care_paths.care_plan_outreach(spark, t).collect()}
    assert found == {("alive", 1): (day - DAY, True, True), ("alive", 3): (day, False, True), ("new", 4): (day, False, False)}


def test_coverage_periods(spark, tables):
    insured, other = [r.id for r in tables.payers.where("name <> 'NO_INSURANCE'").take(2)]
    none = tables.payers.where("name = 'NO_INSURANCE'").first().id
    spans = [("a", 2000, 2010, insured), ("a", 2003, 2004, other), ("a", 2011, 2012, other), ("a", 2015, 2015, insured), ("a", 2013, 2014, none),
             ("b", 2005, 2004, insured), ("b", 2001, 2001, "unknown"), ("c", 1999, 1999, insured)] * 2
    rows = [dict(zip(("patient", "start_year", "end_year", "payer"), s)) for s in spans]
    found = finance.coverage_periods(spark, tables.with_frames(payer_transitions=table(spark, "payer_transitions", rows))).collect()
    assert {tuple(r) for r in found} == {("a", 2000, 2012, 13, 2, None), ("a", 2015, 2015, 1, 1, 2), ("c", 1999, 1999, 1, 1, None)}


@pytest.mark.parametrize("costs", [[10, 10, 10, 20, 50], [7], [0, 0], [None], [(k * 37) % 11 for k in range(333)]])
def test_concentration_curve_is_exact(spark, tables, costs):
    rows = [dict(id=f"v{k}", total_claim_cost=None if c is None else D(c)) for k, c in enumerate(costs)]
    found = finance.concentration_curve(spark, tables.with_frames(encounters=table(spark, "encounters", rows + rows[:1]))).collect()
    known = sorted(c for c in costs if c is not None)
    expected = {}
    for p in range(1, 101) if known else ():
        k = -(-p * len(known) // 100)
        expected[p] = (k, sum(known[:k]), pytest.approx(100 * sum(known[:k]) / sum(known)) if sum(known) else None)
    assert len(found) == len(expected) and {r.pct_claims: (r.claims, r.cost, r.pct_cost) for r in found} == expected
