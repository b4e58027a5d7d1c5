"""Banding schemes that turn a number into an ordered label.

A band is a label plus an integer sort key. Right-closed schemes follow the
convention (lo, hi]; values outside every band get NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting age groups, right-closed: (0,18] ... (80,120].
AGE_GROUP_EDGES = (0, 18, 35, 50, 65, 80, 120)
AGE_GROUP_LABELS = ("0-17", "18-34", "35-49", "50-64", "65-79", "80+")

# Star-schema age groups, left-closed from 0 with an open top.
STAR_AGE_EDGES = (18, 30, 45, 60, 75)
STAR_AGE_LABELS = ("0-17", "18-29", "30-44", "45-59", "60-74", "75+")

# Life stages, left-closed.
LIFE_STAGE_EDGES = (18, 40, 65)
LIFE_STAGE_LABELS = ("Pediatric (0-17)", "Young Adult (18-39)", "Middle Age (40-64)", "Senior (65+)")

# Emergency visit counts per patient, right-closed.
ED_FREQUENCY_EDGES = (0, 1, 2, 3, 5, 10, 100)
ED_FREQUENCY_LABELS = ("1 visit", "2 visits", "3 visits", "4-5 visits", "6-10 visits", "10+ visits")

# Open-medication counts per patient, right-closed.
MED_COUNT_EDGES = (0, 1, 3, 5, 10, 50)
MED_COUNT_LABELS = ("1", "2-3", "4-5", "6-10", "10+")

# Dashboard utilization bands on visit counts, left-closed.
UTILIZATION_EDGES = (10, 20)
UTILIZATION_LABELS = ("Low Utilizer", "Medium Utilizer", "High Utilizer")

# Dashboard out-of-pocket bands, left-closed.
OOP_EDGES = (500, 2000, 5000)
OOP_LABELS = ("0-499", "500-1999", "2000-4999", "5000+")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def right_closed(value, edges: Sequence[float], labels: Sequence[str], sort: bool = False) -> Column:
    """Label of the band (edges[i], edges[i+1]] holding ``value``; NULL outside."""
    v = _c(value)
    expr = None
    for i, label in enumerate(labels):
        out = F.lit(i + 1) if sort else F.lit(label)
        cond = (v > F.lit(edges[i])) & (v <= F.lit(edges[i + 1]))
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return expr


def left_closed(value, edges: Sequence[float], labels: Sequence[str], sort: bool = False) -> Column:
    """Label for open-ended bands [-inf, e0), [e0, e1), ..., [e_last, inf); NULL for NULL."""
    v = _c(value)
    expr = None
    for i, edge in enumerate(edges):
        out = F.lit(i + 1) if sort else F.lit(labels[i])
        expr = F.when(v < F.lit(edge), out) if expr is None else expr.when(v < F.lit(edge), out)
    last = F.lit(len(labels)) if sort else F.lit(labels[-1])
    return F.when(v.isNull(), F.lit(None)).otherwise(expr.otherwise(last))


def age_group(age) -> Column:
    return right_closed(age, AGE_GROUP_EDGES, AGE_GROUP_LABELS)


def star_age_group(age) -> Column:
    return left_closed(age, STAR_AGE_EDGES, STAR_AGE_LABELS)


def life_stage(age) -> Column:
    return left_closed(age, LIFE_STAGE_EDGES, LIFE_STAGE_LABELS)


def decade_band(age) -> Column:
    """'0-9', '10-19', ..., '80-89', '90+' (negative ages fall in '0-9')."""
    v = _c(age)
    lo = (F.floor(v / 10) * 10).cast("int")
    return (
        F.when(v.isNull(), F.lit(None))
        .when(v >= 90, F.lit("90+"))
        .when(v < 10, F.lit("0-9"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))
    )
