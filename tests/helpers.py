"""Comparison of a query's rows with the rows of its SQL statement run by DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

from carelens.sources.schemas import EXTRACTS


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in EXTRACTS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (pd.Timestamp, datetime.date)):
        ts = pd.Timestamp(v)
        return ts.tz_convert(None) if ts.tzinfo else ts
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6) -> list[str]:
    """Differences between a Spark DataFrame and an expected pandas frame, order ignored."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        missing = set(got.columns) ^ set(expected.columns)
        if missing:
            return [f"columns differ: spark {list(got.columns)} vs sql {list(expected.columns)}"]
        expected = expected[list(got.columns)]
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")
        return problems
    a = sorted([tuple(_norm(v) for v in r) for r in got.itertuples(index=False)], key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)], key=_key)
    for ra, rb in zip(a, b):
        for col, x, y in zip(got.columns, ra, rb):
            if x is None or y is None:
                if not (x is None and y is None):
                    problems.append(f"{col}: {x!r} vs {y!r} in {ra}")
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{col}: {x!r} vs {y!r} in {ra}")
            elif str(x) != str(y):
                problems.append(f"{col}: {x!r} vs {y!r} in {ra}")
        if len(problems) > 5:
            break
    return problems
