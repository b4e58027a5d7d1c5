"""The summary operators against pandas on small rows built here (NULLs, ties and
repeated rows included)."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelens.operators.summaries import compare_mix, corr_matrix, crosstab, describe, peak


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(11)
    data = []
    for i in range(400):
        a = rnd.choice([1.0, 2.0, 2.0, 3.0, 5.0, None])
        b = None if i % 13 == 0 else round(rnd.gauss(50, 12), 2)
        c = float(i % 7)
        data.append((rnd.choice(["x", "y", "z", None]), rnd.choice(["M", "F"]), a, b, c))
    data += data[:20]
    pdf = pd.DataFrame(data, columns=["grp", "sex", "a", "b", "c"])
    return spark.createDataFrame(data, "grp string, sex string, a double, b double, c double"), pdf


def test_describe_matches_pandas(rows):
    df, pdf = rows
    got = describe(df, ["a", "b"]).toPandas().set_index("variable")
    for col in ["a", "b"]:
        s = pdf[col].dropna()
        assert got.loc[col, "count"] == len(s)
        assert np.isclose(got.loc[col, "mean"], s.mean())
        assert np.isclose(got.loc[col, "std"], s.std())
        assert np.isclose(got.loc[col, "min"], s.min()) and np.isclose(got.loc[col, "max"], s.max())
        for name, p in {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}.items():
            assert np.isclose(got.loc[col, name], s.quantile(p)), (col, name)
        assert np.isclose(got.loc[col, "iqr"], s.quantile(0.75) - s.quantile(0.25))
        assert np.isclose(got.loc[col, "skewness"], s.skew())
        assert np.isclose(got.loc[col, "kurtosis"], s.kurt())


@pytest.mark.parametrize("agg", ["count", "sum", "mean"])
def test_crosstab_matches_pandas(rows, agg):
    df, pdf = rows
    got = crosstab(df, "grp", "sex", None if agg == "count" else "b", agg, fill=0.0, normalize=True).toPandas()
    keyed = pdf.dropna(subset=["grp", "sex"])
    if agg == "count":
        want = pd.crosstab(keyed["grp"], keyed["sex"])
    else:
        want = pd.crosstab(keyed["grp"], keyed["sex"], values=keyed["b"], aggfunc=agg).fillna(0.0)
    for r in got.itertuples():
        assert np.isclose(r.cell, want.loc[r.grp, r.sex]), (r.grp, r.sex)
        assert np.isclose(r.pct, 100.0 * want.loc[r.grp, r.sex] / want.loc[r.grp].sum())
    assert len(got) == want.size


def test_compare_mix_overlapping_cohorts(rows):
    df, pdf = rows
    got = compare_mix(df, "grp", {"high_b": F.col("b") > 55, "all": F.lit(True)}).toPandas()
    for cohort, mask in [("high_b", pdf["b"] > 55), ("all", pd.Series(True, index=pdf.index))]:
        sub = pdf[mask]
        counts = sub["grp"].value_counts(dropna=False)
        for r in got[got.cohort == cohort].itertuples():
            key = np.nan if r.grp is None else r.grp
            n = counts.get(key, 0) if key == key else sub["grp"].isna().sum()
            assert r.rows == n
            assert np.isclose(r.pct, 100.0 * n / len(sub))


def test_peak_breaks_ties_by_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,), (None,), (None,)], "v string")
    got = peak(df, "v").first()
    assert (got.v, got["count"]) == ("a", 2)


def test_corr_matrix_pairwise_complete(rows):
    df, pdf = rows
    got = corr_matrix(df, ["a", "b", "c"]).toPandas()
    want = pdf[["a", "b", "c"]].corr()
    assert len(got) == 9
    for r in got.itertuples():
        assert np.isclose(r.r, want.loc[r.var_x, r.var_y]), (r.var_x, r.var_y)
