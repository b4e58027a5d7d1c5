"""The distributed operators against brute-force computations on small rows built here."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from carelens.operators.ranks import mid_ranks, percentiles, running_totals, value_counts
from carelens.operators.sequence import with_previous
from carelens.operators.stats import (
    box_stats, chi_square, histogram, jarque_bera, kruskal_wallis, mann_whitney, moments, pearson, spearman,
)


def _rank(a):
    return pd.Series(a).rank(method="average").to_numpy()


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        g = rnd.choice(["a", "b", "c"])
        v = float(rnd.choice([0, 1, 1, 2, 3, 5, 8, 13])) if i % 3 else round(rnd.gauss(10, 4), 1)
        rows.append((i, g, v if i % 17 else None))
    rows.append((1000, "a", 1e6))
    return spark.createDataFrame(rows, "id long, g string, v double")


def test_percentiles_match_numpy(values):
    got = {r["g"]: r for r in percentiles(values, "v", {"p10": 0.1, "med": 0.5, "p95": 0.95}, ["g"]).collect()}
    pdf = values.toPandas().dropna()
    for g, part in pdf.groupby("g"):
        for name, p in (("p10", 0.1), ("med", 0.5), ("p95", 0.95)):
            assert math.isclose(got[g][name], float(np.percentile(part["v"], p * 100)), rel_tol=1e-9, abs_tol=1e-9)


def test_percentiles_single_value_group(spark):
    df = spark.createDataFrame([(1.5,)], "v double")
    assert percentiles(df, "v", {"m": 0.5}).collect()[0]["m"] == 1.5


def test_mid_ranks_match_pandas(values):
    got = {r["v"]: r["rank"] for r in mid_ranks(values, "v").collect()}
    pdf = values.toPandas().dropna()
    expected = dict(zip(pdf["v"], _rank(pdf["v"])))
    for v, r in expected.items():
        assert got[v] == pytest.approx(r)


def test_running_totals_with_text_buckets(spark):
    ids = [f"{i:04x}-{i * 7 % 13}" for i in range(300)]
    df = spark.createDataFrame([(s,) for s in ids], "k string")
    rt = running_totals(value_counts(df, "k"), "k", (), ("cnt",), bucket=F.substring("k", 1, 2)).collect()
    got = {r["k"]: r["cnt_before"] for r in rt}
    for pos, k in enumerate(sorted(ids)):
        assert got[k] == pos


@pytest.mark.parametrize("bucketing", ["month", "day"])
def test_with_previous_matches_shift(spark, bucketing):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        patient = "hot" if i % 3 == 0 else f"p{rnd.randint(0, 20)}"
        start = pd.Timestamp("2001-01-01", tz="UTC") + pd.Timedelta(days=rnd.randint(0, 3000), hours=rnd.randint(0, 23))
        rows.append((f"e{i:04d}", patient, start.to_pydatetime(), f"c{i % 5}"))
    df = spark.createDataFrame(rows, "id string, patient string, start timestamp, cls string")
    from carelens.operators.sequence import day_bucket, month_bucket
    bucket = (month_bucket if bucketing == "month" else day_bucket)("start")
    got = {r["id"]: r["prev_cls"] for r in with_previous(df, "patient", ["start", "id"], ["cls"], bucket).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "patient", "start", "cls"]).sort_values(["patient", "start", "id"])
    pdf["prev"] = pdf.groupby("patient")["cls"].shift(1)
    for _, r in pdf.iterrows():
        assert got[r["id"]] == (None if pd.isna(r["prev"]) else r["prev"])


def test_histogram_counts_and_edges(spark):
    vals = [0.0, 1.0, 2.0, 2.5, 10.0, 10.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    rows = sorted(histogram(df, "v", 4).collect(), key=lambda r: r["bin"])
    counts, edges = np.histogram(vals, bins=4)
    assert [r["count"] for r in rows] == list(counts)
    assert [r["bin_lo"] for r in rows] == pytest.approx(list(edges[:-1]))
    single = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 2).collect()
    assert sum(r["count"] for r in single) == 2


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]
    r = box_stats(spark.createDataFrame([(v,) for v in vals], "v double"), "v").collect()[0]
    q1, q3 = np.percentile(vals, [25, 75])
    assert r["q1"] == pytest.approx(q1) and r["q3"] == pytest.approx(q3)
    assert r["whisker_hi"] == 5.0 and r["outliers"] == 1


def test_moments_bias_corrected(values):
    r = moments(values, "v").collect()[0]
    s = values.toPandas()["v"].dropna()
    assert r["skewness"] == pytest.approx(s.skew()) and r["kurtosis"] == pytest.approx(s.kurt())
    const = moments(values.sparkSession.createDataFrame([(2.0,)] * 5, "v double"), "v").collect()[0]
    assert const["skewness"] == 0.0 and const["kurtosis"] == 0.0


def test_pearson_and_spearman(values):
    df = values.withColumn("w", F.col("v") * F.col("v") + F.col("id") % 5)
    pdf = df.toPandas().dropna()
    r = pearson(df, "v", "w").collect()[0]
    assert r["r"] == pytest.approx(np.corrcoef(pdf["v"], pdf["w"])[0, 1])
    s = spearman(df, "v", "w").collect()[0]
    assert s["rho"] == pytest.approx(np.corrcoef(_rank(pdf["v"]), _rank(pdf["w"]))[0, 1])
    assert s["n"] == len(pdf)


def test_mann_whitney_formula(values):
    pdf = values.toPandas().dropna()
    pdf = pdf[pdf["g"].isin(["a", "b"])]
    ranks = _rank(pdf["v"])
    n1 = int((pdf["g"] == "a").sum())
    n2 = len(pdf) - n1
    u = ranks[(pdf["g"] == "a").to_numpy()].sum() - n1 * (n1 + 1) / 2
    _, t = np.unique(pdf["v"], return_counts=True)
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - (t ** 3 - t).sum() / (n * (n - 1))))
    p = min(1.0, math.erfc(((abs(u - n1 * n2 / 2) - 0.5) / sigma) / math.sqrt(2)))
    r = mann_whitney(values, "v", "g", "a", "b").collect()[0]
    assert r["statistic"] == pytest.approx(u) and r["p_value"] == pytest.approx(p)


def test_kruskal_wallis_formula(values):
    pdf = values.toPandas().dropna()
    ranks = _rank(pdf["v"])
    n = len(pdf)
    s = sum(ranks[(pdf["g"] == g).to_numpy()].sum() ** 2 / (pdf["g"] == g).sum() for g in pdf["g"].unique())
    _, t = np.unique(pdf["v"], return_counts=True)
    h = (12 / (n * (n + 1)) * s - 3 * (n + 1)) / (1 - (t ** 3 - t).sum() / (n ** 3 - n))
    r = kruskal_wallis(values, "v", "g").collect()[0]
    assert r["statistic"] == pytest.approx(h) and r["k"] == 3


def test_chi_square_with_and_without_correction(spark):
    rows = [("x", "u")] * 10 + [("x", "v")] * 20 + [("y", "u")] * 30 + [("y", "v")] * 5
    df = spark.createDataFrame(rows, "a string, b string")
    obs = np.array([[10, 20], [30, 5]], dtype=float)
    e = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    d = np.abs(obs - e)
    yates = (((d - np.minimum(0.5, d)) ** 2) / e).sum()
    r = chi_square(df, "a", "b").collect()[0]
    assert r["chi2"] == pytest.approx(yates) and r["dof"] == 1
    rows3 = rows + [("z", "u")] * 4
    obs3 = np.array([[10, 20], [30, 5], [4, 0]], dtype=float)
    e3 = obs3.sum(1, keepdims=True) * obs3.sum(0, keepdims=True) / obs3.sum()
    r3 = chi_square(spark.createDataFrame(rows3, "a string, b string"), "a", "b").collect()[0]
    assert r3["chi2"] == pytest.approx(((obs3 - e3) ** 2 / e3).sum()) and r3["dof"] == 2
    assert r3["cramers_v"] == pytest.approx(math.sqrt(r3["chi2"] / (obs3.sum() * 1)))


def test_jarque_bera(values):
    r = jarque_bera(values, "v").collect()[0]
    s = values.toPandas()["v"].dropna()
    g1 = ((s - s.mean()) ** 3).mean() / s.var(ddof=0) ** 1.5
    g2 = ((s - s.mean()) ** 4).mean() / s.var(ddof=0) ** 2 - 3
    assert r["statistic"] == pytest.approx(len(s) / 6 * (g1 ** 2 + g2 ** 2 / 4))
