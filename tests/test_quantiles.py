"""Exact quantiles against a brute-force definition, and approximate rank bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tailpipe.operators.clean import quantile_bounds, trim_outliers
from tailpipe.operators.quantiles import approx_quantiles, exact_quantiles


def brute_quantile(values, p):
    """vk + (h - k)(vk+1 - vk), h = 1 + (n - 1)p, k = floor(h), 1-based."""
    v = sorted(values)
    h = 1 + (len(v) - 1) * p
    k = math.floor(h)
    if k >= len(v):
        return v[-1]
    return v[k - 1] + (h - k) * (v[k] - v[k - 1])


def test_one_to_hundred(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)], "emissions double")
    row = quantile_bounds(df).collect()[0]
    assert row["lower"] == pytest.approx(1.99)
    assert row["upper"] == pytest.approx(99.01)
    assert row["n"] == 100
    kept = trim_outliers(df).collect()
    assert sorted(r[0] for r in kept) == [float(i) for i in range(2, 100)]


def test_all_equal_keeps_everything(spark):
    df = spark.createDataFrame([(3.5,)] * 7, "emissions double")
    assert trim_outliers(df).count() == 7


def test_empty_and_all_null(spark):
    empty = spark.createDataFrame([], "emissions double")
    assert quantile_bounds(empty).count() == 0
    assert trim_outliers(empty).count() == 0
    nulls = spark.createDataFrame([(None,), (float("nan"),)], "emissions double")
    assert quantile_bounds(nulls).count() == 0
    assert trim_outliers(nulls.where("emissions IS NOT NULL AND NOT isnan(emissions)")).count() == 0


def test_groups_with_null_key_and_skew(spark):
    # One key holds most rows; NULL is a group of its own.
    rows = [("hot", float(i % 50)) for i in range(3000)] + [(None, 1.0), (None, 5.0), ("cold", -2.0)]
    df = spark.createDataFrame(rows, "pollutant string, emissions double")
    got = {r["pollutant"]: r for r in exact_quantiles(df, "emissions", [0.25, 0.5, 0.75], ["pollutant"]).collect()}
    for key in ("hot", None, "cold"):
        vals = [v for k, v in rows if k == key]
        assert got[key]["n"] == len(vals)
        for name, p in (("q0", 0.25), ("q1", 0.5), ("q2", 0.75)):
            assert got[key][name] == pytest.approx(brute_quantile(vals, p), rel=1e-12, abs=1e-12)


values_strategy = st.lists(
    st.one_of(
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
        st.sampled_from([0.0, 0.0, 1e-5, -0.0, 123.456]),
    ),
    min_size=1,
    max_size=300,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=values_strategy, p=st.sampled_from([0.0, 0.01, 0.25, 0.5, 0.99, 1.0]))
def test_exact_matches_brute_force(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    row = exact_quantiles(df, "v", [p]).collect()[0]
    assert row["n"] == len(values)
    assert row["q0"] == pytest.approx(brute_quantile(values, p), rel=1e-9, abs=1e-9)


def test_small_bucket_count_still_exact(spark):
    # Few buckets force many refinement passes; the answer must not change.
    rng = np.random.default_rng(7)
    values = list(rng.lognormal(0, 3, 2000)) + [0.0] * 500 + list(-rng.random(30))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    row = exact_quantiles(df, "v", [0.01, 0.5, 0.99], buckets=4).collect()[0]
    for name, p in (("q0", 0.01), ("q1", 0.5), ("q2", 0.99)):
        assert row[name] == pytest.approx(brute_quantile(values, p), rel=1e-12)


def test_approx_rank_error(spark):
    rng = np.random.default_rng(3)
    values = sorted(float(v) for v in rng.exponential(5, 5000))
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    row = approx_quantiles(df, "v", [0.01, 0.99], relative_error=0.01).collect()[0]
    n = len(values)
    for name, p in (("q0", 0.01), ("q1", 0.99)):
        lo_rank = values.index(row[name]) + 1
        hi_rank = n - values[::-1].index(row[name])
        assert any(abs(r - p * n) <= 0.01 * n for r in range(lo_rank, hi_rank + 1))


def test_rejects_bad_probability(spark):
    df = spark.createDataFrame([(1.0,)], "v double")
    with pytest.raises(ValueError):
        exact_quantiles(df, "v", [1.5])


def _rank_ok(sorted_values, q, target, tol):
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == q]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol


@pytest.mark.parametrize("n", [7, 41, 500, 20000])
def test_approx_meets_rank_bound_or_is_nearest(spark, n):
    rng = np.random.default_rng(n)
    values = sorted(float(v) for v in rng.normal(0, 1, n))
    df = spark.createDataFrame([("g", v) for v in values], "k string, v double").repartition(3)
    row = approx_quantiles(df, "v", [0.25, 0.5, 0.75], ["k"], relative_error=1e-4).collect()[0]
    for name, p in (("q0", 0.25), ("q1", 0.5), ("q2", 0.75)):
        target = 1 + (n - 1) * p
        assert _rank_ok(values, row[name], target, max(1e-4 * n, 0.5))


def test_nearest_interpolation(spark):
    df = spark.createDataFrame([(float(v),) for v in (10, 20, 30, 40)], "v double")
    row = exact_quantiles(df, "v", [0.25, 0.5], interpolation="nearest").collect()[0]
    # Ranks 1.75 and 2.5 round to 2 and 3.
    assert (row["q0"], row["q1"]) == (20.0, 30.0)


def test_join_and_checkpoint_paths_agree(spark, monkeypatch):
    import tailpipe.operators.quantiles as quantiles_module

    rng = np.random.default_rng(17)
    rows = [(k, float(v)) for k in ("a", "b", None) for v in rng.lognormal(0, 2, 700)] + [("a", 0.0)] * 200
    df = spark.createDataFrame(rows, "k string, v double")
    literal = {r["k"]: r for r in exact_quantiles(df, "v", [0.01, 0.5, 0.99], ["k"]).collect()}
    # The literal pass handles grouped states too, when asked to directly.
    open_rows = [r for r in quantiles_module._first_pass(
        df.select("k", F.col("v").alias("_v")), ["k"], [0.5], 64).collect() if not r["resolved"]]
    if open_rows:
        active = spark.createDataFrame(open_rows)
        direct = quantiles_module._refine_literal(df.select("k", F.col("v").alias("_v")), open_rows, active, ["k"], 64)
        assert direct.count() == len(open_rows)
    monkeypatch.setattr(quantiles_module, "LITERAL_RANGE_LIMIT", 0)
    monkeypatch.setattr(quantiles_module, "LOCAL_ROW_LIMIT", 0)
    joined = {r["k"]: r for r in exact_quantiles(df, "v", [0.01, 0.5, 0.99], ["k"]).collect()}
    assert joined.keys() == literal.keys()
    for k in literal:
        vals = [v for kk, v in rows if kk == k]
        for name, p in (("q0", 0.01), ("q1", 0.5), ("q2", 0.99)):
            assert joined[k][name] == literal[k][name] == pytest.approx(brute_quantile(vals, p), rel=1e-12)
