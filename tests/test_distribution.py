"""Box-plot statistics and kernel densities against hand-computed values."""

import math

import numpy as np
import pytest

from tailpipe.operators.distribution import box_outliers, box_stats, density_grid, density_grid_binned


def _facts(spark, values, key="g"):
    return spark.createDataFrame([(key, float(v)) for v in values], "pollutant string, emissions double")


def test_box_one_to_nine_and_hundred(spark):
    row = box_stats(_facts(spark, list(range(1, 10)) + [100]), "pollutant").collect()[0]
    assert (row.q1, row.median, row.q3) == (3.25, 5.5, 7.75)
    assert (row.whisker_lo, row.whisker_hi, row.n_outliers, row.n) == (1.0, 9.0, 1, 10)
    out = box_outliers(_facts(spark, list(range(1, 10)) + [100]), "pollutant").collect()
    assert [r.emissions for r in out] == [100.0]


def test_box_whisker_never_inside_box(spark):
    row = box_stats(_facts(spark, [0, 10, 10, 10]), "pollutant").collect()[0]
    assert (row.q1, row.median, row.q3) == (7.5, 10.0, 10.0)
    assert (row.whisker_lo, row.whisker_hi, row.n_outliers) == (7.5, 10.0, 1)


def test_box_approx_follows_its_quartiles(spark):
    rng = np.random.default_rng(5)
    values = sorted(float(v) for v in rng.gamma(2, 3, 4000))
    row = box_stats(_facts(spark, values), "pollutant", method="approx", relative_error=1e-4).collect()[0]
    n = len(values)
    for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
        ranks = [i + 1 for i, v in enumerate(values) if v == q]
        # Below 1/(2e-4) facts a half-integer target rank is out of reach of any
        # value; the nearest order statistic (0.5 away) is then the best answer.
        assert ranks and min(abs(r - (1 + (n - 1) * p)) for r in ranks) <= max(1e-4 * n, 0.5)
    iqr = row.q3 - row.q1
    lo, hi = row.q1 - 1.5 * iqr, row.q3 + 1.5 * iqr
    assert row.n_outliers == sum(1 for v in values if v < lo or v > hi)


def test_density_three_points(spark):
    rows = density_grid(_facts(spark, [1, 2, 3]), "pollutant", points=3).collect()
    h = 1.0 * 3 ** (-0.2)
    assert h == pytest.approx(0.802742, abs=1e-6)
    assert [r.x for r in rows] == pytest.approx([1 - 2 * h, 2.0, 3 + 2 * h])
    assert rows[1].density == pytest.approx(0.318156, abs=1e-6)


def test_density_needs_spread(spark):
    assert density_grid(_facts(spark, [4.0]), "pollutant").count() == 0
    assert density_grid(_facts(spark, [4.0, 4.0, 4.0]), "pollutant").count() == 0


def test_binned_density_within_tolerance(spark):
    rng = np.random.default_rng(9)
    values = list(rng.lognormal(0, 1.5, 3000)) + [0.0] * 400
    facts = _facts(spark, values)
    exact = {r.i: r for r in density_grid(facts, "pollutant").collect()}
    binned = {r.i: r for r in density_grid_binned(facts, "pollutant").collect()}
    peak = max(r.density for r in exact.values())
    assert set(exact) == set(binned) == set(range(100))
    for i, r in exact.items():
        assert binned[i].x == pytest.approx(r.x, rel=1e-9)
        assert abs(binned[i].density - r.density) <= 1e-3 * peak
    assert all(math.isfinite(r.density) for r in binned.values())


def test_binned_density_falls_back_to_exact_when_bound_unconfirmed(spark):
    rng = np.random.default_rng(21)
    facts = spark.createDataFrame(
        [("a", float(v)) for v in rng.normal(0, 1, 500)] + [("b", float(v)) for v in rng.exponential(2, 300)],
        "pollutant string, emissions double",
    )
    exact = {(r.pollutant, r.i): r.density for r in density_grid(facts, "pollutant").collect()}
    strict = {(r.pollutant, r.i): r.density for r in density_grid_binned(facts, "pollutant", tolerance=1e-15).collect()}
    assert strict.keys() == exact.keys()
    assert all(strict[k] == pytest.approx(exact[k], rel=1e-12, abs=1e-15) for k in exact)
