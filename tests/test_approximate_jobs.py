"""Approximate jobs meet their stated error bounds on the inventory tables."""

import os

import numpy as np
import pytest

from tailpipe.plans import jobs


def _present_values(spark, data_dir):
    facts = jobs._present(spark, data_dir)
    return np.sort(np.array([r[0] for r in facts.select("emissions").collect()]))


def _rank_range(sorted_values, v):
    lo = int(np.searchsorted(sorted_values, v, side="left")) + 1
    hi = int(np.searchsorted(sorted_values, v, side="right"))
    return lo, hi


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_bounds_and_trim(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    values = _present_values(spark, data_dir)
    n = len(values)
    row = jobs.quantile_bounds_approx(spark, data_dir).collect()[0]
    assert row["n"] == n
    for v, p in ((row["lower"], 0.01), (row["upper"], 0.99)):
        lo, hi = _rank_range(values, v)
        assert lo <= hi, "bound must be a value of the facts"
        assert min(abs(r - p * n) for r in (lo, hi, min(max(round(p * n), lo), hi))) <= 0.01 * n
    kept = np.sort(np.array([r.emissions for r in jobs.trim_outliers_approx(spark, data_dir).collect()]))
    a, b = kept.min(), kept.max()
    assert len(kept) == int(((values >= a) & (values <= b)).sum())
    assert a <= values[int(0.02 * n)] and b >= values[int(0.98 * n) - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binned_density_close_to_exact(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = {(r.year, r.i): r for r in jobs.density_grid(spark, data_dir).collect()}
    binned = {(r.year, r.i): r for r in jobs.density_grid_binned(spark, data_dir).collect()}
    assert set(exact) == set(binned)
    peak = {}
    for (year, _), r in exact.items():
        peak[year] = max(peak.get(year, 0.0), r.density)
    for key, r in exact.items():
        assert binned[key].x == pytest.approx(r.x, rel=1e-9)
        assert abs(binned[key].density - r.density) <= 1e-3 * peak[key[0]]


def test_approximate_box_stats(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    clean = jobs._clean(spark, data_dir)
    by_group = {}
    for r in clean.select("pollutant", "emissions").collect():
        by_group.setdefault(r.pollutant, []).append(r.emissions)
    for row in jobs.box_stats_approx(spark, data_dir).collect():
        values = np.sort(np.array(by_group[row.pollutant]))
        n = len(values)
        assert row.n == n
        for q, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            lo, hi = _rank_range(values, q)
            target = 1 + (n - 1) * p
            nearest = min(max(target, lo), hi)
            assert lo <= hi and abs(nearest - target) <= max(1e-4 * n, 0.5)
        iqr = row.q3 - row.q1
        f_lo, f_hi = row.q1 - 1.5 * iqr, row.q3 + 1.5 * iqr
        inside = values[(values >= f_lo) & (values <= f_hi)]
        assert row.n_outliers == n - len(inside)
        assert row.whisker_lo == min(row.q1, inside.min()) and row.whisker_hi == max(row.q3, inside.max())
