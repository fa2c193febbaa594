"""Summaries from the cube against direct aggregation, and their edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailpipe.operators.summary import (
    cube_stage_counts,
    distinct_keys,
    ordered_summary,
    pollutant_summary,
    query_facts,
    summary_cube,
    temporal_summary,
    top_contributors,
    vehicle_summary,
)

SCHEMA = "TOID string, pollutant string, emissions_units string, year int, vehicle_type string, emissions double"


def _facts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_cube_rollups_equal_direct_aggregation(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(4000):
        rows.append((f"t{i % 97}", ["nox", "co2", None, "NOX"][i % 4], "u", [2019, 2025, 2030][i % 3],
                     ["Taxi", "Car-Diesel", "Total"][i % 7 % 3], float(rng.lognormal(2, 2))))
    facts = _facts(spark, rows).repartition(5)
    cube = summary_cube(facts)
    got = {(r.year, r.pollutant): r for r in temporal_summary(cube, digits=None).collect()}
    want = facts.groupBy("year", "pollutant").agg(
        F.sum("emissions").alias("sum"), F.avg("emissions").alias("mean"), F.stddev_samp("emissions").alias("std")
    ).collect()
    assert len(got) == len(want)
    for w in want:
        g = got[(w.year, w.pollutant)]
        assert g["sum"] == pytest.approx(w["sum"], rel=1e-12)
        assert g["mean"] == pytest.approx(w["mean"], rel=1e-12)
        assert g["std"] == pytest.approx(w["std"], rel=1e-9)
    v = vehicle_summary(cube, digits=None)
    assert v.agg(F.sum("count")).collect()[0][0] == 4000


def test_single_fact_std_null_and_null_group_first(spark):
    facts = _facts(spark, [("a", None, "u", 2019, "Taxi", 1.0), ("b", "nox", "u", 2019, "Taxi", 0.125)])
    rows = temporal_summary(summary_cube(facts)).collect()
    assert rows[0]["pollutant"] is None and rows[0]["std"] is None
    assert rows[1]["sum"] == 0.13


def test_temporal_and_pollutant_hold_the_same_rows(spark):
    facts = _facts(spark, [("a", p, "u", y, "Taxi", float(i)) for i, (p, y) in
                           enumerate([("nox", 2019), ("co2", 2025), ("nox", 2025), ("co2", 2019)] * 3)])
    cube = summary_cube(facts)
    t = sorted((r.year, r.pollutant, r.sum, r.mean, r.std) for r in temporal_summary(cube).collect())
    p = pollutant_summary(cube).collect()
    assert [r.pollutant for r in p] == ["co2", "co2", "nox", "nox"]
    assert t == sorted((r.year, r.pollutant, r.sum, r.mean, r.std) for r in p)


def test_top_contributors_order_and_ties(spark):
    facts = _facts(spark, [("a", "nox", "u", 2019, "B", 1.0), ("a", "co2", "u", 2019, "A", 1.0),
                           ("a", "nox", "u", 2025, "A", 3.0)])
    rows = [tuple(r) for r in top_contributors(summary_cube(facts)).collect()]
    assert rows == [("A", "nox", 3.0), ("A", "co2", 1.0), ("B", "nox", 1.0)]


def test_stage_counts_from_cube(spark):
    facts = _facts(spark, [("a", "nox", "u", 2019, "A", v) for v in (1.0, None, float("nan"), 9.0)])
    keep = F.col("emissions") < 5
    cube = summary_cube(facts, keep=keep, present=F.col("emissions").isNotNull() & ~F.isnan("emissions"))
    assert {r.stage: r.rows for r in cube_stage_counts(cube).collect()} == {"loaded": 4, "non_missing": 2, "trimmed": 1}


def test_ordered_summary_positions(spark):
    facts = _facts(spark, [("a", p, "u", y, "A", 1.0) for p, y in (("b", 2025), ("a", 2025), (None, 2030))])
    rows = ordered_summary(temporal_summary(summary_cube(facts)), ["year", "pollutant"]).collect()
    assert [(r.position, r.year, r.pollutant) for r in rows] == [(1, 2025, "a"), (2, 2025, "b"), (3, 2030, None)]


def test_sql_view_and_distinct(spark):
    facts = _facts(spark, [("a", p, "u", 2019, "A", 1.0) for p in ("nox", "NOX", None, "nox")])
    assert [r[0] for r in distinct_keys(facts, "pollutant").collect()] == [None, "NOX", "nox"]
    got = query_facts(facts, "SELECT count(*) AS n FROM emissions_data WHERE pollutant = 'nox'").collect()
    assert got[0]["n"] == 2


def test_full_analysis_with_sketch_bounds(spark, data_root, scratch):
    import os

    from tailpipe.plans.analysis import full_analysis

    wide = spark.read.parquet(os.path.join(data_root, "sf0.001", "link_emissions.parquet"))
    exact = full_analysis(wide, os.path.join(scratch, "exact"))
    approx = full_analysis(wide, os.path.join(scratch, "approx"), method="approx", relative_error=1e-4)
    stages = {r.stage: r.rows for r in approx.stage_counts.collect()}
    exact_stages = {r.stage: r.rows for r in exact.stage_counts.collect()}
    assert stages["loaded"] == exact_stages["loaded"] and stages["non_missing"] == exact_stages["non_missing"]
    # Sketch bounds are values within 1e-4 n ranks of the exact ones: the kept counts stay close.
    assert abs(stages["trimmed"] - exact_stages["trimmed"]) <= 2e-4 * stages["non_missing"] + 2
    assert set(os.listdir(os.path.join(scratch, "approx"))) >= {"temporal_analysis.csv", "top_contributors_analysis.parquet"}
