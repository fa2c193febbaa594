"""Summaries kept up to date delivery by delivery. All figures are made up for the test."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tailpipe.operators.clean import drop_missing, trim_outliers
from tailpipe.operators.summary import summaries, summary_cube
from tailpipe.plans import standing


def delivery(spark, seed, n):
    rng = random.Random(seed)
    odd = [None, math.nan, 0.0, -1.0, 5.0]
    rows = [
        (rng.choice([2019, 2030, None]), rng.choice(["nox", "co2", None]), rng.choice(["Taxi", "TfL-Bus"]), rng.choice(odd) if rng.random() < 0.3 else rng.lognormvariate(0, 3))
        for _ in range(n)
    ]
    return spark.createDataFrame(rows, standing.VALUES)


def rows_of(summary):
    return [tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in r) for r in summary.collect()]


def test_late_deliveries_update_the_summaries(spark, scratch):
    assert standing.standing_cube(spark, scratch).count() == 0
    everything = None
    for name, n in (("may", 700), ("june", 3), ("late", 1500), ("nothing", 0)):
        facts = delivery(spark, name, n)
        everything = facts if everything is None else everything.unionByName(facts)
        standing.add_delivery(facts, scratch, name)
        expected = summaries(summary_cube(trim_outliers(drop_missing(everything))), digits=None)
        found = summaries(standing.standing_cube(spark, scratch), digits=None)
        for kind, summary in found.items():
            assert [tuple(r) for r in summary.collect()] == rows_of(expected[kind]), (name, kind)
    with pytest.raises(ValueError, match="stored already"):
        standing.add_delivery(everything, scratch, "may")


def test_only_facts_near_the_bounds_are_read_again(spark, scratch, monkeypatch):
    standing.add_delivery(delivery(spark, 1, 3000), scratch, "all")
    read = []
    monkeypatch.setattr(standing, "materialize", lambda df: read.append(df) or df)
    standing.standing_cube(spark, scratch).count()
    near = next(df for df in read if df.columns == ["year", "pollutant", "vehicle_type", "emissions"])
    assert 0 < near.count() < 200
    assert "GreaterThanOrEqual(emissions" in near._jdf.queryExecution().toString()


def test_an_aborted_delivery_changes_nothing(spark, scratch):
    standing.add_delivery(delivery(spark, 1, 100), scratch, "first")
    before = standing.standing_cube(spark, scratch).agg(F.sum("n")).first()
    broken = delivery(spark, 2, 100).withColumn("emissions", F.raise_error(F.lit("lost")).cast("double"))
    with pytest.raises(Exception, match="lost"):
        standing.add_delivery(broken, scratch, "second")
    assert standing.standing_cube(spark, scratch).agg(F.sum("n")).first() == before
    standing.add_delivery(delivery(spark, 2, 100), scratch, "second")
    assert set(standing.deliveries(spark, scratch)) == {"first", "second"}
