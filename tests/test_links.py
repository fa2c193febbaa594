"""Hand-computed cases of the questions about whole rows of the wide inventory."""

import pytest

from tailpipe.operators.links import PLACEHOLDER_LINK, link_hotspots, projected_change, total_reconciliation
from tailpipe.operators.reshape import to_long

SCHEMA = "TOID string, pollutant string, emissions_units string, " + ", ".join(
    f"Road_{v}_{y} double" for v in ("Car_Diesel", "Taxi", "Total") for y in (2019, 2025)
)
NAN = float("nan")


@pytest.fixture()
def wide(spark):
    rows = [
        # Diesel cars 2019 and 2025, taxis 2019 and 2025, totals 2019 and 2025
        ("a", "nox", "t", 1.0, 2.0, 3.0, None, 4.0, 2.0),
        ("a", " NOX", "t", 3.0, 1.0, 3.0, 1.0, 6.0, 3.0),
        ("b", "nox", "t", 5.0, NAN, None, None, 5.0, 0.0),
        (PLACEHOLDER_LINK, "nox", "t", 90.0, 90.0, 9.0, 9.0, 99.0, 99.0),
        (None, None, None, 0.0, 1.0, 0.0, 1.0, 0.0, 2.0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_hotspots(wide):
    found = [tuple(r) for r in link_hotspots(wide).orderBy("year", "rank").collect()]
    assert found == [
        ("nox", 2019, 1, "a", 5.0, 2), ("nox", 2019, 2, "b", 5.0, 1), ("nox", 2025, 1, "a", 2.0, 2),
    ]


def test_projected_change(wide):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in projected_change(wide, 0.0, 10.0).collect()}
    assert found[("Car-Diesel", "nox", 2025)] == (1, 1.0, 2.0, 100.0)
    assert found[("Taxi", " NOX", 2025)][:3] == (1, 3.0, 1.0)
    assert found[("Taxi", None, 2025)] == (1, 0.0, 1.0, None)
    assert found[("Taxi", "nox", 2025)] == (1, 9.0, 9.0, 0.0)


def test_total_reconciliation(wide):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in total_reconciliation(wide).collect()}
    assert found[("nox", 2019)] == (2, 1, 0, 103.0, 103.0)
    assert found[(" NOX", 2025)] == (1, 0, 1, 3.0, 2.0)


def test_undecodable_measure_is_an_error(spark):
    df = spark.createDataFrame([("a", "nox", "t", 1.0)], "TOID string, pollutant string, emissions_units string, Road_Car_19 double")
    with pytest.raises(ValueError, match="Road_Car_19"):
        to_long(df)
