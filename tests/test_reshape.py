"""Unpivot, name decoding, type normalisation and schema binding."""

import pytest
from pyspark.sql import functions as F

from tailpipe.functions.columns import split_measure_name
from tailpipe.operators.clean import drop_missing
from tailpipe.operators.reshape import decode_measure_names, normalize_types, select_measures, to_long, unpivot_long
from tailpipe.sources.schema import conform_wide, declared_columns


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame(
        [("t1", "nox", "u", 1.5, None)], "TOID string, pollutant string, emissions_units string, "
        "Road_Taxi_2019 double, Road_Taxi_2025 double"
    )
    rows = unpivot_long(df).collect()
    assert [(r["measure"], r["emissions"]) for r in rows] == [("Road_Taxi_2019", 1.5), ("Road_Taxi_2025", None)]
    long = to_long(df).collect()
    assert [(r["vehicle_type"], r["year"], r["emissions"]) for r in long] == [("Taxi", 2019, 1.5), ("Taxi", 2025, None)]


def test_row_count_law(spark):
    cols = ", ".join(f"Road_V{i}_2019 double" for i in range(5))
    df = spark.createDataFrame([("a", "nox", "u", *map(float, range(5))), ("a", "nox", "u", *map(float, range(5)))],
                               f"TOID string, pollutant string, emissions_units string, {cols}")
    assert unpivot_long(df).count() == 10
    assert to_long(df, exclude=("V0",)).count() == 8


def test_decode_names(spark):
    assert split_measure_name("Road_Non_TfL_Bus_or_Coach_2030") == ("Non-TfL-Bus-or-Coach", 2030)
    assert split_measure_name("Road_Non-TfL-Bus-or-Coach_2030") == ("Non-TfL-Bus-or-Coach", 2030)
    assert split_measure_name("Road_A.B_2019") == ("A.B", 2019)
    assert split_measure_name("Other_2019") is None
    names = ["TOID", "Road_Car_Diesel_2019", "Road_A.B_2019", "Road_Bad_x"]
    got = [tuple(r) for r in decode_measure_names(spark, names).collect()]
    assert got == [("Road_Car_Diesel_2019", "Car-Diesel", 2019), ("Road_A.B_2019", "A.B", 2019)]


def test_select_measures_prefix_is_case_sensitive(spark):
    df = spark.createDataFrame([("t", "p", "u", 1.0, 2.0, 3.0)],
                               "TOID string, pollutant string, emissions_units string, "
                               "Road_Car_X_2019 double, road_Car_Y_2019 double, Road_Bus_2019 double")
    assert select_measures(df, prefix="Road_Car_").columns == ["TOID", "pollutant", "emissions_units", "Road_Car_X_2019"]


def test_normalize_years(spark):
    years = [" 2019", "2025 ", "2030.0", "20300", "n/a", None, "+2019", "99999999999", "\t2030\n"]
    df = spark.createDataFrame([("t", "p", "u", y, "Taxi", 1.0) for y in years],
                               "TOID string, pollutant string, emissions_units string, year string, "
                               "vehicle_type string, emissions double")
    got = [r["year"] for r in normalize_types(df).collect()]
    assert got == [2019, 2025, None, 20300, None, None, 2019, None, 2030]
    with pytest.raises(Exception):
        normalize_types(df, strict=True).collect()


def test_drop_missing_keeps_zero_negative_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (float("inf"),), (0.0,), (-2.0,)], "emissions double")
    got = sorted(r[0] for r in drop_missing(df).collect())
    assert got == [-2.0, 0.0, 1.0, float("inf")]


def test_conform_wide_binds_by_name(spark):
    cols = declared_columns(hyphen="_")
    extra = "Comments"
    schema = ", ".join(f"`{c}` {'string' if i < 3 else 'double'}" for i, c in enumerate(reversed(cols)))
    df = spark.createDataFrame([tuple([None] * len(cols))], schema).withColumn(extra, F.lit("x"))
    assert conform_wide(df).columns == cols
    with pytest.raises(ValueError, match="Road_Taxi_2019"):
        conform_wide(df.drop("Road_Taxi_2019"))


def test_to_long_include_with_hyphenated_names(spark):
    df = spark.createDataFrame(
        [("t", "nox", "u", 1.0, 2.0, 3.0)],
        "TOID string, pollutant string, emissions_units string, "
        "`Road_Car-Diesel_2019` double, `Road_LGV-Petrol_2019` double, `Road_Total_2019` double",
    )
    got = [(r.vehicle_type, r.emissions) for r in to_long(df, include=("Car-Diesel", "Total")).collect()]
    assert got == [("Car-Diesel", 1.0), ("Total", 3.0)]
