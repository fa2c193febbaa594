"""The declared wide schema of a link-emissions inventory and binding to it.

The declared delivery has three string identifiers followed by one double per
vehicle type and year, named ``Road_<vehicle>_<year>`` in vehicle-major order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Identifier columns of the wide inventory, in declared order.
IDENTIFIERS = ("TOID", "pollutant", "emissions_units")

# Prefix that marks a measure column.
MEASURE_PREFIX = "Road_"

# The eleven vehicle types of the declared 36-column schema, in declared order.
DECLARED_VEHICLES = (
    "Car-Diesel",
    "Car-Electric",
    "Car-Petrol",
    "LGV-Diesel",
    "LGV-Electric",
    "HGV-Rigid",
    "HGV-Articulated",
    "TfL-Bus",
    "Non-TfL-Bus-or-Coach",
    "Taxi",
    "Motorcycle",
)

# Base year and the two projection years of the inventory.
DECLARED_YEARS = (2019, 2025, 2030)

# The source's own per-row sum over all vehicle types; counting it with the
# others counts every emission twice, so analyses leave it out by default.
TOTAL_VEHICLE = "Total"


def measure_name(vehicle: str, year: int, prefix: str = MEASURE_PREFIX, hyphen: str = "-") -> str:
    """Column name for one vehicle and year; ``hyphen`` is how '-' is spelled."""
    return f"{prefix}{vehicle.replace('-', hyphen)}_{year}"


def declared_measures(
    vehicles: Sequence[str] = DECLARED_VEHICLES,
    years: Sequence[int] = DECLARED_YEARS,
    prefix: str = MEASURE_PREFIX,
    hyphen: str = "-",
) -> list[str]:
    """Measure names in declared (vehicle-major) order."""
    return [measure_name(v, y, prefix, hyphen) for v in vehicles for y in years]


def declared_columns(
    vehicles: Sequence[str] = DECLARED_VEHICLES,
    years: Sequence[int] = DECLARED_YEARS,
    hyphen: str = "-",
) -> list[str]:
    """All declared column names: identifiers, then measures."""
    return list(IDENTIFIERS) + declared_measures(vehicles, years, hyphen=hyphen)


def declared_schema(
    vehicles: Sequence[str] = DECLARED_VEHICLES,
    years: Sequence[int] = DECLARED_YEARS,
    hyphen: str = "-",
) -> T.StructType:
    """The declared schema: nullable strings for identifiers, doubles for measures."""
    fields = [T.StructField(c, T.StringType(), True) for c in IDENTIFIERS]
    fields += [T.StructField(c, T.DoubleType(), True) for c in declared_measures(vehicles, years, hyphen=hyphen)]
    return T.StructType(fields)


def conform_wide(
    df: DataFrame,
    vehicles: Sequence[str] = DECLARED_VEHICLES,
    years: Sequence[int] = DECLARED_YEARS,
    hyphen: str = "_",
) -> DataFrame:
    """Bind wide rows to the declared schema by exact column name.

    Keeps the identifiers and the declared measures (cast to double), drops
    every other column and fails on a missing declared column. ``hyphen`` is
    how the input spells a hyphen inside a vehicle name: link tables write
    ``Road_Car_Diesel_2019``, spreadsheets ``Road_Car-Diesel_2019``.
    """
    wanted = declared_columns(vehicles, years, hyphen=hyphen)
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks declared columns: {', '.join(missing)}")
    ids = [F.col(c).cast("string").alias(c) for c in IDENTIFIERS]
    measures = [F.col(f"`{c}`").cast("double").alias(c) for c in wanted[len(IDENTIFIERS):]]
    return df.select(*ids, *measures)
