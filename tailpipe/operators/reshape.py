"""Reshaping wide inventories into long facts.

A wide row holds one measure per vehicle type and year. ``to_long`` turns each
measure into its own fact row. The vehicle and year are decoded from the column
names while the plan is built, so they enter the plan as literals and the
unpivot runs as one ``Expand`` inside generated code, with no per-row parsing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions.columns import parse_int_text, split_measure_name, vehicle_from_name, year_from_name
from tailpipe.sources.schema import IDENTIFIERS, MEASURE_PREFIX

FACT_COLUMNS = ("TOID", "pollutant", "emissions_units", "year", "vehicle_type", "emissions")


def measure_columns(df: DataFrame, prefix: str = MEASURE_PREFIX) -> list[str]:
    """Columns whose names start with ``prefix`` (case-sensitive), in input order."""
    return [c for c in df.columns if c.startswith(prefix)]


def select_measures(df: DataFrame, ids: Sequence[str] = IDENTIFIERS, prefix: str = MEASURE_PREFIX) -> DataFrame:
    """Project the identifiers and every column whose name starts with ``prefix``."""
    return df.select(*[F.col(f"`{c}`") for c in list(ids) + measure_columns(df, prefix)])


def unpivot_long(
    df: DataFrame,
    ids: Sequence[str] = IDENTIFIERS,
    prefix: str = MEASURE_PREFIX,
    name: str = "measure",
    value: str = "emissions",
) -> DataFrame:
    """One row per input row and measure column: identifiers, column name, cell.

    NULL and NaN cells are kept, so the output has exactly rows x measures rows.
    """
    measures = measure_columns(df, prefix)
    if not measures:
        raise ValueError(f"no column starts with {prefix!r}")
    return df.unpivot(
        [F.col(f"`{c}`") for c in ids],
        [F.col(f"`{c}`").cast("double").alias(c) for c in measures],
        name,
        value,
    )


def decode_measure_names(spark: SparkSession, columns: Sequence[str], prefix: str = MEASURE_PREFIX) -> DataFrame:
    """Decode measure column names into (column_name, vehicle_type, year).

    The input is a schema (a list of names), not data; the decoding itself runs
    as Spark expressions. Names without a four-digit year are left out.
    """
    names = spark.createDataFrame([(c,) for c in columns if c.startswith(prefix)], "column_name string")
    decoded = names.select(
        "column_name",
        vehicle_from_name("column_name").alias("vehicle_type"),
        year_from_name("column_name").alias("year"),
    )
    return decoded.where(F.col("year").isNotNull())


def to_long(
    df: DataFrame,
    ids: Sequence[str] = IDENTIFIERS,
    prefix: str = MEASURE_PREFIX,
    exclude: Sequence[str] = (),
    include: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot wide rows into long facts with decoded vehicle type and year.

    Output columns: the identifiers, ``year`` (int), ``vehicle_type`` and
    ``emissions`` (double). ``exclude`` drops vehicle types (for example the
    source's own ``Total``); ``include`` keeps only the listed types. Pruning
    happens on the column list, so excluded measures are never read.
    """
    pairs = []
    for c in measure_columns(df, prefix):
        decoded = split_measure_name(c, prefix)
        if decoded is None:
            raise ValueError(f"measure column {c!r} does not name a vehicle type and a four-digit year")
        vehicle, year = decoded
        if vehicle in exclude or (include is not None and vehicle not in include):
            continue
        pairs.append((c, vehicle, year))
    if not pairs:
        raise ValueError(f"no measure columns named {prefix}<vehicle>_<year> to unpivot")
    cells = [
        F.struct(
            F.lit(year).alias("year"),
            F.lit(vehicle).alias("vehicle_type"),
            F.col(f"`{c}`").cast("double").alias("emissions"),
        ).alias(c)
        for c, vehicle, year in pairs
    ]
    long = df.unpivot([F.col(f"`{c}`") for c in ids], cells, "_measure", "_cell")
    return long.select(*[F.col(f"`{c}`") for c in ids], "_cell.year", "_cell.vehicle_type", "_cell.emissions")


def normalize_types(df: DataFrame, strict: bool = False) -> DataFrame:
    """Long facts with ``year`` as int and ``emissions`` as double.

    Year text is parsed after trimming white space; anything but an optional
    sign and digits in the int range becomes NULL, or raises when ``strict``.
    Other columns are copied unchanged.
    """
    year = parse_int_text("year")
    if strict:
        year = F.when(
            F.col("year").isNull() | year.isNotNull(),
            year,
        ).otherwise(F.raise_error(F.concat(F.lit("not an integer year: "), F.col("year").cast("string"))))
    return df.select(
        "TOID",
        "pollutant",
        "emissions_units",
        year.alias("year"),
        "vehicle_type",
        F.col("emissions").cast("double").alias("emissions"),
    )
