"""Scalar column expressions.

All of these are built from Spark's built-in functions so that they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measure column names look like Road_<vehicle>_<year>: the year is the last
# underscore token (four digits) and the vehicle is everything between the
# first underscore and that one.
MEASURE_NAME_PATTERN = r"^([^_]+)_(.+)_(\d{4})$"
_MEASURE_NAME_RE = re.compile(MEASURE_NAME_PATTERN)

# An integer written as text: optional sign and digits, nothing else.
_INT_TEXT_PATTERN = r"^[+-]?[0-9]+$"


def round_half_up(c: Column | str, digits: int | None) -> Column:
    """Round half away from zero to ``digits`` decimals; ``None`` keeps the value."""
    c = F.col(c) if isinstance(c, str) else c
    if digits is None:
        return c
    return F.round(c, digits)


def is_missing(c: Column | str) -> Column:
    """True when a double is NULL or NaN (infinities are values, not gaps)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def parse_int_text(c: Column | str) -> Column:
    """Parse integer text, tolerating surrounding white space.

    Returns NULL unless the trimmed text is an optional sign followed by digits
    that fit in an int, so '2030.0', 'n/a' and '' give NULL while '20300' stays.
    """
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(_INT_TEXT_PATTERN), trimmed.try_cast("int"))


def split_measure_name(name: str, prefix: str = "Road_") -> tuple[str, int] | None:
    """Decode a measure column name into (vehicle type, year) on the driver.

    Used on schema metadata only: column names are known when the plan is
    built, so the decoded parts enter the plan as literals. Underscores inside
    the vehicle part stand for hyphens.
    """
    if not name.startswith(prefix):
        return None
    m = _MEASURE_NAME_RE.match(name)
    if m is None:
        return None
    return m.group(2).replace("_", "-"), int(m.group(3))


def vehicle_from_name(c: Column | str) -> Column:
    """Vehicle part of a measure name held in a column, underscores read as hyphens."""
    c = F.col(c) if isinstance(c, str) else c
    part = F.regexp_extract(c, MEASURE_NAME_PATTERN, 2)
    return F.when(part != "", F.regexp_replace(part, "_", "-"))


def year_from_name(c: Column | str) -> Column:
    """Year part of a measure name held in a column, as an int (NULL if absent)."""
    c = F.col(c) if isinstance(c, str) else c
    part = F.regexp_extract(c, MEASURE_NAME_PATTERN, 3)
    return F.when(part != "", part.cast("int"))


def null_safe_join_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Equality on every key where NULL matches NULL, as Spark join keys."""
    return [left[k].eqNullSafe(right[k]) for k in keys]
