"""Column expressions shared by the operators."""

from tailpipe.functions.columns import (
    is_missing,
    null_safe_join_condition,
    parse_int_text,
    round_half_up,
    split_measure_name,
    vehicle_from_name,
    year_from_name,
)

__all__ = [
    "is_missing",
    "null_safe_join_condition",
    "parse_int_text",
    "round_half_up",
    "split_measure_name",
    "vehicle_from_name",
    "year_from_name",
]
