"""Column expressions shared by the jobs; all are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from runcast.functions.columns import (
    clean_category,
    days_between,
    hex_color,
    nan_to_null,
    plain_decimal,
    role_from_path,
    seconds_between,
    title_case,
    trim_upper,
    unit_from_path,
)

__all__ = [
    "clean_category",
    "days_between",
    "hex_color",
    "nan_to_null",
    "plain_decimal",
    "role_from_path",
    "seconds_between",
    "title_case",
    "trim_upper",
    "unit_from_path",
]
