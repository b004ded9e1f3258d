"""Column expressions: parsing run-file paths, cleaning text, colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^-?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def role_from_path(path: str | Column) -> Column:
    """``train`` or ``test``: the folder that holds a run file."""
    return F.regexp_extract(_col(path), r"(^|/)([^/]+)/[^/]+$", 2)


def unit_from_path(path: str | Column) -> Column:
    """The unit id: the number in a run file's name, ``train/30.csv`` -> 30."""
    digits = F.regexp_extract(_col(path), r"([0-9]+)[.][A-Za-z]+$", 1)
    return F.when(digits != "", digits.cast("bigint"))


def nan_to_null(c: str | Column) -> Column:
    """NaN and null both mean 'missing'; keep only null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def plain_decimal(c: str | Column) -> Column:
    """True when the text, trimmed, is a plain decimal number such as -3.25."""
    return F.trim(_col(c)).rlike(PLAIN_DECIMAL_PATTERN)


def trim_upper(c: str | Column) -> Column:
    return F.upper(F.trim(_col(c)))


def clean_category(c: str | Column) -> Column:
    """Trim surrounding white space and lower-case, keeping other letters."""
    return F.lower(F.trim(_col(c)))


def title_case(c: str | Column) -> Column:
    """Trim, then upper-case the first letter of each word and lower the rest."""
    return F.initcap(F.lower(F.trim(_col(c))))


def hex_color(r: str | Column, g: str | Column, b: str | Column) -> Column:
    """``#RRGGBB`` in upper case from three integer channels."""
    return F.format_string("#%02X%02X%02X", _col(r).cast("int"), _col(g).cast("int"), _col(b).cast("int"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds (with microseconds) from ``start`` to ``end`` for zone-less
    timestamps: the difference is a day-time interval, read field by field,
    so no session time zone or daylight-saving shift takes part."""
    d = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), d).cast("double") * 86400.0
        + F.extract(F.lit("HOUR"), d).cast("double") * 3600.0
        + F.extract(F.lit("MINUTE"), d).cast("double") * 60.0
        + F.extract(F.lit("SECOND"), d).cast("double")
    )


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end`` (zone-less timestamps)."""
    return seconds_between(start, end) / F.lit(86400.0)
