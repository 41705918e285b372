"""Strict parsing of numbers from dirty text, and small arithmetic helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A[+-]?\d++\z"


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(value) < math.inf


def parse_double(text: Column) -> Column:
    """Parse the entire string as a finite decimal number, or return null.

    A plain cast is too permissive: it accepts 'NaN', 'Infinity', '3d' and surrounding whitespace.
    """
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(value), value)


def parse_int(text: Column) -> Column:
    """Parse the entire string as a 32-bit integer, or return null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def cell_number(cell: Column) -> Column:
    """Parse a chart cell as a double, ignoring surrounding spaces. Invalid input returns null."""
    return parse_double(F.trim(cell))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def format_rounded(value: Column, decimals: int) -> Column:
    """Format the value as a plain decimal string, rounding half up and stripping trailing zeros."""
    scale = 10.0**decimals
    shifted = value * scale + 0.5
    formatted = F.format_string(
        f"%.{decimals}f", (shifted - F.pmod(shifted, F.lit(1.0))) / scale
    )
    return F.regexp_replace(formatted, r"\.0+\z|(\.\d*[1-9])0+\z", "$1")
