"""Validate and parse numeric strings.

Spark's casts accept whitespace, exponents and literals such as `NaN`, so strings are validated
against a regex first. The nine-digit limit prevents int overflow.
"""

from __future__ import annotations

from pyspark.sql import Column

_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,9}\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]{1,9}(\.[0-9]+)?\z"


def is_integer(text: Column) -> Column:
    """Return whether the string is an optional sign followed by one to nine ASCII digits."""
    return text.rlike(_INTEGER_PATTERN)


def is_decimal(text: Column) -> Column:
    """Return whether the string is an integer, optionally followed by a fractional part."""
    return text.rlike(_DECIMAL_PATTERN)


def to_double(text: Column) -> Column:
    """Cast a decimal string to double. Adding 0.0 normalises -0.0, which sorts lower, to 0.0."""
    return text.try_cast("double") + 0.0
