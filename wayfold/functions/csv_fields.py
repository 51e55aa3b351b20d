"""Validate and parse single CSV lines with RFC 4180 quoting.

Spark's CSV reader tolerates malformed quoting; these expressions detect it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def is_well_quoted(line: Column) -> Column:
    """Return whether every quote opens or closes a field, or is doubled inside a quoted field."""
    return ~line.contains('"') | line.rlike(_LINE_PATTERN)


def csv_fields(line: Column) -> Column:
    """Split a correctly quoted line into unquoted fields, preserving whitespace."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
