"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a leading yyyy-MM-dd HH:mm:ss. Year 0000 is rejected as an invalid calendar year.
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIME_LENGTH = 19
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def minute_of_day(hhmm: Column) -> Column:
    """Convert an HHMM integer to minutes since midnight, with no range check (2400 gives 1440)."""
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def parse_time(text: Column | str) -> Column:
    """Parse a leading timestamp as `timestamp_ntz`, truncated to seconds; null if invalid."""
    matches_format = F.regexp_like(text, F.lit(_TIME_PATTERN))
    return F.when(
        matches_format, F.substring(text, 1, _TIME_LENGTH).try_cast("timestamp_ntz")
    )


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two local timestamps, ignoring daylight saving."""
    return (end - start).cast("long")


def parse_seconds(text: Column | str) -> Column:
    """Parse like `parse_time`, but return wall-clock epoch seconds for sorting and subtraction."""
    return elapsed_seconds(F.expr(_EPOCH), parse_time(text))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds from `parse_seconds` back to a local timestamp."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def parse_date_parts(
    year: Column | str, month: Column | str, day: Column | str
) -> Column:
    """Build a date from a four-digit year and one- or two-digit month and day; null if invalid."""
    date_str = F.concat_ws("-", year, month, day)
    return F.when(date_str.rlike(_DATE_PATTERN), date_str.try_cast("date"))
