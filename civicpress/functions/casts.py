"""Parse numbers and timestamps from source strings. Invalid input returns null.

Spark's built-in casts are too permissive (``'2024-03'``, ``'1d'``, ``'NaN'``), so each value must
first match a regex. Nothing here depends on the session's time zone or ANSI mode.
"""

from datetime import date, datetime
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    expr,
    get,
    lit,
    regexp_extract,
    replace,
    rlike,
    when,
)

from civicpress.functions import ColumnOrName
from civicpress.functions.text import NO_BREAK_SPACE, PADDING

_NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_DATE_PATTERN = r"(?!0000)\d{4}(?:-\d\d-|/\d\d/)\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?+"
_OFFSET_PATTERN = r"(?:[+-](?:[01]\d|2[0-3])(?::[0-5]\d)?+|Z)"
_START = rf"\A[{PADDING}]*+"
_END = rf"[{PADDING}]*+\z"


def _parse_double(text: ColumnOrName) -> Column:
    # Casts trim regular spaces but not no-break spaces.
    cleaned = replace(text, lit(NO_BREAK_SPACE))
    return when(
        rlike(text, lit(_START + _NUMBER_PATTERN + _END)), cleaned.try_cast("double")
    )


def number(text: ColumnOrName) -> Column:
    """Parse a decimal string with optional sign, fraction and exponent as a finite double."""
    # Wrap the value in an array to filter out infinities without evaluating it twice.
    value = array(_parse_double(text))
    return get(array_remove(array_remove(value, inf), -inf), 0)


def whole_number(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, rounding half away from zero (``'2.5'`` to 3); null on overflow."""
    return F.round(_parse_double(text)).try_cast("int")


def wall_time(text: ColumnOrName) -> Column:
    """Parse a date with an optional time as ``timestamp_ntz``, ignoring any UTC offset."""
    pattern = f"{_START}({_DATE_PATTERN}(?:{_TIME_PATTERN}(?={_OFFSET_PATTERN}?+{_END})|(?={_END})))"
    timestamp_str = regexp_extract(text, pattern, 1)
    return replace(timestamp_str, lit("/"), lit("-")).try_cast("timestamp_ntz")


def day(text: ColumnOrName) -> Column:
    """Parse a date or timestamp string as a date, ignoring any UTC offset."""
    return wall_time(text).cast("date")


def utc_offset(name: str) -> Column:
    """Extract the UTC offset of a valid timestamp string as an interval, defaulting to zero.

    Uses string functions because a cast would look up a time zone for every row.
    """

    def offset_minutes_sql(sign: str) -> str:
        digits = f"substring_index(`{name}`, '{sign}', -1)"
        minutes = (
            f"if(contains({digits}, ':'), try_cast(substr({digits}, 4, 2) AS int), 0)"
        )
        return f"(try_cast(left({digits}, 2) AS int) * 60 + {minutes})"

    # A hyphen is an offset sign only after the first colon; before that, it is a date separator.
    return expr(f"""INTERVAL 1 MINUTE * CASE
        WHEN NOT contains(`{name}`, ':') THEN 0
        WHEN contains(substring_index(`{name}`, ':', -2), '-') THEN -{offset_minutes_sql("-")}
        WHEN contains(`{name}`, '+') THEN {offset_minutes_sql("+")}
        ELSE 0 END""")


def utc_time(name: str) -> Column:
    """Parse the named column as a UTC ``timestamp_ntz``. Values without an offset are UTC."""
    return wall_time(name) - utc_offset(name)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two ``timestamp_ntz`` columns."""
    return (end - start).cast("decimal(20,6)").cast("double") / 3600
