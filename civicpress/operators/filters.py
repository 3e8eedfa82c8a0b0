"""Row filters. They use untransformed columns where possible to allow predicate pushdown."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from civicpress.functions.casts import timestamp_ntz_literal
from civicpress.functions.text import trimmed
from civicpress.operators.columns import try_cast_dates

# Use the longest month so a lookback always covers at least that many calendar months.
DAYS_PER_MONTH = 31


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is null."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true"
    )


def drop_blank(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given columns is blank. Remaining values are not trimmed."""
    for name in columns:
        df = df.filter(trimmed(name) != "")
    return df


def filter_active(df: DataFrame, end_column: str) -> DataFrame:
    """Keep rows where ``end_column`` is null. Any string, even an empty one, counts as ended."""
    return df.filter(isnull(end_column))


def lookback_start(as_of: date, months: int) -> date:
    """Return the start date of a lookback window ending on ``as_of``."""
    return as_of - timedelta(days=months * DAYS_PER_MONTH)


def in_lookback(time_column: str, as_of: date, months: int) -> Column:
    """Whether a timestamp is between midnight on the lookback start and midnight on ``as_of``."""
    return col(time_column).between(
        timestamp_ntz_literal(lookback_start(as_of, months)),
        timestamp_ntz_literal(as_of),
    )


def filter_lookback_window(
    df: DataFrame, column: str, as_of: date, months: int = 12
) -> DataFrame:
    """Keep rows within the lookback window. This also drops invalid future-dated rows."""
    return filter_date_range(df, column, lookback_start(as_of, months), as_of)


def filter_date_range(df: DataFrame, column: str, start: date, end: date) -> DataFrame:
    """Keep rows from midnight on ``start`` to midnight on ``end``, inclusive.

    A string column is cast to ``timestamp_ntz``. Timestamp strings sort chronologically unless they
    have a leading space, so a pushed-down filter can skip most older rows before parsing.
    """
    if dict(df.dtypes)[column] == "string":
        df = df.filter((col(column) >= start.isoformat()) | col(column).startswith(" "))
        df = try_cast_dates(df, {column: "timestamp_ntz"})
    return df.filter(
        col(column).between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
    )


def in_category(text_column: str, needle: str, code_column: str, prefix: str) -> Column:
    """Whether the text contains ``needle`` or the code starts with ``prefix``."""
    return col(text_column).contains(needle) | col(code_column).startswith(prefix)


def filter_category(
    df: DataFrame, text_column: str, needle: str, code_column: str, prefix: str
) -> DataFrame:
    """Keep rows that satisfy ``in_category``. Either column can match even if the other is null."""
    return df.filter(in_category(text_column, needle, code_column, prefix))


def filter_status(
    df: DataFrame, flag_column: str, status_column: str, statuses: Sequence[str]
) -> DataFrame:
    """Keep rows whose flag is true and whose status is one of ``statuses``."""
    return df.filter(col(flag_column) & col(status_column).isin(*statuses))


def is_allowed(
    required: Mapping[str, Sequence[str]],
    optional: Mapping[str, Sequence[str]] | None = None,
) -> Column:
    """Whether every column's value is in its allowlist.

    An empty ``optional`` list allows everything; an empty ``required`` one allows nothing.
    """
    allowlists = [
        *required.items(),
        *[entry for entry in (optional or {}).items() if entry[1]],
    ]
    condition = lit(True)
    for name, values in allowlists:
        condition &= col(name).isin(list(values))
    return condition


def filter_allowed(
    df: DataFrame,
    required: Mapping[str, Sequence[str]],
    optional: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Keep rows that satisfy ``is_allowed``."""
    return df.filter(is_allowed(required, optional))


def is_recent(column: str, as_of: date, days: int) -> Column:
    """Whether a date is at most ``days`` before ``as_of``."""
    return col(column) >= lit((as_of - timedelta(days=days)).isoformat()).cast("date")


def filter_recent_first_events(
    df: DataFrame, column: str, as_of: date, days: int = 30
) -> DataFrame:
    """Keep groups whose first event is recent.

    Apply this after ``get_first_event_time``: filtering the events first would make every
    recurring group look new.
    """
    return df.filter(is_recent(column, as_of, days))
