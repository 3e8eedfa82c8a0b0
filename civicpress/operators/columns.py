"""Transformations that add or cast columns. None of them triggers a shuffle."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    convert_timezone,
    expr,
    inline,
    isnull,
    lit,
    localtimestamp,
    raise_error,
    struct,
    try_subtract,
    when,
)

from civicpress.functions.casts import (
    day,
    number,
    timestamp_ntz_literal,
    utc_offset,
    utc_time,
    wall_time,
    whole_number,
)
from civicpress.functions.keys import address_key, name_key, school_key
from civicpress.functions.nested import get_custom_field
from civicpress.functions.text import is_blank

REJECTION_COLUMNS = ("is_rejected", "raw")
_NUMBER_PARSERS = {"double": number, "int": whole_number}
_DATE_PARSERS = {"date": day, "timestamp_ntz": wall_time}


class ParseResult(NamedTuple):
    """Successfully parsed rows and the rejected input rows."""

    rows: DataFrame
    rejected: DataFrame


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, for expensive expressions used in downstream filters or joins.

    Spark inlines a column's expression into every filter that references it, including the null
    checks it infers for joins. It cannot inline through a generator, so a one-row generator makes
    each regex or parser run once per row. Filters on other columns are still pushed down.
    """
    passthrough = [f"`{name}`" for name in df.columns if name not in columns]
    row = struct(*[column.alias(name) for name, column in columns.items()])
    if len(passthrough) == len(df.columns):
        passthrough = ["*"]
    return df.select(*passthrough, inline(array(row)))


def select_and_rename(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select the columns that are keys of ``renames``, in that order, under their new names."""
    return df.selectExpr(*[f"`{old}` AS `{new}`" for old, new in renames.items()])


def with_name_key(df: DataFrame, column: str, key: str = "name_key") -> DataFrame:
    """Add a join key that normalizes a name's case and padding."""
    return evaluate_once(df, **{key: name_key(column)})


def with_address_key(df: DataFrame, column: str, key: str = "addr_key") -> DataFrame:
    """Add a join key that normalizes spelling variants of a street address."""
    return evaluate_once(df, **{key: address_key(column)})


def with_school_key(df: DataFrame, column: str, key: str = "name_key") -> DataFrame:
    """Add a join key that normalizes the short and long forms of a school name."""
    return evaluate_once(df, **{key: school_key(column)})


def pivot_custom_fields(
    df: DataFrame, column: str, labels: Mapping[str, str]
) -> DataFrame:
    """Add a column per ``name: label`` pair, holding the array's first value for that label."""
    entries = col(column)
    return df.withColumns(
        {name: get_custom_field(entries, label) for name, label in labels.items()}
    )


def try_cast_numbers(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``'int'`` or ``'double'``; unparseable values become null."""
    return _cast_columns(df, types, _NUMBER_PARSERS)


def try_cast_dates(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to ``'date'`` or ``'timestamp_ntz'``, ignoring any UTC offset."""
    return _cast_columns(df, types, _DATE_PARSERS)


def _cast_columns(
    df: DataFrame,
    types: Mapping[str, str],
    parsers: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    unsupported = sorted(set(types.values()) - set(parsers))
    if unsupported:
        raise ValueError(
            f"cannot read text as {unsupported}; choose from {sorted(parsers)}"
        )
    return evaluate_once(
        df, **{name: parsers[dtype](name) for name, dtype in types.items()}
    )


def to_utc_naive(
    df: DataFrame, columns: Sequence[str], strict: bool = True
) -> DataFrame:
    """Parse string columns as timezone-naive UTC timestamps.

    Blank strings become null. Other unparseable values fail the job if ``strict`` and become null
    otherwise; use ``flag_invalid_timestamps`` to quarantine those rows instead.
    """

    def parse_timestamp(name: str) -> Column:
        if not strict:
            return utc_time(name)
        parse_error = raise_error(concat(lit(f"unreadable time in {name}: "), name))
        return coalesce(utc_time(name), when(~is_blank(name), parse_error))

    return df.withColumns({name: parse_timestamp(name) for name in columns})


def flag_invalid_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as timezone-naive UTC timestamps, flagging rows that fail to parse.

    Adds ``is_rejected`` and ``raw``, which holds the original row for rejected rows only. A job can
    process valid and invalid rows in one pass, then separate them with ``split_rejected``.
    """
    parsed = evaluate_once(df, **{f"_wall_{name}": wall_time(name) for name in columns})
    is_rejected = lit(False)
    for name in columns:
        is_rejected |= isnull(f"_wall_{name}") & ~is_blank(name)
    utc_columns = {name: col(f"_wall_{name}") - utc_offset(name) for name in columns}
    raw_row = expr(f"struct({', '.join(f'`{name}`' for name in df.columns)})")
    metadata = {"is_rejected": is_rejected, "raw": when(is_rejected, raw_row)}
    return parsed.withColumns({**utc_columns, **metadata}).drop(
        *[f"_wall_{name}" for name in columns]
    )


def split_rejected(flagged_df: DataFrame) -> ParseResult:
    """Split into valid rows without ``REJECTION_COLUMNS`` and the raw values of rejected rows."""
    valid_df = flagged_df.filter("NOT is_rejected").drop(*REJECTION_COLUMNS)
    return ParseResult(valid_df, flagged_df.filter("is_rejected").select("raw.*"))


def with_data_as_of(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add ``data_as_of``: the given timezone-naive UTC timestamp, or the current UTC time."""
    if now is not None:
        return df.withColumn("data_as_of", timestamp_ntz_literal(now))
    return df.withColumn(
        "data_as_of", convert_timezone(None, lit("UTC"), localtimestamp())
    )


def with_snapshot_deltas(
    df: DataFrame, deltas: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add a ``current - prior`` column for each ``name: (current, prior)`` entry.

    The delta is null if the current value is null, and 0 if only the prior value is null.
    """
    return df.withColumns(
        {
            name: try_subtract(current, coalesce(prior, current))
            for name, (current, prior) in deltas.items()
        }
    )
