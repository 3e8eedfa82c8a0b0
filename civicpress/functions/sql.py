"""DuckDB SQL equivalents of the column functions. Each takes and returns an SQL expression.

The ``sql`` modules are a reference implementation of the jobs. They share word lists with the
Spark code but no logic, so parity tests can catch a bug in either.
"""

from civicpress.functions.keys import (
    SCHOOL_MODIFIERS,
    SCHOOL_TYPES,
    STREET_WORDS,
    UNIT_WORDS,
)

RUN_TIME = "TIMESTAMP '2024-06-30 11:30:00'"
_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)"
    r"(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::([0-5]\d))?)?)?"
)


def trimmed(text: str) -> str:
    return f"trim({text}, ' ' || chr(160))"


def is_blank(text: str) -> str:
    return f"(coalesce({trimmed(text)}, '') = '')"


def name_key(text: str) -> str:
    return f"lower({trimmed(text)})"


def number(text: str) -> str:
    value = f"try_cast({trimmed(text)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    matches_pattern = f"regexp_full_match({trimmed(text)}, '{pattern}')"
    return f"if({matches_pattern} AND isfinite({value}), {value}, NULL)"


def whole_number(text: str) -> str:
    return f"try_cast(round({number(text)}) AS INTEGER)"


def _extract_timestamp_part(text: str, group: int) -> str:
    return f"regexp_extract({trimmed(text)}, '^{_TIMESTAMP_PATTERN}$', {group})"


def wall_time(text: str) -> str:
    timestamp_str = f"trim(replace({_extract_timestamp_part(text, 1)}, '/', '-') || ' ' || {_extract_timestamp_part(text, 2)})"
    return f"try_cast({timestamp_str} AS TIMESTAMP)"


def day(text: str) -> str:
    return f"{wall_time(text)}::DATE"


def utc_time(text: str) -> str:
    hours, minutes = (
        f"('0' || {_extract_timestamp_part(text, group)})::INTEGER" for group in (4, 5)
    )
    sign = f"if({_extract_timestamp_part(text, 3)} = '-', -1, 1)"
    return f"({wall_time(text)} - to_minutes({sign} * ({hours} * 60 + {minutes})))"


def address_key(text: str) -> str:
    tokens = rf"regexp_extract_all(replace(lower({text}), '.', ''), '\w+|\W+')"
    abbreviated = (
        f"list_transform({tokens}, lambda run: if(run IN {STREET_WORDS}, 'st', run))"
    )
    strip_unit_pattern = rf"(?s)^(.*?)(?:\s+(?:{'|'.join(UNIT_WORDS)})\s*\w+\s*)?$"
    joined = (
        f"if({text} IS NULL, NULL, coalesce(array_to_string({abbreviated}, ''), ''))"
    )
    return trimmed(f"regexp_extract({joined}, '{strip_unit_pattern}', 1)")


def school_key(text: str) -> str:
    key = f"translate({text}, './,', '   ')"
    for suffixes in (SCHOOL_TYPES, SCHOOL_MODIFIERS):
        key = (
            rf"regexp_extract({key}, '(?is)^(.*?)(?:(?:{'|'.join(suffixes)})\s*)?$', 1)"
        )
    return name_key(rf"array_to_string(regexp_split_to_array({key}, '\s+'), ' ')")


def json_of_type(text: str, json_type: str) -> str:
    """Return the text if it is valid JSON of ``json_type`` (``OBJECT`` or ``ARRAY``), else null."""
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = '{json_type}', {text}, NULL) END"
