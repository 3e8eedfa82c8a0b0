"""String helpers for trimming, blank checks and simple transformations."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    get,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring_index,
    try_element_at,
    when,
)

from civicpress.functions import ColumnOrName

# Sources pad values with spaces and no-break spaces.
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
PADDING = " " + NO_BREAK_SPACE
# Regex for one whitespace character. Java's \s would also match the vertical tab.
SPACE = r"[ \t\n\f\r]"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing spaces and no-break spaces."""
    return btrim(text, lit(PADDING))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null or empty after trimming. Never returns null."""
    return coalesce(trimmed(text) == "", lit(True))


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return group 1 of the first match of ``pattern``, or null if there is no match.

    ``nullif(regexp_extract(...), '')`` would evaluate the regex twice when inlined into a filter.
    """
    return get(regexp_extract_all(text, lit(pattern)), 0)


def words(text: ColumnOrName) -> Column:
    """Split into lowercase alphanumeric tokens, in order. Null input returns an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"([\p{L}\p{N}]+)"))


def first_non_empty(*texts: ColumnOrName, default: str = "") -> Column:
    """Return the first value that is neither null nor empty, or ``default``."""
    return coalesce(*[nullif(text, lit("")) for text in texts], lit(default))


def leading_code(label: ColumnOrName, separator: str = "-") -> Column:
    """The code in front of a label: ``'0931 - Manager-North'`` gives ``'0931'``, null gives ''."""
    prefix = substring_index(coalesce(label, lit("")), separator, 1)
    return regexp_replace(prefix, rf"\A{SPACE}+|{SPACE}+\z", "")


def record_url(record_id: Column, base_url: str) -> Column:
    """Build a record's URL by appending its id to ``base_url``."""
    return concat(lit(base_url.rstrip("/") + "/"), record_id.cast("string"))


def decode_labels(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its label. Unknown codes and nulls pass through unchanged."""
    lookup = create_map(*[lit(text) for entry in labels.items() for text in entry])
    return coalesce(try_element_at(lookup.cast("map<string,string>"), code), code)


def recover_from_composite(
    value: ColumnOrName,
    composite: ColumnOrName,
    prefix: ColumnOrName,
    suffix: ColumnOrName,
) -> Column:
    """Return the trimmed value or, if blank, extract it from ``prefix + value + suffix``.

    The composite is sliced by length only, so its prefix and suffix need not match exactly.
    """
    after_prefix = substr(composite, length(prefix) + 1)
    extracted = left(after_prefix, length(after_prefix) - length(suffix))
    return when(is_blank(value), extracted).otherwise(trimmed(value))
