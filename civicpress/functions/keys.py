"""Join keys for datasets that share no id.

The address and school keys strip a suffix on each call and are not idempotent, so apply them once
per side of a join.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
)

from civicpress.functions import ColumnOrName
from civicpress.functions.text import SPACE, trimmed

# Spellings that the address key normalizes to "st".
STREET_WORDS = ("street", "str")
# Unit designators at the end of an address.
UNIT_WORDS = ("ste", "suite", "unit", "fl", "floor", "rm", "room", "#")
# School type suffixes stripped from school names.
SCHOOL_TYPES = (
    "Elementary",
    "Middle",
    "High",
    "School for Equity",
    "School",
    "ES",
    "MS",
    "HS",
    "K-8",
    "K-5",
    "EES",
    "Children Center",
    "Children Centers",
    "SF Sch of the Arts A Public School",
)
# Optional modifiers between a school's name and its type.
SCHOOL_MODIFIERS = ("Alternative", "Academic", "Traditional", "FEC", "SOTA")


def _regex_alternation(choices: Iterable[str]) -> str:
    return "(?:" + "|".join(rf"\Q{choice}\E" for choice in choices) + ")"


def name_key(name: ColumnOrName) -> Column:
    """Trim and lowercase a name, preserving accents, punctuation and inner spaces."""
    return lower(trimmed(name))


def name_key_or_null(name: ColumnOrName) -> Column:
    """Return ``name_key``, or null if the name is blank."""
    return nullif(name_key(name), lit(""))


def address_key(address: ColumnOrName) -> Column:
    """Normalize an address: lowercase, abbreviate "street", and strip periods and the last unit.

    ``'12 OAK Str. Suite 4'`` becomes ``'12 oak st'``.
    """
    cleaned = replace(lower(address), lit("."))
    abbreviated = regexp_replace(
        cleaned, rf"(?<!\w){_regex_alternation(STREET_WORDS)}(?!\w)", "st"
    )
    unit_pattern = rf"{SPACE}++{_regex_alternation(UNIT_WORDS)}{SPACE}*+\w++{SPACE}*+\z"
    return trimmed(regexp_replace(abbreviated, unit_pattern, ""))


def school_key(name: ColumnOrName) -> Column:
    """Normalize a school name and strip its type so that abbreviated and full names match.

    ``'Alder ES'`` and ``'Alder Alternative Elementary'`` both become ``'alder'``.
    """
    for char in "./,":
        name = replace(name, lit(char), lit(" "))
    for suffixes in (SCHOOL_TYPES, SCHOOL_MODIFIERS):
        name = regexp_replace(
            name, rf"(?i){_regex_alternation(suffixes)}{SPACE}*+\z", ""
        )
    return name_key(regexp_replace(name, f"{SPACE}++", " "))


def fingerprint(*columns: str) -> Column:
    """Return a SHA-256 digest of the columns, to shuffle or store instead of their values.

    The hash is null-safe: nulls match each other and differ from empty strings.
    """
    options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return unhex(sha2(to_json(struct(*columns), options), 256))
