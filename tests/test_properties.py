"""Property-based tests comparing column functions with their SQL equivalents on edge-case input."""

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicpress.functions import casts, keys, sql
from tests.support import assert_same_rows, create_df

SPACES = [" ", "  ", "\t", "\n", "\x0b", "\xa0"]
DAYS = ["2024-02-29", "2023-02-29", "2024/11/03", "1999-12-31", "2024-13-01"]
TIME_SUFFIXES = [
    "T01:30:00",
    " 23:59:59",
    "T24:00:00",
    ".5",
    ".123456",
    "Z",
    "+05",
    "-08:00",
    "-",
]
# Each case is (column function, SQL expression builder, tokens used to generate input).
NORMALIZER_CASES = {
    "address_key": (
        keys.address_key,
        sql.address_key,
        [
            *SPACES,
            *keys.STREET_WORDS,
            *keys.UNIT_WORDS,
            "12",
            "Oak",
            ".",
            ",",
            "é",
            "_",
            "-",
        ],
    ),
    "school_key": (
        keys.school_key,
        sql.school_key,
        [
            *SPACES,
            *keys.SCHOOL_TYPES,
            *keys.SCHOOL_MODIFIERS,
            "Ash",
            "e",
            "s",
            ".",
            "/",
            "😀",
        ],
    ),
    "number": (casts.number, sql.number, [*SPACES, *"0159.e+-", "E3", "d", "inf"]),
    "whole_number": (
        casts.whole_number,
        sql.whole_number,
        [" ", *"0159.e-", ".5", "2147483647"],
    ),
    "wall_time": (casts.wall_time, sql.wall_time, [" ", "\xa0", *DAYS, *TIME_SUFFIXES]),
    "utc_time": (
        casts.utc_time,
        sql.utc_time,
        [*[day + TIME_SUFFIXES[0] for day in DAYS], *TIME_SUFFIXES],
    ),
}


@pytest.mark.parametrize("name", NORMALIZER_CASES)
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(rng=st.randoms(use_true_random=True))
def test_column_function_matches_sql(spark, name, rng):
    column_fn, sql_fn, tokens = NORMALIZER_CASES[name]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(500)]
    actual_df = create_df(spark, "text string", zip(texts)).select(
        "text", column_fn("text")
    )
    expected_sql = f"SELECT text, {sql_fn('text')} FROM (SELECT unnest($texts) AS text)"
    assert_same_rows(
        actual_df, duckdb.execute(expected_sql, {"texts": texts}).fetchall()
    )
