"""Tests for column functions against hand-computed expected values."""

from collections.abc import Callable, Mapping
from datetime import date, datetime

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col

from civicpress.functions import casts, geo, keys, nested, text
from civicpress.session import session_conf
from tests import brute_force
from tests.support import create_df


def assert_maps(spark, function: Callable[[str], Column], expected: Mapping) -> None:
    df = create_df(spark, "value string", [(value,) for value in expected])
    assert dict(df.select("value", function("value")).collect()) == expected


def test_address_key(spark):
    expected = {
        "12 Oak Street": "12 oak st",
        "12 OAK ST.": "12 oak st",
        "12 OAK Str. Suite 4": "12 oak st",
        "12 Oak St #4": "12 oak st",
        "12 Oak St, Suite 4": "12 oak st,",
        "12 Oak St Ste 4-B": "12 oak st ste 4-b",
        "12 Oak St Fl 2 Rm 5": "12 oak st fl 2",
        "12 Oak St 2nd Floor": "12 oak st 2nd",
        "9 Florida": "9",
        "9 Florida St": "9 florida st",
        "3 Streeté": "3 sté",
        "3 Backstreet": "3 backstreet",
        None: None,
    }
    assert_maps(spark, keys.address_key, expected)


def test_school_key(spark):
    expected = {
        "Alder Elementary": "alder",
        "Alder EES": "alder",
        "Alder Alternative Elementary": "alder",
        "Alder/FEC": "alder",
        "Birch High School": "birch high",
        "St. Cedar K-8": "st cedar",
        "Holmes": "holm",
        "Holmes ES": "holmes",
        "Elm  Children Centers ": "elm",
        None: None,
    }
    assert_maps(spark, keys.school_key, expected)


def test_name_key_preserves_accents_and_inner_spaces(spark):
    assert_maps(
        spark, keys.name_key, {"\xa0 CAFÉ  d'Or ": "café  d'or", " ": "", None: None}
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_casts(spark, ansi):
    unparseable = dict.fromkeys(
        ["1,204", "n/a", "NaN", "1d", "0x10", "1e999", "1 2", "", None]
    )
    integer_cases = {
        " 7 ": 7,
        "2.5": 3,
        "-2.5": -3,
        "1e2": 100,
        "2147483647": 2**31 - 1,
        "3e9": None,
    }
    with session_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(
            spark,
            casts.number,
            {"\xa0-.5": -0.5, "+3.": 3.0, "1E-2": 0.01, **unparseable},
        )
        assert_maps(spark, casts.whole_number, {**integer_cases, **unparseable})


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_datetime_casts_are_independent_of_session_time_zone(spark, zone):
    unparseable = dict.fromkeys(
        ["2024-03", "2024-02-30", "2024-03/05", "now", " ", None]
    )
    with_offset = "2024-03-05T20:00:00-08:00"
    in_dst_gap = "2024-03-10 02:30:00"
    common_cases = {
        in_dst_gap: datetime(2024, 3, 10, 2, 30),
        " 2024/02/29\xa0": datetime(2024, 2, 29),
        "2024-03-05T20:00:00.25Z": datetime(2024, 3, 5, 20, 0, 0, 250_000),
        **unparseable,
    }
    with session_conf(spark, {"spark.sql.session.timeZone": zone}):
        assert_maps(
            spark,
            casts.wall_time,
            {with_offset: datetime(2024, 3, 5, 20), **common_cases},
        )
        assert_maps(
            spark,
            casts.utc_time,
            {with_offset: datetime(2024, 3, 6, 4), **common_cases},
        )
        assert_maps(spark, casts.day, {with_offset: date(2024, 3, 5), **unparseable})


def test_leading_code(spark):
    expected = {"0931 - Manager-North": "0931", " 1042\t": "1042", "-x": "", None: ""}
    assert_maps(spark, text.leading_code, expected)


def test_decode_labels_preserves_unknown_codes(spark):
    expected = {"D": "Gifts", "d": "d", None: None}
    assert_maps(spark, lambda code: text.decode_labels(code, {"D": "Gifts"}), expected)
    assert_maps(spark, lambda code: text.decode_labels(code, {}), {"D": "D"})


def test_recover_from_composite(spark):
    cases = [
        (" 3 ", "anything", "Alder ES", "GE", "3"),
        (" ", "Alder ESTKGE", "Alder ES", "GE", "TK"),
        (None, "short", "Alder ES", "GE", ""),
        (None, "Alder ESTK", "Alder ES", None, None),
        (None, None, "Alder ES", "GE", None),
    ]
    schema = "grade string, key string, school string, program string, expected string"
    recovered = text.recover_from_composite("grade", "key", "school", "program")
    rows = create_df(spark, schema, cases).select(recovered, "expected").collect()
    assert [actual for actual, _ in rows] == [expected for _, expected in rows]


def test_get_custom_field_returns_first_matching_entry(spark):
    def make_entry(label: str, value: str | None) -> dict:
        return {"fieldLabel": label, "valueLabel": value}

    entry_lists = [
        [
            make_entry("Shift", "Day"),
            make_entry("Fill Type", "first"),
            make_entry("Fill Type", "second"),
        ],
        [make_entry("Fill Type", None), make_entry("Fill Type", "second")],
        [None, make_entry("fill type", "other case")],
        None,
    ]
    schema = "entries array<struct<fieldLabel: string, valueLabel: string>>"
    df = create_df(spark, schema, [(entries,) for entries in entry_lists])
    actual = df.select(nested.get_custom_field(col("entries"), "Fill Type")).collect()
    assert [value for (value,) in actual] == ["first", "", "", ""]


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    rows = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("a", "b"),
        ("ab", ""),
        ("a", "b"),
    ]
    digests = create_df(spark, "x string, y string", rows).select(
        keys.fingerprint("x", "y")
    )
    assert digests.distinct().count() == len(set(rows))


def test_distances_across_antimeridian_and_pole(spark):
    pairs = [(10, 179.9995, 10, -179.9995), (89.999, 0, 89.999, 180), (1, 2, -40, 99)]
    df = create_df(spark, "a double, b double, c double, d double", pairs).withColumns(
        {
            "here": geo.lat_lng_to_cartesian("a", "b"),
            "there": geo.lat_lng_to_cartesian("c", "d"),
        }
    )
    actual = df.select(
        geo.distance_metres("here", "there"), geo.haversine_metres(*"abcd")
    )
    for pair, distances in zip(pairs, actual.collect()):
        assert tuple(distances) == pytest.approx(
            [brute_force.haversine_metres(pair[:2], pair[2:])] * 2
        )
