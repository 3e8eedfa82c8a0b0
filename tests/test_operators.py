"""Tests for row-level operators, joins, merges and data quality checks on handwritten rows."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from civicpress.operators import (
    aggregates,
    columns,
    documents,
    filters,
    joins,
    merges,
    quality,
)
from tests.support import assert_same_rows, create_df

AS_OF = date(2024, 6, 30)


def test_lookback_window_uses_midnight_bounds_and_31_day_months(spark):
    inside = [
        "2023-06-24",
        " 2023-06-24 00:00:01",
        "2023/07/01",
        "2024-06-30T00:00:00-08:00",
    ]
    outside = ["2023-06-23T23:59:59", "2023/01/01", "2024-06-30T00:00:01", "n/a", None]
    df = create_df(
        spark, "written string, at string", [(text, text) for text in inside + outside]
    )
    filtered = filters.filter_lookback_window(df, "at", AS_OF).select("written")
    assert_same_rows(filtered, [(text,) for text in inside])


def test_recent_first_events_exclude_groups_with_earlier_events(spark):
    events = [
        ("old", "2024-05-30"),
        ("old", "2024-06-20"),
        ("new", "2024-05-31"),
        ("new", None),
    ]
    df = create_df(spark, "site string, day date", events)
    first_events = aggregates.get_first_event_time(df, ["site"], "day", "first")
    recent = filters.filter_recent_first_events(first_events, "first", AS_OF)
    assert_same_rows(recent, [("new", date(2024, 5, 31))])


def test_empty_allow_list_is_ignored_only_when_optional(spark):
    df = create_df(
        spark, "kind string, code string", [("A", "01"), ("A", "1"), ("", "01")]
    )
    assert_same_rows(
        filters.filter_allowed(df, {"kind": ["A"]}, {"code": ["01"]}), [("A", "01")]
    )
    assert filters.filter_allowed(df, {"kind": ["A"]}, {"code": []}).count() == 2
    assert filters.filter_allowed(df, {"kind": []}, {"code": ["01"]}).isEmpty()


def test_strict_timestamp_conversion_raises_on_invalid_values_but_allows_blanks(spark):
    blank_df, invalid_df = (
        create_df(spark, "at string", [(text,)]) for text in (" ", "soon")
    )
    assert_same_rows(columns.to_utc_naive(blank_df, ["at"]), [(None,)])
    assert_same_rows(columns.to_utc_naive(invalid_df, ["at"], strict=False), [(None,)])
    with pytest.raises(PySparkException, match="unreadable time in at: soon"):
        columns.to_utc_naive(invalid_df, ["at"]).collect()


def test_rejected_rows_keep_their_raw_values(spark):
    rows = [(1, "2024-01-01T00:00:00-08", " "), (2, "2024-01-01", "soon")]
    flagged_df = columns.flag_invalid_timestamps(
        create_df(spark, "id int, a string, b string", rows), ["a", "b"]
    )
    valid_df, rejected_df = columns.split_rejected(flagged_df)
    assert_same_rows(valid_df, [(1, datetime(2024, 1, 1, 8), None)])
    assert_same_rows(rejected_df, rows[1:])


def test_try_cast_numbers_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="decimal"):
        columns.try_cast_numbers(create_df(spark, "n string", []), {"n": "decimal"})


def test_data_as_of_defaults_to_current_utc_time(spark):
    timestamp = columns.with_data_as_of(spark.range(1)).first().data_as_of
    assert abs(timestamp.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_snapshot_delta(spark):
    expected = [(8, 11, -3), (8, None, 0), (None, 11, None)]
    df = create_df(spark, "now int, before int", [row[:2] for row in expected])
    assert_same_rows(
        columns.with_snapshot_deltas(df, {"change": ("now", "before")}), expected
    )


def test_extract_json_fields_rejects_malformed_json_but_tolerates_type_mismatches(
    spark,
):
    # The malformed documents are synthetic test data.
    invalid = [
        '{"a": "x"} y',
        '{"a": "x"}{}',
        "{'a': 'x'}",
        '{"a": "x"',
        '[{"a": "x"}]',
        "",
        None,
    ]
    valid = {
        '{"a": 5, "b": [{"c": "x"}, 7, null, {"C": "y"}]}': (
            "5",
            ["x", None, None, None],
        ),
        '{"A": "x", "b": "no list"}': (None, None),
    }
    df = create_df(spark, "text string", [(text,) for text in [*invalid, *valid]])
    parsed = documents.extract_json_fields(df, "text", ["a", "b[].c"], "document")
    actual = parsed.filter("document IS NOT NULL").select(
        "text", "document.a", "document.b.c"
    )
    assert_same_rows(actual, [(text, *fields) for text, fields in valid.items()])


def test_aliases_match_exactly_and_are_not_transitive(spark):
    aliases = create_df(
        spark, "alias_name string, canonical_name string", [("a", "b"), ("b", "c")]
    )
    names = create_df(spark, "name string", [("a",), ("A",), (None,)])
    renamed = joins.apply_aliases(names, "name", aliases, "used")
    assert_same_rows(renamed, [("a", "b"), ("A", "A"), (None, None)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    df = create_df(
        spark, "key int, row string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    lookup_df = create_df(
        spark, "key bigint, fact string", [(1, "x"), (3, "y"), (None, "z")]
    )
    expected = df.join(lookup_df, "key", how).collect()
    assert_same_rows(joins.skew_join(df, lookup_df, ["key"], how), expected)


def test_upsert_is_order_independent_and_idempotent(spark):
    target_df = create_df(
        spark, "id string, value int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    schema = "id string, value int, version int"
    older = create_df(spark, schema, [("a", 5, 1), ("c", 6, 1)])
    newer = create_df(spark, schema, [("a", None, 2), ("a", 7, 2), ("a", 7, 2)])
    expected = [
        ("a", None, 2),
        ("a", 7, 2),
        ("b", 3, None),
        ("c", 6, 1),
        (None, 4, None),
    ]
    for updates in ([older, newer], [newer, older, newer]):
        merged = target_df
        for update in updates:
            merged = merges.upsert_latest(merged, update, "id", ["version"])
            merged = create_df(spark, schema, merged.collect())
        assert_same_rows(merged, expected)


def test_timestamp_helpers_handle_large_inputs(spark):
    start = datetime(2024, 1, 1)
    minute = timedelta(minutes=1)
    df = spark.range(120_000).selectExpr(
        f"TIMESTAMP_NTZ '{start}' + id * INTERVAL 1 MINUTE at"
    )
    timestamps = aggregates.get_distinct_timestamps(df.union(df), "at")
    pending = aggregates.iter_timestamps_after(
        timestamps, start + 119_993 * minute, per_visit=3
    )
    assert list(pending) == [start + n * minute for n in range(119_994, 120_000)]
    gaps = aggregates.with_next_timestamp(timestamps, "next").selectExpr(
        "next - at AS gap"
    )
    assert_same_rows(gaps.groupBy("gap").count(), [(minute, 119_999), (None, 1)])


def test_all_declared_tests_run_despite_failures(spark):
    rows = [("a", "x"), ("a", ""), (None, "x"), (None, "x"), ("b", "x")]
    models = {"shops": create_df(spark, "id string, name string", rows)}
    declared_tests = {"shops": {"id": ["not_null", "unique"], "name": ["not_null"]}}
    expected = [
        ("shops", "id", "not_null", 2, False),
        ("shops", "id", "unique", 1, False),
        ("shops", "name", "not_null", 0, True),
    ]
    assert_same_rows(quality.run_declared_tests(models, declared_tests), expected)
    with pytest.raises(ValueError, match="positive"):
        quality.run_declared_tests(models, {"shops": {"id": ["positive"]}})


def test_feed_contract_reports_missing_required_columns(spark):
    feed = create_df(
        spark, "school string, lat double", [("Alder", 1.0), ("Birch", 2.0)]
    )
    missing_cols = ["id", "name", "lat and lng, or address"]
    expected = [("missing_column", name, 2) for name in missing_cols]
    assert_same_rows(quality.check_feed_contract(feed), expected)


def test_feed_contract_accepts_address_without_coordinates(spark):
    feed = create_df(
        spark, "id int, name string, address string", [(1, "a", "1 Oak"), (2, "b", " ")]
    )
    assert_same_rows(quality.check_feed_contract(feed), [("no_place", "2", 1)])
