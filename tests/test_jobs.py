"""Tests for batch job outputs and recovery after a failure."""

import json
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from civicpress.plans import marts
from civicpress.plans.disclosures import jobs as disclosures
from civicpress.plans.disclosures.queries import disclosure_refresh_upsert
from civicpress.plans.disclosures.sql import MERGED_ITEMS
from civicpress.plans.landing import facilities
from civicpress.plans.landing.queries import registry_refresh_upsert
from civicpress.plans.landing.sql import MERGED_REGISTRY
from civicpress.plans.postings import jobs as postings
from civicpress.plans.postings.sql import REFRESH_LOG
from civicpress.plans.refresh.weekly import refresh_all
from civicpress.plans.restaurants import jobs as restaurants
from civicpress.plans.restaurants.sql import (
    DATA_TEST_RESULTS,
    MAP_PLACES,
    HISTORICAL_FEEDS,
)
from civicpress.plans.waitlists import jobs as waitlists
from civicpress.plans.waitlists.queries import waitlist_publication_replay
from civicpress.plans.waitlists.sql import (
    ALL_PUBLICATIONS,
    HISTORY_INTERVALS,
    SCHOOL_WAITLISTS,
)
from civicpress.settings import DEFAULT_SETTINGS
from civicpress.sources.tables import RawTables
from civicpress.workspace import Workspace
from tests.awkward_tables import DAYS
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_raw_table,
    crash_before_commit,
)


@pytest.fixture
def tables(spark, awkward_dir) -> RawTables:
    return RawTables(spark, awkward_dir)


def test_weekly_refresh_recovers_from_crash_during_publish(tables, workspace):
    with crash_before_commit("datasets/school_waitlists", 1), pytest.raises(
        SimulatedCrash
    ):
        refresh_all(tables, workspace, DEFAULT_SETTINGS)
    assert workspace.dataset("school_waitlists").latest() is None

    assert refresh_all(tables, workspace, DEFAULT_SETTINGS) == ["datasets"]
    assert refresh_all(tables, workspace, DEFAULT_SETTINGS) == []
    for output in (
        workspace.feed("school_waitlists"),
        workspace.dataset("school_waitlists"),
    ):
        assert_matches_sql(output.read(), SCHOOL_WAITLISTS, tables.folder)
    assert_matches_sql(
        workspace.report("data_tests").read(), DATA_TEST_RESULTS, tables.folder
    )
    published = [
        workspace.dataset(mart.name) for mart in marts.MARTS if mart.portal_dataset
    ]
    assert [dataset.current().number for dataset in published] == [1, 1, 1]


def test_waitlist_prior_snapshot_comes_from_last_successful_run(tables, workspace):
    waitlists.adopt_feed(tables["prior_waitlist_feed"], workspace)
    waitlists.land(tables["waitlist_sheet"], tables["school_directory"], workspace)
    with crash_before_commit("datasets/school_waitlists", 1), pytest.raises(
        SimulatedCrash
    ):
        waitlists.publish(tables["school_aliases"], workspace, DEFAULT_SETTINGS)
    waitlists.publish(tables["school_aliases"], workspace, DEFAULT_SETTINGS)
    assert_matches_sql(
        workspace.feed("school_waitlists").read(), SCHOOL_WAITLISTS, tables.folder
    )

    next_week = replace(
        DEFAULT_SETTINGS, run_time=DEFAULT_SETTINGS.run_time + timedelta(weeks=1)
    )
    mart_df = waitlists.build(tables["school_aliases"], workspace, next_week)
    prior_timestamps = mart_df.select("prior_data_as_of").dropna().distinct()
    assert_same_rows(prior_timestamps, [(DEFAULT_SETTINGS.run_time,)])


def test_publication_replay_resumes_from_first_unpublished_export(tables, workspace):
    def replay():
        return waitlist_publication_replay(
            tables.spark, tables.folder, workspace.root.path
        )

    with crash_before_commit("feeds/school_waitlists", 3), pytest.raises(
        SimulatedCrash
    ):
        replay()
    assert_matches_sql(replay(), ALL_PUBLICATIONS, tables.folder)
    assert workspace.feed("school_waitlists").current().number == len(DAYS)


def test_history_update_is_incremental_and_idempotent(tables, workspace):
    sheet = tables["waitlist_sheet"]
    waitlists.update_history(sheet.filter(f"exported_at <= '{DAYS[0]}'"), workspace)
    merged_version = waitlists.update_history(sheet, workspace).current()
    history = waitlists.update_history(sheet, workspace)
    assert history.current() == merged_version
    assert_matches_sql(history.read(), HISTORY_INTERVALS, tables.folder)


def test_postings_backfill_resumes_from_first_unpublished_run(tables, workspace):
    waitlist_version = workspace.dataset("school_waitlists").replace(
        tables["prior_waitlist_feed"]
    )
    with crash_before_commit("datasets/city_jobs", 2), pytest.raises(SimulatedCrash):
        postings.backfill(tables["posting_pages"], workspace, DEFAULT_SETTINGS)
    log = postings.backfill(tables["posting_pages"], workspace, DEFAULT_SETTINGS)
    assert_matches_sql(log, REFRESH_LOG, tables.folder)
    assert workspace.dataset("city_jobs").current().number == len(DAYS)
    assert workspace.dataset("school_waitlists").current() == waitlist_version


def test_postings_backfill_skips_runs_superseded_by_weekly_refresh(tables, workspace):
    weekly = replace(DEFAULT_SETTINGS, run_time=DAYS[-2] + timedelta(hours=1))
    postings.refresh(
        tables["posting_pages"], workspace.labelled(weekly.run_label), weekly
    )
    log = postings.backfill(tables["posting_pages"], workspace, DEFAULT_SETTINGS)
    published_count = workspace.dataset("city_jobs").current().rows
    skipped_runs = [(day, None, None, None) for day in DAYS[:-1]]
    assert_same_rows(log, [*skipped_runs, (DAYS[-1], published_count, 0, 0)])


def test_restaurant_backfill_and_map_import_are_resumable_and_idempotent(
    tables, workspace
):
    sources = tables["business_registry"], tables["food_inspections"]
    mondays = [date(2024, 6, day) for day in (3, 10, 17, 24)]
    restaurants.backfill(*sources, mondays[:3], workspace, DEFAULT_SETTINGS)
    history = restaurants.backfill(*sources, mondays[2:], workspace, DEFAULT_SETTINGS)
    june_sql = f"FROM ({HISTORICAL_FEEDS}) WHERE run_date >= '{mondays[0]}'"
    assert_matches_sql(history.read(), june_sql, tables.folder)

    with crash_before_commit("tables/places", 3), pytest.raises(SimulatedCrash):
        restaurants.apply_feeds(history, mondays, workspace)
    places = restaurants.apply_feeds(history, [*mondays, mondays[-1]], workspace)
    assert_matches_sql(places.read(), MAP_PLACES, tables.folder)
    missing_id_df = workspace.quarantine_log("places_without_id").read()
    assert_matches_sql(missing_id_df, f"{june_sql} AND id IS NULL", tables.folder)


@pytest.mark.parametrize(
    ("merge", "expected", "quarantines"),
    [
        (
            registry_refresh_upsert,
            MERGED_REGISTRY,
            ["registry_files", "registry_updates"],
        ),
        (disclosure_refresh_upsert, MERGED_ITEMS, ["disclosure_updates"]),
    ],
    ids=["registry", "disclosures"],
)
def test_refresh_upsert_is_idempotent(tables, workspace, merge, expected, quarantines):
    merge(tables.spark, tables.folder, workspace.root.path)
    merged = merge(tables.spark, tables.folder, workspace.root.path)
    assert_matches_sql(merged, expected, tables.folder)
    assert all(workspace.quarantine(name).current().rows > 0 for name in quarantines)


def test_holdings_job_publishes_or_quarantines_every_item(spark, workspace):
    # The truncated JSON and the invalid timestamp are synthetic test data.
    items = [
        {"id": "sound", "content_json": '{"Amount": 5}'},
        {"id": "no content"},
        {"id": "cut off", "content_json": '{"Amount": 5'},
        {
            "id": "bad time",
            "filing_date": "2024-01-01T00:00:00-08:00",
            "period_end": "soon",
        },
    ]
    disclosures.land(create_raw_table(spark, "disclosure_items", items), workspace)
    published = disclosures.publish(workspace, DEFAULT_SETTINGS)

    assert (published.rows, published.primary_key) == (3, "transaction_id")
    assert (
        workspace.mart("disclosure_holdings").read().columns == published.schema.names
    )
    quarantined = workspace.quarantine(disclosures.QUARANTINE_TABLE).read()
    assert_same_rows(
        quarantined, create_raw_table(spark, "disclosure_items", items[3:]).collect()
    )
    report_df = workspace.report(disclosures.INVALID_CONTENT_TABLE).read()
    expected = [("cut off", '{"Amount": 5')]
    assert_same_rows(report_df.select("transaction_id", "invalid_content"), expected)


def test_rejected_facilities_are_quarantined_with_a_reason(spark, workspace):
    records = [
        "1,Hall,x",
        "1,Hall,x",
        "2,Gym,x",
        "2,Pool,x",
        ",Hut,x",
        "3, ,x",
        "4,Pier,",
    ]
    body = "\n".join(["facility_id,name,address", *records])
    files = create_df(
        spark, "file_id int, body string", [(1, body), (2, "name,name\n")]
    )
    facilities.publish(files, workspace)
    assert_same_rows(
        workspace.feed("facilities").read().select("id", "name"), [("1", "Hall")]
    )
    reasons = [("2", "repeated_id")] * 2
    reasons += [(None, "missing_id"), ("3", "missing_name"), ("4", "no_place")]
    rejected = workspace.quarantine("facility_records").read()
    assert_same_rows(rejected.select("id", "reason"), reasons)
    assert_same_rows(
        workspace.quarantine("facility_files").read().select("file_id"), [(2,)]
    )


def test_feeds_are_exported_to_public_workspace_only_when_provided(
    spark, workspace, tmp_path
):
    assert marts.export_feeds(workspace, [marts.CITY_JOBS]) == {}
    assert not workspace.root.exists()

    shops = marts.Mart("shops", map_feed=True)
    public_workspace = Workspace.at(spark, str(tmp_path / "public"))
    workspace.mart("shops").replace(spark.range(1))
    marts.export_feeds(workspace, [shops])
    assert not public_workspace.root.exists()
    marts.export_feeds(workspace, [shops], public_workspace)
    assert [entry.name for entry in public_workspace.root.glob("*")] == ["feeds"]
    assert_same_rows(public_workspace.feed("shops").read(), [(0,)])

    workspace.mart("shops").replace(spark.range(5, 7))
    marts.export_feeds(workspace, [shops], public_workspace)
    feed_dir = tmp_path / "public" / "feeds" / "shops"
    files = json.loads((feed_dir / "index.json").read_text())["files"]
    records = [
        record for file in files for record in json.loads((feed_dir / file).read_text())
    ]
    assert sorted(record["id"] for record in records) == [5, 6]


def test_no_datasets_are_published_when_validation_fails(spark, workspace):
    portal_marts = [
        marts.Mart(name, portal_dataset=True) for name in ("first", "second")
    ]
    for mart in portal_marts:
        workspace.mart(mart.name).replace(spark.range(1))
    marts.publish_datasets(workspace, marts=portal_marts)

    with pytest.raises(marts.UnknownDataset, match="third"):
        marts.publish_datasets(workspace, ["first", "third"], portal_marts)
    workspace.mart("second").replace(spark.range(1).withColumn("id", lit("text")))
    with pytest.raises(ValueError, match="id from bigint to string"):
        marts.publish_datasets(workspace, marts=portal_marts)
    assert workspace.dataset("first").current().number == 1
