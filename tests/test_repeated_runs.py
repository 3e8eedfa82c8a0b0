"""Tests for repeated job runs against the same workspace."""

import json
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from civicpress.operators import graphs
from civicpress.plans import marts
from civicpress.plans.disclosures import jobs as disclosures
from civicpress.plans.landing.queries import new_source_map_feed
from civicpress.plans.postings import jobs as postings
from civicpress.plans.postings.sql import CITY_JOBS
from civicpress.plans.refresh.queries import publish_tagged_marts
from civicpress.plans.restaurants.sql import OPEN_RESTAURANTS
from civicpress.plans.waitlists import jobs as waitlists
from civicpress.settings import DEFAULT_SETTINGS
from civicpress.storage import Location, new_scratch_folder
from tests.support import assert_same_rows, create_raw_table, fetch_sql_rows

REQUIRED_CUSTOM_FIELDS = [
    {"fieldLabel": "Job Code and Title", "valueLabel": "1042-Engineer"},
    {"fieldLabel": "Fill Type", "valueLabel": "Permanent Exempt"},
]


@pytest.mark.parametrize(
    ("job", "table", "dataset"),
    [
        (postings, "posting_pages", "city_jobs"),
        (disclosures, "disclosure_pages", "disclosure_holdings"),
    ],
    ids=["postings", "disclosures"],
)
def test_only_complete_fetch_overwrites_landed_data(
    spark, workspace, job, table, dataset
):
    def make_page(source_id: int, day: int, ids: str, is_last: bool = True) -> dict:
        records = [
            {"id": record_id, "customField": REQUIRED_CUSTOM_FIELDS}
            for record_id in ids
        ]
        pagination = {
            "totalFound": len(ids) if is_last else 99,
            "hasNextPage": not is_last,
        }
        body = json.dumps({"content": records, "items": records, **pagination})
        fetch_metadata = dict(
            board_id=source_id, agency_id=source_id, fetched_at=datetime(2024, 6, day)
        )
        return dict(fetch_metadata, page_offset=0, page_no=1, body=body)

    def refresh_and_get_ids(*pages: dict) -> str:
        job.refresh(create_raw_table(spark, table, pages), workspace, DEFAULT_SETTINGS)
        return "".join(
            sorted(row[0] for row in workspace.dataset(dataset).read().collect())
        )

    assert (
        refresh_and_get_ids(
            make_page(1, 1, "a"), make_page(2, 1, "b"), make_page(3, 1, "c")
        )
        == "abc"
    )
    assert (
        refresh_and_get_ids(make_page(1, 2, "x", is_last=False), make_page(2, 2, "y"))
        == "acy"
    )
    assert refresh_and_get_ids(make_page(1, 3, "")) == "cy"


def test_duplicate_waitlist_keys_are_reported_and_can_be_bounded_or_rejected(
    spark, workspace
):
    row = dict(
        school_name="Alder",
        grade="1",
        program_code="GE",
        exported_at=datetime(2024, 6, 3),
    )
    school = dict(status="Active", public_yesno=True, latitude="1", longitude="2")
    campuses = [
        dict(school, school=name) for name in ("Alder Elementary", "Alder Middle")
    ]
    sheet_df = create_raw_table(spark, "waitlist_sheet", [row])
    directory_df = create_raw_table(spark, "school_directory", campuses)
    aliases_df = create_raw_table(spark, "school_aliases", [])
    waitlists.land(sheet_df, directory_df, workspace)
    for week in range(5):
        run_time = DEFAULT_SETTINGS.run_time + timedelta(weeks=week)
        settings = replace(
            DEFAULT_SETTINGS, run_time=run_time, one_prior_per_waitlist=week < 4
        )
        waitlists.publish(aliases_df, workspace, settings)
    versions = workspace.feed("school_waitlists").history()
    assert [version.rows for version in versions] == [2, 2, 2, 2, 4]
    assert_same_rows(
        workspace.report(waitlists.DUPLICATE_KEYS_OUTPUT).read(),
        [("Alder", "1", "GE", 4)],
    )
    for publish in (marts.export_feeds, marts.publish_datasets):
        with pytest.raises(ValueError, match="program_code.* repeats"):
            publish(workspace, marts=[marts.SCHOOL_WAITLISTS], enforce_keys=True)


def test_tagged_marts_are_published_at_stable_paths(spark, any_data_dir):
    def get_counts(mart_sql: str, cte: str = "") -> tuple:
        count_sql = f"{cte} SELECT count(*), count(DISTINCT id) FROM ({mart_sql})"
        return fetch_sql_rows(count_sql, any_data_dir)[0]

    earlier_pages_cte = """WITH posting_pages AS (
        FROM main.posting_pages QUALIFY fetched_at < max(fetched_at) OVER ())"""
    facility_counts = (new_source_map_feed(spark, any_data_dir).count(),) * 2
    expected = [
        (1, "open_restaurants", "json", get_counts(OPEN_RESTAURANTS)),
        (1, "city_jobs", "csv", get_counts(CITY_JOBS, earlier_pages_cte)),
        (2, "open_restaurants", "json", get_counts(OPEN_RESTAURANTS)),
        (2, "city_jobs", "csv", get_counts(CITY_JOBS)),
        (2, "facilities", "json", facility_counts),
        (2, "facilities", "csv", facility_counts),
    ]
    folders = {"json": "feeds", "csv": "datasets"}
    assert_same_rows(
        publish_tagged_marts(spark, any_data_dir),
        [
            (
                run_no,
                mart,
                file_format,
                f"{folders[file_format]}/{mart}/index.json",
                *counts,
            )
            for run_no, mart, file_format, counts in expected
        ],
    )


def test_graph_iterations_leave_one_scratch_table(spark):
    scratch_root = Location(
        spark, new_scratch_folder(spark, "any").path.rpartition("/")[0]
    )
    initial_count = len(scratch_root.glob("*"))
    edges_df = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    components_df = graphs.connected_components(edges_df, edges_per_chunk=2)
    assert components_df.filter("component = 0").count() == 40
    assert len(scratch_root.glob("*")) == initial_count + 1
