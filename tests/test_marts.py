"""Tests for the business rules of the four marts, using hand-computed expected results."""

import json
from dataclasses import replace
from datetime import datetime

from civicpress.plans.disclosures.mart import disclosure_holdings
from civicpress.plans.disclosures.staging import stage_disclosures
from civicpress.plans.postings.mart import city_jobs
from civicpress.plans.postings.staging import (
    POSTING_SCHEMA,
    flatten_postings,
    stage_postings,
)
from civicpress.plans.restaurants.jobs import stage_sources
from civicpress.plans.restaurants.mart import open_restaurants
from civicpress.plans.waitlists.mart import PRIOR_COLUMN_NAMES, school_waitlists
from civicpress.plans.waitlists.staging import (
    WAITLIST_KEYS,
    stage_schools,
    stage_waitlist,
)
from civicpress.session import create_literal_df
from civicpress.settings import DEFAULT_SETTINGS
from civicpress.sources.prior import to_prior_snapshot
from tests.support import assert_same_rows, create_raw_table

RUN_TIME = DEFAULT_SETTINGS.run_time


def test_open_restaurants(spark):
    def make_business(uniqueid: str, name: str, **overrides) -> dict:
        return {
            "uniqueid": uniqueid,
            "dba_name": name,
            "full_business_address": "1 Oak Street",
            "dba_start_date": "2024-01-01",
            "location_point": {"coordinates": ["-120", "31"]},
            "self_reported_naics_code": "7220",
            **overrides,
        }

    inspection_dates = {
        "on the bound": ["2024-05-31"],
        "seen before": ["2024-05-30", "2024-06-20"],
        "seen long ago": ["2023-06-23", "2024-06-20"],
        "seen tomorrow": ["2024-07-01"],
    }
    registry = [
        *[make_business(name, name) for name in [*inspection_dates, "never seen"]],
        make_business("second id", "on the bound"),
        make_business(
            "other branch", "on the bound", full_business_address="2 Oak Street"
        ),
        make_business("no address", "on the bound", full_business_address=None),
        make_business("closed", "on the bound", location_end_date=""),
        make_business("no point", "on the bound", location_point=None),
        make_business("no food", "on the bound", self_reported_naics_code="4451"),
    ]
    inspections = [
        {
            "dba": f" {name.upper()}",
            "street_address_clean": address,
            "inspection_date": day,
        }
        for name, days in inspection_dates.items()
        for day in days
        for address in ("1 OAK ST. #4", None)
    ]
    staged = stage_sources(
        create_raw_table(spark, "business_registry", registry),
        create_raw_table(spark, "food_inspections", inspections),
        DEFAULT_SETTINGS,
    )
    actual = open_restaurants(*staged, RUN_TIME).select("id", "lat", "lng")
    expected_ids = ["on the bound", "seen long ago", "second id"]
    assert_same_rows(
        actual, [(business_id, 31.0, -120.0) for business_id in expected_ids]
    )


def test_school_waitlists(spark):
    def make_waitlist_row(school: str, grade: str, length: str, **overrides) -> dict:
        row = dict(
            school_name=school, grade=grade, program_code="GE", current_waitlist=length
        )
        return {**row, **overrides}

    sheet = [
        make_waitlist_row("Alder ES", " ", " 8 ", concat_key="Alder ESTKGE"),
        make_waitlist_row("Alder ES", "1", "2.5"),
        make_waitlist_row("Alder ES", "2", "1,204"),
        make_waitlist_row("Old Alder", "TK", "5"),
        make_waitlist_row("Birch MS", "6", "1"),
        make_waitlist_row("Unlisted ES", "1", "1"),
    ]
    directory = [
        dict(
            school=name,
            status="Active",
            public_yesno=True,
            latitude="31",
            longitude="n/a",
        )
        for name in ("Alder Elementary", "Birch Elementary", "Birch Middle")
    ]
    aliases = [{"alias_name": "Old Alder", "canonical_name": "Alder"}]
    prior = [
        dict(school="Alder ES", grade=grade, program_code="GE", current_waitlist=11)
        for grade in ("TK", "2", "vanished")
    ]
    mart = school_waitlists(
        stage_waitlist(
            create_raw_table(spark, "waitlist_sheet", sheet),
            create_raw_table(spark, "school_aliases", aliases),
        ),
        stage_schools(create_raw_table(spark, "school_directory", directory)),
        to_prior_snapshot(
            create_raw_table(spark, "prior_waitlist_feed", prior),
            WAITLIST_KEYS,
            PRIOR_COLUMN_NAMES,
        ),
        RUN_TIME,
    )
    expected = [
        ("Alder ES", "TK", 8, -3),
        ("Alder ES", "1", 3, 0),
        ("Alder ES", "2", None, None),
        ("Old Alder", "TK", 5, 0),
        *[("Birch MS", "6", 1, 0)] * 2,
    ]
    actual = mart.select("school", "grade", "current_waitlist", "waitlist_change")
    assert_same_rows(actual, expected)


def test_city_jobs(spark):
    def make_posting(
        posting_id: int, job_class: str, fill_type: str, released_date: str
    ) -> dict:
        fields = {
            "Job Code and Title": job_class,
            "Fill Type": fill_type,
            "Department": "",
        }
        return {
            "id": posting_id,
            "releasedDate": released_date,
            "department": {"label": "Parks"},
            "customField": [
                {"fieldLabel": key, "valueLabel": fields[key]} for key in fields
            ],
        }

    postings = [
        make_posting(
            1, "0931 - Manager-North", "Permanent Exempt", "2024-03-05T20:00:00-08:00"
        ),
        make_posting(2, "931 - Manager", "Temporary Exempt", ""),
        make_posting(3, "0931", "Seasonal", ""),
        make_posting(4, "0931", "Permanent Exempt", "soon"),
    ]
    flat = flatten_postings(
        create_literal_df(spark, postings, POSTING_SCHEMA), "https://example.org/"
    )
    staged, rejected = stage_postings(flat)
    actual = city_jobs(staged, DEFAULT_SETTINGS).select(
        "url", "department", "released_date"
    )
    assert_same_rows(
        actual, [("https://example.org/1", "Parks", datetime(2024, 3, 6, 4))]
    )
    all_classes_df = city_jobs(staged, replace(DEFAULT_SETTINGS, job_classes=()))
    assert_same_rows(all_classes_df.select("id"), [("1",), ("2",)])
    assert_same_rows(rejected.select("id", "released_date"), [("4", "soon")])


def test_disclosure_holdings(spark):
    gifts = [{"Amount": 1.5}, {"Amount": "x"}, 7, {"Amount": "2"}]
    cases = [
        ({"Amount": 5, "Gifts": gifts}, (None, None, None, 5.0)),
        ({"Amount": "x", "Gifts": gifts}, (None, None, None, 3.5)),
        ({"Gifts": []}, (None, None, None, None)),
        ({"EntityName": "", "NameOfSource": "Elm"}, ("", None, None, None)),
        ({"City": None, "Address": {"City": "Elmton"}}, (None, "Elmton", None, None)),
        (
            {"FairMarketValue": "x", "FairMarketValueScheduleA2": 2},
            (None, None, 2, None),
        ),
    ]
    items = [
        {
            "id": "one id",
            "content_json": json.dumps(content),
            "filing_date": same_instant,
        }
        for content, _ in cases
        for same_instant in ("2024-03-05T20:00:00-08:00", "2024-03-06T04:00:00Z")
    ]
    staged = stage_disclosures(create_raw_table(spark, "disclosure_items", items)).rows
    actual = disclosure_holdings(staged, RUN_TIME).select(
        "entity_or_source", "location_city", "fair_market_value_code", "amount_usd"
    )
    assert_same_rows(actual, [expected for _, expected in cases])
