"""Tests for parsing edge-case and malformed JSON. All inputs are synthetic."""

import json
from datetime import datetime

import pytest

from civicpress.operators.documents import parse_json
from civicpress.plans.disclosures.content import with_content_fields
from civicpress.plans.disclosures.mart import disclosure_holdings
from civicpress.plans.disclosures.staging import parse_items
from civicpress.plans.postings.staging import get_board_fetches
from civicpress.sources.json_files import read_json_array_files
from tests.support import assert_same_rows, create_df, create_raw_table


def parse_content_fields(spark, texts, *fields):
    items = create_df(spark, "number int, content string", enumerate(texts))
    return [row[1:] for row in sorted(with_content_fields(items, fields).collect())]


def test_content_must_be_a_single_valid_json_object(spark):
    cases = {
        '{"NameOfSource":"Elm","z":1,"z":2,"Gifts":[{"Amount":5},7]}': ("Elm", 5.0),
        '{"Gifts":["{\\"Amount\\":9}",{"Amount":5},[1]],"EntityName":"{a}"}': (
            "{a}",
            5.0,
        ),
        ' \n{"Gifts":"[{\\"Amount\\":9}]","EntityName":"say \\"[x"} ': (
            'say "[x',
            None,
        ),
        '{"Amount":5}],"x":[': (None, None),
        '{"Amount":5}],"closed":true}': (None, None),
        '{"Amount":5}]}': (None, None),
        '{"Amount":5},{"Amount":6}': (None, None),
        '{"Amount":5,"Gifts":[7]} trailing': (None, None),
        '"{\\"Amount\\":5}"': (None, None),
        '"\\u007b\\"Amount\\":5}"': (None, None),
        "{'Amount':5}": (None, None),
        "": (None, None),
    }
    assert parse_content_fields(spark, cases, "entity_or_source", "amount_usd") == list(
        cases.values()
    )


def test_number_parsing_is_unaffected_by_non_object_array_element(spark):
    numbers = [
        "12345678.50",
        "0.0001",
        "5.0",
        "5",
        "1e2",
        "-0",
        "123456789012345678901234567890",
    ]
    texts = [
        f'{{"EntityName":{n},"Gifts":{gifts}}}'
        for n in numbers
        for gifts in ("[]", "[7]")
    ]
    parsed = parse_content_fields(spark, texts, "entity_or_source")
    assert parsed[::2] == parsed[1::2]
    assert [float(text) for (text,) in parsed[::2]] == list(map(float, numbers))


def test_fetch_is_complete_despite_duplicate_keys_and_non_object_element(spark):
    body = '{"totalFound":2,"content":[{"id":1,"z":1,"z":2},7]}'
    page = dict(board_id=1, fetched_at=datetime(2024, 6, 1), page_offset=0, body=body)
    fetches = get_board_fetches(create_raw_table(spark, "posting_pages", [page]))
    assert_same_rows(
        fetches.records(fetches.complete(), "id string").select("id"), [["1"], [None]]
    )


def test_rejects_files_with_unbalanced_brackets_or_non_object_elements(spark):
    bodies = [
        '[{"id":"a"}]],"x":[',
        '[{"id":"b"}]]',
        '[{"id":"c"},7]',
        '[{"id":"d","z":1,"z":2}]',
    ]
    files = create_df(spark, "file_id int, body string", enumerate(bodies))
    records, rejected = read_json_array_files(files, "id string")
    assert_same_rows(records, [(3, "d")])
    assert_same_rows(rejected.select("file_id"), zip(range(3)))


def test_validation_matches_json_loads_on_mutated_documents(spark):
    doc = '{"a":[{"b":"x\\"[y"},7,null],"a2":{"c":[1.5,true]}}'
    texts = [
        doc[:i] + doc[j:] for i in range(len(doc) + 1) for j in range(len(doc) + 1)
    ]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    schema = "struct<a: array<struct<b: string>>>"
    parsed = parse_json(
        create_df(spark, "text string", zip(texts)), "text", schema, "value"
    )
    assert_same_rows(parsed.dropna().select("text"), zip(filter(is_json_object, texts)))


@pytest.mark.parametrize(
    ("field", "keys"),
    [
        (
            "entity_or_source",
            "NameOfBusinessEntity EntityName NameOfIncomeSource NameOfSource",
        ),
        (
            "description",
            "DescriptionAsString Description NatureOfInterestAsString BusinessActivity"
            " BusinessActivityAsString",
        ),
        ("location_city", "City Address"),
        ("fair_market_value_code", "FairMarketValue FairMarketValueScheduleA2"),
    ],
)
def test_content_keys_are_coalesced_in_priority_order(spark, field, keys):
    entries = [
        (key, {"City": n} if key == "Address" else n)
        for n, key in enumerate(keys.split())
    ]
    texts = [
        json.dumps(dict(reversed(entries[start:]))) for start in range(len(entries))
    ]
    assert [int(value) for (value,) in parse_content_fields(spark, texts, field)] == [
        *range(len(texts))
    ]


def test_schedule_codes_map_to_published_names(spark):
    names = {
        "ScheduleA1": "Investments (Stocks, etc.)",
        "ScheduleA2": "Investments in Business Entities / Trusts",
        "ScheduleB": "Real Property",
        "ScheduleC": "Income & Loans",
        "ScheduleD": "Gifts",
        "ScheduleE": "Travel Payments",
        "Comment": "Comment",
    }
    items = create_raw_table(
        spark, "disclosure_items", [{"template_name": code} for code in names]
    )
    holdings = disclosure_holdings(parse_items(items).rows, datetime(2024, 6, 30))
    assert dict(holdings.select("schedule_code", "schedule_name").collect()) == names
