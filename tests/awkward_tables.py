"""Generators for small raw tables with mostly edge-case values and frequent key collisions.

All names, records and corrupted texts here are synthetic test data.
"""

import json
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicpress.sources.tables import SCHEMAS

BLANKS = [None, "", " ", "\xa0 "]
TEXTS = [
    "plain",
    ' "quoted", \\ ',
    "two\r\nlines\n",
    "#first",
    "\t",
    "é😀",
    "￮",
    *BLANKS,
]
NAMES = [
    "Elm Cafe",
    " ELM CAFE\xa0",
    "Elm Café",
    "Elm Caef",
    "Elm Cafe 😀",
    "Oak",
    "Ok",
    "É",
    "x",
]
ADDRESSES = [
    *[
        "12 Oak Street",
        "12 OAK ST. Suite 4",
        "12 oak str\t#4 ",
        "012 Oak St",
        "12 Oka St",
    ],
    *[
        "14 Oak St Fl 2 Rm 5",
        "10 Oak St",
        "14 Oak St",
        "99999 Oak St",
        "1234567890 Oak St",
    ],
    *["9 Flint", "12 Oak Streeté", "12 Oak St\n", " Unit 4", "12  Oak St"],
]
TIMES = [
    *[
        "2023-06-23T23:59:59",
        "2023-06-24",
        "2023/06/24 00:00:00Z",
        "2024-02-29",
        "2024-03-10",
    ],
    *[
        "2024-03-10T02:30:00",
        " 2024-05-30T23:00:00-08:00",
        "\xa02024-05-31 ",
        "2024/06/10",
    ],
    *["2024-06-20T08:00:00.1234567+05:30", "2024-06-20T02:30:00.123456Z", "2024-06-24"],
    *[
        "2024-06-30",
        "2024-06-30T00:00:01",
        "2019-01-01T00:00:00-08",
        "2031-01-01",
        "1500-03-01",
    ],
]
BAD_TIMES = [
    "2024-03",
    "2024-02-30",
    "2024-06/10",
    "2024-06-10Z",
    "2024-06-10T24:00:00",
    "n/a",
]
NUMBERS = ["7", " 7 ", "2.5", "-2.5", "1e2", "+3.", ".5", "0", "11", "1.005", "19.995"]
BAD_NUMBERS = ["1,204", "n/a", "NaN", "1d", "0x10", "1e999", "\t7", "٣"]
SCHOOLS = [
    *[
        "Alder ES",
        "Alder Elementary",
        "alder  middle ",
        "Alder Alternative ES",
        "Pines",
    ],
    *["Pinez ES", "Birch HS", "Birch High School", "St. Cedar/FEC", "ES", "Aldre MS"],
    *["Ash Academic K-8\n", "Xy"],
]
DAYS = [datetime(2024, 6, 3, 11, 30) + timedelta(weeks=week) for week in range(4)]


class RandomDataGenerator(Random):
    def pick(self, values: list, edge_cases: list = BLANKS, chance: float = 0.2):
        return self.choice(edge_cases if self.random() < chance else values)

    def some_of(self, record: dict) -> dict:
        return {key: value for key, value in record.items() if self.random() < 0.9}

    def damaged(self, text: str, chance: float = 0.08) -> str:
        corruptions = [
            text[: len(text) // 2],
            text + " x",
            text + text,
            "<html>",
            "",
            "null",
            "7",
        ]
        return self.pick(
            [text], [*corruptions, f"[{text}]", text.replace('"', "'"), "{}"], chance
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows


def _generate_business(rng: RandomDataGenerator) -> dict:
    lng, lat = rng.pick(
        [(-120.0, 31.0)], [(179.9995, -16.0), (-180.0, -16.0), (0.0, 89.9985)]
    )
    coords = [f"{lng + rng.random() * 0.004:.6f}", f"{lat + rng.random() * 0.004:.6f}"]
    edge_case_coords = [
        None,
        [],
        coords[:1],
        coords[::-1],
        ["n/a", None],
        ["0", "0"],
        [*coords, "12"],
    ]
    return {
        "uniqueid": rng.pick([f"B{rng.randrange(150)}"], chance=0.05),
        "dba_name": rng.pick(NAMES, chance=0.1),
        "full_business_address": rng.pick(ADDRESSES, chance=0.1),
        "city": rng.pick(["Elmton", " ELMTON", "Ashby", "Firton", "Yewby"]),
        "business_zip": rng.choice(["00700", *BLANKS]),
        "dba_start_date": rng.pick(TIMES, BAD_TIMES + BLANKS, 0.1),
        "location_end_date": rng.pick([None], TIMES + BAD_TIMES + BLANKS, 0.35),
        "location_point": rng.pick(
            [{"coordinates": rng.pick([coords], edge_case_coords)}], [None], 0.05
        ),
        "self_reported_naics_code": rng.pick(["722", "722511", "4451", " 722"]),
        "lic_code_description": rng.pick(
            ["RESTAURANT", "A RESTAURANT, SMALL", "restaurant"]
        ),
        "neighborhoods_analysis_boundaries": rng.choice(TEXTS),
    }


def _generate_inspection(rng: RandomDataGenerator) -> dict:
    return {
        "dba": rng.pick(NAMES, chance=0.1),
        "street_address_clean": rng.pick(ADDRESSES, chance=0.1),
        "inspection_date": rng.pick(TIMES, BAD_TIMES + BLANKS),
        "loaded_at": rng.choice(DAYS)
        + timedelta(seconds=rng.choice([-1, 0, 1, -8_000_000])),
    }


def _generate_review(rng: RandomDataGenerator, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "registry_name": rng.pick(NAMES),
        "registry_address": rng.pick(ADDRESSES),
        "inspection_name": rng.pick(NAMES),
        "inspection_address": rng.pick(ADDRESSES),
        "is_match": rng.choice([True, False, None]),
    }


def _generate_school(rng: RandomDataGenerator) -> dict:
    return {
        "school": rng.pick(SCHOOLS[:5] + SCHOOLS[7:10], chance=0.1),
        "status": rng.pick(["Active", "Pending"], ["active", "Closed", None]),
        "latitude": rng.pick(
            [f"{31 + rng.random() / 100:.6f}"], BAD_NUMBERS + BLANKS + ["91"]
        ),
        "longitude": rng.pick(
            [f"{-120 + rng.random() / 100:.6f}"], BAD_NUMBERS + BLANKS
        ),
        "street_address": rng.choice(TEXTS),
        "analysis_neighborhood": rng.choice(TEXTS),
        "public_yesno": rng.pick([True], [False, None]),
    }


def _generate_sheet_row(rng: RandomDataGenerator) -> dict:
    school = rng.pick(SCHOOLS, chance=0.1)
    program = rng.pick(["GE", "é"], chance=0.1)
    count_columns = (
        "initial_waitlist",
        "current_waitlist",
        "offers_made",
        "offers_last_year",
    )
    return {
        "concat_key": rng.pick([f"{school}TK{program}"], [None, "", "short", school]),
        "school_code": rng.choice(["007", *TEXTS]),
        "school_name": school,
        "grade": rng.pick(["TK", " TK\xa0", "1"]),
        "program_code": program,
        "program_name": rng.choice(TEXTS),
        **{
            name: rng.pick(NUMBERS[:3], NUMBERS + BAD_NUMBERS + ["3e9", None])
            for name in count_columns
        },
        "exported_at": rng.choice(DAYS),
    }


def _generate_prior_row(rng: RandomDataGenerator) -> dict:
    return {
        "school": rng.pick(SCHOOLS, chance=0.1),
        "grade": rng.pick(["TK", "1"]),
        "program_code": rng.pick(["GE", "é"]),
        "current_waitlist": rng.choice([None, 0, 11]),
        "offers_made": rng.choice([None, -1, 4]),
        "data_as_of": rng.pick(TIMES, BAD_TIMES + BLANKS),
    }


def _generate_posting(rng: RandomDataGenerator) -> object:
    job_classes = [
        "1042-Engineer",
        " 0931\t- Manager-North",
        "931-Manager",
        "1042",
        "-",
        "1042\xa0-x",
    ]
    custom_fields = [
        {"fieldLabel": "Job Code and Title", "valueLabel": rng.pick(job_classes)},
        {
            "fieldLabel": "Fill Type",
            "valueLabel": rng.pick(["Permanent Exempt"], chance=0.1),
        },
        {
            "fieldLabel": "Fill Type",
            "valueLabel": rng.pick(["Temporary Exempt"], ["Seasonal"]),
        },
        {"fieldLabel": "Department", "valueLabel": rng.pick(["Parks"])},
        rng.pick([{}], [None, "text", {"fieldlabel": "Fill Type", "valueLabel": "x"}]),
    ]
    posting = {
        "id": rng.pick([rng.randrange(6), str(rng.randrange(6))], [None, "", 10**17]),
        "name": rng.pick(["Engineer"], TEXTS),
        "refNumber": rng.pick(["R1"], TEXTS),
        "releasedDate": rng.pick(TIMES, BAD_TIMES + BLANKS),
        "department": rng.pick(
            [{"label": "Harbor"}], [None, "text", [], {"label": None}]
        ),
        "customField": rng.pick([rng.sample(custom_fields, 5)], [None, [], {}], 0.1),
    }
    return rng.pick([rng.some_of(posting)], [None, "text", []], 0.03)


def _generate_posting_pages(
    rng: RandomDataGenerator, board_id: int, fetched_at: datetime
) -> list[dict]:
    total, pages = rng.randrange(8), []
    for offset in range(-1, 9):
        content = [
            _generate_posting(rng) for _ in range(rng.pick([1, 2, 3], [0], 0.05))
        ]
        page = {
            "totalFound": rng.pick([total], [None, 99], 0.1),
            "content": rng.pick([content], [None, {}], 0.03),
        }
        body = rng.damaged(json.dumps(page, ensure_ascii=rng.random() < 0.5))
        if rng.random() < 0.92:
            pages.append(
                dict(
                    board_id=board_id,
                    fetched_at=fetched_at,
                    page_offset=offset,
                    body=body,
                )
            )
    return pages


def _generate_content(rng: RandomDataGenerator) -> str | None:
    def generate_amount() -> object:
        return rng.pick(
            [5, 1.5, -0.25, 2.675, *NUMBERS], BAD_NUMBERS + BLANKS + [True, [1]]
        )

    def generate_gift() -> object:
        gift = {"Amount": generate_amount(), "Description": rng.choice(TEXTS)}
        return rng.pick([gift], [None, "x", [7]])

    name_fields = [
        "NameOfBusinessEntity",
        "EntityName",
        "NameOfIncomeSource",
        "NameOfSource",
    ]
    loan = {
        "NameOfLender": "Elm Bank",
        "InterestRate": generate_amount(),
        "TermMonths": generate_amount(),
    }
    fields = {
        "Description": rng.choice(TEXTS),
        "BusinessActivity": 'say "x": 1',
        "nameOfSource": "wrong case",
        "City": rng.pick(["Elmton"]),
        "Address": rng.pick([{"City": " ELMTON"}], [None, "text", '{"City": "Ashby"}']),
        "DateAcquired": rng.pick(TIMES, BAD_TIMES + BLANKS),
        "FairMarketValue": generate_amount(),
        "FairMarketValueScheduleA2": generate_amount(),
        "Amount": generate_amount(),
        "Gifts": rng.pick(
            [[generate_gift() for _ in range(rng.randrange(4))]],
            [None, {"Amount": 1}, ""],
        ),
        "Loan": rng.pick([loan], [None, {}, [], "text"]),
        "a.b": [[-1.5e-7, {"7 c": False}], "x"],
        "a": {"b": []},
    }
    content = {
        rng.choice(name_fields): rng.pick(NAMES),
        **dict(rng.sample(list(fields.items()), 6)),
    }
    text = json.dumps(content, indent=rng.choice([None, 1]))
    return rng.pick([rng.damaged(text)], [None], 0.03)


def _generate_item(rng: RandomDataGenerator, contents: list) -> dict:
    schedules = [
        "ScheduleA1",
        "ScheduleA2",
        "ScheduleB",
        "ScheduleC",
        "ScheduleD",
        "ScheduleE",
    ]
    return {
        "id": rng.pick([f"T{rng.randrange(500)}"], ["", " "], 0.01),
        "filing_id": rng.pick(["F1", "F2", "F10"]),
        "filer_name": rng.pick(
            ["Lee, Ann", "LEE, ANN ", "Ann B. Lee", "Oak", "Roe, Al", ","]
        ),
        "department_name": rng.pick(["Parks"], TEXTS),
        "position_name": rng.choice(TEXTS),
        "template_name": rng.pick(schedules, ["Comment", "schedulea1", None], 0.1),
        "report_year": rng.pick([2020, 2022, 2023], [None], 0.05),
        "filing_date": rng.pick(TIMES, BAD_TIMES + BLANKS, 0.1),
        "period_start": rng.pick(TIMES, BAD_TIMES + BLANKS, 0.05),
        "period_end": rng.pick(TIMES, BAD_TIMES + BLANKS, 0.05),
        "is_archived": rng.pick([False], [True, None]),
        "is_superceded": rng.pick([False], [True, None]),
        "content_json": rng.choice(contents),
    }


def _generate_disclosure_pages(
    rng: RandomDataGenerator, contents: list, agency_id: int, fetched_at: datetime
) -> list[dict]:
    keys = """id filingId filerName departmentName positionName templateName year filingDate
              periodStart periodEnd isArchived isSuperceded content""".split()

    def generate_page_item() -> object:
        fields = dict(
            zip(keys, _generate_item(rng, contents).values()),
            id=f"T{rng.randrange(480, 520)}",
        )
        return rng.pick([rng.some_of(fields)], [None, 7], 0.03)

    pages = []
    for page_no in range(5):
        page = {
            "hasNextPage": rng.pick([True, True, False], [None]),
            "items": rng.pick(
                [[generate_page_item() for _ in range(rng.randrange(5))]],
                [None, {}],
                0.05,
            ),
        }
        body = rng.damaged(json.dumps(page))
        if rng.random() < 0.92:
            pages.append(
                dict(
                    agency_id=agency_id,
                    fetched_at=fetched_at,
                    page_no=page_no,
                    body=body,
                )
            )
    return pages


def _generate_csv(rng: RandomDataGenerator, records: list[list]) -> str:
    def format_cell(cell: str | None) -> str:
        if cell is not None and (rng.random() < 0.3 or set(cell) & set('",\r\n')):
            return '"' + cell.replace('"', '""') + '"'
        return cell or ""

    lines = [
        ",".join(map(format_cell, rng.pick([cells], [cells[1:]], 0.02)))
        for cells in records
    ]
    line_sep = rng.choice(["\n", "\r\n", "\n\n"])
    return line_sep.join(lines) + rng.pick(
        [line_sep, ""], [f'{line_sep}"open', f'{line_sep}""'], 0.1
    )


def _generate_file_body(rng: RandomDataGenerator, source: str) -> str:
    num_records = rng.randrange(6)
    if source == "registry":
        updates = []
        for business in (_generate_business(rng) for _ in range(num_records)):
            invalid_points = ["text", {"coordinates": [1, None]}]
            point = rng.pick([business.pop("location_point")], invalid_points)
            extra_fields = rng.pick(
                [{}], [{"district_no": 7}, {"district_no": None}, {"City": "x"}], 0.05
            )
            update = rng.some_of({**business, "location": point, **extra_fields})
            updates.append(rng.pick([update], [None, 7, []], 0.02))
        return rng.damaged(json.dumps(updates, indent=rng.choice([None, 1])), 0.2)
    if source == "sheet":
        return _generate_csv(
            rng, [[rng.choice(TEXTS) for _ in range(10)] for _ in range(num_records)]
        )
    cell_generators = {
        "facility_id": lambda: rng.pick([f"{rng.randrange(40):03}"], [None, "+7"], 0.1),
        "name": lambda: rng.pick(["Hall"]),
        "Name": lambda: rng.choice(TEXTS),
        "lat": lambda: rng.pick(NUMBERS, [None]),
        "lng": lambda: rng.pick(NUMBERS, BAD_NUMBERS),
        "address": lambda: rng.pick(ADDRESSES),
        "opened": lambda: rng.pick(["2024-02-29"], [None]),
        "is `a.b`": lambda: rng.choice(["true", "FALSE", None]),
        "huge": lambda: "9223372036854775808",
        "unused": lambda: None,
    }
    header = rng.sample(list(cell_generators), 9)
    records = [[cell_generators[name]() for name in header] for _ in range(num_records)]
    return _generate_csv(
        rng, [rng.pick([header], [[None, *header[1:]], header[:1] * 9], 0.1), *records]
    )


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, satisfying only the constraints the sources guarantee."""
    rng = RandomDataGenerator(seed)
    contents = [_generate_content(rng) for _ in range(120)]
    sources = [rng.choice(["registry", "sheet", "facilities"]) for _ in range(120)]
    files = rng.with_copies(
        [(source, _generate_file_body(rng, source)) for source in sources]
    )
    alias_names = rng.sample(SCHOOLS, 3) + list("abcdefgh")
    fetches = [(source, day) for source in range(8) for day in DAYS]
    tables_allowing_duplicates = {
        "business_registry": [_generate_business(rng) for _ in range(400)],
        "food_inspections": [_generate_inspection(rng) for _ in range(200)],
        "school_directory": [_generate_school(rng) for _ in range(25)],
        "waitlist_sheet": [_generate_sheet_row(rng) for _ in range(300)],
        "prior_waitlist_feed": [_generate_prior_row(rng) for _ in range(60)],
        "posting_pages": [
            page for fetch in fetches for page in _generate_posting_pages(rng, *fetch)
        ],
        "disclosure_items": [_generate_item(rng, contents) for _ in range(600)],
        "disclosure_pages": [
            page
            for fetch in fetches
            for page in _generate_disclosure_pages(rng, contents, *fetch)
        ],
    }
    return {
        **{
            name: rng.with_copies(rows)
            for name, rows in tables_allowing_duplicates.items()
        },
        "link_reviews": [_generate_review(rng, index) for index in range(60)],
        "school_aliases": [
            {
                "alias_name": name,
                "canonical_name": rng.pick(alias_names, SCHOOLS + [""], 0.4),
            }
            for name in alias_names
        ],
        "landed_files": [
            dict(
                file_id=index, source_name=source, landed_at=rng.choice(DAYS), body=body
            )
            for index, (source, body) in enumerate(files)
        ],
    }


def write_tables(folder: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write each raw table as one Parquet file; tables missing from ``rows_by_table`` are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
