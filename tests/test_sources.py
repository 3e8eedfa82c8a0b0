"""Tests for file and paginated API readers. The malformed files and pages are synthetic."""

import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from civicpress.plans.postings.sql import FETCH_AUDIT, LANDED_POSTINGS
from civicpress.plans.postings.staging import extract_postings
from civicpress.plans.waitlists.staging import get_latest_export
from civicpress.settings import DEFAULT_SETTINGS
from civicpress.sources import csv_files, json_files
from civicpress.sources.pages import (
    PAGE_NUMBER_PAGINATION,
    OFFSET_PAGINATION,
    PaginatedFetches,
)
from civicpress.sources.prior import read_prior_snapshot
from civicpress.sources.scans import scan_prefiltered
from civicpress.sources.tables import RawTables
from civicpress.storage import Location
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    create_df,
    create_raw_table,
)


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_files(**contents: str) -> Location:
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content.encode())
        return Location(spark, str(tmp_path))

    return write_files


def collect_file_names(files_df) -> set[str]:
    return {Path(row.file_id).name for row in files_df.collect()}


def test_read_json_array_files_rejects_malformed_files(folder_of):
    folder = folder_of(
        good='[\n{"id": 7, "other": true},\n{"name": "Elm"}\n]',
        empty="[]",
        cut_off='[{"id": 8}, {"id"',
        no_array='{"id": 9}',
        mixed='[{"id": 10}, 11]',
    )
    valid_df, rejected_df = json_files.read_json_array_files(
        folder, "id string, name string, new string"
    )
    assert_same_rows(
        valid_df.select("id", "name", "new"), [("7", None, None), (None, "Elm", None)]
    )
    assert collect_file_names(rejected_df) == {"cut_off", "no_array", "mixed"}


def test_read_json_array_infers_schema(spark, folder_of):
    folder = folder_of(shops='[{"id": 1, "at": {"xy": [1.5, 2]}}, {"id": 2}]')
    df = json_files.read_json_array(spark, folder.path)
    assert_same_rows(df.select("id", "at.xy"), [(1, [1.5, 2.0]), (2, None)])


def test_read_sheet_csv_rejects_malformed_files(folder_of):
    folder = folder_of(
        good='007," a, ""b""\r\nc\\"\r\n\r\n"",',
        open_quote='1,2\n3,"4\n',
        short_record="1,2\n3\n",
    )
    valid_df, rejected_df = csv_files.read_sheet_csv(folder, ["code", "name"])
    assert_same_rows(
        valid_df.select("code", "name"), [("007", ' a, "b"\r\nc\\'), (None, None)]
    )
    assert collect_file_names(rejected_df) == {"open_quote", "short_record"}


def test_large_cells_and_files_are_not_truncated(folder_of):
    cell = 'say "x",\n' * 20_000
    escaped = cell.replace('"', '""')
    df, _ = csv_files.read_sheet_csv(
        folder_of(long=f'"{escaped}"\n' + "y\n" * 20_000), ["text"]
    )
    assert_same_rows(df.groupBy("text").count(), [(cell, 1), ("y", 20_000)])


def test_schema_inference_uses_all_values_across_files(folder_of):
    folder = folder_of(
        first="id,room,lat,open,since\n1,12,1,TRUE,2024-02-29\n",
        second="room,id,lat\n12b,2,2.5\n",
        repeated_header="id,id\nx,y\n",
    )
    inferred = csv_files.read_csv_inferred(folder)
    expected_types = dict(
        id="bigint", room="string", lat="double", open="boolean", since="date"
    )
    assert dict(inferred.rows.dtypes) == expected_types
    expected = [(1, "12", 1.0, True, date(2024, 2, 29)), (2, "12b", 2.5, None, None)]
    assert_same_rows(inferred.rows.select(*expected_types), expected)
    assert collect_file_names(inferred.rejected) == {"repeated_header"}


def test_downloaded_files_conform_to_raw_table_schemas(spark, folder_of):
    folder = folder_of(
        **{
            "business_registry.json": '[{"uniqueid": "B1", "location": {"coordinates": [1.5, 2]}}]',
            "disclosure_items.json": '[{"id": "T1", "filerName": "Lee, Ann", "year": 2023}]',
            "waitlist_sheet.csv": 'key,007,"Alder, ES","",GE,,1,2,3,4\r\n',
        }
    )
    exported_at = datetime(2024, 6, 24, 11, 30)
    tables = RawTables(spark, folder.path, exported_at)
    registry_df = tables["business_registry"].select(
        "uniqueid", "location_point.coordinates"
    )
    assert_same_rows(registry_df, [("B1", ["1.5", "2"])])
    items_df = tables["disclosure_items"].select("id", "filer_name", "report_year")
    assert_same_rows(items_df, [("T1", "Lee, Ann", 2023)])
    sheet_row = ("key", "007", "Alder, ES", None, "GE", None, *"1234", exported_at)
    assert_same_rows(get_latest_export(tables["waitlist_sheet"]), [sheet_row])


def test_export_files_are_grouped_by_path_timestamp_not_mtime(spark, tmp_path):
    files = [
        "2024-06-24T113000/a.csv",
        "2024-06-24T113000/b.csv",
        "sheet-2024-06-17.csv",
        "c",
        "d",
    ]
    for index, name in enumerate(files):
        file = tmp_path / "2031-01-01" / "waitlist_sheet.csv" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"{index},,Alder,,,,,,,\n")
        os.utime(file, (index, index))
    default_exported_at = datetime(2024, 6, 1)
    sheet_df = RawTables(spark, str(tmp_path / "2031-01-01"), default_exported_at)[
        "waitlist_sheet"
    ]
    expected_counts = [
        (datetime(2024, 6, 24, 11, 30), 2),
        (datetime(2024, 6, 17), 1),
        (default_exported_at, 2),
    ]
    assert_same_rows(sheet_df.groupBy("exported_at").count(), expected_counts)
    assert_same_rows(get_latest_export(sheet_df).select("concat_key"), zip("01"))


def test_schema_inference_reports_columns_beyond_typed_limit(folder_of):
    names = [f"c{index}" for index in range(csv_files.MAX_TYPED_COLUMNS + 1)]
    body = f"{','.join(names)}\n{','.join('1' * len(names))}\n"
    inferred = csv_files.read_csv_inferred(folder_of(wide=body))
    assert_same_rows(inferred.columns, [(name, "bigint", 1, 0) for name in names])
    assert inferred.rows.first().cells == dict.fromkeys(names, "1")


def test_limited_scan_reports_total_matching_rows(spark):
    source_df = spark.range(10).selectExpr("id", "id > 2 AS wanted")
    assert scan_prefiltered(source_df, ["id"], "wanted").count() == 7
    assert_same_rows(
        scan_prefiltered(source_df, ["id"], "wanted", 2, ["id"]), [(3, 7), (4, 7)]
    )


def test_latest_complete_ignores_incomplete_fetches(spark):
    def make_page(day: int, page_no: int, has_next: bool) -> dict:
        body = json.dumps(
            {"hasNextPage": has_next, "items": [{"id": f"{day}.{page_no}"}]}
        )
        return dict(
            agency_id=1, fetched_at=datetime(2024, 6, day), page_no=page_no, body=body
        )

    complete_fetch = [
        make_page(1, 1, True),
        make_page(1, 1, True),
        make_page(1, 2, False),
        make_page(1, 3, False),
    ]
    incomplete_fetch = [make_page(2, 1, True), make_page(2, 3, False)]
    pages_df = create_raw_table(
        spark, "disclosure_pages", complete_fetch + incomplete_fetch
    )
    fetches = PaginatedFetches(pages_df, "agency_id", PAGE_NUMBER_PAGINATION)
    items_df = fetches.records(fetches.latest_complete(), "id string")
    assert_same_rows(items_df.select("id"), [("1.1",), ("1.2",)])


@pytest.mark.parametrize("stretch_length", [1, 3])
def test_pagination_continues_across_chunk_boundaries(
    spark, awkward_dir, stretch_length
):
    pages_df = RawTables(spark, awkward_dir)["posting_pages"]
    fetches = PaginatedFetches(pages_df, "board_id", OFFSET_PAGINATION, stretch_length)
    audit_df = fetches.audit().withColumnRenamed("records", "postings")
    assert_matches_sql(audit_df, FETCH_AUDIT, awkward_dir)
    landed_df = extract_postings(
        fetches, fetches.latest_complete(), DEFAULT_SETTINGS.job_url_base
    )
    assert_matches_sql(landed_df.drop("fetched_at"), LANDED_POSTINGS, awkward_dir)


def test_prior_snapshot_is_empty_when_missing_and_raises_when_corrupt(spark, workspace):
    feed = workspace.feed("lists")
    schema = "school string, length int, data_as_of string"

    def read_prior():
        return read_prior_snapshot(feed, schema, ["school"], {"length": "prior_length"})

    assert read_prior().isEmpty()
    feed.replace(create_df(spark, schema, [("Alder", 3, "2024-05-13 04:00:00-07")]))
    assert_same_rows(read_prior(), [("Alder", 3, datetime(2024, 5, 13, 11))])
    Location(spark, str(list_data_files(feed)[0])).write_text('[{"school": "Al')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_prior().collect()
