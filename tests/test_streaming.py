"""Tests for streaming jobs across micro-batches: late-arriving data and failure recovery."""

import json
from datetime import date, datetime
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from civicpress.settings import DEFAULT_SETTINGS
from civicpress.sinks.tables import KeyedTable
from civicpress.sources.tables import RawTables
from civicpress.streaming import (
    disclosures,
    inspections,
    landed_files,
    postings,
    waitlists,
)
from civicpress.streaming.jobs import JOB_SOURCE_TABLES, run_inbox_job
from civicpress.streaming.runner import Streams
from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_rows,
    create_raw_table,
    crash_after_commit,
    crash_before_commit,
)

ELM_CAFE = {
    "uniqueid": "B1",
    "dba_name": "Elm Cafe",
    "full_business_address": "1 Oak St",
    "dba_start_date": "2024-01-01",
    "location_point": {"coordinates": ["-120", "31"]},
    "lic_code_description": "RESTAURANT",
}


@pytest.fixture
def deliver(spark, workspace, tmp_path):
    """Return a helper that writes any given rows to the inbox and runs a job on the new files."""
    tables = RawTables(spark, write_tables(tmp_path, {"business_registry": [ELM_CAFE]}))
    inbox = workspace.root / "inbox"
    batch_ids = count()

    def run(job: str, *rows: dict) -> None:
        if rows:
            batch_df = create_raw_table(spark, JOB_SOURCE_TABLES[job], rows)
            batch_df.write.parquet((inbox / str(next(batch_ids))).path)
        run_inbox_job(job, inbox, tables, Streams(workspace), DEFAULT_SETTINGS)

    return run


def forbid_table_reads():
    return patch.object(
        KeyedTable, "_read", side_effect=AssertionError("a kept table was read")
    )


def make_inspection(inspection_date: str) -> dict:
    business = {"dba": "ELM CAFE", "street_address_clean": "1 Oak Street"}
    return {
        **business,
        "inspection_date": inspection_date,
        "loaded_at": datetime(2024, 6, 25),
    }


def test_late_earlier_inspections_update_then_remove_business(deliver, workspace):
    def read_open_restaurants() -> DataFrame:
        table = workspace.keyed_table(*inspections.OPEN_RESTAURANTS)
        return table.read().select("id", "first_inspected")

    deliver(
        "open_restaurants", make_inspection("2024-06-20"), make_inspection("2022-01-01")
    )
    assert_same_rows(read_open_restaurants(), [("B1", date(2024, 6, 20))])
    deliver("open_restaurants", make_inspection("2024-06-01"))
    assert_same_rows(read_open_restaurants(), [("B1", date(2024, 6, 1))])
    deliver("open_restaurants", make_inspection("2024-02-01"))
    assert read_open_restaurants().isEmpty()


def test_batch_replayed_after_commit_is_counted_once(deliver, workspace):
    job = "weekly_inspection_counts"
    with crash_after_commit(f"tables/{job}", 1), pytest.raises(StreamingQueryException):
        deliver(job, make_inspection("2024-05-26"), make_inspection("2031-01-01"))
    deliver(job)
    deliver(job, make_inspection("2024-05-20"), make_inspection("soon"))

    weekly_counts_df = workspace.keyed_table(*inspections.WEEKLY_COUNTS).read()
    assert_same_rows(weekly_counts_df, [(date(2024, 5, 20), 2, 1, 36)])
    quarantined_df = (
        workspace.quarantine_log("junk_inspections").read().select("inspection_date")
    )
    assert_same_rows(quarantined_df, [("2031-01-01",), ("soon",)])


def test_disclosure_item_is_appended_once_after_failure(deliver, workspace):
    job = disclosures.HOLDINGS
    item = {"id": "T1", "filing_date": "2019-03-05T20:00:00-08:00"}
    with crash_after_commit(f"tables/{job}", 1), pytest.raises(StreamingQueryException):
        deliver(job, item, item, {"id": "T2", "filing_date": "soon"})
    deliver(job)
    deliver(
        job,
        {**item, "filing_date": "2019-03-06T04:00:00Z"},
        {**item, "filing_id": "F2"},
    )

    holdings_df = (
        workspace.partitioned_table(job).read().select("transaction_id", "filing_id")
    )
    assert_same_rows(holdings_df, [("T1", None), ("T1", "F2")])
    quarantined_df = workspace.quarantine_log(
        "streamed_disclosures_with_bad_time"
    ).read()
    assert_same_rows(quarantined_df.select("id", "filing_date"), [("T2", "soon")])


def test_board_postings_are_replaced_only_by_newer_complete_fetch(deliver, workspace):
    def make_page(day: int, offset: int, total: int, *posting_ids: str) -> dict:
        fields = [
            {"fieldLabel": "Job Code and Title", "valueLabel": "1042-Engineer"},
            {"fieldLabel": "Fill Type", "valueLabel": "Permanent Exempt"},
        ]
        content = [
            {"id": posting_id, "customField": fields} for posting_id in posting_ids
        ]
        body = json.dumps({"totalFound": total, "content": content})
        return dict(
            board_id=1, fetched_at=datetime(2024, 6, day), page_offset=offset, body=body
        )

    def ingest_and_get_ids(*pages: dict) -> list[str]:
        deliver("shown_postings", *pages)
        rows = workspace.keyed_table(*postings.CURRENT_POSTINGS).read().collect()
        return sorted(row.id for row in rows)

    assert ingest_and_get_ids(make_page(2, 0, 1, "old"), make_page(3, 2, 3, "c")) == [
        "old"
    ]
    assert ingest_and_get_ids(make_page(3, 0, 3, "a", "a")) == ["a", "a", "c"]
    assert ingest_and_get_ids(make_page(1, 0, 1, "older"), make_page(3, 2, 3, "c")) == [
        "a",
        "a",
        "c",
    ]
    assert ingest_and_get_ids(make_page(4, 0, 0)) == []


def test_late_waitlist_export_is_ordered_by_event_time(deliver, workspace):
    def make_snapshot(day: int, length: str) -> dict:
        row = dict(
            school_name="Alder", grade="1", program_code="GE", current_waitlist=length
        )
        return {**row, "exported_at": datetime(2024, 6, day)}

    deliver("waitlist_moves", make_snapshot(3, "20"), make_snapshot(17, "9"))
    with forbid_table_reads():
        deliver("waitlist_moves", make_snapshot(10, "14"), make_snapshot(17, "10"))
    changes_df = workspace.keyed_table(*waitlists.LATEST_MOVES).read()
    actual_df = changes_df.select(
        "current_waitlist", "prior_waitlist", "waitlist_change"
    )
    assert_same_rows(actual_df, [(10, 14, -4)])


def test_file_is_loaded_once_when_ledger_commit_fails(deliver, workspace):
    def make_file(file_id: int, body: str, source: str = "registry") -> dict:
        return dict(
            file_id=file_id,
            source_name=source,
            landed_at=datetime(2024, 6, 1),
            body=body,
        )

    job = "registry_file_ledger"
    valid_body = '[{"uniqueid": "B1"}]'
    with crash_before_commit(f"tables/{job}", 1), pytest.raises(
        StreamingQueryException
    ):
        # The truncated file is synthetic test data.
        deliver(
            job,
            make_file(5, valid_body),
            make_file(6, "[{"),
            make_file(7, "a,b", "sheet"),
        )
    deliver(job)
    with forbid_table_reads():
        deliver(job, make_file(4, valid_body))

    ledger_df = workspace.keyed_table(*landed_files.LEDGER).read()
    actual_df = ledger_df.select("file_id", "copies", "is_good", "records")
    assert_same_rows(actual_df, [(4, 2, True, 1), (6, 1, False, 0)])
    assert workspace.partitioned_table(landed_files.RECORDS).read().count() == 1
    assert_same_rows(
        workspace.quarantine_log("streamed_registry_files").read(), [(6, "[{")]
    )


@pytest.mark.parametrize("job", ["new_postings", "disclosure_item_status"])
def test_malformed_pages_are_quarantined(deliver, workspace, job):
    # The error page and the truncated page are synthetic test data.
    malformed = ["<html>Busy</html>", '{"items": [{"id"']
    page = dict(
        board_id=1,
        agency_id=1,
        fetched_at=datetime(2024, 6, 1),
        page_offset=0,
        page_no=1,
    )
    deliver(
        job,
        *(
            {**page, "body": body}
            for body in [*malformed, '{"items": [], "content": []}']
        ),
    )
    quarantined_df = workspace.quarantine_log(JOB_SOURCE_TABLES[job]).read()
    assert_same_rows(quarantined_df.select("body"), zip(malformed))
