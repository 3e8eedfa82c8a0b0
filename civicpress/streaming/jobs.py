"""Registry of streaming jobs and the entry point for running one on an inbox directory."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from civicpress.settings import Settings
from civicpress.sources.tables import SCHEMAS, RawTables
from civicpress.storage import Location
from civicpress.streaming import (
    disclosures,
    inspections,
    landed_files,
    postings,
    waitlists,
)
from civicpress.streaming.runner import Streams, await_all, read_inbox

Job = Callable[[DataFrame, Streams], Sequence[StreamingQuery]]

# Maps each job, named after its output table, to the raw table it streams from.
JOB_SOURCE_TABLES = {
    "open_restaurants": "food_inspections",
    "weekly_inspection_counts": "food_inspections",
    "disclosure_holdings": "disclosure_items",
    "disclosure_item_status": "disclosure_pages",
    "new_postings": "posting_pages",
    "shown_postings": "posting_pages",
    "waitlist_moves": "waitlist_sheet",
    "registry_file_ledger": "landed_files",
}
# Jobs whose output is computed as of a fixed run date.
FIXED_DATE_JOBS = ("open_restaurants",)


class FixedRunDate(ValueError):
    """Raised when a fixed-date job is given a trigger that could keep it running past its run date."""


def build_job(name: str, tables: RawTables, settings: Settings) -> Job:
    """Build the named job from ``JOB_SOURCE_TABLES`` as a callable taking a stream and a runner."""
    if name == "open_restaurants":
        candidates_df = inspections.prepare_candidate_businesses(
            tables["business_registry"], settings
        )
        return partial(
            inspections.maintain_open_restaurants,
            watched=candidates_df,
            settings=settings,
        )
    return {
        "weekly_inspection_counts": inspections.count_weekly_inspections,
        "disclosure_holdings": partial(
            disclosures.append_holdings, run_time=settings.run_time
        ),
        "disclosure_item_status": disclosures.maintain_item_status,
        "new_postings": partial(postings.list_new_postings, settings=settings),
        "shown_postings": partial(postings.maintain_board_snapshots, settings=settings),
        "waitlist_moves": waitlists.maintain_latest_moves,
        "registry_file_ledger": landed_files.ingest_registry_files,
    }[name]


def run_inbox_job(
    name: str, inbox: Location, tables: RawTables, streams: Streams, settings: Settings
) -> None:
    """Run a job on the unprocessed files in ``inbox``. The trigger determines how long it runs."""
    if name in FIXED_DATE_JOBS and not streams.trigger.get("availableNow"):
        raise FixedRunDate(
            f"{name} ignores rows after its run date, so it cannot keep running"
        )
    stream_df = read_inbox(inbox, SCHEMAS[JOB_SOURCE_TABLES[name]], streams.batch_bytes)
    await_all(build_job(name, tables, settings)(stream_df, streams))
