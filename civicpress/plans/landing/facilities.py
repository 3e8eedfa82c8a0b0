"""Publish public facilities as a map feed. New sources need only a column mapping and a mart."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when

from civicpress.functions.text import is_blank
from civicpress.operators.columns import ParseResult, try_cast_dates, try_cast_numbers
from civicpress.operators.joins import skew_join
from civicpress.operators.quality import check_unique, is_missing_location
from civicpress.plans.marts import Mart, export_feeds
from civicpress.session import run_concurrently
from civicpress.sinks.versions import Version
from civicpress.sources.csv_files import (
    explode_csv_records,
    get_cell_by_header,
    read_csv_with_header,
)
from civicpress.sources.landed import Files
from civicpress.storage import checkpointed
from civicpress.workspace import Workspace

FACILITIES = Mart("facilities", map_feed=True)
# Maps each feed column to its source CSV header.
HEADERS = {
    "id": "facility_id",
    "name": "name",
    "category": "category",
    "lat": "lat",
    "lng": "lng",
    "address": "address",
    "opened_date": "opened",
}


def stage_facilities(parsed_files_df: DataFrame) -> DataFrame:
    """Extract CSV records, cast them to the feed schema and deduplicate them."""
    columns = [
        get_cell_by_header(header).alias(name) for name, header in HEADERS.items()
    ]
    facilities_df = try_cast_numbers(
        explode_csv_records(parsed_files_df).select(*columns),
        {"lat": "double", "lng": "double"},
    )
    return (
        try_cast_dates(facilities_df, {"opened_date": "date"})
        .select(*HEADERS)
        .distinct()
    )


def validate(facilities_df: DataFrame) -> ParseResult:
    """Split facilities into valid map records and rejected records with a ``reason``.

    Otherwise valid records with duplicate IDs are all rejected because there is no tiebreaker.
    """
    rejection_reason = (
        when(is_blank("id"), "missing_id")
        .when(is_blank("name"), "missing_name")
        .when(is_missing_location(), "no_place")
    )
    flagged_df = facilities_df.withColumn("reason", rejection_reason)
    valid_df = flagged_df.filter("reason IS NULL").drop("reason")
    duplicate_ids_df = check_unique(valid_df, ["id"])
    duplicate_rows_df = skew_join(
        valid_df, duplicate_ids_df, ["id"], "left_semi"
    ).withColumn("reason", lit("repeated_id"))
    return ParseResult(
        skew_join(valid_df, duplicate_ids_df, ["id"], "left_anti"),
        flagged_df.filter("reason IS NOT NULL").unionByName(duplicate_rows_df),
    )


def build(files: Files, workspace: Workspace) -> None:
    """Build and store the mart from CSV files, quarantining malformed files and rejected rows."""
    parsed_files_df, rejected_files_df = read_csv_with_header(files)
    valid_df, rejected_df = validate(checkpointed(stage_facilities(parsed_files_df)))
    run_concurrently(
        workspace.spark,
        partial(workspace.mart(FACILITIES.name).replace, valid_df),
        partial(workspace.quarantine("facility_records").replace, rejected_df),
        partial(workspace.quarantine("facility_files").replace, rejected_files_df),
    )


def publish(files: Files, workspace: Workspace) -> Version:
    """Build the mart from CSV files and publish its feed."""
    build(files, workspace)
    return export_feeds(workspace, [FACILITIES])[FACILITIES.name]
