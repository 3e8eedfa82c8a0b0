"""Extract and stage items from paginated disclosure API responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, inline

from civicpress.operators.aggregates import dedupe_page_overlap
from civicpress.operators.columns import (
    REJECTION_COLUMNS,
    ParseResult,
    flag_invalid_timestamps,
    select_and_rename,
    split_rejected,
    to_utc_naive,
)
from civicpress.operators.ordering import with_recency_row_number
from civicpress.sources.pages import (
    PAGE_NUMBER_PAGINATION,
    PaginatedFetches,
    traverse_pages,
    with_page_metadata,
    filter_visited_pages,
)
from civicpress.sources.tables import FILE_SCHEMAS
from civicpress.storage import checkpointed

# Item field mappings: (API key, raw column, staged column).
ITEM_FIELDS = (
    ("id", "id", "transaction_id"),
    ("filingId", "filing_id", "filing_id"),
    ("filerName", "filer_name", "filer_name"),
    ("departmentName", "department_name", "department"),
    ("positionName", "position_name", "position"),
    ("templateName", "template_name", "schedule_code"),
    ("year", "report_year", "year"),
    ("filingDate", "filing_date", "filing_date"),
    ("periodStart", "period_start", "period_start"),
    ("periodEnd", "period_end", "period_end"),
    ("isArchived", "is_archived", "is_archived"),
    ("isSuperceded", "is_superceded", "is_superseded"),
    ("content", "content_json", "content"),
)
ITEM_SCHEMA = FILE_SCHEMAS["disclosure_items"]
RAW_NAMES = {key: raw for key, raw, _ in ITEM_FIELDS}
STAGED_NAMES = {raw: staged for _, raw, staged in ITEM_FIELDS}
TIMESTAMP_COLUMNS = ("filing_date", "period_start", "period_end")
# Schedules requested in each fetch, as they appear in ``template_name``.
REQUESTED_SCHEDULES = (
    "ScheduleA1",
    "ScheduleA2",
    "ScheduleB",
    "ScheduleC",
    "ScheduleD",
    "ScheduleE",
    "Comment",
)
PAGE_SIZE = 500


def get_agency_fetches(
    pages_df: DataFrame, stored_columns: str = ""
) -> PaginatedFetches:
    """Return the ``PaginatedFetches`` for all agencies."""
    return PaginatedFetches(
        pages_df, "agency_id", PAGE_NUMBER_PAGINATION, stored_columns=stored_columns
    )


def extract_items(
    fetches: PaginatedFetches, selected_fetches_df: DataFrame
) -> DataFrame:
    """Extract raw items from the selected fetches, with their agency and fetch timestamp."""
    return fetches.records(selected_fetches_df, ITEM_SCHEMA).withColumnsRenamed(
        RAW_NAMES
    )


def audit_fetches(pages_df: DataFrame) -> DataFrame:
    """Report each fetch's completeness. ``distinct_ids < items`` indicates overlapping pages."""
    fetch_keys = ["agency_id", "fetched_at"]
    page_metadata_df = checkpointed(
        with_page_metadata(pages_df, PAGE_NUMBER_PAGINATION, "id string").drop("body")
    )
    traversal_df = checkpointed(
        traverse_pages(page_metadata_df, fetch_keys, PAGE_NUMBER_PAGINATION)
    )
    id_counts_df = (
        filter_visited_pages(
            page_metadata_df, traversal_df, fetch_keys, PAGE_NUMBER_PAGINATION
        )
        .select(*fetch_keys, inline("records"))
        .groupBy(*fetch_keys)
        .agg(count_distinct("id").alias("distinct_ids"))
    )
    audit_df = traversal_df.drop("route").withColumnRenamed("records", "items")
    return audit_df.join(id_counts_df, fetch_keys, "left").fillna(0, ["distinct_ids"])


def filter_in_scope(
    items_df: DataFrame,
    schedules: Sequence[str] = REQUESTED_SCHEDULES,
    include_archived: bool = False,
) -> DataFrame:
    """Filter raw items by schedule and archive status. A null ``is_archived`` counts as false."""
    filtered_df = items_df.filter(col("template_name").isin(list(schedules)))
    return (
        filtered_df
        if include_archived
        else filtered_df.filter("is_archived IS NULL OR NOT is_archived")
    )


def paginate_newest_first(items_df: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign row and page numbers to raw items in descending ``filing_date`` order."""
    projected_df = items_df.select("id", "template_name", "filing_date")
    parsed_df = to_utc_naive(projected_df, ["filing_date"], strict=False)
    return with_recency_row_number(
        parsed_df, "filing_date", ["id", "template_name"]
    ).selectExpr(
        "row_no", f"(row_no - 1) div {page_size} + 1 AS page_no", *projected_df.columns
    )


def flag_invalid_items(items_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply ``flag_invalid_timestamps`` to raw items and rename columns to their staged names."""
    passthrough_columns = {name: name for name in (*keep, *REJECTION_COLUMNS)}
    return select_and_rename(
        flag_invalid_timestamps(items_df, TIMESTAMP_COLUMNS),
        {**STAGED_NAMES, **passthrough_columns},
    )


def parse_items(items_df: DataFrame, keep: Sequence[str] = ()) -> ParseResult:
    """Convert raw items to the staged schema in UTC, rejecting rows with invalid timestamps."""
    return split_rejected(flag_invalid_items(items_df, keep))


def stage_disclosures(items_df: DataFrame) -> ParseResult:
    """Apply ``parse_items`` and remove duplicates caused by pagination overlap.

    Timestamps are converted to UTC first, so the same instant written with different offsets
    deduplicates to one row. ``content`` is left unparsed and compared as a string.
    """
    parsed_df, rejected_df = parse_items(items_df)
    return ParseResult(dedupe_page_overlap(parsed_df), rejected_df)
