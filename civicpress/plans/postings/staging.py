"""Parse and flatten the nested postings in job board pages."""

from pyspark.sql import DataFrame

from civicpress.functions.text import first_non_empty, leading_code, record_url
from civicpress.operators.columns import (
    ParseResult,
    flag_invalid_timestamps,
    pivot_custom_fields,
    split_rejected,
)
from civicpress.sources.pages import OFFSET_PAGINATION, PaginatedFetches

POSTING_FIELDS = {
    "id": "string",
    "name": "string",
    "refNumber": "string",
    "releasedDate": "string",
    "department": "struct<label: string>",
    "customField": "array<struct<fieldLabel: string, valueLabel: string>>",
}
POSTING_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in POSTING_FIELDS.items()
)
# The labels of the custom fields that hold a posting's class, employment type and department.
CUSTOM_LABELS = {
    "class_label": "Job Code and Title",
    "employment_type": "Fill Type",
    "custom_department": "Department",
}
FLAT_COLUMNS = (
    "id",
    "title",
    "url",
    "class_code",
    "class_label",
    "employment_type",
    "department",
    "ref_num",
    "released_date",
)
RELEASE_DATE_SCHEMA = "id string, releasedDate string"


def get_board_fetches(pages: DataFrame, stored_columns: str = "") -> PaginatedFetches:
    """Return the ``PaginatedFetches`` for all job boards."""
    return PaginatedFetches(
        pages, "board_id", OFFSET_PAGINATION, stored_columns=stored_columns
    )


def flatten_postings(raw_postings: DataFrame, url_base: str) -> DataFrame:
    """Flatten ``POSTING_FIELDS`` into the string ``FLAT_COLUMNS``, using '' for missing values."""
    passthrough_columns = [
        name for name in raw_postings.columns if name not in POSTING_FIELDS
    ]
    posting_id = first_non_empty("id")
    return pivot_custom_fields(raw_postings, "customField", CUSTOM_LABELS).select(
        *passthrough_columns,
        posting_id.alias("id"),
        first_non_empty("name").alias("title"),
        record_url(posting_id, url_base).alias("url"),
        leading_code("class_label").alias("class_code"),
        "class_label",
        "employment_type",
        first_non_empty("custom_department", "department.label").alias("department"),
        first_non_empty("refNumber").alias("ref_num"),
        first_non_empty("releasedDate").alias("released_date"),
    )


def extract_postings(
    fetches: PaginatedFetches, selected_fetches: DataFrame, url_base: str
) -> DataFrame:
    """Return flattened postings from ``selected_fetches``, each with its board and fetch time."""
    return flatten_postings(fetches.records(selected_fetches, POSTING_SCHEMA), url_base)


def flag_invalid_postings(flat_postings: DataFrame) -> DataFrame:
    """Parse ``released_date`` and flag invalid values using ``flag_invalid_timestamps``."""
    return flag_invalid_timestamps(flat_postings, ["released_date"])


def stage_postings(flat_postings: DataFrame) -> ParseResult:
    """Convert release times to UTC and split out the postings that fail to parse."""
    return split_rejected(flag_invalid_postings(flat_postings))


def get_posting_snapshots(fetches: PaginatedFetches, url_base: str) -> DataFrame:
    """Return the staged postings from every complete fetch."""
    return stage_postings(extract_postings(fetches, fetches.complete(), url_base)).rows


def get_release_date_snapshots(fetches: PaginatedFetches) -> DataFrame:
    """Like ``get_posting_snapshots``, but parse only ``id`` and ``released_date`` for speed."""
    raw_postings = fetches.records(fetches.complete(), RELEASE_DATE_SCHEMA)
    return stage_postings(
        raw_postings.withColumnRenamed("releasedDate", "released_date")
    ).rows


def get_open_postings(fetches: PaginatedFetches, url_base: str) -> DataFrame:
    """Return the staged postings from each board's latest complete fetch."""
    return stage_postings(
        extract_postings(fetches, fetches.latest_complete(), url_base)
    ).rows
