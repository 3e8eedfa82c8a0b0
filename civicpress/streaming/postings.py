"""Streaming jobs that process job-board pages."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode_outer, struct, when
from pyspark.sql.streaming import StreamingQuery

from civicpress.operators.aggregates import get_min_row_per_key
from civicpress.plans.postings.mart import is_allowed_posting, filter_allowed_postings
from civicpress.plans.postings.staging import (
    POSTING_SCHEMA,
    flatten_postings,
    flag_invalid_postings,
)
from civicpress.session import run_concurrently
from civicpress.settings import Settings
from civicpress.sources.pages import (
    OFFSET_PAGINATION,
    traverse_pages,
    latest_complete,
    with_page_metadata,
    explode_offset_pages,
    find_malformed_pages,
    filter_visited_pages,
)
from civicpress.streaming.runner import KeyedTableSpec, Streams, cached
from civicpress.workspace import Workspace

NEW_POSTINGS = KeyedTableSpec("new_postings", ["board_id", "id"])
CURRENT_POSTINGS = KeyedTableSpec("shown_postings", ["board_id"])
BUFFERED_PAGES = KeyedTableSpec("held_posting_pages", ["board_id"])
_FETCH_KEYS = ["board_id", "fetched_at"]
_DETAIL_COLUMNS = ["id", "title", "class_code", "released_date"]


def list_new_postings(
    pages: DataFrame, streams: Streams, settings: Settings
) -> list[StreamingQuery]:
    """Upsert the earliest fetched version of each allowed posting into ``NEW_POSTINGS``.

    Pages from incomplete fetches are included. Malformed pages are quarantined.
    """
    flattened = flatten_postings(
        explode_offset_pages(pages, POSTING_SCHEMA), settings.job_url_base
    )
    allowed_postings = filter_allowed_postings(flattened, settings).filter("id <> ''")
    order_by = ["fetched_at", "title", "class_code", "department"]
    earliest_postings = get_min_row_per_key(
        allowed_postings, NEW_POSTINGS.keys, order_by
    )
    return [
        streams.upsert(
            NEW_POSTINGS,
            earliest_postings.withColumnRenamed("fetched_at", "first_seen"),
        ),
        streams.quarantine(
            "posting_pages", find_malformed_pages(pages, OFFSET_PAGINATION)
        ),
    ]


def maintain_board_snapshots(
    pages: DataFrame, streams: Streams, settings: Settings
) -> list[StreamingQuery]:
    """Maintain the allowed postings of each board's latest complete fetch in ``CURRENT_POSTINGS``.

    Each page is parsed once, on arrival. Its metadata and allowed postings stay in
    ``BUFFERED_PAGES`` until a newer fetch of the same board completes. Pages of the current
    snapshot are buffered too, so an older fetch that completes late cannot overwrite it.
    """

    def write_batch(batch_df: DataFrame, workspace: Workspace) -> None:
        buffer_table = workspace.keyed_table(*BUFFERED_PAGES)
        current_table = workspace.keyed_table(*CURRENT_POSTINGS)
        entries = _explode_page_entries(batch_df, settings)
        if buffer_table.latest():
            entries = entries.unionByName(buffer_table.rows_for(batch_df))
        entries = entries.distinct()
        latest_fetches = latest_complete(
            traverse_pages(entries, _FETCH_KEYS, OFFSET_PAGINATION), "board_id"
        )
        with cached(entries), cached(latest_fetches):
            current_entries = filter_visited_pages(
                entries.filter("posting IS NOT NULL"),
                latest_fetches,
                _FETCH_KEYS,
                OFFSET_PAGINATION,
            )
            postings = current_entries.select(
                *_FETCH_KEYS, *[f"posting.{name}" for name in _DETAIL_COLUMNS]
            )
            run_concurrently(
                workspace.spark,
                partial(current_table.upsert, postings, clear=latest_fetches),
                partial(
                    buffer_table.upsert, _drop_stale_pages(entries, latest_fetches)
                ),
            )

    return [streams.start(CURRENT_POSTINGS.name, pages, write_batch)]


def _explode_page_entries(pages: DataFrame, settings: Settings) -> DataFrame:
    """Explode pages into rows of page metadata and ``posting`` (null unless valid and allowed)."""
    parsed_pages = with_page_metadata(pages, OFFSET_PAGINATION, POSTING_SCHEMA)
    page_columns = parsed_pages.drop("body", "records").columns
    records = parsed_pages.select(
        *page_columns, posexplode_outer("records").alias("place", "record")
    )
    flattened = flatten_postings(
        records.select(*page_columns, "place", "record.*"), settings.job_url_base
    )
    posting = when(
        is_allowed_posting(settings) & ~col("is_rejected"),
        struct("place", *_DETAIL_COLUMNS),
    )
    return flag_invalid_postings(flattened).select(
        *page_columns, posting.alias("posting")
    )


def _drop_stale_pages(pages: DataFrame, latest_fetches: DataFrame) -> DataFrame:
    snapshot_times = latest_fetches.selectExpr("board_id", "fetched_at AS shown_at")
    retained_pages = pages.join(snapshot_times, "board_id", "left").filter(
        "(fetched_at < shown_at) IS NOT TRUE"
    )
    return retained_pages.drop("shown_at")
