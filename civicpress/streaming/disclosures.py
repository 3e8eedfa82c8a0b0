"""Streaming jobs for disclosure items and the API pages that contain them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from civicpress.functions.keys import fingerprint
from civicpress.operators.aggregates import deduplicate_stream
from civicpress.plans.disclosures.mart import disclosure_holdings
from civicpress.plans.disclosures.staging import parse_items
from civicpress.sources.pages import (
    PAGE_NUMBER_PAGINATION,
    explode_numbered_pages,
    find_malformed_pages,
)
from civicpress.streaming.runner import KeyedTableSpec, Streams

HOLDINGS = "disclosure_holdings"
ITEM_STATUS = KeyedTableSpec("disclosure_item_status", ["transaction_id"])


def append_holdings(
    items: DataFrame, streams: Streams, run_time: datetime
) -> list[StreamingQuery]:
    """Append items to the ``HOLDINGS`` table, deduplicating across the stream's entire history.

    The state store holds a digest per item rather than its JSON. Items with an invalid timestamp
    are quarantined.
    """
    parsed_df, rejected_df = parse_items(items)
    deduplicated_df = deduplicate_stream(
        parsed_df.withColumn("digest", fingerprint(*parsed_df.columns)), "digest"
    )
    return [
        streams.append(HOLDINGS, disclosure_holdings(deduplicated_df, run_time)),
        streams.quarantine("streamed_disclosures_with_bad_time", rejected_df),
    ]


def maintain_item_status(pages: DataFrame, streams: Streams) -> list[StreamingQuery]:
    """Upsert each item's status from its latest fetch into the ``ITEM_STATUS`` table.

    Every aggregate is a min or max ordered first by fetch time, so late or duplicate pages cannot
    overwrite newer values. Malformed pages are quarantined.
    """
    record_ddl = "id string, filingId string, isSuperceded boolean, isArchived boolean"
    items_df = explode_numbered_pages(pages, record_ddl).filter("id IS NOT NULL")
    negated_fetch_time = "TIMESTAMP_NTZ '1970-01-01' - fetched_at"
    status_df = items_df.groupBy(col("id").alias("transaction_id")).agg(
        expr(
            f"min(({negated_fetch_time}, filingId IS NULL, filingId)).filingId AS filing_id"
        ),
        expr("max((fetched_at, isSuperceded IS TRUE AS flag)).flag AS is_superseded"),
        expr("max((fetched_at, isArchived IS TRUE AS flag)).flag AS is_archived"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )
    return [
        streams.upsert(ITEM_STATUS, status_df),
        streams.quarantine(
            "disclosure_pages", find_malformed_pages(pages, PAGE_NUMBER_PAGINATION)
        ),
    ]
