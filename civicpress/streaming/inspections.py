"""Streaming jobs for health inspections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, datediff, weekday
from pyspark.sql.streaming import StreamingQuery

from civicpress.functions.casts import day
from civicpress.operators.columns import evaluate_once
from civicpress.operators.filters import filter_recent_first_events, drop_nulls
from civicpress.operators.joins import SITE_KEYS
from civicpress.plans.restaurants.mart import to_feed_rows
from civicpress.plans.restaurants.staging import (
    get_first_inspections,
    stage_businesses,
    stage_inspections,
    with_business_keys,
)
from civicpress.settings import Settings
from civicpress.storage import checkpointed
from civicpress.streaming.runner import KeyedTableSpec, Streams, cached
from civicpress.workspace import Workspace

OPEN_RESTAURANTS = KeyedTableSpec("open_restaurants", list(SITE_KEYS))
WEEKLY_COUNTS = KeyedTableSpec("weekly_inspection_counts", ["week_start"])


def prepare_candidate_businesses(
    registry_df: DataFrame, settings: Settings
) -> DataFrame:
    """Stage businesses an inspection could confirm, add join keys, and checkpoint for all batches."""
    staged_df = stage_businesses(
        registry_df, settings.run_date, settings.business_lookback_months
    )
    return checkpointed(with_business_keys(drop_nulls(staged_df, ["lat", "lng"])))


def maintain_open_restaurants(
    inspections: DataFrame, streams: Streams, watched: DataFrame, settings: Settings
) -> list[StreamingQuery]:
    """Upsert newly opened businesses from ``watched`` into the ``OPEN_RESTAURANTS`` table.

    ``watched`` is the output of ``prepare_candidate_businesses``. A late-arriving inspection with
    an earlier date moves a site's first inspection date back, and the site's businesses are removed
    if that date is no longer recent. The settings must stay the same across restarts.
    """
    staged_df = stage_inspections(
        inspections, settings.run_date, settings.inspection_lookback_months
    )
    keys = OPEN_RESTAURANTS.keys
    window_days = settings.first_inspection_window_days

    def upsert_batch(updated_sites_df: DataFrame, workspace: Workspace) -> None:
        with cached(updated_sites_df):
            affected_df = watched.join(updated_sites_df, keys)
            confirmed_df = filter_recent_first_events(
                affected_df, "first_inspected", settings.run_date, window_days
            )
            feed_df = to_feed_rows(confirmed_df, settings.run_time, keep=keys)
            workspace.keyed_table(*OPEN_RESTAURANTS).upsert(feed_df, clear=affected_df)

    return [
        streams.start(
            OPEN_RESTAURANTS.name,
            get_first_inspections(staged_df),
            upsert_batch,
            "update",
        )
    ]


def count_weekly_inspections(
    inspections: DataFrame, streams: Streams, late_after_days: int = 30
) -> list[StreamingQuery]:
    """Upsert weekly inspection counts and arrival delay metrics into the ``WEEKLY_COUNTS`` table.

    Rows whose date is missing, unparseable or later than their load date are quarantined.
    """
    delays_df = evaluate_once(inspections, day=day("inspection_date")).withColumn(
        "delay", datediff(col("loaded_at").cast("date"), "day")
    )
    weekly_df = (
        delays_df.filter("delay >= 0")
        .groupBy(date_sub("day", weekday("day")).alias("week_start"))
        .agg(
            count("*").alias("inspection_rows"),
            count_if(col("delay") > late_after_days).alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
    )
    invalid_df = delays_df.filter("delay IS NULL OR delay < 0").select(
        *inspections.columns
    )
    return [
        streams.upsert(WEEKLY_COUNTS, weekly_df),
        streams.quarantine("junk_inspections", invalid_df),
    ]
