"""Mart of newly registered food businesses confirmed open by a recent first inspection."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit, posexplode

from civicpress.operators.columns import with_data_as_of
from civicpress.operators.filters import (
    DAYS_PER_MONTH,
    filter_date_range,
    lookback_start,
    filter_recent_first_events,
    drop_nulls,
)
from civicpress.operators.joins import SITE_KEYS, join_by_name_address, with_site_keys
from civicpress.plans.restaurants.staging import (
    filter_active_food_businesses,
    get_first_inspections,
    with_coordinates,
)
from civicpress.settings import Settings

_PLACE_COLUMNS = (
    "uniqueid AS id",
    "dba_name AS name",
    "full_business_address AS address",
)


def open_restaurants(
    businesses: DataFrame,
    inspections: DataFrame,
    run_time: datetime,
    window_days: int = 30,
) -> DataFrame:
    """Return geocoded staged businesses first inspected within the last ``window_days`` days.

    Inspections are aggregated to one row per site before the join, so frequently inspected sites
    cause neither join fan-out nor skew.
    """
    first_inspections = get_first_inspections(inspections)
    recent = filter_recent_first_events(
        first_inspections, "first_inspected", run_time.date(), window_days
    )
    return to_feed_rows(_link_geocoded_businesses(businesses, recent), run_time)


def _link_geocoded_businesses(businesses: DataFrame, sites: DataFrame) -> DataFrame:
    geocoded = drop_nulls(businesses, ["lat", "lng"])
    return join_by_name_address(geocoded, sites, "dba_name", "full_business_address")


def to_feed_rows(
    confirmed: DataFrame, run_time: datetime, keep: Sequence[str] = ()
) -> DataFrame:
    """Project staged businesses and their ``first_inspected`` date to the map feed schema."""
    detail_columns = ("neighborhood", "lat", "lng", "opened_date", "first_inspected")
    return with_data_as_of(
        confirmed.selectExpr(*keep, *_PLACE_COLUMNS, *detail_columns), run_time
    )


def build_historical_feeds(
    registry: DataFrame,
    inspections: DataFrame,
    run_dates: Sequence[date],
    settings: Settings,
) -> DataFrame:
    """Build a point-in-time feed for each run date, at the time of day of ``settings.run_time``.

    Each run uses only the inspections loaded by that time, so a late-arriving inspection can remove
    a business from later feeds. All runs share one scan and one join: each site gets an array with
    one first inspection date per run.
    """
    run_dates = sorted(set(run_dates))
    first_run, last_run = run_dates[0], run_dates[-1]

    def build_first_inspection_sql(run_date: date) -> str:
        start = lookback_start(run_date, settings.inspection_lookback_months)
        return f"""date(min(inspection_date) FILTER (
            WHERE inspection_date >= TIMESTAMP_NTZ '{start}'
              AND inspection_date <= TIMESTAMP_NTZ '{run_date}'
              AND loaded_at <= TIMESTAMP_NTZ '{run_date} {settings.run_time.time()}'
        ))"""

    min_inspection_date = lookback_start(first_run, settings.inspection_lookback_months)
    inspections_in_range = filter_date_range(
        inspections, "inspection_date", min_inspection_date, last_run
    )
    sites = (
        with_site_keys(inspections_in_range, "dba", "street_address_clean")
        .groupBy(*SITE_KEYS)
        .agg(
            expr(
                f"array({', '.join(map(build_first_inspection_sql, run_dates))})"
            ).alias("firsts")
        )
    )
    min_start_date = lookback_start(first_run, settings.business_lookback_months)
    businesses = filter_date_range(
        filter_active_food_businesses(registry),
        "dba_start_date",
        min_start_date,
        last_run,
    )
    lookback_days = settings.business_lookback_months * DAYS_PER_MONTH
    return (
        _link_geocoded_businesses(with_coordinates(businesses), sites)
        .select("*", posexplode("firsts").alias("run", "first_inspected"))
        .withColumn("run_date", get(lit(run_dates), "run"))
        .filter(f"dba_start_date BETWEEN run_date - {lookback_days} AND run_date")
        .filter(
            f"first_inspected >= run_date - {settings.first_inspection_window_days}"
        )
        .selectExpr("run_date", *_PLACE_COLUMNS, "lat", "lng", "first_inspected")
    )
