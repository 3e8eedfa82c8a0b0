"""Named queries on the business registry and the health inspections."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from civicpress.functions.casts import day
from civicpress.operators import quality
from civicpress.operators.columns import with_address_key
from civicpress.operators.filters import lookback_start
from civicpress.plans.marts import OPEN_RESTAURANTS
from civicpress.plans.restaurants import activity, jobs, linkage, maps, mart, staging
from civicpress.plans.waitlists.queries import stage_schools
from civicpress.settings import DEFAULT_SETTINGS, Settings
from civicpress.sources.scans import scan_prefiltered
from civicpress.sources.tables import RawTables
from civicpress.workspace import Workspace


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)["business_registry"]


def _read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)["food_inspections"]


def _get_recent_mondays(as_of: date, weeks: int) -> list[date]:
    monday = as_of - timedelta(days=as_of.weekday())
    return [monday - timedelta(weeks=offset) for offset in reversed(range(weeks))]


def stage_businesses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage active food businesses opened in the lookback window, casting dates and coordinates."""
    months = settings.business_lookback_months
    return staging.stage_businesses(
        _read_registry(spark, data_dir), settings.run_date, months
    )


def stage_inspections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage inspections in the lookback window that have a business name."""
    months = settings.inspection_lookback_months
    return staging.stage_inspections(
        _read_inspections(spark, data_dir), settings.run_date, months
    )


def address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct registry or inspection address with its join key."""
    registered = _read_registry(spark, data_dir).selectExpr(
        "full_business_address AS address"
    )
    inspected = _read_inspections(spark, data_dir).select("street_address_clean")
    return with_address_key(registered.union(inspected).dropna().distinct(), "address")


def first_inspections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each site's first inspection in the lookback window."""
    return staging.get_first_inspections(stage_inspections(spark, data_dir, settings))


def open_restaurants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return food businesses confirmed open by a recent first inspection. Writes no output."""
    staged = jobs.stage_sources(
        _read_registry(spark, data_dir), _read_inspections(spark, data_dir), settings
    )
    return mart.open_restaurants(
        *staged, settings.run_time, settings.first_inspection_window_days
    )


def open_restaurants_feed(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Land, build, test and publish the restaurant map feed, and return the published rows."""
    workspace = Workspace.at(spark, output_dir)
    jobs.land(
        _read_registry(spark, data_dir), _read_inspections(spark, data_dir), workspace
    )
    jobs.publish(workspace, settings)
    return workspace.feed(OPEN_RESTAURANTS.name).read()


def run_data_tests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all declared tests on the staged sources and restaurant mart, and return the results."""
    workspace = Workspace.at(spark, output_dir)
    staged = jobs.stage_sources(
        _read_registry(spark, data_dir), _read_inspections(spark, data_dir), settings
    )
    jobs.write_mart(*staged, workspace, settings)
    return jobs.report_data_tests(*staged, workspace)


def open_restaurants_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    weeks: int = 26,
) -> DataFrame:
    """Backfill the feeds for past Mondays, using only the inspections loaded as of each run."""
    sources = _read_registry(spark, data_dir), _read_inspections(spark, data_dir)
    mondays = _get_recent_mondays(settings.run_date, weeks)
    return jobs.backfill(
        *sources, mondays, Workspace.at(spark, output_dir), settings
    ).read()


def map_feed_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    weeks: int = 4,
) -> DataFrame:
    """Upsert the latest weekly feeds into the map's places table by id, and return the table."""
    workspace = Workspace.at(spark, output_dir)
    sources = _read_registry(spark, data_dir), _read_inspections(spark, data_dir)
    mondays = _get_recent_mondays(settings.run_date, weeks)
    history = jobs.backfill(*sources, mondays, workspace, settings)
    return jobs.apply_feeds(history, mondays, workspace).read()


def scan_prefiltered_capped(
    spark: SparkSession, data_dir: str, max_rows: int = 50_000
) -> DataFrame:
    """Return the newest ``max_rows`` active registry rows, with the row count before the limit."""
    columns = ["uniqueid", "dba_name", "full_business_address"]
    return scan_prefiltered(
        _read_registry(spark, data_dir),
        select=[*columns, day("dba_start_date").alias("opened_date")],
        where="location_end_date IS NULL",
        max_rows=max_rows,
        order_by=[desc_nulls_last("opened_date"), *map(asc_nulls_last, columns)],
    )


def check_feed_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the full registry against the map feed contract and report violations."""
    feed = staging.with_coordinates(_read_registry(spark, data_dir)).withColumnsRenamed(
        {"uniqueid": "id", "dba_name": "name", "full_business_address": "address"}
    )
    return quality.check_feed_contract(feed, ["dba_start_date"])


def open_restaurants_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count all registry rows by outcome: published, or the filter that dropped them."""
    inspected_sites = first_inspections(spark, data_dir, settings)
    return linkage.build_filter_funnel(
        _read_registry(spark, data_dir), inspected_sites, settings
    )


def unmatched_inspection_sites(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find inspected sites not in the registry, flagging whether name or address matches alone."""
    inspected_sites = first_inspections(spark, data_dir, settings)
    return linkage.find_unmatched_sites(
        _read_registry(spark, data_dir), inspected_sites
    )


def fuzzy_link_inspections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fuzzy match new businesses that the exact join misses due to a misspelled inspection name."""
    businesses = stage_businesses(spark, data_dir, settings)
    return linkage.find_fuzzy_matches(
        businesses, first_inspections(spark, data_dir, settings)
    )


def opening_lag_by_neighborhood(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the days to first inspection for new food businesses per neighborhood."""
    businesses = stage_businesses(spark, data_dir, settings)
    return linkage.compute_opening_lags(
        businesses, first_inspections(spark, data_dir, settings)
    )


def chain_branch_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count total, inspected and new branches for each chain."""
    inspected_sites = first_inspections(spark, data_dir, settings)
    return linkage.count_chain_branches(
        _read_registry(spark, data_dir), inspected_sites, settings
    )


def site_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spelling variants of each site across both sources under a canonical key."""
    return linkage.cluster_sites(
        _read_registry(spark, data_dir), _read_inspections(spark, data_dir)
    )


def registry_churn_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count openings, closings and active businesses per neighborhood for the last 12 months."""
    return activity.compute_monthly_churn(
        _read_registry(spark, data_dir), settings.run_date
    )


def previous_tenant_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the previous tenant and vacancy duration at each new food business's address."""
    businesses = stage_businesses(spark, data_dir, settings)
    return activity.find_previous_tenants(businesses, _read_registry(spark, data_dir))


def approx_rolling_inspected_sites(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct inspected sites for each day with a full rolling window in the lookback."""
    window_days = settings.first_inspection_window_days
    start = lookback_start(settings.run_date, settings.inspection_lookback_months)
    inspections = stage_inspections(spark, data_dir, settings)
    return activity.estimate_rolling_inspected_sites(
        inspections, start + timedelta(days=window_days), settings.run_date, window_days
    )


def geocode_from_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates from the nearest house number on the same street."""
    return maps.geocode_from_neighbors(_read_registry(spark, data_dir))


def map_tile_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count new food businesses per map tile at four zoom levels."""
    return maps.count_businesses_per_tile(stage_businesses(spark, data_dir, settings))


def restaurants_near_schools(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count new food businesses within 500 metres of each public school."""
    businesses = stage_businesses(spark, data_dir, settings)
    return maps.count_businesses_near_schools(
        businesses, stage_schools(spark, data_dir)
    )


def new_dining_districts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster new food businesses into dining districts with DBSCAN."""
    return maps.cluster_dining_districts(stage_businesses(spark, data_dir, settings))
