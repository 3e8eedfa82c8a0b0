"""Jobs that build, test, publish and backfill the restaurant feed."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civicpress.operators.aggregates import get_min_row_per_key
from civicpress.operators.quality import run_declared_tests
from civicpress.plans.marts import OPEN_RESTAURANTS, export_feeds
from civicpress.plans.restaurants.mart import open_restaurants, build_historical_feeds
from civicpress.plans.restaurants.staging import stage_businesses, stage_inspections
from civicpress.session import run_concurrently
from civicpress.settings import Settings
from civicpress.sinks.snapshots import materialize
from civicpress.sinks.tables import KeyedTable, PartitionedTable
from civicpress.sinks.versions import Version
from civicpress.sources.tables import FILE_SCHEMAS
from civicpress.workspace import Workspace

TEST_REPORT = "data_tests"
DATA_TESTS = {
    "stage_businesses": {"uniqueid": ["not_null"]},
    "stage_inspections": {"business_name": ["not_null"]},
    "open_restaurants_feed": {
        "id": ["not_null", "unique"],
        "name": ["not_null"],
        "lat": ["not_null"],
        "lng": ["not_null"],
    },
}


def land(registry: DataFrame, inspections: DataFrame, workspace: Workspace) -> None:
    """Write both sources to the landing zone as JSON arrays."""
    registry = registry.withColumnRenamed("location_point", "location")
    run_concurrently(
        workspace.spark,
        partial(workspace.landing("registry").replace, registry),
        partial(
            workspace.landing("inspections").replace, inspections.drop("loaded_at")
        ),
    )


def stage_sources(
    registry: DataFrame, inspections: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the staged businesses and inspections for a run."""
    return (
        stage_businesses(
            registry, settings.run_date, settings.business_lookback_months
        ),
        stage_inspections(
            inspections, settings.run_date, settings.inspection_lookback_months
        ),
    )


def stage_landed_sources(
    workspace: Workspace, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Read the landed files and stage them with ``stage_sources``."""
    registry = workspace.landing("registry").read(FILE_SCHEMAS["business_registry"])
    inspections = workspace.landing("inspections").read(
        FILE_SCHEMAS["food_inspections"]
    )
    return stage_sources(
        registry.withColumnRenamed("location", "location_point"), inspections, settings
    )


def write_mart(
    businesses: DataFrame,
    inspections: DataFrame,
    workspace: Workspace,
    settings: Settings,
) -> DataFrame:
    """Build the mart from the staged sources and overwrite the stored copy."""
    window_days = settings.first_inspection_window_days
    mart = open_restaurants(businesses, inspections, settings.run_time, window_days)
    return materialize(mart, workspace.mart(OPEN_RESTAURANTS.name))


def build(workspace: Workspace, settings: Settings) -> DataFrame:
    """Build the mart from the landed files and overwrite the stored copy."""
    return write_mart(*stage_landed_sources(workspace, settings), workspace, settings)


def report_data_tests(
    businesses: DataFrame, inspections: DataFrame, workspace: Workspace
) -> DataFrame:
    """Run ``DATA_TESTS`` on the staged sources and the stored mart, and store the results."""
    models = {
        "stage_businesses": businesses,
        "stage_inspections": inspections,
        "open_restaurants_feed": workspace.mart(OPEN_RESTAURANTS.name).read(),
    }
    return materialize(
        run_declared_tests(models, DATA_TESTS), workspace.report(TEST_REPORT)
    )


def publish(workspace: Workspace, settings: Settings) -> Version:
    """Publish the feed from the landed files. Test failures are reported but do not drop rows."""
    staged = stage_landed_sources(workspace, settings)
    write_mart(*staged, workspace, settings)
    _, exported = run_concurrently(
        workspace.spark,
        partial(report_data_tests, *staged, workspace),
        partial(export_feeds, workspace, [OPEN_RESTAURANTS]),
    )
    return exported[OPEN_RESTAURANTS.name]


def backfill(
    registry: DataFrame,
    inspections: DataFrame,
    run_dates: Sequence[date],
    workspace: Workspace,
    settings: Settings,
) -> PartitionedTable:
    """Rebuild the feed history partitions for ``run_dates``, leaving other partitions unchanged."""
    history = workspace.partitioned_table("open_restaurants_history")
    feeds = build_historical_feeds(registry, inspections, run_dates, settings)
    history.replace_partitions(
        feeds, "run_date", [day.isoformat() for day in run_dates]
    )
    return history


def apply_feeds(
    history: PartitionedTable, run_dates: Sequence[date], workspace: Workspace
) -> KeyedTable:
    """Upsert feeds into the map's places table, oldest first, skipping those already applied.

    New ids are inserted, existing ids are updated, and ids missing from a feed are retained. Rows
    with a null id are quarantined.
    """
    places = workspace.keyed_table("places", ["id"])
    latest_version = places.latest()
    for run_date in sorted(day.isoformat() for day in run_dates):
        if latest_version is not None and run_date <= latest_version.label:
            continue
        feed = history.read([run_date])
        run_workspace = workspace.labelled(run_date)
        run_workspace.quarantine_log("places_without_id").append(
            feed.filter("id IS NULL")
        )
        changes = _get_changed_places(feed, places.read() if latest_version else None)
        latest_version = run_workspace.keyed_table("places", ["id"]).upsert(changes)
    return places


def _get_changed_places(feed: DataFrame, places: DataFrame | None) -> DataFrame:
    value_columns = ["first_inspected", "name", "address", "lat", "lng", "run_date"]
    changes = get_min_row_per_key(feed.filter("id IS NOT NULL"), ["id"], value_columns)
    if places is None:
        changes = changes.withColumn("inserted_on", col("run_date"))
    else:
        changes = changes.join(places.select("id", "inserted_on"), "id", "left")
    return changes.selectExpr(
        "id",
        "name",
        "address",
        "lat",
        "lng",
        "first_inspected",
        "coalesce(inserted_on, run_date) AS inserted_on",
        "run_date AS updated_on",
    )
