"""Named queries that replay a raw table through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from civicpress.operators.joins import SITE_KEYS
from civicpress.settings import DEFAULT_SETTINGS, Settings
from civicpress.sources.tables import RawTables
from civicpress.streaming import (
    disclosures,
    inspections,
    landed_files,
    postings,
    waitlists,
)
from civicpress.streaming.jobs import JOB_SOURCE_TABLES, build_job
from civicpress.streaming.replay import replay
from civicpress.streaming.runner import KeyedTableSpec
from civicpress.workspace import Workspace


def _replay_job(
    spark: SparkSession, data_dir: str, job: str, settings: Settings = DEFAULT_SETTINGS
) -> Workspace:
    tables = RawTables(spark, data_dir)
    return replay(tables[JOB_SOURCE_TABLES[job]], build_job(job, tables, settings))


def _replay_and_read_table(
    spark: SparkSession,
    data_dir: str,
    table: KeyedTableSpec,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    return _replay_job(spark, data_dir, table.name, settings).keyed_table(*table).read()


def stream_open_restaurants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the restaurant feed, updated incrementally as inspections arrive."""
    return _replay_and_read_table(
        spark, data_dir, inspections.OPEN_RESTAURANTS, settings
    ).drop(*SITE_KEYS)


def stream_weekly_inspection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of all inspections and of those too late for the feed's window."""
    return _replay_and_read_table(spark, data_dir, inspections.WEEKLY_COUNTS)


def stream_disclosure_holdings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return disclosure items, each flattened exactly once on arrival."""
    workspace = _replay_job(spark, data_dir, disclosures.HOLDINGS, settings)
    return workspace.partitioned_table(disclosures.HOLDINGS).read()


def stream_disclosure_page_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each disclosure item, upserted directly from incoming pages."""
    return _replay_and_read_table(spark, data_dir, disclosures.ITEM_STATUS)


def stream_new_postings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the earliest fetched version of each allowed posting."""
    return _replay_and_read_table(spark, data_dir, postings.NEW_POSTINGS, settings)


def stream_city_jobs_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each board's allowed postings, replaced only once a newer fetch has all its pages."""
    return _replay_and_read_table(spark, data_dir, postings.CURRENT_POSTINGS, settings)


def stream_waitlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each waitlist's latest length and change, updated as sheet rows arrive."""
    return _replay_and_read_table(spark, data_dir, waitlists.LATEST_MOVES)


def stream_landed_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion ledger of registry files, deduplicated by content."""
    return _replay_and_read_table(spark, data_dir, landed_files.LEDGER).drop("digest")
