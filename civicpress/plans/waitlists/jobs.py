"""Jobs that publish the waitlists and preserve their history across publications."""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civicpress.functions.casts import timestamp_ntz_literal
from civicpress.operators.aggregates import (
    get_distinct_timestamps,
    get_min_row_per_key,
    iter_timestamps_after,
)
from civicpress.operators.joins import skew_join
from civicpress.operators.merges import (
    merge_snapshot_into_intervals,
    build_validity_intervals,
)
from civicpress.operators.quality import check_unique
from civicpress.plans.marts import SCHOOL_WAITLISTS, export_feeds, publish_datasets
from civicpress.plans.waitlists.mart import (
    COMPARISON_COLUMNS,
    PRIOR_COLUMN_NAMES,
    school_waitlists,
    with_prior_comparison,
)
from civicpress.plans.waitlists.staging import (
    WAITLIST_KEYS,
    SHEET_COLUMNS,
    get_latest_export,
    stage_schools,
    stage_waitlist,
    build_weekly_snapshots,
    with_directory_key,
)
from civicpress.session import run_concurrently
from civicpress.settings import Settings
from civicpress.sinks.snapshots import Snapshot, materialize
from civicpress.sinks.versions import HEADERLESS_CSV
from civicpress.sources.prior import read_prior_snapshot
from civicpress.sources.tables import FILE_SCHEMAS
from civicpress.storage import ScratchTables
from civicpress.workspace import Workspace

log = logging.getLogger(__name__)

DUPLICATE_KEYS_OUTPUT = "repeated_waitlist_keys"
_TRACKED_COLUMNS = tuple(PRIOR_COLUMN_NAMES)
_PUBLICATION_COLUMNS = """
    data_as_of timestamp_ntz, school string, grade string, program_code string,
    current_waitlist int, offers_made int, prior_waitlist int, prior_offers_made int,
    waitlist_change int, offers_change int, prior_data_as_of timestamp_ntz"""


def land(sheet: DataFrame, directory: DataFrame, workspace: Workspace) -> None:
    """Write the latest export (as headerless CSV) and the school directory to the landing zone."""
    export = get_latest_export(sheet).select(*SHEET_COLUMNS)
    run_concurrently(
        workspace.spark,
        partial(workspace.landing("waitlist_sheet", HEADERLESS_CSV).replace, export),
        partial(workspace.landing("school_directory").replace, directory),
    )


def adopt_feed(published: DataFrame, workspace: Workspace) -> None:
    """Seed the workspace's feed from an externally published feed, unless one already exists."""
    # Clear the run label so the seeded feed is not mistaken for this run's own publication.
    feed = workspace.labelled(None).feed(SCHOOL_WAITLISTS.name)
    if feed.latest() is None:
        feed.replace(published)


def _read_prior(workspace: Workspace) -> DataFrame:
    feed = workspace.feed(SCHOOL_WAITLISTS.name)
    return read_prior_snapshot(
        feed, FILE_SCHEMAS["prior_waitlist_feed"], WAITLIST_KEYS, PRIOR_COLUMN_NAMES
    )


def build(aliases: DataFrame, workspace: Workspace, settings: Settings) -> DataFrame:
    """Rebuild the stored mart from the landed files and the currently published feed.

    Duplicate waitlist keys are reported. The next run joins against every duplicate row, so they
    multiply from week to week unless ``one_prior_per_waitlist`` is enabled.
    """
    sheet = workspace.landing("waitlist_sheet", HEADERLESS_CSV).read(
        FILE_SCHEMAS["waitlist_sheet"]
    )
    directory = workspace.landing("school_directory").read(
        FILE_SCHEMAS["school_directory"]
    )
    prior = _read_prior(workspace)
    if settings.one_prior_per_waitlist:
        prior = get_min_row_per_key(
            prior, WAITLIST_KEYS, prior.drop(*WAITLIST_KEYS).columns
        )
    waitlists = school_waitlists(
        stage_waitlist(sheet, aliases),
        stage_schools(directory),
        prior,
        settings.run_time,
    )
    mart = materialize(waitlists, workspace.mart(SCHOOL_WAITLISTS.name))
    if (
        duplicate_key_count := workspace.report(DUPLICATE_KEYS_OUTPUT)
        .replace(check_unique(mart, WAITLIST_KEYS))
        .rows
    ):
        log.warning(
            "%d waitlists have several rows; see reports/%s",
            duplicate_key_count,
            DUPLICATE_KEYS_OUTPUT,
        )
    return mart


def publish(aliases: DataFrame, workspace: Workspace, settings: Settings) -> None:
    """Build the mart from the landed files, then publish the CSV dataset and the JSON feed.

    The feed is written last, so retrying a failed run reads the same prior counts.
    """
    build(aliases, workspace, settings)
    publish_datasets(workspace, [SCHOOL_WAITLISTS.name])
    export_feeds(workspace, [SCHOOL_WAITLISTS])


def replay_publications(
    sheet: DataFrame, aliases: DataFrame, schools: DataFrame, workspace: Workspace
) -> DataFrame:
    """Backfill unpublished exports in chronological order and return all publications.

    Each run reads its prior counts from the feed written by the previous run. The sheet is
    cleaned once into a scratch table, from which each run reads only its own export.
    """
    feed = workspace.feed(SCHOOL_WAITLISTS.name)
    export_times = get_distinct_timestamps(sheet, "exported_at")
    watermark = feed.last_run_time()
    if watermark is not None:
        sheet = sheet.filter(col("exported_at") > timestamp_ntz_literal(watermark))
    keyed_snapshots = with_directory_key(
        build_weekly_snapshots(sheet), "school", aliases
    )
    matched_snapshots = skew_join(
        keyed_snapshots,
        schools.select("name_key").distinct(),
        ["name_key"],
        "left_semi",
    )
    with ScratchTables() as scratch:
        snapshots = scratch.write(matched_snapshots.sortWithinPartitions("exported_at"))
        for exported_at in iter_timestamps_after(export_times, watermark):
            export = snapshots.filter(
                col("exported_at") == timestamp_ntz_literal(exported_at)
            )
            publication = with_prior_comparison(
                export, _read_prior(workspace)
            ).selectExpr(
                "exported_at AS data_as_of",
                *WAITLIST_KEYS,
                *_TRACKED_COLUMNS,
                *COMPARISON_COLUMNS,
            )
            replace(feed, label=exported_at.isoformat()).replace(publication)
    labelled_versions = [version for version in feed.history() if version.label]
    published = feed.read_versions(labelled_versions, _PUBLICATION_COLUMNS).drop(
        "version"
    )
    return published.join(export_times.toDF("data_as_of"), "data_as_of", "left_semi")


def update_history(sheet: DataFrame, workspace: Workspace) -> Snapshot:
    """Update the history table of validity intervals (SCD Type 2) through the latest export.

    The initial load processes all but the latest export in one batch. Later exports are merged
    incrementally into the stored intervals, skipping any that were already merged.
    """
    history = workspace.table("waitlist_history")
    export_times = get_distinct_timestamps(sheet, "exported_at")

    def write_history(intervals: DataFrame, watermark: datetime | None) -> None:
        replace(history, label=watermark and watermark.isoformat()).replace(intervals)

    if history.latest() is None:
        earlier_export_times = export_times.exceptAll(get_latest_export(export_times))
        intervals = build_validity_intervals(
            build_weekly_snapshots(sheet),
            WAITLIST_KEYS,
            _TRACKED_COLUMNS,
            "exported_at",
            earlier_export_times,
        )
        write_history(
            intervals, earlier_export_times.agg(F.max("exported_at")).first()[0]
        )
    for exported_at in iter_timestamps_after(export_times, history.last_run_time()):
        export = build_weekly_snapshots(
            sheet.filter(col("exported_at") == timestamp_ntz_literal(exported_at))
        )
        write_history(
            merge_snapshot_into_intervals(
                history.read(), export, WAITLIST_KEYS, _TRACKED_COLUMNS, exported_at
            ),
            exported_at,
        )
    return history
