"""Named queries on the waitlist sheet and the school directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civicpress.operators.columns import with_school_key
from civicpress.plans.marts import SCHOOL_WAITLISTS
from civicpress.plans.waitlists import aliases, analysis, jobs, mart, staging
from civicpress.session import run_concurrently
from civicpress.settings import DEFAULT_SETTINGS, Settings
from civicpress.sinks.snapshots import materialize
from civicpress.sources.prior import to_prior_snapshot
from civicpress.sources.tables import RawTables
from civicpress.workspace import Workspace


def _read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)["waitlist_sheet"]


def _read_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)["school_aliases"]


def school_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct school name in the directory or the sheet with its join key."""
    directory_names = RawTables(spark, data_dir)["school_directory"].selectExpr(
        "school AS name"
    )
    all_names = directory_names.union(
        _read_sheet(spark, data_dir).select("school_name")
    )
    return with_school_key(all_names.dropna().distinct(), "name")


def stage_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active or pending public schools that have coordinates, with their join key."""
    return staging.stage_schools(RawTables(spark, data_dir)["school_directory"])


def stage_waitlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all sheet exports: recover blank grades, cast counts and add the school join key."""
    return staging.stage_waitlist(
        _read_sheet(spark, data_dir), _read_aliases(spark, data_dir)
    )


def stage_prior_waitlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last published counts and timestamp as the next run's comparison baseline."""
    prior_feed = RawTables(spark, data_dir)["prior_waitlist_feed"]
    return to_prior_snapshot(prior_feed, staging.WAITLIST_KEYS, mart.PRIOR_COLUMN_NAMES)


def school_waitlists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest waitlists with locations and changes since the last feed (read-only)."""
    latest_export = staging.get_latest_export(_read_sheet(spark, data_dir))
    return mart.school_waitlists(
        staging.stage_waitlist(latest_export, _read_aliases(spark, data_dir)),
        stage_schools(spark, data_dir),
        stage_prior_waitlist(spark, data_dir),
        settings.run_time,
    )


def school_waitlists_feed(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Land, build and publish the waitlists as JSON and CSV, then return the new feed's rows."""
    tables = RawTables(spark, data_dir)
    workspace = Workspace.at(spark, output_dir)
    run_concurrently(
        spark,
        partial(jobs.adopt_feed, tables["prior_waitlist_feed"], workspace),
        partial(
            jobs.land, tables["waitlist_sheet"], tables["school_directory"], workspace
        ),
    )
    jobs.publish(tables["school_aliases"], workspace, settings)
    return workspace.feed(SCHOOL_WAITLISTS.name).read()


def csv_snapshot_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged sheet as a CSV dataset and read it back as a portal would."""
    dataset = Workspace.at(spark, output_dir).dataset("staged_waitlist")
    return materialize(stage_waitlist(spark, data_dir), dataset)


def waitlist_weekly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per waitlist and export, so duplicate keys cannot fan out in joins."""
    snapshots = staging.build_weekly_snapshots(_read_sheet(spark, data_dir))
    return staging.with_directory_key(
        snapshots, "school", _read_aliases(spark, data_dir)
    ).select(
        "exported_at",
        *staging.WAITLIST_KEYS,
        "name_key",
        *staging.COUNT_COLUMNS,
        "sheet_rows"
    )


def waitlist_publication_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish exports in order, comparing each with the prior feed, and return all publications."""
    return jobs.replay_publications(
        _read_sheet(spark, data_dir),
        _read_aliases(spark, data_dir),
        stage_schools(spark, data_dir),
        Workspace.at(spark, output_dir),
    )


def waitlist_history_spans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the history table of waitlist counts and their validity intervals."""
    return jobs.update_history(
        _read_sheet(spark, data_dir), Workspace.at(spark, output_dir)
    ).read()


def waitlist_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waitlists added, changed or removed between the last two exports."""
    return analysis.diff_last_two_exports(_read_sheet(spark, data_dir))


def waitlist_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest export's waitlist and offer counts by neighborhood and grade."""
    snapshot = staging.build_weekly_snapshots(
        staging.get_latest_export(_read_sheet(spark, data_dir))
    )
    keyed_df = staging.with_directory_key(
        snapshot, "school", _read_aliases(spark, data_dir)
    )
    return analysis.build_demand_rollup(keyed_df, stage_schools(spark, data_dir))


def waitlist_school_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which schools in the latest export the waitlist mart drops or duplicates."""
    latest_export = staging.get_latest_export(_read_sheet(spark, data_dir))
    return aliases.audit_school_matches(
        latest_export, _read_aliases(spark, data_dir), stage_schools(spark, data_dir)
    )


def school_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest aliases for schools in the sheet that have no directory match."""
    schools = stage_schools(spark, data_dir)
    return aliases.suggest_aliases(
        _read_sheet(spark, data_dir), _read_aliases(spark, data_dir), schools
    )


def school_alias_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias transitively, flagging cycles and targets with no directory match."""
    return aliases.resolve_aliases(
        _read_aliases(spark, data_dir), stage_schools(spark, data_dir)
    )
