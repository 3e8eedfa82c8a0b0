"""Land job postings, build the mart and publish the jobs dataset."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from civicpress.functions.casts import timestamp_ntz_literal
from civicpress.operators.aggregates import (
    get_distinct_timestamps,
    iter_timestamps_after,
)
from civicpress.operators.columns import ParseResult, split_rejected
from civicpress.plans.marts import CITY_JOBS, publish_datasets
from civicpress.plans.postings.history import with_next_fetch_time
from civicpress.plans.postings.mart import MART_SCHEMA, city_jobs, is_allowed_posting
from civicpress.plans.postings.staging import (
    FLAT_COLUMNS,
    POSTING_SCHEMA,
    get_board_fetches,
    flag_invalid_postings,
    extract_postings,
    stage_postings,
)
from civicpress.session import run_concurrently, create_literal_df
from civicpress.settings import Settings
from civicpress.sinks.snapshots import Snapshot, materialize
from civicpress.sinks.versions import Version
from civicpress.sources.pages import PaginatedFetches
from civicpress.storage import ScratchTables, checkpointed
from civicpress.workspace import Workspace

LANDING_TABLE = "job_postings"
QUARANTINE_TABLE = "postings_with_bad_release_time"
_LANDING_SCHEMA = ", ".join(
    ["board_id bigint", *[f"{name} string" for name in FLAT_COLUMNS]]
)


def land(pages: DataFrame, workspace: Workspace, settings: Settings) -> Version:
    """Land each board's latest complete fetch as flattened JSON records.

    If a board's latest fetch is incomplete, its previous complete fetch is kept, even if that was
    landed by an earlier run.
    """
    fetches = get_board_fetches(pages)
    postings = extract_postings(
        fetches, fetches.latest_complete(), settings.job_url_base
    )
    return fetches.land(postings.drop("fetched_at"), workspace.landing(LANDING_TABLE))


def build(workspace: Workspace, settings: Settings) -> DataFrame:
    """Rebuild the mart from landed postings, quarantining those with an invalid release time."""
    postings, rejected = stage_postings(
        workspace.landing(LANDING_TABLE).read(_LANDING_SCHEMA)
    )
    mart, _ = run_concurrently(
        workspace.spark,
        partial(
            materialize, city_jobs(postings, settings), workspace.mart(CITY_JOBS.name)
        ),
        partial(workspace.quarantine(QUARANTINE_TABLE).replace, rejected),
    )
    return mart


def refresh(pages: DataFrame, workspace: Workspace, settings: Settings) -> Version:
    """Land, build and publish the jobs dataset from fetched pages. Other datasets are unchanged."""
    land(pages, workspace, settings)
    build(workspace, settings)
    return publish_datasets(workspace, [CITY_JOBS.name])[CITY_JOBS.name]


def backfill(pages: DataFrame, workspace: Workspace, settings: Settings) -> DataFrame:
    """Refresh the jobs dataset once per unpublished fetch time and return the run log.

    Fetch times superseded by a later run, such as the weekly refresh, are skipped so they do not
    overwrite newer data. They appear in the log with null counts.
    """
    fetches = get_board_fetches(pages, POSTING_SCHEMA)
    run_times = get_distinct_timestamps(pages, "fetched_at").toDF("run_at")
    dataset = workspace.dataset(CITY_JOBS.name)
    pending_times = iter_timestamps_after(run_times, dataset.last_run_time())
    if (start := next(pending_times, None)) is not None:
        postings, rejected = _materialize_postings_since(fetches, start, settings)
        workspace.quarantine(QUARANTINE_TABLE).replace(rejected)
        _publish_runs(postings, chain([start], pending_times), workspace, settings)
    run_log = run_times.join(_summarize_changes_by_run(dataset), "run_at", "left")
    return materialize(run_log, workspace.report("city_jobs_runs"))


def _is_current_at(run_time: datetime) -> Column:
    return isnull("next_fetched_at") | (
        col("next_fetched_at") > timestamp_ntz_literal(run_time)
    )


def _materialize_postings_since(
    fetches: PaginatedFetches, start: datetime, settings: Settings
) -> ParseResult:
    """Checkpoint allowed and rejected postings, sorted by fetch time to enable data skipping.

    Each row is valid from ``fetched_at`` until ``next_fetched_at``, its board's next complete fetch.
    """
    active_fetches = checkpointed(
        with_next_fetch_time(fetches.complete()).filter(_is_current_at(start))
    )
    flagged_postings = flag_invalid_postings(
        extract_postings(fetches, active_fetches, settings.job_url_base)
    )
    filtered_postings = flagged_postings.filter(
        is_allowed_posting(settings) | col("is_rejected")
    ).join(
        active_fetches.select("board_id", "fetched_at", "next_fetched_at"),
        ["board_id", "fetched_at"],
    )
    return split_rejected(
        checkpointed(filtered_postings.orderBy("fetched_at", "board_id", "id"))
    )


def _publish_runs(
    postings: DataFrame,
    run_times: Iterable[datetime],
    workspace: Workspace,
    settings: Settings,
) -> None:
    """Publish one snapshot per run, replacing only the boards fetched since the previous run."""
    snapshot = None
    with ScratchTables() as scratch:
        for run_time in run_times:
            run_at = timestamp_ntz_literal(run_time)
            previous_postings = (
                postings.filter(col("fetched_at") < run_at)
                if snapshot is None
                else snapshot
            )
            new_postings = postings.filter(col("fetched_at") == run_at)
            snapshot = scratch.write(
                previous_postings.union(new_postings).filter(_is_current_at(run_time))
            )
            scratch.release(keep_last=1)
            run_workspace = workspace.labelled(run_time.isoformat())
            run_workspace.mart(CITY_JOBS.name).replace(
                city_jobs(snapshot, replace(settings, run_time=run_time))
            )
            publish_datasets(run_workspace, [CITY_JOBS.name])


def _summarize_changes_by_run(dataset: Snapshot) -> DataFrame:
    """Return the run time, row count and number of added and removed ids for each version."""
    history = dataset.history()
    labels = [
        {"version": version.number, "run_at": version.label} for version in history
    ]
    runs = create_literal_df(
        dataset.location.spark, labels, "version bigint, run_at timestamp_ntz"
    )
    changes = (
        dataset.read_versions(history, MART_SCHEMA)
        .selectExpr(
            "id", "stack(2, version, 1, 0, version + 1, 0, 1) AS (version, now, before)"
        )
        .groupBy("version", "id")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy("version")
        .agg(
            F.sum("now").alias("row_count"),
            expr("count_if(now > 0 AND before = 0) AS added_ids"),
            expr("count_if(now = 0 AND before > 0) AS removed_ids"),
        )
    )
    return runs.join(changes, "version", "left").drop("version").fillna(0)
