"""Land, build, test and publish all four marts in a single resumable run."""

from collections.abc import Callable, Sequence
from functools import partial

from civicpress.plans.disclosures import jobs as disclosures
from civicpress.plans.marts import (
    MARTS,
    Mart,
    check_mart_keys,
    export_feeds,
    publish_datasets,
)
from civicpress.plans.postings import jobs as postings
from civicpress.plans.restaurants import jobs as restaurants
from civicpress.plans.waitlists import jobs as waitlists
from civicpress.session import run_concurrently
from civicpress.settings import Settings
from civicpress.sources.tables import RawTables
from civicpress.workspace import Workspace

STAGES = ("land", "build", "test", "feeds", "datasets")


def refresh_all(
    tables: RawTables,
    workspace: Workspace,
    settings: Settings,
    public: Workspace | None = None,
    stop_after: str = STAGES[-1],
    marts: Sequence[Mart] = MARTS,
    enforce_keys: bool = False,
) -> list[str]:
    """Execute this run's pending ``STAGES`` through ``stop_after`` and return their names.

    Each completed stage writes a marker file under ``runs/``, and every output is labelled with
    the run time. Rerunning with the same run time is therefore idempotent: nothing is published
    twice, and the waitlists are never rebuilt against the feed this run has just overwritten.

    ``marts`` are published by tag; any beyond the four built here must already be materialized.
    With ``enforce_keys``, a key violation fails the test stage and nothing is published.
    """
    run = workspace.labelled(settings.run_label)
    tasks_by_stage = _build_tasks_by_stage(
        tables, run, settings, public and public.labelled(run.label), marts
    )
    if enforce_keys:
        tasks_by_stage["test"].append(partial(check_mart_keys, run, marts))
    marker_dir = (
        workspace.root / "runs" / f"weekly-{settings.run_label.replace(':', '')}"
    )
    executed_stages = []
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        marker = marker_dir / f"{stage}.done"
        if not marker.exists():
            run_concurrently(workspace.spark, *tasks_by_stage[stage])
            marker.create_text("")
            executed_stages.append(stage)
    return executed_stages


def _land_disclosures(tables: RawTables, run: Workspace, settings: Settings) -> None:
    if settings.disclosures_from_pages:
        disclosures.land_latest_fetches(tables["disclosure_pages"], run)
    else:
        disclosures.land(tables["disclosure_items"], run)


def _build_tasks_by_stage(
    tables: RawTables,
    run: Workspace,
    settings: Settings,
    public: Workspace | None,
    marts: Sequence[Mart],
) -> dict[str, list[Callable[[], object]]]:
    return {
        "land": [
            partial(
                restaurants.land,
                tables["business_registry"],
                tables["food_inspections"],
                run,
            ),
            partial(
                waitlists.land,
                tables["waitlist_sheet"],
                tables["school_directory"],
                run,
            ),
            partial(waitlists.adopt_feed, tables["prior_waitlist_feed"], run),
            partial(postings.land, tables["posting_pages"], run, settings),
            partial(_land_disclosures, tables, run, settings),
        ],
        "build": [
            partial(restaurants.build, run, settings),
            partial(waitlists.build, tables["school_aliases"], run, settings),
            partial(postings.build, run, settings),
            partial(disclosures.build, run, settings),
        ],
        "test": [
            lambda: restaurants.report_data_tests(
                *restaurants.stage_landed_sources(run, settings), run
            )
        ],
        "feeds": [partial(export_feeds, run, marts, public)],
        "datasets": [partial(publish_datasets, run, marts=marts)],
    }
