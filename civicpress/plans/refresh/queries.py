"""Named queries that publish or validate multiple marts."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from civicpress.operators.aggregates import union_batches, count_feed_rows
from civicpress.operators.quality import count_cast_failures, check_unique, count_nulls
from civicpress.plans.disclosures.queries import disclosure_holdings
from civicpress.plans.landing import facilities
from civicpress.plans.marts import (
    CITY_JOBS,
    DISCLOSURE_HOLDINGS,
    MARTS,
    OPEN_RESTAURANTS,
    SCHOOL_WAITLISTS,
    Mart,
    UnknownDataset,
    export_feeds,
    publish_datasets,
)
from civicpress.plans.postings import jobs as posting_jobs
from civicpress.plans.postings.queries import city_jobs
from civicpress.plans.refresh.weekly import refresh_all
from civicpress.plans.restaurants.queries import open_restaurants
from civicpress.plans.waitlists.queries import school_waitlists
from civicpress.plans.waitlists.staging import COUNT_COLUMNS, stage_schools
from civicpress.session import run_concurrently
from civicpress.settings import DEFAULT_SETTINGS, Settings
from civicpress.sources.pages import split_at_latest_fetch
from civicpress.sources.tables import RawTables
from civicpress.workspace import Workspace

log = logging.getLogger(__name__)

_MART_BUILDERS = {
    OPEN_RESTAURANTS: open_restaurants,
    SCHOOL_WAITLISTS: school_waitlists,
    CITY_JOBS: city_jobs,
    DISCLOSURE_HOLDINGS: disclosure_holdings,
}
_MAP_FEEDS = [mart for mart in MARTS if mart.map_feed]
_PORTAL_DATASETS = [mart for mart in MARTS if mart.portal_dataset]
# Raw columns that staging casts leniently (invalid values become null), and their target types.
LENIENT_CASTS = {
    "business_registry": {"dba_start_date": "time", "location_end_date": "time"},
    "food_inspections": {"inspection_date": "time"},
    "prior_waitlist_feed": {"data_as_of": "time"},
    "school_directory": {"latitude": "number", "longitude": "number"},
    "waitlist_sheet": dict.fromkeys(COUNT_COLUMNS, "whole_number"),
}


def _job_name(mart: Mart) -> str:
    return f"{mart.name}_feed" if mart.map_feed else f"{mart.name}_dataset"


def _write_marts(
    marts: Sequence[Mart], data_dir: str, workspace: Workspace, settings: Settings
) -> None:
    def write_mart(mart: Mart) -> None:
        workspace.mart(mart.name).replace(
            _MART_BUILDERS[mart](workspace.spark, data_dir, settings)
        )

    run_concurrently(workspace.spark, *[partial(write_mart, mart) for mart in marts])


def mart_row_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the rows each mart would publish, as a pre-refresh check."""
    return count_feed_rows(
        {mart.name: _MART_BUILDERS[mart](spark, data_dir, settings) for mart in MARTS}
    )


def export_map_feeds(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    public_dir: str | None = None,
) -> DataFrame:
    """Build and export every map feed, then return row and null counts per exported column."""
    workspace = Workspace.at(spark, output_dir)
    _write_marts(_MAP_FEEDS, data_dir, workspace, settings)
    public = Workspace.at(spark, public_dir) if public_dir else None
    feeds = {
        name: workspace.feed(name).read()
        for name in export_feeds(workspace, public=public)
    }
    return union_batches(
        *[
            count_nulls(feed, feed.columns).select(lit(name).alias("feed"), "*")
            for name, feed in feeds.items()
        ]
    )


def publish_portal_datasets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
    calls: Sequence[Sequence[str]] = (
        ("city_jobs",),
        (),
        ("city_jobs", "open_restaurants"),
    ),
) -> DataFrame:
    """Build the portal marts, run the publish calls and return the dataset statuses after each.

    Each call is a list of dataset names; empty means all. A call with an unknown name is logged
    and publishes nothing.
    """
    workspace = Workspace.at(spark, output_dir)
    _write_marts(_PORTAL_DATASETS, data_dir, workspace, settings)
    statuses = []
    for call_no, names in enumerate(calls, 1):
        try:
            published = publish_datasets(workspace, names)
        except UnknownDataset as exc:
            log.warning("publishing call %d failed: %s", call_no, exc)
            published = {}
        for mart in _PORTAL_DATASETS:
            dataset = workspace.dataset(mart.name)
            if (version := dataset.latest()) is not None:
                action = "refreshed" if version.number > 1 else "created"
                status = dataset.read().select(
                    lit(call_no).alias("call_no"),
                    lit(mart.name).alias("dataset"),
                    lit(action if mart.name in published else "untouched").alias(
                        "action"
                    ),
                    lit(version.primary_key).cast("string").alias("primary_key"),
                    count("*").alias("row_count"),
                )
                statuses.append(status)
    return union_batches(*statuses)


def publish_tagged_marts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish by tag, add a mart and republish; return per-run counts at each stable output path.

    The first run excludes each job board's latest fetch.
    """
    tables = RawTables(spark, data_dir)
    workspace = Workspace.at(spark, output_dir)

    def build_jobs(pages: DataFrame) -> None:
        posting_jobs.land(pages, workspace, settings)
        posting_jobs.build(workspace, settings)

    marts = [OPEN_RESTAURANTS, CITY_JOBS, Mart.tagged("schools")]
    earlier_pages, latest_pages = split_at_latest_fetch(tables["posting_pages"])
    run_concurrently(
        spark,
        partial(_write_marts, [OPEN_RESTAURANTS], data_dir, workspace, settings),
        partial(build_jobs, earlier_pages),
        partial(
            workspace.mart("schools").replace, stage_schools(tables["school_directory"])
        ),
    )
    first_run = _publish_and_poll(workspace, marts, run_no=1)

    marts.append(
        Mart.tagged(facilities.FACILITIES.name, "feed", "portal", primary_key="id")
    )
    files = tables["landed_files"].filter("source_name = 'facilities'")
    run_concurrently(
        spark,
        partial(facilities.build, files, workspace),
        partial(build_jobs, latest_pages),
    )
    return first_run.union(_publish_and_poll(workspace, marts, run_no=2))


def _publish_and_poll(
    workspace: Workspace, marts: Sequence[Mart], run_no: int
) -> DataFrame:
    feeds = export_feeds(workspace, marts)
    datasets = publish_datasets(workspace, marts=marts)
    outputs = [(name, "json", workspace.feed(name)) for name in feeds]
    outputs += [(name, "csv", workspace.dataset(name)) for name in datasets]
    root = (workspace.root / "").path
    return union_batches(
        *[
            output.read_announced().select(
                lit(run_no).alias("run_no"),
                lit(name).alias("mart"),
                lit(file_format).alias("file_format"),
                lit(output.address.path.removeprefix(root)).alias("address"),
                count("*").alias("row_count"),
                count_distinct("id").alias("distinct_ids"),
            )
            for name, file_format, output in outputs
        ]
    )


def weekly_full_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the weekly refresh through the feeds stage, resume it and return one row per output."""
    tables = RawTables(spark, data_dir)
    workspace = Workspace.at(spark, output_dir)
    refresh_all(tables, workspace, settings, stop_after="feeds")
    refresh_all(tables, workspace, settings)

    def summarize_output(mart: Mart, file_format: str, df: DataFrame) -> DataFrame:
        changed_rows_sql = (
            "count_if(waitlist_change <> 0)"
            if mart == SCHOOL_WAITLISTS
            else "bigint(NULL)"
        )
        return df.select(
            lit(_job_name(mart)).alias("job"),
            lit(file_format).alias("file_format"),
            count("*").alias("row_count"),
            expr(changed_rows_sql).alias("changed_rows"),
            F.max("data_as_of").alias("data_as_of"),
        )

    return union_batches(
        *[
            summarize_output(mart, "json", workspace.feed(mart.name).read())
            for mart in _MAP_FEEDS
        ],
        *[
            summarize_output(mart, "csv", workspace.dataset(mart.name).read())
            for mart in _PORTAL_DATASETS
        ],
    )


def check_declared_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate keys in the portal marts. Waitlists have no primary key and use ``unique_on``."""

    def find_duplicate_keys(mart: Mart) -> DataFrame:
        keys = [mart.primary_key] if mart.primary_key else mart.unique_on
        padded_keys = [*keys, "NULL", "NULL"][:3]
        return check_unique(
            _MART_BUILDERS[mart](spark, data_dir, settings), keys
        ).selectExpr(
            f"'{_job_name(mart)}' AS dataset",
            *[
                f"string({key}) AS key_{position}"
                for position, key in enumerate(padded_keys, 1)
            ],
            "row_count",
        )

    checks = [partial(find_duplicate_keys, mart) for mart in _PORTAL_DATASETS]
    return union_batches(*run_concurrently(spark, *checks))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lenient cast failures per source column, with the most common invalid value."""
    tables = RawTables(spark, data_dir)
    return union_batches(
        *[
            count_cast_failures(tables[name], column_types).select(
                lit(name).alias("table_name"), "*"
            )
            for name, column_types in LENIENT_CASTS.items()
        ]
    )
