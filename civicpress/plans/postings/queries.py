"""Named queries over the fetched job board pages."""

from pyspark.sql import DataFrame, SparkSession

from civicpress.operators.columns import split_rejected
from civicpress.plans.marts import CITY_JOBS
from civicpress.plans.postings import history, jobs, mart, staging
from civicpress.settings import DEFAULT_SETTINGS, Settings
from civicpress.sources.tables import RawTables
from civicpress.storage import checkpointed
from civicpress.workspace import Workspace


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)["posting_pages"]


def posting_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each job board fetch is complete, with its page and posting counts."""
    audit = staging.get_board_fetches(_read_pages(spark, data_dir)).audit()
    return audit.withColumnRenamed("records", "postings")


def land_job_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Land each board's latest complete fetch as flattened JSON and return the landed records."""
    workspace = Workspace.at(spark, output_dir)
    jobs.land(_read_pages(spark, data_dir), workspace, settings)
    return workspace.landing(jobs.LANDING_TABLE).read()


def stage_postings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage postings from all complete fetches, quarantining those with an invalid release time."""
    fetches = staging.get_board_fetches(
        _read_pages(spark, data_dir), staging.POSTING_SCHEMA
    )
    flat_postings = staging.extract_postings(
        fetches, fetches.complete(), settings.job_url_base
    )
    postings, rejected = split_rejected(
        checkpointed(staging.flag_invalid_postings(flat_postings))
    )
    Workspace.at(spark, output_dir).quarantine(jobs.QUARANTINE_TABLE).replace(rejected)
    return postings


def city_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return open postings with an allowed employment type and job class, without publishing."""
    fetches = staging.get_board_fetches(_read_pages(spark, data_dir))
    return mart.city_jobs(
        staging.get_open_postings(fetches, settings.job_url_base), settings
    )


def city_jobs_dataset(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Land, build and publish the jobs dataset, then return the published rows."""
    workspace = Workspace.at(spark, output_dir)
    jobs.refresh(_read_pages(spark, data_dir), workspace, settings)
    return workspace.dataset(CITY_JOBS.name).read()


def city_jobs_scheduled_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the jobs dataset once per fetch time and return the change counts for each run."""
    return jobs.backfill(
        _read_pages(spark, data_dir), Workspace.at(spark, output_dir), settings
    )


def posting_change_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the opened, edited and closed events for each posting."""
    fetches = staging.get_board_fetches(
        _read_pages(spark, data_dir), staging.POSTING_SCHEMA
    )
    postings = staging.get_posting_snapshots(fetches, settings.job_url_base)
    return history.build_change_log(postings, fetches.complete())


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each posting was listed and whether it was withdrawn and reposted."""
    fetches = staging.get_board_fetches(
        _read_pages(spark, data_dir), staging.RELEASE_DATE_SCHEMA
    )
    return history.compute_lifetimes(
        staging.get_release_date_snapshots(fetches), fetches.complete()
    )


def open_postings_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize open postings by department and employment type, with all subtotals."""
    fetches = staging.get_board_fetches(_read_pages(spark, data_dir))
    return history.summarize_hiring(
        staging.get_open_postings(fetches, settings.job_url_base), settings
    )
