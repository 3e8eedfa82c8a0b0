"""Named queries on disclosure items and the paginated API responses they come from."""

from pyspark.sql import DataFrame, SparkSession

from civicpress.operators.trigrams import trigram_similarity_join
from civicpress.plans.disclosures import (
    census,
    content,
    estimates,
    jobs,
    mart,
    network,
    staging,
    statements,
)
from civicpress.plans.marts import DISCLOSURE_HOLDINGS
from civicpress.settings import DEFAULT_SETTINGS, Settings
from civicpress.sinks.snapshots import materialize
from civicpress.sources.pages import split_at_latest_fetch
from civicpress.sources.tables import RawTables
from civicpress.workspace import Workspace


def _read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)["disclosure_items"]


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir)["disclosure_pages"]


def _read_staged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_disclosures(_read_items(spark, data_dir)).rows


def disclosure_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness and page overlap for each fetch from the disclosure API."""
    return staging.audit_fetches(_read_pages(spark, data_dir))


def land_disclosure_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land each agency's latest complete fetch as JSON arrays and return the landed items."""
    workspace = Workspace.at(spark, output_dir)
    jobs.land_latest_fetches(_read_pages(spark, data_dir), workspace)
    return (
        workspace.landing(jobs.LANDING_TABLE)
        .read()
        .withColumnsRenamed(staging.RAW_NAMES)
    )


def disclosure_scope_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate unarchived items in the requested schedules, newest first, 500 per page."""
    return staging.paginate_newest_first(
        staging.filter_in_scope(_read_items(spark, data_dir))
    )


def stage_disclosures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view: str = "stage_disclosures",
) -> DataFrame:
    """Stage items with their raw JSON and register a view, quarantining invalid timestamps."""
    staged_df, rejected_df = staging.stage_disclosures(_read_items(spark, data_dir))
    Workspace.at(spark, output_dir).quarantine(jobs.QUARANTINE_TABLE).replace(
        rejected_df
    )
    return materialize(staged_df, view=view)


def json_feed_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the staged items as a JSON array feed and read it back as an importer would."""
    feed = Workspace.at(spark, output_dir).feed("staged_disclosures")
    feed.replace(_read_staged_items(spark, data_dir), single_file=single_file)
    return feed.read()


def disclosure_content_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the common typed fields and dollar amount from items of every schedule."""
    return content.with_content_fields(
        _read_staged_items(spark, data_dir).select("transaction_id", "content")
    )


def disclosure_content_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the paths and types in each schedule's undocumented JSON content."""
    return census.profile_content_schema(_read_staged_items(spark, data_dir))


def disclosure_gift_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per gift. The published dataset only includes their totals."""
    return content.explode_gifts(_read_staged_items(spark, data_dir))


def disclosure_loan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract loan terms, which the published dataset omits."""
    return content.extract_loan_details(_read_staged_items(spark, data_dir))


def disclosure_holdings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all disclosed interests in one flat schema without writing any output."""
    return mart.disclosure_holdings(
        _read_staged_items(spark, data_dir), settings.run_time
    )


def disclosure_holdings_dataset(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Land, build and publish the holdings dataset, then return its contents."""
    workspace = Workspace.at(spark, output_dir)
    jobs.land(_read_items(spark, data_dir), workspace)
    jobs.publish(workspace, settings)
    return workspace.dataset(DISCLOSURE_HOLDINGS.name).read()


def disclosure_pages_to_dataset(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish holdings from the earlier fetches, then the latest, and return the final dataset."""
    workspace = Workspace.at(spark, output_dir)
    for pages_df in split_at_latest_fetch(_read_pages(spark, data_dir)):
        jobs.refresh(pages_df, workspace, settings)
    return workspace.dataset(DISCLOSURE_HOLDINGS.name).read()


def disclosure_refresh_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert later fetches into the stored items by ID and return the merged table."""
    workspace = Workspace.at(spark, output_dir)
    return jobs.merge_fetches(
        _read_staged_items(spark, data_dir), _read_pages(spark, data_dir), workspace
    ).read()


def current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current items with filer and entity keys, the input to downstream analyses."""
    return mart.get_current_holdings(_read_items(spark, data_dir))


def gift_totals_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gifts and travel payments by source, department and year, and rank the sources."""
    return statements.aggregate_gifts(current_holdings(spark, data_dir))


def top_investments_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten companies held by the most officials in each department and year."""
    return statements.get_top_investments(current_holdings(spark, data_dir))


def filer_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each official's annual statement in one row."""
    return statements.summarize_filer_years(current_holdings(spark, data_dir))


def holdings_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investments each official acquired, dropped or revalued year over year."""
    return statements.compute_year_over_year_changes(current_holdings(spark, data_dir))


def amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, removed and unchanged items in each amended filing."""
    return statements.diff_amendments(
        staging.parse_items(_read_items(spark, data_dir)).rows
    )


def interests_in_registered_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match officials' business interests and income sources to active registered businesses."""
    registry_df = RawTables(spark, data_dir)["business_registry"]
    return statements.match_interests_to_registry(
        current_holdings(spark, data_dir), registry_df
    )


def shared_interest_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of officials connected by shared private businesses and income sources."""
    return network.find_shared_interest_groups(current_holdings(spark, data_dir))


def entity_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score companies, donors and officials by centrality in the graph of disclosed interests."""
    return network.compute_influence_rank(current_holdings(spark, data_dir))


def similar_entity_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find likely spelling variants of company and donor names by trigram similarity."""
    return trigram_similarity_join(
        current_holdings(spark, data_dir), "entity_key", threshold
    )


def approx_distinct_disclosure_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store name sketches and estimate distinct officials and entities per year and schedule."""
    sketches_df = estimates.build_name_sketches(current_holdings(spark, data_dir))
    table = Workspace.at(spark, output_dir).table("disclosure_name_sketches")
    return estimates.estimate_distinct_names(materialize(sketches_df, table))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of gift and travel amounts per year."""
    return estimates.estimate_amount_quantiles(current_holdings(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent filers and entities (heavy hitters) in bounded memory."""
    return estimates.estimate_frequent_names(current_holdings(spark, data_dir))
