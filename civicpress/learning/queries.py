"""Named ML queries over the raw tables. Models and their metrics are written to ``output_dir``."""

from pyspark.sql import DataFrame, SparkSession

from civicpress.learning import (
    address_rules,
    filer_identities,
    food_businesses,
    identity_reviews,
    job_classes,
    link_scorer,
    neighborhoods,
    unusual_filings,
)
from civicpress.plans.disclosures.staging import ITEM_SCHEMA, RAW_NAMES, parse_items
from civicpress.plans.postings.staging import (
    POSTING_SCHEMA,
    get_board_fetches,
    get_posting_snapshots,
)
from civicpress.settings import DEFAULT_SETTINGS, Settings
from civicpress.sources.pages import explode_numbered_pages
from civicpress.sources.tables import RawTables
from civicpress.workspace import Workspace


def learn_link_scorer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the probability that each registry/inspection pair refers to the same site."""
    reviews = RawTables(spark, data_dir)["link_reviews"]
    return link_scorer.score_links(reviews, Workspace.at(spark, output_dir))


def learn_food_business_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the probability that each business serves food, regardless of its industry code."""
    registry = RawTables(spark, data_dir)["business_registry"]
    return food_businesses.classify_businesses(
        registry, Workspace.at(spark, output_dir)
    )


def learn_missing_neighborhoods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a neighborhood for every point in the registry from nearby labelled points."""
    registry = RawTables(spark, data_dir)["business_registry"]
    return neighborhoods.predict_neighborhoods(
        registry, Workspace.at(spark, output_dir)
    )


def learn_job_class_from_title(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict a job class for every posting, so unclassified postings can also be filtered."""
    fetches = get_board_fetches(
        RawTables(spark, data_dir)["posting_pages"], POSTING_SCHEMA
    )
    postings = get_posting_snapshots(fetches, settings.job_url_base)
    return job_classes.predict_job_classes(postings, Workspace.at(spark, output_dir))


def learn_address_rewrite_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine abbreviation and unit suffix rules for the address key, with the impact of each."""
    tables = RawTables(spark, data_dir)
    rules = address_rules.mine_rules(tables["link_reviews"])
    return address_rules.with_impact(
        rules, tables["business_registry"], tables["food_inspections"]
    )


def resolve_filer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every name, position and year in the items or fetched pages to an official's ID."""
    tables = RawTables(spark, data_dir)
    fetched_items = explode_numbered_pages(
        tables["disclosure_pages"].select("body"), ITEM_SCHEMA
    )
    items = tables["disclosure_items"].unionByName(
        fetched_items.withColumnsRenamed(RAW_NAMES)
    )
    return filer_identities.resolve_identities(parse_items(items).rows)


def flag_unusual_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank current filings by anomaly score relative to those of comparable officials."""
    typed_items = parse_items(RawTables(spark, data_dir)["disclosure_items"]).rows
    return unusual_filings.rank_filings(
        unusual_filings.compute_filing_signals(typed_items)
    )


def review_filer_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the resolved identities with the clerk's label for each reviewed pair of filings."""
    tables = RawTables(spark, data_dir)
    typed_items = parse_items(
        tables["disclosure_items"].unionByName(_load_audited_items(tables))
    ).rows
    workspace = Workspace.at(spark, output_dir)
    return identity_reviews.compare_identities(
        typed_items, tables["filer_reviews"], workspace
    )


def _load_audited_items(tables: RawTables) -> DataFrame:
    """Load the audited agencies' items, casting numeric IDs to strings to match other sources."""
    items = tables["audited_items"]
    return items.withColumns(
        {name: items[name].cast("string") for name in ("id", "filing_id")}
    )
