"""Jobs that land disclosure items, publish the holdings dataset and upsert later fetches."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from civicpress.operators.aggregates import dedupe_page_overlap
from civicpress.operators.columns import REJECTION_COLUMNS
from civicpress.operators.merges import upsert_latest
from civicpress.plans.disclosures.mart import disclosure_holdings
from civicpress.plans.disclosures.staging import (
    ITEM_SCHEMA,
    RAW_NAMES,
    get_agency_fetches,
    extract_items,
    flag_invalid_items,
    parse_items,
)
from civicpress.plans.marts import DISCLOSURE_HOLDINGS, publish_datasets
from civicpress.session import run_concurrently
from civicpress.settings import Settings
from civicpress.sinks.snapshots import Snapshot
from civicpress.sinks.versions import Version
from civicpress.workspace import Workspace

LANDING_TABLE = "disclosure_items"
QUARANTINE_TABLE = "disclosures_with_bad_time"
INVALID_CONTENT_TABLE = "disclosures_with_invalid_content"


def land(items: DataFrame, workspace: Workspace) -> Version:
    """Write raw items to the landing table as JSON arrays with the source API's field names."""
    source_names = {
        raw_name: source_name for source_name, raw_name in RAW_NAMES.items()
    }
    return workspace.landing(LANDING_TABLE).replace(
        items.withColumnsRenamed(source_names)
    )


def land_latest_fetches(pages: DataFrame, workspace: Workspace) -> Version:
    """Land each agency's latest complete fetch. An agency without one keeps its existing items."""
    fetches = get_agency_fetches(pages)
    items = fetches.records(fetches.latest_complete(), ITEM_SCHEMA).drop("fetched_at")
    return fetches.land(items, workspace.landing(LANDING_TABLE))


def build(workspace: Workspace, settings: Settings) -> DataFrame:
    """Rebuild the mart from the landed items.

    Items with an invalid timestamp are quarantined. Those with invalid content are reported, and
    published with null content fields. Files are parsed once, and valid items are written once.
    """
    mart = workspace.mart(DISCLOSURE_HOLDINGS.name)
    if mart.has_label():
        return mart.read()
    items = (
        workspace.landing(LANDING_TABLE).read(ITEM_SCHEMA).withColumnsRenamed(RAW_NAMES)
    )
    validation_cols = [*REJECTION_COLUMNS, "invalid_content"]
    holdings = disclosure_holdings(
        dedupe_page_overlap(flag_invalid_items(items)),
        settings.run_time,
        validation_cols,
    )
    partition = when(col("is_rejected"), "bad_time").when(
        isnull("invalid_content"), "sound"
    )
    version, read_partition = mart.prepare_parts(
        holdings.withColumn("part", partition.otherwise("invalid")),
        shown=["sound", "invalid"],
        columns=holdings.drop(*validation_cols).columns,
    )
    invalid_items = read_partition("invalid").select(
        "transaction_id", "filing_id", "schedule_code", "invalid_content"
    )
    run_concurrently(
        workspace.spark,
        partial(
            workspace.quarantine(QUARANTINE_TABLE).replace,
            read_partition("bad_time").select("raw.*"),
        ),
        partial(workspace.report(INVALID_CONTENT_TABLE).replace, invalid_items),
    )
    mart.commit(version)
    return mart.read()


def publish(workspace: Workspace, settings: Settings) -> Version:
    """Build and publish the holdings dataset from the landed items."""
    build(workspace, settings)
    return publish_datasets(workspace, [DISCLOSURE_HOLDINGS.name])[
        DISCLOSURE_HOLDINGS.name
    ]


def refresh(pages: DataFrame, workspace: Workspace, settings: Settings) -> Version:
    """Land the fetched pages, then build and publish the holdings dataset."""
    land_latest_fetches(pages, workspace)
    return publish(workspace, settings)


def merge_fetches(
    initial: DataFrame, pages: DataFrame, workspace: Workspace
) -> Snapshot:
    """Upsert every complete fetch into the table, seeded with the ``initial`` staged items.

    An item's latest fetch replaces all stored rows with its id. Items with a missing id or an
    invalid timestamp are quarantined.
    """
    table = workspace.table("disclosures")
    fetches = get_agency_fetches(pages, ITEM_SCHEMA)
    fetched_items = extract_items(fetches, fetches.complete())
    updates, invalid_time_items = parse_items(
        fetched_items.filter("id IS NOT NULL"), keep=["fetched_at"]
    )
    rejected = invalid_time_items.withColumn("reason", lit("bad_time")).unionByName(
        fetched_items.filter("id IS NULL").withColumn("reason", lit("missing_id"))
    )
    existing = table.read() if table.latest() else initial
    run_concurrently(
        workspace.spark,
        partial(
            table.replace,
            upsert_latest(existing, updates, "transaction_id", ["fetched_at"]),
        ),
        partial(workspace.quarantine("disclosure_updates").replace, rejected),
    )
    return table
