"""Upserts and schema drift detection for incremental registry update files."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, when

from civicpress.operators.aggregates import get_min_row_per_key
from civicpress.operators.merges import upsert_latest
from civicpress.session import run_concurrently
from civicpress.sinks.snapshots import Snapshot
from civicpress.sources.json_files import read_json_array_files, with_json_records
from civicpress.sources.tables import FILE_SCHEMAS
from civicpress.storage import checkpointed
from civicpress.workspace import Workspace

# The base registry schema, plus one field the source has since dropped and one it has added.
UPDATE_SCHEMA = (
    FILE_SCHEMAS["business_registry"]
    + ", naic_code_description string, district_no string"
)
# Deduplication key for updates within a single file.
CORE_COLUMNS = (
    "uniqueid",
    "dba_name",
    "full_business_address",
    "dba_start_date",
    "location_end_date",
    "district_no",
)
_FILE_ORDER = ("landed_at", "file_id")


def merge_updates(
    initial_df: DataFrame, files_df: DataFrame, workspace: Workspace
) -> Snapshot:
    """Upsert update files into the stored registry, seeded from ``initial_df`` on the first run.

    The latest file containing a location overwrites all its stored rows, even with nulls. New
    columns are added to the schema. Malformed files and updates without an ID are quarantined.
    """
    table = workspace.table("registry")
    records_df, rejected_files_df = read_json_array_files(
        files_df.select(*_FILE_ORDER, "body"), UPDATE_SCHEMA
    )
    records_df = checkpointed(
        records_df.withColumnRenamed("location", "location_point")
    )
    dedupe_keys = [*_FILE_ORDER, *CORE_COLUMNS]
    value_columns = [name for name in records_df.columns if name not in dedupe_keys]
    updates_df = get_min_row_per_key(
        records_df.filter("uniqueid IS NOT NULL"), dedupe_keys, value_columns
    )
    missing_id_df = records_df.filter("uniqueid IS NULL")
    existing_df = table.read() if table.latest() else initial_df
    run_concurrently(
        workspace.spark,
        partial(
            table.replace,
            upsert_latest(existing_df, updates_df, "uniqueid", _FILE_ORDER),
        ),
        partial(workspace.quarantine("registry_files").replace, rejected_files_df),
        partial(workspace.quarantine("registry_updates").replace, missing_id_df),
    )
    return table


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Count records with each top-level field per landing day and flag added or dropped fields."""
    record_fields_df = (
        with_json_records(files_df, "map<string, string>")
        .filter("is_good")
        .selectExpr("date(landed_at) AS landed_on", "explode(records) AS record")
        # Add a null sentinel key to each record so one pass counts both records and fields.
        .selectExpr(
            "landed_on", "explode(array_union(map_keys(record), array(NULL))) AS field"
        )
    )
    counts_df = checkpointed(record_fields_df.groupBy("landed_on", "field").count())
    # Both collect_list results below are bounded to one entry per calendar day.
    daily_totals_df = counts_df.filter("field IS NULL").agg(
        expr("collect_list((landed_on, count AS records))")
    )
    field_counts_df = (
        counts_df.filter("field IS NOT NULL")
        .groupBy("field")
        .agg(expr("map_from_entries(collect_list((landed_on, count))) AS by_day"))
        .withColumn("days", daily_totals_df.scalar())
    )
    current_count = col("with_field")
    previous_count = lag(current_count).over(
        Window.partitionBy("field").orderBy("landed_on")
    )
    drift = when((previous_count == 0) & (current_count > 0), "added").when(
        (previous_count > 0) & (current_count == 0), "dropped"
    )
    return (
        field_counts_df.selectExpr("field", "by_day", "inline(days)")
        .selectExpr(
            "landed_on",
            "field",
            "records",
            "coalesce(by_day[landed_on], 0) AS with_field",
        )
        .withColumn("drift", drift.otherwise("none"))
    )
