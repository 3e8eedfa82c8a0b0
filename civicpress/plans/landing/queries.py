"""Named queries on the landed files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civicpress.plans.landing import facilities, registry_updates
from civicpress.plans.waitlists.staging import SHEET_COLUMNS
from civicpress.session import run_concurrently
from civicpress.sources import csv_files, json_files
from civicpress.sources.tables import RawTables
from civicpress.workspace import Workspace


def _read_landed_files(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return RawTables(spark, data_dir)["landed_files"].filter(
        col("source_name") == source
    )


def read_json_array_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all registry files into one DataFrame, quarantining malformed files in full."""
    files_df = _read_landed_files(spark, data_dir, "registry")
    records_df, rejected_df = json_files.read_json_array_files(
        files_df, registry_updates.UPDATE_SCHEMA
    )
    Workspace.at(spark, output_dir).quarantine("registry_files").replace(rejected_df)
    return records_df.select(
        "file_id",
        "uniqueid",
        "dba_name",
        "full_business_address",
        "dba_start_date",
        "location_end_date",
        "location.coordinates",
        "naic_code_description",
        "district_no",
    )


def read_sheet_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all sheet exports as ten string columns, quarantining malformed files."""
    records_df, rejected_df = csv_files.read_sheet_csv(
        _read_landed_files(spark, data_dir, "sheet"), SHEET_COLUMNS
    )
    Workspace.at(spark, output_dir).quarantine("sheet_files").replace(rejected_df)
    return records_df.select("file_id", *SHEET_COLUMNS)


def read_csv_inferred(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the facility files into a typed table and return each column's inferred type."""
    workspace = Workspace.at(spark, output_dir)
    inferred = csv_files.read_csv_inferred(
        _read_landed_files(spark, data_dir, "facilities")
    )
    writes = [
        partial(workspace.quarantine("facility_files").replace, inferred.rejected)
    ]
    if inferred.rows.columns:
        writes.append(
            partial(workspace.table("facility_records").replace, inferred.rows)
        )
    run_concurrently(spark, *writes)
    return inferred.columns


def new_source_map_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the facility files, publish them as a map feed and return its contents."""
    workspace = Workspace.at(spark, output_dir)
    facilities.publish(_read_landed_files(spark, data_dir, "facilities"), workspace)
    return workspace.feed(facilities.FACILITIES.name).read()


def registry_refresh_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the registry files into the stored registry and return its core columns."""
    table = registry_updates.merge_updates(
        RawTables(spark, data_dir)["business_registry"],
        _read_landed_files(spark, data_dir, "registry"),
        Workspace.at(spark, output_dir),
    )
    return table.read().select(*registry_updates.CORE_COLUMNS, "file_id")


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily schema drift (added or dropped columns) in the registry source."""
    return registry_updates.detect_schema_drift(
        _read_landed_files(spark, data_dir, "registry")
    )
