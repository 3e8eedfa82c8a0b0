"""Explicit schemas and readers for the raw tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_extract,
    rpad,
    to_timestamp_ntz,
    when,
)
from pyspark.sql.types import StructType

from civicpress.functions.casts import timestamp_ntz_literal
from civicpress.settings import DEFAULT_SETTINGS
from civicpress.sources.csv_files import read_headerless_csv
from civicpress.sources.json_files import read_json_array
from civicpress.sources.landed import FILE_TIME
from civicpress.storage import Location

SCHEMAS = {
    "business_registry": """
        uniqueid string, dba_name string, full_business_address string, city string,
        business_zip string, dba_start_date string, location_end_date string,
        location_point struct<type: string, coordinates: array<string>>,
        self_reported_naics_code string, lic_code_description string,
        neighborhoods_analysis_boundaries string""",
    "food_inspections": """
        dba string, street_address_clean string, inspection_date string, loaded_at timestamp_ntz""",
    "link_reviews": """
        review_id bigint, registry_name string, registry_address string, inspection_name string,
        inspection_address string, is_match boolean""",
    "school_directory": """
        school string, status string, latitude string, longitude string, street_address string,
        analysis_neighborhood string, entity_type string, low_grade string, high_grade string,
        phone string, public_yesno boolean""",
    "school_aliases": "alias_name string, canonical_name string",
    "waitlist_sheet": """
        concat_key string, school_code string, school_name string, grade string,
        program_code string, program_name string, initial_waitlist string, current_waitlist string,
        offers_made string, offers_last_year string, exported_at timestamp_ntz""",
    "prior_waitlist_feed": """
        school string, grade string, program_code string, current_waitlist int, offers_made int,
        data_as_of string""",
    "posting_pages": "board_id bigint, fetched_at timestamp_ntz, page_offset int, body string",
    "disclosure_items": """
        id string, filing_id string, filer_name string, department_name string,
        position_name string, template_name string, report_year bigint, filing_date string,
        period_start string, period_end string, is_archived boolean, is_superceded boolean,
        content_json string""",
    "disclosure_pages": "agency_id bigint, fetched_at timestamp_ntz, page_no int, body string",
    "landed_files": "file_id bigint, source_name string, landed_at timestamp_ntz, body string",
    "audited_items": """
        id bigint, filing_id bigint, filer_name string, department_name string,
        position_name string, template_name string, report_year bigint, filing_date string,
        period_start string, period_end string, is_archived boolean, is_superceded boolean,
        content_json string""",
    "filer_reviews": "review_id bigint, filing_a bigint, filing_b bigint, same_official boolean",
}

# The same columns in the same order, as they appear in the source files. Source records have no
# arrival timestamp, so these schemas omit ``loaded_at`` and ``exported_at``.
FILE_SCHEMAS = {
    **SCHEMAS,
    "business_registry": SCHEMAS["business_registry"].replace(
        "location_point", "location"
    ),
    "food_inspections": SCHEMAS["food_inspections"].removesuffix(
        ", loaded_at timestamp_ntz"
    ),
    "waitlist_sheet": SCHEMAS["waitlist_sheet"].removesuffix(
        ", exported_at timestamp_ntz"
    ),
    "disclosure_items": """
        id string, filingId string, filerName string, departmentName string, positionName string,
        templateName string, year bigint, filingDate string, periodStart string, periodEnd string,
        isArchived boolean, isSuperceded boolean, content string""",
}

# Captures the date and optional time from an export's file or directory name.
_EXPORT_PATH_PATTERN = r"/waitlist_sheet\.csv/[^/]*?(\d{4}-\d\d-\d\d)(?:T(\d{6}))?"


@dataclass(frozen=True)
class RawTables:
    """Reader for a directory with one file or subdirectory per table: ``tables["link_reviews"]``.

    Each table is stored as ``<name>.parquet`` or as downloaded JSON arrays in ``<name>.json``.
    Waitlist sheet downloads are headerless CSV under ``waitlist_sheet.csv``, where each export is a
    file or directory named with its UTC timestamp, such as ``2024-06-24`` or ``2024-06-24T113000``.
    All undated files are treated as a single export taken at ``undated_export_time``.
    """

    spark: SparkSession
    folder: str
    undated_export_time: datetime = DEFAULT_SETTINGS.run_time

    def __getitem__(self, name: str) -> DataFrame:
        root = Location(self.spark, self.folder)
        parquet_location = root / f"{name}.parquet"
        download_location = (
            root / f"{name}.{'csv' if name == 'waitlist_sheet' else 'json'}"
        )
        if parquet_location.exists() or not download_location.exists():
            return self.spark.read.schema(SCHEMAS[name]).parquet(parquet_location.path)
        if name == "waitlist_sheet":
            return self._read_exports(download_location)
        return self._read_json(name, download_location)

    def _read_json(self, name: str, location: Location) -> DataFrame:
        """Read a table from its JSON files, using file modification time as the arrival time."""
        records_df = read_json_array(self.spark, location.path, FILE_SCHEMAS[name])
        columns = StructType.fromDDL(SCHEMAS[name]).names
        if len(records_df.columns) < len(columns):
            records_df = records_df.selectExpr("*", FILE_TIME)
        return records_df.toDF(*columns)

    def _read_exports(self, location: Location) -> DataFrame:
        records_df = read_headerless_csv(
            self.spark, location.path, FILE_SCHEMAS["waitlist_sheet"]
        )
        date_str, time_str = (
            regexp_extract("_metadata.file_path", _EXPORT_PATH_PATTERN, group)
            for group in (1, 2)
        )
        timestamp_str = concat_ws(" ", date_str, rpad(time_str, 6, "0"))
        path_timestamp = when(
            date_str != "", to_timestamp_ntz(timestamp_str, lit("yyyy-MM-dd HHmmss"))
        )
        exported_at = path_timestamp.otherwise(
            timestamp_ntz_literal(self.undated_export_time)
        )
        return records_df.withColumn("exported_at", exported_at)
