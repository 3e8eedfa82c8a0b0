"""Staging transformations that clean the waitlist inputs and add join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from civicpress.functions.text import recover_from_composite
from civicpress.operators.columns import (
    try_cast_numbers,
    select_and_rename,
    with_school_key,
)
from civicpress.operators.filters import drop_blank, filter_status, drop_nulls
from civicpress.operators.joins import apply_aliases

OPEN_STATUSES = ("Active", "Pending")
COUNT_COLUMNS = (
    "initial_waitlist",
    "current_waitlist",
    "offers_made",
    "offers_last_year",
)
# The sheet's columns, in source order.
SHEET_COLUMNS = (
    "concat_key",
    "school_code",
    "school_name",
    "grade",
    "program_code",
    "program_name",
    *COUNT_COLUMNS,
)
# A waitlist is identified by school (as named in the sheet), grade and program.
WAITLIST_KEYS = ("school", "grade", "program_code")


def stage_schools(directory: DataFrame) -> DataFrame:
    """Return active or pending public schools that have coordinates, even if unparseable."""
    public_df = filter_status(directory, "public_yesno", "status", OPEN_STATUSES)
    geocoded_df = drop_nulls(public_df, ["latitude", "longitude"])
    typed_df = try_cast_numbers(
        geocoded_df, {"latitude": "double", "longitude": "double"}
    )
    column_mapping = {
        "school": "school",
        "latitude": "lat",
        "longitude": "lng",
        "street_address": "address",
        "analysis_neighborhood": "neighborhood",
        **{name: name for name in ("entity_type", "low_grade", "high_grade", "phone")},
    }
    return with_school_key(select_and_rename(typed_df, column_mapping), "school")


def get_latest_export(sheet: DataFrame) -> DataFrame:
    """Return the rows of the latest export."""
    return sheet.filter(col("exported_at") == sheet.agg(F.max("exported_at")).scalar())


def clean_sheet(sheet: DataFrame) -> DataFrame:
    """Drop rows with a blank school name, recover blank grades and cast counts to integers."""
    grade = recover_from_composite("grade", "concat_key", "school_name", "program_code")
    cleaned_df = drop_blank(sheet, "school_name").withColumn("grade", grade)
    return try_cast_numbers(cleaned_df, dict.fromkeys(COUNT_COLUMNS, "int"))


def with_directory_key(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Add ``name_key``, the directory join key, derived from ``column`` after applying aliases."""
    aliased_df = apply_aliases(df, column, aliases, "directory_name")
    return with_school_key(aliased_df, "directory_name").drop("directory_name")


def stage_waitlist(sheet: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean the sheet and add the directory join key.

    Aliases only affect the key; the sheet's original school names are published.
    """
    keyed_df = with_directory_key(clean_sheet(sheet), "school_name", aliases)
    export_columns = ["exported_at"] if "exported_at" in sheet.columns else []
    return keyed_df.select(*export_columns, *SHEET_COLUMNS[1:], "name_key")


def filter_complete_keys(sheet: DataFrame) -> DataFrame:
    """Clean the sheet and drop rows with a null in any waitlist key column."""
    return drop_nulls(
        clean_sheet(sheet).withColumnRenamed("school_name", "school"), WAITLIST_KEYS
    )


def build_weekly_snapshots(sheet: DataFrame) -> DataFrame:
    """Deduplicate to one row per waitlist and export, taking the maximum of each count.

    ``sheet_rows`` is the number of source rows in each group.
    """
    grouped = filter_complete_keys(sheet).groupBy("exported_at", *WAITLIST_KEYS)
    return grouped.agg(
        *[F.max(name).alias(name) for name in COUNT_COLUMNS],
        count("*").alias("sheet_rows")
    )
