"""Queries that each apply a single staging step and are named after that step."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civicpress.functions import geo, nested, text
from civicpress.operators import aggregates, columns, documents, filters, joins, quality
from civicpress.plans.disclosures import staging as disclosures
from civicpress.plans.disclosures.content import FIELD_PATHS
from civicpress.plans.disclosures.mart import SCHEDULE_NAMES
from civicpress.plans.postings.staging import CUSTOM_LABELS, POSTING_SCHEMA
from civicpress.plans.restaurants import queries as restaurants
from civicpress.plans.restaurants.staging import FOOD_BUSINESS_FILTER
from civicpress.plans.waitlists import queries as waitlists
from civicpress.plans.waitlists.mart import CHANGE_COLUMNS
from civicpress.plans.waitlists.staging import (
    COUNT_COLUMNS,
    WAITLIST_KEYS,
    OPEN_STATUSES,
)
from civicpress.settings import DEFAULT_SETTINGS, Settings
from civicpress.sinks import snapshots
from civicpress.sources import pages
from civicpress.sources.tables import SCHEMAS, RawTables
from civicpress.workspace import Workspace


def read_json_array(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the school directory to the landing zone as JSON arrays and read it back."""
    landing = Workspace.at(spark, output_dir).landing("school_directory")
    landing.replace(RawTables(spark, data_dir)["school_directory"])
    return landing.read(SCHEMAS["school_directory"])


def materialize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged schools to a table and register it as the ``stage_schools`` view."""
    table = Workspace.at(spark, output_dir).table("stage_schools")
    return snapshots.materialize(
        waitlists.stage_schools(spark, data_dir), table, "stage_schools"
    )


def unpack_offset_pages(
    spark: SparkSession,
    data_dir: str,
    fields: str = "id string, name string, releasedDate string",
) -> DataFrame:
    """Explode all parseable pages into postings, including those from incomplete fetches."""
    return pages.explode_offset_pages(
        RawTables(spark, data_dir)["posting_pages"], fields
    )


def unpack_numbered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all parseable disclosure pages into items, including overlaps and duplicate pages."""
    bodies = RawTables(spark, data_dir)["disclosure_pages"].select("body")
    items = pages.explode_numbered_pages(bodies, disclosures.ITEM_SCHEMA)
    return items.withColumnsRenamed(disclosures.RAW_NAMES)


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored disclosure items with all fetched items."""
    stored_items = RawTables(spark, data_dir)["disclosure_items"]
    return aggregates.union_batches(
        stored_items, unpack_numbered_pages(spark, data_dir)
    )


def dedupe_page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the fetched disclosure items."""
    return aggregates.dedupe_page_overlap(unpack_numbered_pages(spark, data_dir))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename disclosure item columns to their staging names, leaving values unchanged."""
    items = RawTables(spark, data_dir)["disclosure_items"]
    return columns.select_and_rename(items, disclosures.STAGED_NAMES)


def require_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop inspections with a null name or address, since they cannot be joined."""
    inspections = RawTables(spark, data_dir)["food_inspections"]
    return filters.drop_nulls(inspections, ["dba", "street_address_clean"])


def drop_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the sheet's spacer rows, which have a blank school name."""
    return filters.drop_blank(
        RawTables(spark, data_dir)["waitlist_sheet"], "school_name"
    )


def still_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered locations that have not closed."""
    registry = RawTables(spark, data_dir)["business_registry"].drop("location_point")
    return filters.filter_active(registry, "location_end_date")


def lookback_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return inspections in the lookback window, keeping null names and full timestamps."""
    inspections = RawTables(spark, data_dir)["food_inspections"].drop("loaded_at")
    months = settings.inspection_lookback_months
    return filters.filter_lookback_window(
        inspections, "inspection_date", settings.run_date, months
    )


def match_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registered food businesses, regardless of start date or closure."""
    registry = RawTables(spark, data_dir)["business_registry"].drop("location_point")
    return filters.filter_category(registry, **FOOD_BUSINESS_FILTER)


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active or pending public schools, including those without coordinates."""
    directory = RawTables(spark, data_dir)["school_directory"]
    return filters.filter_status(directory, "public_yesno", "status", OPEN_STATUSES)


def allow_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter fetched postings to the allowed employment types and job classes."""
    employment_types = settings.employment_types
    job_classes = settings.job_classes
    postings = leading_code(spark, data_dir)
    return filters.filter_allowed(
        postings, {"employment_type": employment_types}, {"class_code": job_classes}
    )


def recent_first_event(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sites with a recent first inspection, including those not in the registry."""
    first_inspections = restaurants.first_inspections(spark, data_dir, settings)
    days = settings.first_inspection_window_days
    return filters.filter_recent_first_events(
        first_inspections, "first_inspected", settings.run_date, days
    )


def disclosure_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unarchived disclosure items for the requested schedules."""
    return disclosures.filter_in_scope(RawTables(spark, data_dir)["disclosure_items"])


def link_by_name_address(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Inner join registered locations to their first inspection date in the lookback window."""
    site_columns = ["dba_name", "full_business_address"]
    registry = RawTables(spark, data_dir)["business_registry"].select(
        "uniqueid", *site_columns
    )
    first_inspections = restaurants.first_inspections(spark, data_dir, settings)
    return joins.join_by_name_address(registry, first_inspections, *site_columns).drop(
        *joins.SITE_KEYS
    )


def enrich_by_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged rows from all exports to the coordinates of every school with the same key."""
    sheet = waitlists.stage_waitlist(spark, data_dir)
    schools = waitlists.stage_schools(spark, data_dir)
    return joins.enrich_by_name_key(sheet, schools, ["lat", "lng"]).drop("name_key")


def join_prior_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staged rows from all exports to their waitlist's counts in the last published feed."""
    sheet = waitlists.stage_waitlist(spark, data_dir).withColumnRenamed(
        "school_name", "school"
    )
    counts = sheet.select(
        *WAITLIST_KEYS, "exported_at", "current_waitlist", "offers_made"
    )
    prior = waitlists.stage_prior_waitlist(spark, data_dir)
    return joins.join_prior_snapshot(counts, prior, WAITLIST_KEYS)


def snapshot_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deltas between each export's counts and the last published counts."""
    return columns.with_snapshot_deltas(
        join_prior_snapshot(spark, data_dir), CHANGE_COLUMNS
    )


def with_name_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business name with the key used to join it to inspections."""
    names = RawTables(spark, data_dir)["business_registry"].select(
        "uniqueid", "dba_name"
    )
    return columns.with_name_key(names, "dba_name")


def apply_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct school name in the sheet to its directory lookup name."""
    tables = RawTables(spark, data_dir)
    names = tables["waitlist_sheet"].select("school_name").distinct()
    return joins.apply_aliases(
        names, "school_name", tables["school_aliases"], "directory_name"
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each disclosure item's schedule code to its published name."""
    schedule_name = text.decode_labels("template_name", SCHEDULE_NAMES).alias(
        "schedule_name"
    )
    return RawTables(spark, data_dir)["disclosure_items"].select(
        "id", "template_name", schedule_name
    )


def recover_from_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sheet row's raw grade and the grade recovered from its composite key."""
    grade = text.recover_from_composite(
        "grade", "concat_key", "school_name", "program_code"
    )
    sheet = RawTables(spark, data_dir)["waitlist_sheet"]
    return sheet.select("concat_key", "grade", grade.alias("recovered_grade"))


def pivot_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each fetched posting's custom fields into columns and select its nested department."""
    postings = unpack_offset_pages(spark, data_dir, POSTING_SCHEMA)
    return columns.pivot_custom_fields(
        postings, "customField", CUSTOM_LABELS
    ).selectExpr(
        "board_id", "id", *CUSTOM_LABELS, "department.label AS nested_department"
    )


def leading_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the class code from the start of each fetched posting's class label."""
    code = text.leading_code("class_label")
    return pivot_custom_fields(spark, data_dir).withColumn("class_code", code)


def first_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each posting's department from its custom field, falling back to the nested field."""
    department = text.first_non_empty("custom_department", "nested_department")
    return pivot_custom_fields(spark, data_dir).withColumn("department", department)


def with_record_url(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each fetched posting's URL, or null if it has no ID."""
    url = text.record_url(col("id"), settings.job_url_base)
    return unpack_offset_pages(spark, data_dir).withColumn("url", url)


def lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the sheet's four count columns to integers."""
    counts = RawTables(spark, data_dir)["waitlist_sheet"].select(
        "concat_key", *COUNT_COLUMNS
    )
    return columns.try_cast_numbers(counts, dict.fromkeys(COUNT_COLUMNS, "int"))


def lenient_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the opening and closing dates of each registered location."""
    column_types = dict.fromkeys(["dba_start_date", "location_end_date"], "date")
    registry = RawTables(spark, data_dir)["business_registry"].select(
        "uniqueid", *column_types
    )
    return columns.try_cast_dates(registry, column_types)


def to_utc_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert disclosure item timestamps to naive UTC; unparseable values become null."""
    items = RawTables(spark, data_dir)["disclosure_items"].select(
        "id", *disclosures.TIMESTAMP_COLUMNS
    )
    return columns.to_utc_naive(items, disclosures.TIMESTAMP_COLUMNS, strict=False)


def stamp_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the run time to the staged schools as ``data_as_of``, as the marts do."""
    return columns.with_data_as_of(
        waitlists.stage_schools(spark, data_dir), settings.run_time
    )


def point_to_lat_lng(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the coordinates of each registered location."""
    registry = RawTables(spark, data_dir)["business_registry"]
    coordinates = geo.point_to_lat_lng("location_point")
    return registry.withColumns(coordinates).select("uniqueid", *coordinates)


def extract_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's parcel number, lender and full comment, which the dataset omits."""
    paths = ["ParcelNumber", "Loan.NameOfLender", "Comment"]
    fields = _read_document_fields(spark, data_dir, paths).select(
        "id", *[f"document.{path}" for path in paths]
    )
    return fields.toDF("id", "parcel_number", "lender", "comment")


def coalesce_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each item's schedule-specific JSON fields into ``entity_or_source``."""
    paths = FIELD_PATHS["entity_or_source"]
    entity = nested.coalesce_json_fields(col("document"), paths)
    return _read_document_fields(spark, data_dir, paths).select(
        "id", entity.alias("entity_or_source")
    )


def sum_json_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's dollar amount: its top-level amount or the sum of its gifts."""
    amount = nested.sum_json_amounts(
        col("document.Amount"), col("document.Gifts.Amount")
    )
    items = _read_document_fields(spark, data_dir, FIELD_PATHS["amount_usd"])
    return items.select("id", amount.alias("amount_usd"))


def _read_document_fields(
    spark: SparkSession, data_dir: str, paths: Sequence[str]
) -> DataFrame:
    items = RawTables(spark, data_dir)["disclosure_items"]
    return documents.extract_json_fields(items, "content_json", paths, "document")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the registry columns required by the restaurant feed."""
    required_columns = [
        "uniqueid",
        "dba_name",
        "full_business_address",
        "dba_start_date",
        "location_point",
    ]
    return quality.check_not_null(
        RawTables(spark, data_dir)["business_registry"], required_columns
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate location IDs in the registry."""
    return quality.check_unique(
        RawTables(spark, data_dir)["business_registry"], ["uniqueid"]
    )
