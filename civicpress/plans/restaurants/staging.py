"""Stage the business registry and inspections: apply the lookback window and cast types."""

from datetime import date

from pyspark.sql import DataFrame

from civicpress.functions.geo import point_to_lat_lng
from civicpress.operators.aggregates import get_first_event_time
from civicpress.operators.columns import evaluate_once
from civicpress.operators.filters import (
    filter_lookback_window,
    filter_category,
    drop_nulls,
    filter_active,
)
from civicpress.operators.joins import SITE_KEYS, with_site_keys

NEIGHBORHOOD_COLUMN = "neighborhoods_analysis_boundaries"
# A food business has a restaurant licence or a NAICS code starting with 722 (food services).
FOOD_BUSINESS_FILTER = {
    "text_column": "lic_code_description",
    "needle": "RESTAURANT",
    "code_column": "self_reported_naics_code",
    "prefix": "722",
}


def filter_active_food_businesses(registry: DataFrame) -> DataFrame:
    """Filter the registry to food businesses that have not closed."""
    return filter_category(
        filter_active(registry, "location_end_date"), **FOOD_BUSINESS_FILTER
    )


def with_coordinates(registry: DataFrame) -> DataFrame:
    """Add ``lng`` and ``lat`` columns extracted from ``location_point``."""
    return evaluate_once(registry, **point_to_lat_lng("location_point"))


def with_business_keys(businesses: DataFrame) -> DataFrame:
    """Add the ``name_key`` and ``addr_key`` join keys to registry rows."""
    return with_site_keys(businesses, "dba_name", "full_business_address")


def stage_businesses(registry: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Return active food businesses opened within the lookback window, keeping duplicates."""
    recent_businesses = filter_lookback_window(
        filter_active_food_businesses(registry), "dba_start_date", as_of, months
    )
    return with_coordinates(recent_businesses).selectExpr(
        "uniqueid",
        "dba_name",
        "full_business_address",
        "city",
        "business_zip",
        f"{NEIGHBORHOOD_COLUMN} AS neighborhood",
        "date(dba_start_date) AS opened_date",
        "lng",
        "lat",
    )


def stage_inspections(
    inspections: DataFrame, as_of: date, months: int = 12
) -> DataFrame:
    """Return inspections in the lookback window that have a business name, keeping duplicates."""
    named_inspections = drop_nulls(inspections, ["dba"])
    return filter_lookback_window(
        named_inspections, "inspection_date", as_of, months
    ).selectExpr(
        "dba AS business_name",
        "street_address_clean AS business_address",
        "date(inspection_date) AS inspection_date",
    )


def get_first_inspections(inspections: DataFrame) -> DataFrame:
    """Return each site's earliest staged inspection date, used to confirm that it opened."""
    keyed_inspections = with_site_keys(inspections, "business_name", "business_address")
    return get_first_event_time(
        keyed_inspections, SITE_KEYS, "inspection_date", "first_inspected"
    )
