"""The city jobs mart: postings filtered to the allowed employment types and job classes."""

from pyspark.sql import Column, DataFrame

from civicpress.operators.columns import with_data_as_of
from civicpress.operators.filters import filter_allowed, is_allowed
from civicpress.plans.postings.staging import FLAT_COLUMNS
from civicpress.settings import Settings

MART_SCHEMA = """
    id string, title string, url string, class_code string, class_label string,
    employment_type string, department string, ref_num string, released_date timestamp_ntz,
    data_as_of timestamp_ntz"""


def _get_allow_lists(settings: Settings) -> tuple[dict, dict]:
    return {"employment_type": settings.employment_types}, {
        "class_code": settings.job_classes
    }


def is_allowed_posting(settings: Settings) -> Column:
    """Check whether a flattened posting matches both allow-lists. Case and leading zeros matter."""
    return is_allowed(*_get_allow_lists(settings))


def filter_allowed_postings(postings: DataFrame, settings: Settings) -> DataFrame:
    """Return the flattened postings that match both allow-lists."""
    return filter_allowed(postings, *_get_allow_lists(settings))


def city_jobs(postings: DataFrame, settings: Settings) -> DataFrame:
    """Filter staged postings by the allow-lists and project them to the dataset schema."""
    return with_data_as_of(
        filter_allowed_postings(postings, settings).select(*FLAT_COLUMNS),
        settings.run_time,
    )
