"""Flatten all disclosed interests into one schema and select the current holdings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civicpress.functions.keys import name_key_or_null
from civicpress.functions.text import decode_labels
from civicpress.operators.columns import evaluate_once, with_data_as_of
from civicpress.operators.joins import shuffle_skew_join
from civicpress.plans.disclosures.content import FIELD_PATHS, with_content_fields
from civicpress.plans.disclosures.staging import TIMESTAMP_COLUMNS, parse_items

# The published name of each schedule.
SCHEDULE_NAMES = {
    "ScheduleA1": "Investments (Stocks, etc.)",
    "ScheduleA2": "Investments in Business Entities / Trusts",
    "ScheduleB": "Real Property",
    "ScheduleC": "Income & Loans",
    "ScheduleD": "Gifts",
    "ScheduleE": "Travel Payments",
}
INVESTMENT_SCHEDULES = ("ScheduleA1", "ScheduleA2")
PRIVATE_INTEREST_SCHEDULES = ("ScheduleA2", "ScheduleC")
GIFT_AND_TRAVEL_SCHEDULES = ("ScheduleD", "ScheduleE")


def disclosure_holdings(
    staged: DataFrame, run_time: datetime, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Flatten each staged item, including archived and superseded ones, and drop the raw JSON.

    ``extra_cols`` lists additional columns to keep, from ``staged`` or ``invalid_content``.
    """
    holdings = with_content_fields(staged, keep_invalid=True).select(
        *extra_cols,
        "transaction_id",
        "filing_id",
        "filer_name",
        "department",
        "position",
        "schedule_code",
        decode_labels("schedule_code", SCHEDULE_NAMES).alias("schedule_name"),
        *FIELD_PATHS,
        "is_archived",
        "is_superseded",
        *TIMESTAMP_COLUMNS,
        "year",
    )
    return with_data_as_of(holdings, run_time)


def get_current_holdings(items: DataFrame) -> DataFrame:
    """Deduplicate raw items, add name keys and exclude any with an archived or superseded copy.

    The JSON is parsed before any shuffle, so only the extracted fields are shuffled.
    """
    parsed = parse_items(items).rows
    detail_cols = ["location_city", "fair_market_value_code", "amount_usd"]
    keyed = evaluate_once(
        with_content_fields(parsed, ["entity_or_source", *detail_cols]),
        filer_key=name_key_or_null("filer_name"),
        entity_key=name_key_or_null("entity_or_source"),
    )
    active_items = keyed.filter(
        "is_superseded IS NOT TRUE AND is_archived IS NOT TRUE"
    ).select(
        "transaction_id",
        "filing_id",
        "filer_key",
        "department",
        "year",
        "schedule_code",
        "entity_key",
        *detail_cols,
    )
    inactive_ids = (
        parsed.filter("is_superseded OR is_archived")
        .select("transaction_id")
        .distinct()
    )
    return shuffle_skew_join(
        active_items, inactive_ids, ["transaction_id"], "left_anti"
    ).distinct()


def filter_by_schedules(holdings: DataFrame, schedules: Sequence[str]) -> DataFrame:
    """Return the holdings reported on any of the given schedules."""
    return holdings.filter(col("schedule_code").isin(list(schedules)))
