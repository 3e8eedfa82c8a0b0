"""Parse an item's ``content`` JSON, whose schema varies by schedule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, posexplode, when

from civicpress.functions.casts import number, wall_time, whole_number
from civicpress.functions.nested import coalesce_json_fields, sum_json_amounts
from civicpress.operators.documents import extract_json_fields

# Source JSON paths for each field across schedules, in order of precedence.
FIELD_PATHS = {
    "entity_or_source": (
        "NameOfBusinessEntity",
        "EntityName",
        "NameOfIncomeSource",
        "NameOfSource",
    ),
    "description": (
        "DescriptionAsString",
        "Description",
        "NatureOfInterestAsString",
        "BusinessActivity",
        "BusinessActivityAsString",
    ),
    "location_city": ("City", "Address.City"),
    "date_acquired": ("DateAcquired",),
    "date_disposed": ("DateDisposed",),
    "fair_market_value_code": ("FairMarketValue", "FairMarketValueScheduleA2"),
    "fair_market_value_range": ("FairMarketValueAsString",),
    "amount_usd": ("Amount", "Gifts[].Amount"),
}
_TYPED_FIELDS = {
    "date_acquired": wall_time,
    "date_disposed": wall_time,
    "fair_market_value_code": whole_number,
}
_FILER_COLUMNS = ("filer_name", "year", "is_superseded")


def with_content_fields(
    items: DataFrame,
    fields: Sequence[str] = tuple(FIELD_PATHS),
    keep_invalid: bool = False,
) -> DataFrame:
    """Replace ``content`` with the given fields for any schedule. Invalid JSON yields nulls.

    With ``keep_invalid``, content that is not a valid JSON object is kept in ``invalid_content``.
    """
    paths = [path for name in fields for path in FIELD_PATHS[name]]
    document = col("document")

    def extract_field(name: str) -> Column:
        if name == "amount_usd":
            return sum_json_amounts(document["Amount"], document["Gifts"]["Amount"])
        return coalesce_json_fields(
            document, FIELD_PATHS[name], _TYPED_FIELDS.get(name)
        )

    columns = {name: extract_field(name) for name in fields}
    if keep_invalid:
        columns["invalid_content"] = when(isnull(document), col("content"))
    parsed = extract_json_fields(items, "content", paths, "document")
    return parsed.withColumns(columns).drop("content", "document")


def explode_gifts(items: DataFrame) -> DataFrame:
    """Explode staged items into one row per gift, numbered by its 1-based array position."""
    paths = ["NameOfSource", "Gifts[].Amount", "Gifts[].Description"]
    return (
        extract_json_fields(items, "content", paths, "document")
        .select("*", posexplode("document.Gifts").alias("place", "gift"))
        .filter("gift IS NOT NULL")
        .select(
            "transaction_id",
            (col("place") + 1).alias("gift_no"),
            *_FILER_COLUMNS,
            col("document.NameOfSource").alias("source_name"),
            col("gift.Description").alias("description"),
            number("gift.Amount").alias("amount_usd"),
        )
    )


def extract_loan_details(items: DataFrame) -> DataFrame:
    """Extract loan details from the staged income items."""
    loan_fields = ("NameOfLender", "InterestRate", "TermMonths", "HighestBalance")
    income_items = items.filter("schedule_code = 'ScheduleC'")
    return (
        extract_json_fields(
            income_items,
            "content",
            [f"Loan.{field}" for field in loan_fields],
            "document",
        )
        .filter("document.Loan IS NOT NULL")
        .select(
            "transaction_id",
            *_FILER_COLUMNS,
            col("document.Loan.NameOfLender").alias("lender"),
            number("document.Loan.InterestRate").alias("interest_rate"),
            whole_number("document.Loan.TermMonths").alias("term_months"),
            whole_number("document.Loan.HighestBalance").alias("balance_code"),
        )
    )
