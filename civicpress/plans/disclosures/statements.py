"""Aggregate, rank and compare officials' statements. ``holdings_df`` contains current holdings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    rint,
    try_add,
    when,
)

from civicpress.functions.keys import fingerprint, name_key
from civicpress.operators.filters import drop_blank, drop_nulls, filter_active
from civicpress.operators.joins import skew_join
from civicpress.operators.ordering import top_n_per_group, with_rank, with_row_number
from civicpress.plans.disclosures.mart import (
    GIFT_AND_TRAVEL_SCHEDULES,
    INVESTMENT_SCHEDULES,
    PRIVATE_INTEREST_SCHEDULES,
    filter_by_schedules,
)
from civicpress.storage import checkpointed

_DEPARTMENT_YEAR_KEYS = ["department", "year"]
_STATEMENT_KEYS = ["filer_key", "year"]
_SCHEDULE_BY_COUNT_COLUMN = {
    "stocks": "ScheduleA1",
    "businesses": "ScheduleA2",
    "properties": "ScheduleB",
    "incomes": "ScheduleC",
    "gifts": "ScheduleD",
    "trips": "ScheduleE",
}


def aggregate_gifts(holdings_df: DataFrame) -> DataFrame:
    """Sum gifts and travel payments by source and rank sources within each department and year.

    Amounts are summed in whole cents so that equal totals tie regardless of summation order.
    """
    group_keys = [*_DEPARTMENT_YEAR_KEYS, "entity_key"]
    amount_cents = rint(F.round("amount_usd", 2) * 100)
    totals_df = (
        drop_nulls(
            filter_by_schedules(holdings_df, GIFT_AND_TRAVEL_SCHEDULES), group_keys
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("items"),
            count_distinct("filer_key").alias("recipients"),
            (F.sum(amount_cents) / 100).alias("total_usd"),
        )
    )
    return with_rank(
        totals_df, _DEPARTMENT_YEAR_KEYS, "total_usd", "source_rank"
    ).selectExpr(*totals_df.columns, "int(source_rank) AS source_rank")


def get_top_investments(holdings_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` companies held by the most officials in each department and year."""
    investment_keys = [*_DEPARTMENT_YEAR_KEYS, "entity_key", "filer_key"]
    investments_df = drop_nulls(
        filter_by_schedules(holdings_df, INVESTMENT_SCHEDULES), investment_keys
    ).select(*investment_keys)
    investments_df = checkpointed(investments_df.distinct())
    holder_counts_df = investments_df.groupBy(*_DEPARTMENT_YEAR_KEYS, "entity_key").agg(
        count("*").alias("holders")
    )
    top_df = top_n_per_group(
        holder_counts_df,
        _DEPARTMENT_YEAR_KEYS,
        [desc("holders"), "entity_key"],
        top_n,
        "place",
    )
    investor_counts_df = investments_df.groupBy(*_DEPARTMENT_YEAR_KEYS).agg(
        count_distinct("filer_key").alias("filers")
    )
    return top_df.join(investor_counts_df, _DEPARTMENT_YEAR_KEYS).selectExpr(
        *_DEPARTMENT_YEAR_KEYS,
        "place",
        "entity_key",
        "holders",
        "holders / filers AS holder_share",
    )


def summarize_filer_years(holdings_df: DataFrame) -> DataFrame:
    """Summarize each annual statement in one row, with current and prior-year amounts received."""
    schedule = coalesce("schedule_code", lit(""))
    statements_df = (
        drop_nulls(holdings_df, _STATEMENT_KEYS)
        .groupBy(*_STATEMENT_KEYS)
        .agg(
            *[
                count_if(schedule == code).alias(name)
                for name, code in _SCHEDULE_BY_COUNT_COLUMN.items()
            ],
            count_if(~schedule.isin(*_SCHEDULE_BY_COUNT_COLUMN.values())).alias(
                "other_items"
            ),
            count_distinct("entity_key").alias("entities"),
            F.sum("amount_usd").alias("amount_usd"),
        )
    )
    prior_year_window = (
        Window.partitionBy("filer_key").orderBy("year").rangeBetween(-1, -1)
    )
    return statements_df.withColumn(
        "previous_amount_usd", F.max("amount_usd").over(prior_year_window)
    )


def compute_year_over_year_changes(holdings_df: DataFrame) -> DataFrame:
    """Find investments a filer acquired, dropped or revalued between consecutive years."""
    investment_entity = when(
        col("schedule_code").isin(*INVESTMENT_SCHEDULES), col("entity_key")
    )
    annual_holdings_df = checkpointed(
        drop_nulls(holdings_df, _STATEMENT_KEYS)
        .groupBy(*_STATEMENT_KEYS, investment_entity.alias("entity_key"))
        .agg(F.max("fair_market_value_code").alias("code"))
    )
    # Emit each row as its own year's new value (age 0) and the next year's old value (age 1).
    exploded_df = annual_holdings_df.selectExpr(
        "*", "explode(array(0, 1)) AS age"
    ).withColumn("year", try_add("year", "age"))
    year_coverage_df = exploded_df.groupBy(*_STATEMENT_KEYS).agg(
        expr("min(age) < max(age) AS has_both")
    )
    change_type = (
        when(F.max("age") == 0, "acquired")
        .when(F.min("age") == 1, "dropped")
        .when(col("new_code") > col("old_code"), "raised")
        .when(col("new_code") < col("old_code"), "lowered")
    )
    changes_df = (
        exploded_df.filter("entity_key IS NOT NULL")
        .groupBy(*_STATEMENT_KEYS, "entity_key")
        .agg(
            expr("max(code) FILTER (WHERE age = 1) AS old_code"),
            expr("max(code) FILTER (WHERE age = 0) AS new_code"),
            change_type.alias("change"),
        )
        .filter("change IS NOT NULL")
        .select(*_STATEMENT_KEYS, "entity_key", "change", "old_code", "new_code")
    )
    return skew_join(
        changes_df, year_coverage_df.filter("has_both"), _STATEMENT_KEYS, "left_semi"
    )


def diff_amendments(parsed_items_df: DataFrame) -> DataFrame:
    """Count each amendment's added, removed and unchanged items relative to the previous filing.

    Amendments restate items under new IDs, so items are compared by schedule and content.
    """
    filing_keys = [*_STATEMENT_KEYS, "filing_id"]
    valid_df = drop_nulls(
        drop_blank(parsed_items_df, "filer_name"), ["year", "filing_id", "filing_date"]
    )
    filing_items_df = checkpointed(
        valid_df.withColumn("filer_key", name_key("filer_name"))
        .groupBy(*filing_keys, fingerprint("schedule_code", "content").alias("item"))
        .agg(F.min("filing_date").alias("filing_date"))
    )
    filings_df = filing_items_df.groupBy(*filing_keys).agg(
        F.min("filing_date").alias("filed_at"), count("*").alias("items")
    )
    filings_df = with_row_number(
        filings_df, _STATEMENT_KEYS, ["filed_at", "filing_id"], "turn"
    )
    previous_filings_df = filings_df.selectExpr(
        *_STATEMENT_KEYS,
        "turn + 1 AS turn",
        "filing_id AS previous_filing_id",
        "items AS items_before",
    )
    filing_pairs_df = checkpointed(
        filings_df.join(previous_filings_df, [*_STATEMENT_KEYS, "turn"])
    )
    previous_items_df = filing_items_df.withColumnRenamed(
        "filing_id", "previous_filing_id"
    )
    unchanged_counts_df = (
        filing_items_df.join(filing_pairs_df, filing_keys)
        .join(
            previous_items_df,
            [*_STATEMENT_KEYS, "previous_filing_id", "item"],
            "left_semi",
        )
        .groupBy(*filing_keys)
        .agg(count("*").alias("kept"))
    )
    return (
        filing_pairs_df.join(unchanged_counts_df, filing_keys, "left")
        .fillna(0, ["kept"])
        .selectExpr(
            *filing_keys,
            "filed_at",
            "previous_filing_id",
            "items - kept AS added",
            "items_before - kept AS removed",
            "kept",
        )
    )


def match_interests_to_registry(
    holdings_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Match business interests and income sources to active businesses by name and city.

    Both sides are pre-aggregated to avoid join fan-out for businesses with multiple locations.
    """
    join_keys = ["entity_key", "city_key"]
    private_holdings_df = drop_nulls(
        filter_by_schedules(holdings_df, PRIVATE_INTEREST_SCHEDULES), ["filer_key"]
    )
    interests_df = (
        drop_blank(private_holdings_df, "location_city")
        .groupBy("filer_key", "entity_key", name_key("location_city").alias("city_key"))
        .agg(
            count_distinct("transaction_id").alias("items"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    active_businesses_df = (
        drop_nulls(filter_active(registry_df, "location_end_date"), ["uniqueid"])
        .groupBy(
            name_key("dba_name").alias("entity_key"), name_key("city").alias("city_key")
        )
        .agg(count_distinct("uniqueid").alias("locations"))
    )
    return skew_join(interests_df, active_businesses_df, join_keys).select(
        "filer_key", *join_keys, "locations", "items", "first_year", "last_year"
    )
