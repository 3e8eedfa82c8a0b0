"""Rank filings by anomaly score relative to those of comparable officials.

Amounts and counts are heavy-tailed, so they are compared on a log scale. Peer statistics are
leave-one-out, so an outlier cannot mask itself by inflating the mean and variance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    when,
)

from civicpress.functions.keys import name_key_or_null
from civicpress.learning.filer_identities import (
    STATEMENT_KEY,
    resolve_identities,
    with_official_id,
)
from civicpress.operators.filters import drop_nulls
from civicpress.operators.joins import skew_join
from civicpress.operators.ordering import with_row_number
from civicpress.plans.disclosures.content import with_content_fields
from civicpress.storage import checkpointed

# Most filings report no money, so amounts are compared only with other positive amounts.
AMOUNT_COLUMNS = ("gift_usd", "travel_usd")
SIGNALS = (*AMOUNT_COLUMNS, "holdings", "amendments")
# Weight of the year-level prior, as a pseudo-count of peers. It dominates for small peer groups.
YEAR_WEIGHT = 2
# Standard deviation floor, in log units, to avoid false positives among near-identical peers.
MIN_STDDEV = 0.25
# Flag a filing when its z-score, combined across all signals, reaches this value.
ANOMALY_THRESHOLD = 3.0


def compute_filing_signals(typed_items: DataFrame) -> DataFrame:
    """Aggregate typed items into one row per current filing, with its ``SIGNALS``.

    An official's filings for a department and year are versions of one statement. Superseded
    versions are dropped but count as ``amendments`` of the latest version, which is always kept.
    Items are deduplicated before aggregation.
    """
    detail_cols = [
        "transaction_id",
        "schedule_code",
        "amount_usd",
        "filing_date",
        "is_superseded",
    ]
    items = with_content_fields(
        drop_nulls(typed_items, ["year", "filing_id"]), ["amount_usd"]
    )
    items = items.select(*STATEMENT_KEY, "filing_id", *detail_cols)

    def sum_schedule_amounts(schedule: str) -> Column:
        amount = when(col("schedule_code") == schedule, col("amount_usd"))
        return F.round(coalesce(F.sum(amount), lit(0.0)), 2)

    filings = checkpointed(
        with_official_id(items.distinct(), resolve_identities(typed_items))
        .groupBy("official_id", "year", "filing_id")
        .agg(
            F.min(name_key_or_null("filer_name")).alias("filer_key"),
            F.min("department").alias("department"),
            F.min("position").alias("position"),
            sum_schedule_amounts("ScheduleD").alias("gift_usd"),
            sum_schedule_amounts("ScheduleE").alias("travel_usd"),
            expr(
                "count_if(schedule_code IN ('ScheduleA1', 'ScheduleA2', 'ScheduleB')) holdings"
            ),
            expr("every(is_superseded IS NOT TRUE) AS in_force"),
            F.max("filing_date").alias("filing_date"),
        )
        .withColumn("office", coalesce(name_key_or_null("department"), lit("")))
    )
    statement_keys = ["official_id", "year", "office"]
    version_summary = filings.groupBy(*statement_keys).agg(
        expr("max((in_force, filing_date, filing_id)).filing_id AS newest"),
        expr("least(count_if(NOT in_force), count(*) - 1) AS replaced"),
    )
    return (
        skew_join(filings, version_summary, statement_keys)
        .filter("in_force OR filing_id = newest")
        .withColumn("amendments", expr("if(filing_id = newest, replaced, 0)"))
        .drop("in_force", "office", "newest", "replaced")
    )


def rank_filings(filings: DataFrame) -> DataFrame:
    """Score and rank ``compute_filing_signals`` output. Only values above the peer mean count.

    ``peers`` is the number of other filings with the same position and year.
    """
    filings = checkpointed(
        filings.withColumn("role", coalesce(name_key_or_null("position"), lit("")))
    )
    moments = struct(
        F.count("*").alias("filings"),
        *[
            coalesce(F.sum(_log_transform(name) ** power), lit(0.0)).alias(
                f"{name}_{power}"
            )
            for name in SIGNALS
            for power in range(3)
        ],
    )
    with_stats = filings
    for keys, name in ((["year", "role"], "in_role"), (["year"], "in_year")):
        with_stats = skew_join(
            with_stats, filings.groupBy(*keys).agg(moments.alias(name)), keys
        )

    z_scores = array(
        *[
            struct(_peer_z_score(name).alias("excess"), lit(name).alias("signal"))
            for name in SIGNALS
        ]
    )
    scored = with_stats.withColumn("excesses", z_scores).selectExpr(
        "filing_id",
        "official_id",
        "filer_key",
        "year",
        "department",
        "position",
        *SIGNALS,
        "in_role.filings - 1 AS peers",
        "round(sqrt(aggregate(excesses.excess, 0d, (total, z) -> total + z * z)), 4) AS score",
        "if(score > 0, array_max(excesses).signal, NULL) AS main_reason",
        f"score >= {ANOMALY_THRESHOLD} AS is_flagged",
    )
    order_by = [desc("score"), "filing_id", "official_id", "year"]
    return with_row_number(scored, [], order_by, "rank").select("rank", *scored.columns)


def _log_transform(signal: str) -> Column:
    value = col(signal)
    return when(value > 0, log1p(value)).otherwise(
        None if signal in AMOUNT_COLUMNS else 0.0
    )


def _others(stats_col: str, signal: str) -> tuple[Column, Column, Column]:
    """Return a group's count, sum and sum of squared deviations, excluding the current row."""
    row_value = _log_transform(signal)
    count, total, sum_squares = (
        col(f"{stats_col}.{signal}_{power}") - row_value**power for power in range(3)
    )
    return count, total, sum_squares - total**2 / greatest(count, lit(1))


def _peer_z_score(signal: str) -> Column:
    """Return a signal's z-score among filings with the same position and year, floored at zero.

    The position's mean and variance are shrunk towards the year's, more so for small peer groups.
    """
    role_count, *role_sums = _others("in_role", signal)
    year_count, *year_sums = _others("in_year", signal)
    mean, variance = (
        (role_sum + YEAR_WEIGHT * try_divide(year_sum, year_count))
        / (role_count + YEAR_WEIGHT)
        for role_sum, year_sum in zip(role_sums, year_sums)
    )
    stddev = sqrt(greatest(variance, lit(MIN_STDDEV**2)))
    return greatest((_log_transform(signal) - mean) / stddev, lit(0.0))
