"""Approximate aggregates over current holdings, using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from civicpress.operators.aggregates import SKETCH_BITS, rollup_with_totals
from civicpress.operators.filters import drop_nulls

_GROUP_KEYS = ["year", "schedule_code"]
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# With this many counters, the error in a name's count is below 0.05% of the row count.
NAME_COUNTERS = 10_000


def build_name_sketches(holdings: DataFrame) -> DataFrame:
    """Count items and build HyperLogLog sketches of filers and entities per year and schedule."""
    return (
        drop_nulls(holdings, _GROUP_KEYS)
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("items"),
            hll_sketch_agg("filer_key", SKETCH_BITS).alias("filers"),
            hll_sketch_agg("entity_key", SKETCH_BITS).alias("entities"),
        )
    )


def estimate_distinct_names(sketches: DataFrame) -> DataFrame:
    """Estimate distinct filer and entity counts per year and schedule, per year, and overall."""
    return rollup_with_totals(
        sketches,
        [_GROUP_KEYS, ["year"]],
        coalesce(F.sum("items"), lit(0)).alias("items"),
        hll_sketch_estimate(hll_union_agg("filers")).alias("approx_filers"),
        hll_sketch_estimate(hll_union_agg("entities")).alias("approx_entities"),
    ).drop("rows", "grouping_id")


def estimate_amount_quantiles(holdings: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per year and schedule."""
    percentiles = percentile_approx("amount_usd", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        drop_nulls(holdings, [*_GROUP_KEYS, "amount_usd"])
        .groupBy(*_GROUP_KEYS)
        .agg(count("*").alias("items"), percentiles.alias("found"))
        .selectExpr(
            *_GROUP_KEYS,
            "items",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )


def estimate_frequent_names(
    holdings: DataFrame, min_support: float = 0.0045
) -> DataFrame:
    """Return filers and entities whose estimated relative frequency is at least ``min_support``."""
    names = holdings.selectExpr("filer_key AS filer", "entity_key AS entity").unpivot(
        [], ["filer", "entity"], "name_kind", "name"
    )
    top_k_expr = f"approx_top_k(name, {min(int(2 / min_support), NAME_COUNTERS)}, {NAME_COUNTERS}) AS top"
    return (
        names.filter("name IS NOT NULL")
        .groupBy("name_kind")
        .agg(expr(top_k_expr), count("*").alias("total_items"))
        .selectExpr(
            "name_kind", "inline(top) AS (name_key, approx_items)", "total_items"
        )
        .filter(col("approx_items") >= col("total_items") * min_support)
    )
