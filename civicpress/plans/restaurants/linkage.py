"""Record linkage between the registry and inspections: match coverage and fuzzy matching.

``businesses`` holds staged rows, ``registry`` holds raw rows, and ``first_inspections`` holds the
first inspection of each site.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from civicpress.functions.keys import fingerprint
from civicpress.operators.aggregates import union_batches, get_min_row_per_key
from civicpress.operators.columns import try_cast_dates
from civicpress.operators.filters import (
    drop_blank,
    in_category,
    in_lookback,
    is_recent,
    drop_nulls,
    filter_active,
)
from civicpress.operators.graphs import with_connected_component
from civicpress.operators.joins import SITE_KEYS, skew_join, with_site_keys
from civicpress.operators.similarity import edit_distance_join
from civicpress.plans.restaurants.staging import (
    FOOD_BUSINESS_FILTER,
    NEIGHBORHOOD_COLUMN,
    stage_businesses,
    with_business_keys,
    with_coordinates,
)
from civicpress.session import run_concurrently
from civicpress.settings import Settings
from civicpress.storage import checkpointed


def _with_first_inspection(
    businesses: DataFrame, first_inspections: DataFrame
) -> DataFrame:
    return skew_join(
        with_business_keys(businesses), first_inspections, SITE_KEYS, "left"
    )


def build_filter_funnel(
    registry: DataFrame, first_inspections: DataFrame, settings: Settings
) -> DataFrame:
    """Count the registry rows published, and those dropped by each filter, per neighborhood.

    Only rows that pass the registry filters are joined to the inspections.
    """
    as_of = settings.run_date
    months = settings.business_lookback_months

    def fails(condition: Column) -> Column:
        return ~coalesce(condition, lit(False))

    typed = with_coordinates(
        try_cast_dates(registry, {"dba_start_date": "timestamp_ntz"})
    )
    pre_join_outcome = (
        when(isnotnull("location_end_date"), "closed")
        .when(fails(in_lookback("dba_start_date", as_of, months)), "outside_lookback")
        .when(fails(in_category(**FOOD_BUSINESS_FILTER)), "not_food")
        .when(isnull("lat") | isnull("lng"), "no_coordinates")
    )
    classified = typed.select(
        col(NEIGHBORHOOD_COLUMN).alias("neighborhood"),
        pre_join_outcome.alias("outcome"),
    )

    geocoded = drop_nulls(stage_businesses(registry, as_of, months), ["lat", "lng"])
    is_new = is_recent("first_inspected", as_of, settings.first_inspection_window_days)
    post_join_outcome = (
        when(isnull("first_inspected"), "not_inspected")
        .when(is_new, "published")
        .otherwise("inspected_earlier")
    )
    joined = _with_first_inspection(geocoded, first_inspections).select(
        "neighborhood", post_join_outcome
    )
    return (
        classified.filter("outcome IS NOT NULL")
        .union(joined)
        .groupBy("neighborhood", "outcome")
        .agg(count("*").alias("registry_rows"))
    )


def find_unmatched_sites(
    registry: DataFrame, first_inspections: DataFrame
) -> DataFrame:
    """Find inspected sites not in the registry, flagging whether name or address matches alone."""
    registry_keys = checkpointed(
        with_business_keys(registry).select(*SITE_KEYS).distinct()
    )
    unmatched = drop_nulls(first_inspections, ["addr_key"]).join(
        registry_keys, list(SITE_KEYS), "left_anti"
    )
    for key, flag in (("name_key", "name_known"), ("addr_key", "address_known")):
        lookup = registry_keys.select(key).distinct().withColumn(flag, lit(True))
        unmatched = skew_join(unmatched, lookup, [key], "left").withColumn(
            flag, isnotnull(flag)
        )
    return unmatched.select(
        *SITE_KEYS, "first_inspected", "name_known", "address_known"
    )


def find_fuzzy_matches(
    businesses: DataFrame, first_inspections: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each uninspected site to the closest inspected name at its address by edit distance."""
    sites = drop_blank(with_business_keys(businesses), *SITE_KEYS).select(*SITE_KEYS)
    distinct_sites = checkpointed(
        union_batches(sites, drop_blank(first_inspections, *SITE_KEYS))
        .groupBy(*SITE_KEYS)
        .agg(F.min("first_inspected").alias("first_inspected"))
    )
    inspected = distinct_sites.filter("first_inspected IS NOT NULL").withColumnRenamed(
        "name_key", "inspection_name_key"
    )
    candidates = edit_distance_join(
        distinct_sites.filter("first_inspected IS NULL"),
        inspected,
        "name_key",
        "inspection_name_key",
        max_edits,
        on=["addr_key"],
    ).join(inspected, ["addr_key", "inspection_name_key"])
    order_by = ["edit_distance", "first_inspected", "inspection_name_key"]
    best_matches = get_min_row_per_key(candidates, SITE_KEYS, order_by)
    return best_matches.select(
        *SITE_KEYS, "inspection_name_key", "edit_distance", "first_inspected"
    )


def compute_opening_lags(
    businesses: DataFrame, first_inspections: DataFrame
) -> DataFrame:
    """Summarize the days from registration to first inspection per neighborhood.

    Percentiles are exact and computed from a histogram of lags, which the lookback window limits
    to a few hundred distinct values.
    """
    lag = datediff("first_inspected", "opened_date").alias("lag")
    histogram = (
        _with_first_inspection(businesses, first_inspections)
        .groupBy("neighborhood", lag)
        .count()
    )
    inspected_count = when(isnotnull("lag"), col("count")).otherwise(0)
    neighborhood_window = Window.partitionBy("neighborhood")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum(inspected_count).over(neighborhood_window.orderBy("lag")),
            "inspected": F.sum(inspected_count).over(neighborhood_window),
        }
    )
    return cumulative_counts.groupBy("neighborhood").agg(
        F.sum("count").alias("businesses"),
        F.max("inspected").alias("inspected"),
        expr("min(lag) FILTER (WHERE so_far * 100 >= inspected * 50) AS median_lag"),
        expr("min(lag) FILTER (WHERE so_far * 100 >= inspected * 90) AS p90_lag"),
        expr("try_divide(sum(lag * count), max(inspected)) AS mean_lag"),
    )


def count_chain_branches(
    registry: DataFrame, first_inspections: DataFrame, settings: Settings
) -> DataFrame:
    """Count total, inspected and new branches for business names active at multiple addresses."""
    active = filter_active(registry, "location_end_date")
    branches = drop_blank(_with_first_inspection(active, first_inspections), *SITE_KEYS)
    is_new = is_recent(
        "first_inspected", settings.run_date, settings.first_inspection_window_days
    )
    address = col("addr_key")
    is_inspected = isnotnull("first_inspected")
    chains = branches.groupBy("name_key").agg(
        count_distinct(address).alias("branches"),
        count_distinct(when(is_inspected, address)).alias("inspected_branches"),
        count_distinct(when(is_new, address)).alias("new_branches"),
        count_distinct(NEIGHBORHOOD_COLUMN).alias("neighborhoods"),
    )
    return chains.filter("branches >= 2")


def cluster_sites(
    registry: DataFrame, inspections: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Cluster the spelling variants of each site across both raw sources.

    Two variants are linked if their names are within ``max_edits`` at the same address, or their
    addresses are within ``max_edits`` with the same name and house number. Each cluster is a
    connected component, labeled with its minimum site key.
    """
    raw_sites = registry.select("dba_name", "full_business_address").union(
        inspections.select("dba", "street_address_clean")
    )
    keyed = drop_blank(with_site_keys(raw_sites, *raw_sites.columns), *SITE_KEYS)
    variants = checkpointed(keyed.select(*SITE_KEYS).distinct())
    with_house_number = variants.withColumn(
        "house", substring_index("addr_key", " ", 1)
    )

    def build_fuzzy_edges(key: str, blocking_keys: list[str]) -> DataFrame:
        candidates = with_house_number.withColumnRenamed(key, "other")
        pairs = edit_distance_join(
            with_house_number, candidates, key, "other", max_edits, blocking_keys
        )
        return (
            pairs.filter(f"{key} < other")
            .withColumn("a", fingerprint(*SITE_KEYS))
            .withColumn(key, col("other"))
            .select("a", fingerprint(*SITE_KEYS).alias("b"))
        )

    edges = run_concurrently(
        registry.sparkSession,
        partial(build_fuzzy_edges, "name_key", ["addr_key"]),
        partial(build_fuzzy_edges, "addr_key", ["name_key", "house"]),
    )
    members = with_connected_component(
        variants.withColumn("id", fingerprint(*SITE_KEYS)), "id", union_batches(*edges)
    )
    clusters = members.groupBy("component").agg(
        F.min(struct(*SITE_KEYS)).alias("least"), count("*").alias("cluster_size")
    )
    return skew_join(members, clusters, ["component"]).selectExpr(
        *SITE_KEYS,
        "least.name_key AS cluster_name",
        "least.addr_key AS cluster_address",
        "cluster_size",
    )
