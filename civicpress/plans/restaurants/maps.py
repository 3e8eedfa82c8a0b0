"""Geocoding and spatial aggregation of businesses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, length, lit, substr

from civicpress.functions.geo import has_valid_coordinates, map_tile
from civicpress.functions.text import regexp_extract_or_null
from civicpress.operators.columns import evaluate_once, with_address_key, with_name_key
from civicpress.operators.filters import drop_blank, drop_nulls
from civicpress.operators.joins import skew_join
from civicpress.operators.ordering import with_nearest_non_null
from civicpress.operators.spatial import count_nearby, run_dbscan
from civicpress.plans.restaurants.staging import with_coordinates

ZOOM_LEVELS = (6, 10, 13, 16)


def geocode_from_neighbors(registry: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates from the nearest house number on the same street."""
    keyed = with_address_key(drop_blank(registry, "city"), "full_business_address")
    parsed = evaluate_once(
        keyed, house=regexp_extract_or_null("addr_key", r"(?s)\A(\d{1,9}) .")
    )
    houses = (
        with_coordinates(
            with_name_key(parsed.filter("house IS NOT NULL"), "city", "city_key")
        )
        .withColumns(
            {
                "number": col("house").cast("int"),
                "street": substr("addr_key", length("house") + 2),
                "located": has_valid_coordinates(),
            }
        )
        .groupBy("city_key", "street", "number")
        .agg(
            expr("min((number, lat, lng)) FILTER (WHERE located) AS donor"),
            # Address keys within a group differ only by leading zeros in the house number.
            expr("collect_set(addr_key) FILTER (WHERE NOT located) AS unlocated"),
        )
    )
    return (
        with_nearest_non_null(houses, ["city_key", "street"], "number", "donor")
        .selectExpr(
            "city_key",
            "number",
            "explode(unlocated) AS addr_key",
            "if(below IS NULL OR above.number - number < number - below.number, above, below) best",
        )
        .selectExpr(
            "city_key",
            "addr_key",
            "best.lat",
            "best.lng",
            "abs(best.number - number) number_gap",
        )
    )


def count_businesses_per_tile(
    businesses: DataFrame, zoom_levels: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Count businesses per web map tile, rolling up lower zoom levels from the highest."""
    max_zoom = max(zoom_levels)
    in_bounds = businesses.filter(
        "lat BETWEEN -85 AND 85 AND lng >= -180 AND lng < 180"
    )
    tiles = (
        in_bounds.withColumns(map_tile(col("lat"), col("lng"), max_zoom))
        .groupBy("tile_x", "tile_y")
        .agg(
            count("*").alias("rows"),
            F.sum("lat").alias("lat_sum"),
            F.sum("lng").alias("lng_sum"),
            F.max("opened_date").alias("opened_date"),
        )
    )
    return (
        tiles.withColumn("zoom", explode(lit(list(zoom_levels))))
        .groupBy(
            "zoom",
            expr(f"shiftright(tile_x, {max_zoom} - zoom) AS tile_x"),
            expr(f"shiftright(tile_y, {max_zoom} - zoom) AS tile_y"),
        )
        .agg(
            F.sum("rows").alias("businesses"),
            expr("sum(lat_sum) / sum(rows) AS center_lat"),
            expr("sum(lng_sum) / sum(rows) AS center_lng"),
            F.max("opened_date").alias("newest_opened"),
        )
    )


def count_businesses_near_schools(
    businesses: DataFrame, schools: DataFrame, radius_metres: float = 500
) -> DataFrame:
    """Count the businesses within ``radius_metres`` of each staged school and find the nearest."""
    valid_schools = drop_nulls(schools, ["school"]).filter(has_valid_coordinates())
    valid_schools = valid_schools.select("school", "lat", "lng").distinct()
    valid_businesses = drop_nulls(businesses, ["uniqueid"]).filter(
        has_valid_coordinates()
    )
    nearby = count_nearby(valid_schools, valid_businesses, "uniqueid", radius_metres)
    return skew_join(valid_schools, nearby, ["lat", "lng"], "left").selectExpr(
        "school",
        "lat",
        "lng",
        "coalesce(nearby, 0) AS nearby_businesses",
        "nearest.name AS nearest_id",
        "nearest.metres AS nearest_metres",
    )


def cluster_dining_districts(
    businesses: DataFrame, radius_metres: float = 100, min_points: int = 5
) -> DataFrame:
    """Cluster businesses with DBSCAN, labeling each cluster with its southernmost core point."""
    return run_dbscan(
        businesses.filter(has_valid_coordinates()), radius_metres, min_points
    ).selectExpr(
        "lat", "lng", "role", "label.lat AS district_lat", "label.lng AS district_lng"
    )
