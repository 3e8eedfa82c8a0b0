"""Coordinates, distances, map tiles and grid cells.

Distance searches use Cartesian points, ``struct<x, y, z>`` in metres from the Earth's centre.
Unlike a latitude/longitude grid, a 3D grid has no discontinuity at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    coalesce,
    col,
    cos,
    expr,
    floor,
    get,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    tan,
)

from civicpress.functions import ColumnOrName
from civicpress.functions.casts import number

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def point_to_lat_lng(point: str) -> dict[str, Column]:
    """Extract ``lng`` and ``lat`` from a GeoJSON point. Each is null if missing or unparseable."""
    coordinates = f"{point}.coordinates"
    return {"lng": number(get(coordinates, 0)), "lat": number(get(coordinates, 1))}


def has_valid_coordinates(
    lat: ColumnOrName = "lat", lng: ColumnOrName = "lng"
) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    return coalesce((F.abs(lat) <= 90) & (F.abs(lng) <= 180), lit(False))


def lat_lng_to_cartesian(
    lat: ColumnOrName = "lat", lng: ColumnOrName = "lng"
) -> Column:
    """Convert coordinates in degrees to an Earth-centred Cartesian point."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    xy_radius = cos(lat_rad) * EARTH_RADIUS_METRES
    return struct(
        (xy_radius * cos(lng_rad)).alias("x"),
        (xy_radius * sin(lng_rad)).alias("y"),
        (sin(lat_rad) * EARTH_RADIUS_METRES).alias("z"),
    )


def vector_length(x: Column, y: Column, z: Column) -> Column:
    return sqrt(x * x + y * y + z * z)


def chord_to_arc_metres(chord_length: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    diameter = 2 * EARTH_RADIUS_METRES
    return asin(least(chord_length / diameter, lit(1.0))) * diameter


def distance_metres(a: str, b: str) -> Column:
    """Return the great-circle distance between two Cartesian point columns."""
    offsets = [col(f"{a}.{axis}") - col(f"{b}.{axis}") for axis in AXES]
    return chord_to_arc_metres(vector_length(*offsets))


def haversine_metres(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute great-circle distance directly from degrees, preserving precision at short range."""
    lat_term = sin(radians(col(lat_a) - col(lat_b)) / 2)
    lng_term = sin(radians(col(lng_a) - col(lng_b)) / 2)
    cos_product = cos(radians(lat_a)) * cos(radians(lat_b))
    return chord_to_arc_metres(
        sqrt(lat_term * lat_term + lng_term * lng_term * cos_product)
        * 2
        * EARTH_RADIUS_METRES
    )


def grid_cell(point: str, cell_size: float | Column, shift: float = 0.0) -> Column:
    """Return the point's cell in a ``cell_size``-metre grid, after shifting by ``shift`` cells."""
    return struct(
        *[
            floor(col(f"{point}.{axis}") / cell_size + shift).alias(axis)
            for axis in AXES
        ]
    )


def surrounding_cells(cell: str) -> Column:
    """Return the 2x2x2 block of grid cells with ``cell`` as its minimum corner."""
    offsets = (0, 1)
    cells = ", ".join(
        f"struct({cell}.x + {x} AS x, {cell}.y + {y} AS y, {cell}.z + {z} AS z)"
        for x in offsets
        for y in offsets
        for z in offsets
    )
    return expr(f"array({cells})")


def map_tile(lat: Column, lng: Column, zoom: int) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` of the Web Mercator tile containing the coordinates."""
    tiles_per_axis = 2**zoom
    northing = asinh(tan(radians(lat))) / math.pi
    return {
        "tile_x": floor(tiles_per_axis * (lng + 180) / 360).cast("int"),
        "tile_y": floor(tiles_per_axis * (1 - northing) / 2).cast("int"),
    }
