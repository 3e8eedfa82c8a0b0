"""Distance-based joins, counts and clustering, implemented as equi-joins on grid cells.

Points are compared pairwise only in sparse cells. A dense cell is represented by its bounding box,
which is subdivided only when its distance bounds are inconclusive.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)

from civicpress.functions.geo import (
    AXES,
    distance_metres,
    grid_cell,
    haversine_metres,
    lat_lng_to_cartesian,
    chord_to_arc_metres,
    surrounding_cells,
    vector_length,
)
from civicpress.operators.aggregates import union_batches
from civicpress.operators.columns import evaluate_once
from civicpress.operators.graphs import with_connected_component
from civicpress.operators.joins import skew_join
from civicpress.operators.quality import check_unique
from civicpress.session import run_concurrently
from civicpress.storage import checkpointed, checkpoint_with_count

# Point counts above which a cell is dense, for clustering and for nearby counts respectively.
CLUSTER_DENSE_CELL_THRESHOLD = 32
NEARBY_DENSE_CELL_THRESHOLD = 256
# Just under 1/sqrt(3), so a cube's diagonal stays slightly below the target distance.
_SIDE_PER_DIAGONAL = 0.577
# Subdivisions per axis for a box whose distance bounds are inconclusive.
_BOX_SPLITS = 4
# Distances that differ by less than this are beyond the precision of coordinates.
_PRECISION_METRES = 1e-7


def distance_join(
    left: DataFrame, right: DataFrame, left_point: str, right_point: str, metres: float
) -> DataFrame:
    """Join rows whose 3D points are at most ``metres`` apart, adding the distance as ``metres``.

    Grid cells are twice that wide, so each left row is replicated to the eight cells that can hold
    its matches. Pass the smaller table as ``left``. The two tables must not share a column name.
    """
    cell_size = 2.0 * metres
    exploded_left = left.withColumn(
        "_corner", grid_cell(left_point, cell_size, -0.5)
    ).withColumn("_cube", explode(surrounding_cells("_corner")))
    pairs = exploded_left.withColumn("_cube", xxhash64("_cube")).join(
        right.withColumn("_cube", xxhash64(grid_cell(right_point, cell_size))).hint(
            "merge"
        ),
        "_cube",
    )
    return (
        pairs.drop("_corner", "_cube")
        .withColumn("metres", distance_metres(left_point, right_point))
        .filter(col("metres") <= metres)
    )


def _split_by_cell_density(
    places: DataFrame, metres: float, crowd_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Add ``point`` and ``cell``; return sparse-cell rows, dense-cell rows and dense cell count."""
    points = evaluate_once(places, point=lat_lng_to_cartesian())
    cell = grid_cell("point", metres * _SIDE_PER_DIAGONAL).cast("string")
    points = checkpointed(points.withColumn("cell", cell))
    dense_cells, dense_cell_count = checkpoint_with_count(
        points.groupBy("cell").count().filter(col("count") > crowd_size)
    )
    if not dense_cell_count:
        return points, points.filter("false"), 0
    sparse, dense = (
        points.join(dense_cells, "cell", how).select(*points.columns)
        for how in ("anti", "semi")
    )
    return sparse, dense, dense_cell_count


def _box_keys(metres: float, level: int) -> list[Column]:
    """Return a point's ``parent`` and ``box`` grid keys at the given subdivision level."""
    box_size = metres * _SIDE_PER_DIAGONAL / _BOX_SPLITS**level
    return [
        grid_cell("point", box_size * _BOX_SPLITS).alias("parent"),
        grid_cell("point", box_size).alias("box"),
    ]


def _bounding_box() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        struct(*[agg_func(f"point.{axis}").alias(axis) for axis in AXES]).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]


def _min_box_distance_metres(
    low: str, high: str, other_low: str, other_high: str
) -> Column:
    """Return the minimum distance between two boxes."""
    gaps = [
        expr(
            f"greatest(0d, {low}.{axis} - {other_high}.{axis}, {other_low}.{axis} - {high}.{axis})"
        )
        for axis in AXES
    ]
    return chord_to_arc_metres(vector_length(*gaps))


def _max_box_distance_metres(point: str, low: str, high: str) -> Column:
    """Return the distance from a point to the farthest corner of a box."""
    spans = [
        expr(f"greatest({point}.{axis} - {low}.{axis}, {high}.{axis} - {point}.{axis})")
        for axis in AXES
    ]
    return chord_to_arc_metres(vector_length(*spans))


def count_nearby(
    centres: DataFrame,
    places: DataFrame,
    name_col: str,
    metres: float,
    crowd_size: int = NEARBY_DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Count places within ``metres`` of each centre (``lat``, ``lng``) that has at least one.

    ``nearby`` counts the distinct values of ``name_col``. ``nearest`` has the ``metres`` and
    ``name`` of the closest place, with ties broken by the smallest name.

    Names with a single location are pre-aggregated per point or box. Names with multiple locations
    are tracked in ``rover`` until the final aggregation to avoid double counting.
    """
    centres = centres.selectExpr("lat AS centre_lat", "lng AS centre_lng").distinct()
    centres = centres.withColumn(
        "centre", lat_lng_to_cartesian("centre_lat", "centre_lng")
    )
    named_places = places.select(col(name_col).alias("name"), "lat", "lng").distinct()
    multi_location_names = check_unique(named_places, ["name"]).selectExpr(
        "name", "name AS rover"
    )
    locations = (
        skew_join(named_places, multi_location_names, ["name"], "left")
        .groupBy("lat", "lng", "rover")
        .agg(count_if(isnull("rover")).alias("names"), F.min("name").alias("name"))
    )
    sparse, dense, dense_cell_count = _split_by_cell_density(
        locations, metres, crowd_size
    )
    matches = distance_join(centres, sparse, "centre", "point", metres).select(
        "centre_lat",
        "centre_lng",
        "rover",
        "names",
        _nearest_struct("lat", "lng", "name"),
    )
    return (
        union_batches(
            matches,
            *(
                _find_nearby_in_dense_cells(centres, dense, metres)
                if dense_cell_count
                else []
            ),
        )
        .groupBy(col("centre_lat").alias("lat"), col("centre_lng").alias("lng"))
        .agg(
            (F.sum("names") + count_distinct("rover")).alias("nearby"),
            F.min("nearest").alias("nearest"),
        )
    )


def _nearest_struct(lat_col: str, lng_col: str, name_col: str) -> Column:
    metres = haversine_metres("centre_lat", "centre_lng", lat_col, lng_col)
    return struct(metres.alias("metres"), col(name_col).alias("name")).alias("nearest")


def _find_nearby_in_dense_cells(
    centres: DataFrame, locations: DataFrame, metres: float
) -> list[DataFrame]:
    """Return the partial ``count_nearby`` results for dense cells.

    A box entirely within a centre's radius is counted as a whole. It is subdivided only if it
    crosses the radius boundary or could contain the nearest place.
    """
    centre_keys = ["centre_lat", "centre_lng"]

    def build_boxes(level: int) -> DataFrame:
        sample = F.min(struct("name", "lat", "lng")).alias("sample")
        grouped = locations.groupBy(
            array("rover").alias("owner"), *_box_keys(metres, level)
        )
        return grouped.agg(F.sum("names").alias("names"), sample, *_bounding_box())

    pairs = distance_join(centres, build_boxes(0), "centre", "low", 2 * metres)
    pairs = pairs.withColumn("counted", lit(False))
    matches = []
    for level in count(1):
        pairs_with_bounds = pairs.select(
            *[*centre_keys, "centre", "owner", "box", "names", "counted"],
            _min_box_distance_metres("centre", "centre", "low", "high").alias("gap"),
            _max_box_distance_metres("centre", "low", "high").alias("reach"),
            (distance_metres("low", "high") > _PRECISION_METRES).alias("divisible"),
            _nearest_struct("sample.lat", "sample.lng", "sample.name"),
        ).withColumn("inside", expr(f"reach <= {metres} OR NOT divisible"))
        pairs, divisible_count = checkpoint_with_count(
            pairs_with_bounds.filter(col("gap") <= metres), col("divisible")
        )
        matches.append(
            pairs.filter("inside").selectExpr(
                *centre_keys,
                "owner[0] AS rover",
                "if(counted, 0, names) AS names",
                "nearest",
            )
        )
        if not divisible_count:
            return matches
        min_distances = pairs.groupBy(*centre_keys).agg(
            F.min("nearest.metres").alias("best")
        )
        pairs = (
            skew_join(pairs.filter("divisible"), min_distances, centre_keys)
            .filter(f"NOT inside OR gap <= best + {_PRECISION_METRES}")
            .selectExpr(
                *centre_keys, "centre", "owner", "box AS parent", "inside AS counted"
            )
            .join(build_boxes(level), ["owner", "parent"])
        )


def run_dbscan(
    places: DataFrame,
    metres: float,
    min_points: int,
    crowd_size: int = CLUSTER_DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Run DBSCAN over the distinct ``lat`` and ``lng`` of ``places``.

    Adds ``role`` (core, border or noise) and ``label``, the smallest ``struct<lat, lng>`` among the
    cluster's core points. A border point takes the smallest label of its core neighbours.

    Cells are small enough that any two points in one are neighbours (Gan and Tao, "DBSCAN
    revisited", 2015). Clusters are therefore connected components of cells, and every point in a
    dense cell is core without any distance check. Only points in sparse cells are joined to their
    neighbours, which keeps the pair count linear in the number of points regardless of density.
    """
    points = places.select("lat", "lng").distinct()
    sparse, dense, dense_cell_count = _split_by_cell_density(
        points, metres, max(crowd_size, min_points)
    )
    candidates = sparse.union(dense).selectExpr(
        "(lat, lng, cell) AS other", "point AS other_point"
    )
    pairs = distance_join(sparse, candidates, "point", "other_point", metres)
    neighbours, dense_edges = run_concurrently(
        places.sparkSession,
        lambda: checkpointed(pairs.selectExpr("(lat, lng, cell) AS place", "other")),
        lambda: _find_dense_cell_edges(dense, metres) if dense_cell_count > 1 else [],
    )
    core = checkpointed(
        neighbours.groupBy("place")
        .count()
        .filter(col("count") >= min_points)
        .select("place")
        .union(dense.selectExpr("(lat, lng, cell)"))
    )
    core_edges = (
        neighbours.filter("place.cell <> other.cell")
        .join(core, "place", "left_semi")
        .join(core.withColumnRenamed("place", "other"), "other", "left_semi")
        .selectExpr("place.cell AS a", "other.cell AS b")
    )
    cells = core.groupBy("place.cell").agg(
        expr("min(struct(place.lat, place.lng)) AS least")
    )
    cells = with_connected_component(
        cells, "cell", union_batches(core_edges, *dense_edges).distinct()
    )
    labels = cells.groupBy("component").agg(F.min("least").alias("label"))
    cell_labels = skew_join(cells, labels, ["component"]).select("cell", "label")
    labelled = checkpointed(
        skew_join(core.select("place", "place.cell"), cell_labels, ["cell"])
    )

    core_neighbours = neighbours.join(
        labelled.withColumnRenamed("place", "other"), "other"
    )
    return (
        union_batches(
            labelled.selectExpr("place.lat", "place.lng", "label", "true AS is_core"),
            core_neighbours.select("place.lat", "place.lng", "label"),
            sparse.select("lat", "lng"),
        )
        .groupBy("lat", "lng")
        .agg(F.max("is_core").alias("is_core"), F.min("label").alias("label"))
        .selectExpr(
            "lat",
            "lng",
            "CASE WHEN is_core THEN 'core' WHEN label IS NULL THEN 'noise' ELSE 'border' END role",
            "label",
        )
    )


def _find_dense_cell_edges(points: DataFrame, metres: float) -> list[DataFrame]:
    """Return edges ``a``-``b`` between dense cells that have a pair of points within ``metres``.

    Two boxes are connected if their sample points are within range, and pruned if their bounds are
    too far apart. Only unresolved pairs are subdivided and checked again; pairs of single-point
    boxes always resolve.
    """

    def build_boxes(level: int, prefix: str) -> DataFrame:
        boxes = points.groupBy("cell", *_box_keys(metres, level)).agg(
            F.min("point").alias("sample"), *_bounding_box()
        )
        return boxes.toDF(
            prefix, *[f"{prefix}_{column}" for column in boxes.columns[1:]]
        )

    pairs = distance_join(
        build_boxes(0, "a"), build_boxes(0, "b"), "a_sample", "b_sample", 3 * metres
    )
    pairs = pairs.filter("a < b")
    in_range = _min_box_distance_metres("a_low", "a_high", "b_low", "b_high") <= metres
    is_linked = (distance_metres("a_sample", "b_sample") <= metres).alias("linked")
    edges = []
    for level in count(1):
        pairs, unlinked_count = checkpoint_with_count(
            pairs.filter(in_range).select("a", "b", "a_box", "b_box", is_linked),
            ~col("linked"),
        )
        edges.append(pairs.filter("linked").select("a", "b").distinct())
        unresolved = pairs.filter("NOT linked").join(edges[-1], ["a", "b"], "left_anti")
        if not unlinked_count or unresolved.isEmpty():
            return edges
        pairs = (
            unresolved.selectExpr("a_box AS a_parent", "b_box AS b_parent")
            .join(build_boxes(level, "a"), "a_parent")
            .join(build_boxes(level, "b"), "b_parent")
        )
