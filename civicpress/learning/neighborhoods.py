"""Learn neighborhood extents from labelled points.

Each labelled point votes at the corners of its grid cell, at several grid resolutions. A point's
prediction comes from its nearest corner on the finest grid where that corner has votes from other
points. This approximates a nearest-neighbour vote at a cost independent of point density.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, min_by, when, xxhash64

from civicpress.functions.geo import (
    grid_cell,
    has_valid_coordinates,
    lat_lng_to_cartesian,
    surrounding_cells,
)
from civicpress.functions.text import is_blank
from civicpress.learning.votes import accuracy, predict_leave_one_out, tally_votes
from civicpress.plans.restaurants.staging import NEIGHBORHOOD_COLUMN, with_coordinates
from civicpress.sinks.snapshots import materialize
from civicpress.storage import checkpointed
from civicpress.workspace import Workspace

NAME = "neighborhood_extents"
# Cell sizes in metres. A query point's nearest corner covers all points within half a cell of it.
GRID_SIDES = (32, 128, 512, 2048)


def predict_neighborhoods(registry: DataFrame, workspace: Workspace) -> DataFrame:
    """Predict the neighborhood of every valid coordinate, saving the model and its accuracy."""
    reported_neighborhood = when(
        ~is_blank(NEIGHBORHOOD_COLUMN), col(NEIGHBORHOOD_COLUMN)
    )
    points = checkpointed(
        with_coordinates(registry)
        .filter(has_valid_coordinates())
        .groupBy("lat", "lng")
        .agg(F.min(reported_neighborhood).alias("label"))
        .withColumn("point", lat_lng_to_cartesian())
    )
    points_by_grid = points.withColumn("side", explode(lit(list(GRID_SIDES))))
    votes = (
        points_by_grid.filter("label IS NOT NULL")
        .groupBy("side", grid_cell("point", col("side")).alias("cell"), "label")
        .agg(count("*").alias("votes"))
        .withColumn("corner", explode(surrounding_cells("cell")))
        .withColumn("clue", xxhash64("side", "corner"))
    )
    model = materialize(tally_votes(votes), workspace.model_table(NAME))
    nearest_corner = grid_cell("point", col("side"), 0.5)
    grid_predictions = predict_leave_one_out(
        points_by_grid.withColumn("clue", xxhash64("side", nearest_corner)), model
    )
    finest_predictions = grid_predictions.groupBy("lat", "lng").agg(
        min_by("winner", "side").alias("winner")
    )

    result = materialize(
        points.join(finest_predictions, ["lat", "lng"], "left").selectExpr(
            "lat", "lng", "label AS neighborhood", "winner AS predicted_neighborhood"
        ),
        workspace.table("neighborhood_predictions"),
    )
    workspace.report(NAME).replace(
        accuracy(result, "neighborhood", "predicted_neighborhood")
    )
    return result
