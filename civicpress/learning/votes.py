"""Predict a label by plurality vote among rows that share a feature, such as a word or grid cell.

The model is a table with one row per feature (``clue``), so it handles more classes than a Spark ML
model can. A labelled row's own vote is subtracted, so every prediction is leave-one-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct

from civicpress.operators.joins import skew_join
from civicpress.operators.ordering import top_n_per_group


def tally_votes(votes: DataFrame) -> DataFrame:
    """Sum ``votes`` by ``clue`` and ``label``, and collect each clue's top labels as ``leaders``.

    The top three are kept, best first, so the top two are still known after subtracting one vote.
    Counts are negated in ``standing``, so an ascending sort ranks by votes and breaks ties by label.
    """
    vote_counts = votes.groupBy("clue", "label").agg(
        (-F.sum("votes")).alias("standing")
    )
    return (
        top_n_per_group(vote_counts, ["clue"], ["standing", "label"], 3, "place")
        .groupBy("clue")
        .agg(sort_array(collect_list(struct("standing", "label"))).alias("leaders"))
    )


def predict_leave_one_out(features: DataFrame, tallies: DataFrame) -> DataFrame:
    """Predict each row's ``label`` from the votes of other rows with the same ``clue``.

    Adds ``winner``, its ``votes`` and the runner-up's ``rival_votes``. Rows whose ``clue`` has no
    other votes are dropped.
    """
    leave_one_out_sql = """sort_array(transform(leaders, leader -> struct(
        leader.standing + int(leader.label <=> label) AS standing, leader.label AS label)))"""
    return (
        skew_join(features, tallies, ["clue"])
        .withColumn("leaders", expr(leave_one_out_sql))
        .selectExpr(
            "* EXCEPT (leaders)",
            "leaders[0].label AS winner",
            "-leaders[0].standing AS votes",
            "coalesce(-get(leaders, 1).standing, 0) AS rival_votes",
        )
        .filter("votes > 0")
    )


def accuracy(predictions: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Return one row with the number of labelled rows and their exact-match accuracy."""
    return predictions.filter(col(label_col) != "").selectExpr(
        "count(*) AS labelled_rows",
        f"avg(int({label_col} <=> {prediction_col})) AS accuracy",
    )
