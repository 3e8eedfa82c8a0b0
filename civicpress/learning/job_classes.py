"""Predict a posting's job class from its title.

The model is a decision list (Yarowsky, 1994): each title phrase predicts the most common class
among other postings with that phrase, and the phrase with the best smoothed vote ratio is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    desc,
    explode,
    expr,
    lit,
    nullif,
    regexp_extract_all,
)

from civicpress.functions.text import words
from civicpress.learning.votes import accuracy, predict_leave_one_out, tally_votes
from civicpress.operators.joins import skew_join
from civicpress.operators.ordering import top_n_per_group
from civicpress.sinks.snapshots import materialize
from civicpress.storage import checkpointed
from civicpress.workspace import Workspace

NAME = "job_class_from_title"


def _phrases(title_col: str) -> Column:
    """Return a title's unigrams, bigrams and full text, plus an empty phrase as a fallback."""
    normalized = array_join(words(title_col), " ")
    bigrams = regexp_extract_all(normalized, lit(r"(?<![^ ])(?=([^ ]+ [^ ]+))"))
    return array_distinct(concat(words(title_col), bigrams, array(normalized, lit(""))))


def predict_job_classes(postings: DataFrame, workspace: Workspace) -> DataFrame:
    """Predict the class of every staged posting, saving the model and its accuracy."""
    latest_first = [desc("fetched_at"), "title", "class_code"]
    latest = top_n_per_group(
        postings.filter("id <> ''"), ["board_id", "id"], latest_first, 1, "place"
    )
    latest = checkpointed(latest.select("board_id", "id", "title", "class_code"))

    # Postings with the same title and class get the same prediction, so score each group once.
    group_keys = ["title", "class_code"]
    label = nullif("class_code", lit("")).alias("label")
    title_counts = latest.groupBy(*group_keys).count()
    features = title_counts.select("*", label, explode(_phrases("title")).alias("clue"))
    votes = features.filter("label IS NOT NULL").withColumnRenamed("count", "votes")
    model = materialize(tally_votes(votes), workspace.model_table(NAME))
    best_class_sql = "min((clue = '', (rival_votes + 1) / (votes + 1), winner)).winner AS predicted_class"
    predictions = (
        predict_leave_one_out(features, model)
        .groupBy(*group_keys)
        .agg(expr(best_class_sql))
    )

    result = materialize(
        skew_join(latest, predictions, group_keys, "left").select(
            *latest.columns, "predicted_class"
        ),
        workspace.table("job_class_predictions"),
    )
    workspace.report(NAME).replace(accuracy(result, "class_code", "predicted_class"))
    return result
