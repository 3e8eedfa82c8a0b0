"""Classify food businesses by name and licence when they report no industry code."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    concat,
    concat_ws,
    lit,
    try_element_at,
    when,
)

from civicpress.functions.keys import name_key
from civicpress.functions.text import first_non_empty, is_blank, words
from civicpress.learning.cross_fitting import (
    CLASSIFICATION,
    classification_quality,
    cross_fitted_scores,
)
from civicpress.operators.filters import drop_blank
from civicpress.plans.restaurants.staging import FOOD_BUSINESS_FILTER
from civicpress.sinks.snapshots import materialize
from civicpress.workspace import Workspace

NAME = "food_business_classifier"


def with_terms(registry: DataFrame) -> DataFrame:
    """Add ``terms``: the name tokens, a trade term from the last token, and a licence term."""
    tokens = words("dba_name")
    trade = concat_ws(":", lit("trade"), try_element_at(tokens, lit(-1)))
    licence = concat(lit("licence:"), name_key(first_non_empty("lic_code_description")))
    return registry.withColumn("terms", array_union(tokens, array(trade, licence)))


def classify_businesses(registry: DataFrame, workspace: Workspace) -> DataFrame:
    """Score every named business, saving the model and its metrics on held-out names."""
    code_column = FOOD_BUSINESS_FILTER["code_column"]
    is_food = when(
        ~is_blank(code_column),
        col(code_column).startswith(FOOD_BUSINESS_FILTER["prefix"]),
    )
    features = with_terms(drop_blank(registry, "dba_name")).select(
        "uniqueid", "dba_name", "terms", is_food.cast("double").alias("label")
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms", outputCol="features", numFeatures=2**16, binary=True
            ),
            NaiveBayes(smoothing=3.0),
        ]
    )
    scored = cross_fitted_scores(
        features, name_key("dba_name"), pipeline, CLASSIFICATION, workspace.model(NAME)
    )
    result = materialize(
        scored.selectExpr(
            "uniqueid",
            "dba_name",
            "label = 1 AS is_food",
            "score AS food_score",
            "score >= 0.5 AS predicted_food",
        ),
        workspace.table("food_business_scores"),
    )
    workspace.report(NAME).replace(
        classification_quality(result, "is_food", "predicted_food")
    )
    return result
