"""Record linkage model for registry entries and inspection sites, trained on labelled pairs."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    expr,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    regexp_extract,
    size,
    struct,
)

from civicpress.functions.keys import address_key, name_key
from civicpress.functions.text import first_non_empty, words
from civicpress.learning.cross_fitting import (
    CLASSIFICATION,
    classification_quality,
    cross_fitted_scores,
)
from civicpress.sinks.snapshots import materialize
from civicpress.workspace import Workspace

NAME = "link_scorer"
_TEXT_COLUMNS = (
    "registry_name",
    "registry_address",
    "inspection_name",
    "inspection_address",
)


def _levenshtein_similarity(a: str, b: str) -> Column:
    return 1 - levenshtein(a, b) / greatest(length(a), length(b), lit(1))


def _token_overlap(a: str, b: str) -> Column:
    shared_count = size(array_intersect(words(a), words(b)))
    return shared_count / greatest(least(size(words(a)), size(words(b))), lit(1))


def with_pair_features(pairs: DataFrame) -> DataFrame:
    """Add a ``features`` vector of name, house number and street similarities for each pair.

    Non-matches tend to agree on only the name or only the address, so the lower of the two scores
    is a separate feature. A missing address counts as neither a match nor a mismatch.
    """
    for side in ("registry", "inspection"):
        address = address_key(first_non_empty(f"{side}_address"))
        normalized_fields = struct(
            name_key(first_non_empty(f"{side}_name")).alias("name"),
            address.alias("address"),
            regexp_extract(address, r"\A(\d+)", 1).alias("house"),
            regexp_extract(address, r"\A[\d\s]*([^\s,]*)", 1).alias("street"),
        )
        pairs = pairs.withColumn(side, normalized_fields)

    def is_either_missing(field: str) -> Column:
        return expr(f"double(registry.{field} = '' OR inspection.{field} = '')")

    base_features = {
        "name": _levenshtein_similarity("registry.name", "inspection.name"),
        "name_words": _token_overlap("registry.name", "inspection.name"),
        "address": _levenshtein_similarity("registry.address", "inspection.address"),
        "street": _levenshtein_similarity("registry.street", "inspection.street"),
        "house": expr("double(registry.house = inspection.house)"),
        "no_name": is_either_missing("name"),
        "no_address": is_either_missing("address"),
    }
    min_similarity = expr(
        "least(greatest(alike.name, alike.name_words, alike.no_name),"
        " greatest(alike.house * alike.street, alike.no_address))"
    )
    feature_struct = struct(
        *[feature.alias(name) for name, feature in base_features.items()]
    )
    features = array_to_vector(
        array(*[f"alike.{name}" for name in base_features], min_similarity)
    )
    return (
        pairs.withColumn("alike", feature_struct)
        .withColumn("features", features)
        .drop("registry", "inspection", "alike")
    )


def score_links(reviews: DataFrame, workspace: Workspace) -> DataFrame:
    """Score every pair, saving the model and its precision and recall on held-out labels."""
    features_df = with_pair_features(reviews).withColumn(
        "label", col("is_match").cast("double")
    )
    pair_key = struct(*map(first_non_empty, _TEXT_COLUMNS))
    pipeline = Pipeline(
        stages=[LogisticRegression(regParam=0.003, maxIter=25, tol=1e-4)]
    )
    scored = cross_fitted_scores(
        features_df, pair_key, pipeline, CLASSIFICATION, workspace.model(NAME)
    )
    result = materialize(
        scored.selectExpr(
            "review_id",
            "is_match",
            "score AS match_score",
            "score >= 0.5 AS predicted_match",
        ),
        workspace.table("link_scores"),
    )
    workspace.report(NAME).replace(
        classification_quality(result, "is_match", "predicted_match")
    )
    return result
