"""Tests that evaluate the models on held-out labels and synthetic cases."""

from statistics import mean

import pytest

from civicpress.learning import (
    address_rules,
    food_businesses,
    job_classes,
    link_scorer,
    neighborhoods,
    queries,
)
from civicpress.plans.postings.sql import LATEST_TITLES
from civicpress.sources.tables import RawTables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    create_raw_table,
)

PREDICTION_QUERIES = [
    queries.learn_link_scorer,
    queries.learn_food_business_classifier,
    queries.learn_job_class_from_title,
    queries.resolve_filer_identities,
    queries.flag_unusual_disclosures,
]
LEARNING_QUERIES = [
    *PREDICTION_QUERIES,
    queries.learn_missing_neighborhoods,
    queries.learn_address_rewrite_rules,
]


def compute_accuracy(rows, label_col: str, pred_col: str) -> float:
    return mean(
        row[label_col] == row[pred_col]
        for row in rows
        if row[label_col] not in (None, "")
    )


def test_link_scorer(spark, sample_dir, workspace):
    scored = queries.learn_link_scorer(spark, sample_dir, workspace.root.path)
    labels_sql = "SELECT review_id, is_match FROM link_reviews"
    assert_matches_sql(scored.select("review_id", "is_match"), labels_sql, sample_dir)
    accuracy = compute_accuracy(scored.collect(), "is_match", "predicted_match")
    assert accuracy >= 0.92
    assert workspace.report(link_scorer.NAME).read().first().accuracy == pytest.approx(
        accuracy
    )

    unlabelled = RawTables(spark, sample_dir)["link_reviews"].filter("is_match IS NULL")
    model = workspace.model(link_scorer.NAME).load()
    rescored = model.transform(link_scorer.with_pair_features(unlabelled))
    assert_same_rows(
        rescored.selectExpr("review_id", "prediction = 1"),
        scored.filter("is_match IS NULL")
        .select("review_id", "predicted_match")
        .collect(),
    )


def test_food_business_classifier(spark, sample_dir):
    rows = queries.learn_food_business_classifier(spark, sample_dir).collect()
    assert all(0 <= row.food_score <= 1 for row in rows)
    assert compute_accuracy(rows, "is_food", "predicted_food") >= 0.88


def test_food_business_classifier_has_no_label_leakage(spark, workspace):
    # Each name is a single unique token, so only data leakage could predict its label.
    registry = [
        {"dba_name": change_case(f"shop{i}"), "self_reported_naics_code": code}
        for i, code in enumerate(["722", "445"] * 100)
        for change_case in (str.upper, str.lower, str.title)
    ]
    businesses = create_raw_table(spark, "business_registry", registry)
    rows = food_businesses.classify_businesses(businesses, workspace).collect()
    assert compute_accuracy(rows, "is_food", "predicted_food") < 0.6


def test_missing_neighborhoods(spark, sample_dir):
    rows = queries.learn_missing_neighborhoods(spark, sample_dir).collect()
    assert compute_accuracy(rows, "neighborhood", "predicted_neighborhood") >= 0.90


def test_neighborhood_prediction_excludes_own_label(spark, workspace):
    points = {"31.0": "South", "31.0089": "North", "40.0": "Far"}
    registry = [
        {
            "location_point": {"coordinates": ["0", lat]},
            "neighborhoods_analysis_boundaries": name,
        }
        for lat, name in [*points.items()] * 2
    ]
    predictions = neighborhoods.predict_neighborhoods(
        create_raw_table(spark, "business_registry", registry), workspace
    )
    expected = [("South", "North"), ("North", "South"), ("Far", None)]
    assert_same_rows(
        predictions.select("neighborhood", "predicted_neighborhood"), expected
    )


def test_job_class_from_title(spark, sample_dir):
    predictions = queries.learn_job_class_from_title(spark, sample_dir)
    assert_matches_sql(predictions.drop("predicted_class"), LATEST_TITLES, sample_dir)
    rows = predictions.collect()
    assert {row.predicted_class for row in rows} <= {row.class_code for row in rows} - {
        ""
    }
    assert compute_accuracy(rows, "class_code", "predicted_class") >= 0.80


def test_job_class_prediction_excludes_own_label(spark, workspace):
    titles = [
        ("Night Nurse", "1"),
        ("Day Nurse", "1"),
        ("Pilot", "2"),
        ("NURSE", ""),
        ("", ""),
    ]
    rows = [(1, str(i), 0, *title) for i, title in enumerate(titles)]
    schema = "board_id int, id string, fetched_at int, title string, class_code string"
    predictions = job_classes.predict_job_classes(
        create_df(spark, schema, rows), workspace
    )
    assert_same_rows(predictions.select("predicted_class"), [("1",)] * len(titles))


def test_address_rule_mining_ignores_typos(spark):
    def make_review(registered: str, inspected: str) -> dict:
        return dict(
            registry_address=registered, inspection_address=inspected, is_match=True
        )

    reviews = [make_review("1 Oak Terrace", "1 Oak Terace")]
    for street in ("Oak", "Elm", "Ash"):
        reviews.append(make_review(f"1 {street} Avenue", f"1 {street} AVE."))
        reviews.append(make_review(f"2 {street} St Apt 4", f"2 {street} Street"))
    rules = address_rules.with_impact(
        address_rules.mine_rules(create_raw_table(spark, "link_reviews", reviews)),
        create_df(
            spark,
            "dba_name string, full_business_address string",
            [("Inn", "9 Fir Avenue")],
        ),
        create_df(
            spark, "dba string, street_address_clean string", [("INN", "9 Fir Ave")]
        ),
    )
    expected = [("abbreviation", "avenue", "ave", 1), ("unit", "apt <n>", "", 0)]
    assert_same_rows(
        rules.select("rule_kind", "pattern", "replacement", "sites_linked"), expected
    )


def test_address_rules_cover_all_token_positions_and_generalize_to_held_out_streets(
    spark,
):
    streets = "Oak Elm Ash Fir Yew Bay Pine Lime Plum Pear".split()
    templates = [("1 North {} St", "1 N {} St"), ("1 West {} Avenue", "1 West {} Ave")]
    templates += [("1 Old {} Boulevard", "1 {} Blvd")]
    reviews = [
        dict(
            registry_address=a.format(street),
            inspection_address=b.format(street),
            is_match=True,
        )
        for street in streets
        for a, b in templates
    ]
    rules = address_rules.mine_rules(create_raw_table(spark, "link_reviews", reviews))
    expected = [("north", "n"), ("avenue", "ave"), ("boulevard", "blvd")]
    actual = rules.select("pattern", "replacement", "streets", "held_out_matches")
    assert_same_rows(actual, [(*rule, 10, 10) for rule in expected])


@pytest.mark.parametrize("query", LEARNING_QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("query", PREDICTION_QUERIES, ids=lambda query: query.__name__)
def test_edge_case_rows_get_non_null_predictions(spark, awkward_dir, query):
    result = query(spark, awkward_dir)
    pred_cols = {
        "match_score",
        "food_score",
        "predicted_offers",
        "predicted_class",
        "official_id",
    }
    pred_cols = (pred_cols | {"score"}) & set(result.columns)
    rows = result.collect()
    assert pred_cols and rows
    assert all(row[name] is not None for row in rows for name in pred_cols)


def test_edge_case_points_get_known_neighborhood_or_null(spark, awkward_dir):
    rows = queries.learn_missing_neighborhoods(spark, awkward_dir).collect()
    assert len({(row.lat, row.lng) for row in rows}) == len(rows)
    predicted = {row.predicted_neighborhood for row in rows} - {None}
    assert predicted and predicted <= {row.neighborhood for row in rows}


def test_random_labels_produce_no_address_rules(spark, awkward_dir):
    assert queries.learn_address_rewrite_rules(spark, awkward_dir).isEmpty()
