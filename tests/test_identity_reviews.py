"""Tests for comparing resolved identities with clerical reviews. All people are fictional."""

from civicpress.learning import identity_reviews, queries
from tests.support import assert_same_rows
from tests.test_officials import make_holding, create_typed_items


def test_only_resolved_and_labelled_pairs_can_be_disputed(spark, workspace):
    filers = [
        (1, "Roe, Al"),
        (2, "Roe, Al"),
        (3, "Poe, Ed"),
        (4, "Poe, Ed"),
        (4, "Roe, Al"),
    ]
    items = [
        make_holding(name, "Parks", 2023) | {"filing_id": str(filing_id)}
        for filing_id, name in filers
    ]
    cases = {
        (1, 2, True): False,
        (2, 1, False): True,
        (1, 3, True): True,
        (2, 3, False): False,
        (1, 2, None): None,
        (1, 4, True): None,
        (1, 9, True): None,
        (None, 1, False): None,
    }
    reviews = spark.createDataFrame(
        [(review_id, *case) for review_id, case in enumerate(cases)],
        "review_id bigint, filing_a bigint, filing_b bigint, same_official boolean",
    )
    comparison_df = identity_reviews.compare_identities(
        create_typed_items(spark, items), reviews, workspace
    )
    assert_same_rows(
        comparison_df.select("review_id", "is_disputed"),
        list(enumerate(cases.values())),
    )
    assert workspace.report(identity_reviews.NAME).read().first() == (4, 0.5, 0.5, 0.5)


def test_compares_all_reviews_in_sample_data(spark, sample_dir, tmp_path, workspace):
    comparison_df = queries.review_filer_identities(
        spark, sample_dir, str(tmp_path / "workspace")
    )
    assert (
        comparison_df.count()
        == spark.read.parquet(f"{sample_dir}/filer_reviews.parquet").count()
    )
    metrics = workspace.report(identity_reviews.NAME).read().first()
    assert (
        metrics.labelled_rows > 0.8 * comparison_df.count() and metrics.accuracy >= 0.9
    )
