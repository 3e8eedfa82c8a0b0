import math

import numpy as np
import pytest

from civicpress.llm import queries
from civicpress.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.support import (
    collect_by_id,
    create_df,
    find_component_min_ids,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def assert_matches_all_pairs(result_df, vectors, min_cosine):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    np.fill_diagonal(adjacency, False)
    component_ids = find_component_min_ids(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "per_cell"),
    [(64, 0.9, 2**14), (64, 0.9, 150), (21, 0.8, 60)],
)
def test_matches_brute_force_near_threshold_and_in_dense_cluster(
    spark, dimensions, min_cosine, per_cell
):
    rng = np.random.default_rng(per_cell)
    base_vectors = rng.normal(size=(500, dimensions))
    near_threshold = base_vectors + rng.normal(size=base_vectors.shape) * math.tan(
        math.acos(min_cosine)
    )
    dense_cluster = base_vectors[0] + rng.normal(size=(300, dimensions)) * 0.01
    scaled = base_vectors[1] * 2.0 ** np.arange(-150, 150)[:, None]
    vectors = rng.permutation(
        np.vstack(
            (
                base_vectors,
                near_threshold,
                dense_cluster,
                scaled,
                [base_vectors[2]] * 100,
            )
        )
    )
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_near_duplicate_vectors(vectors_df, min_cosine, per_cell=per_cell)
    assert_matches_all_pairs(result_df, vectors, min_cosine)


def test_matches_brute_force_on_sample_data(spark, tiny_dir):
    rows = sorted(queries.read_table(spark, tiny_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    assert_matches_all_pairs(
        queries.near_duplicate_embeddings(spark, tiny_dir), vectors, 0.9
    )


def test_invalid_extreme_and_ragged_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid = [[1e300, 1e300], [1e-320, 1e-320], [1.0, 1.0, 0.0], [2.0], [3.0], [-3.0]]
    vectors_df = create_df(spark, enumerate(valid + invalid), VECTORS_SCHEMA)
    rows_by_id = collect_by_id(
        find_near_duplicate_vectors(
            with_conflicting_columns(vectors_df, "id copies links kept x")
        ),
        "vec_id",
    )
    assert [rows_by_id[i][1:3] for i in range(6)] == [
        (1, 0),
        (1, 0),
        (0, 2),
        (1, 3),
        (1, 3),
        (0, 5),
    ]
    assert all(rows_by_id[i][1:] == (0, i, True) for i in range(6, 18))


def test_duplicate_rows_and_empty_input(spark):
    vectors_df = create_df(spark, [(7, [1.0, 2.0])] * 2, VECTORS_SCHEMA)
    assert find_near_duplicate_vectors(vectors_df).collect() == [(7, 1, 7, True)] * 2
    assert find_near_duplicate_vectors(vectors_df.limit(0)).isEmpty()
