"""Tests for the skewed-key and dense-region code paths, triggered by low size thresholds."""

from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import desc

from civicpress.operators import graphs, ordering, similarity, spatial, trigrams
from civicpress.session import session_conf
from tests import brute_force
from tests.support import assert_high_recall, assert_same_rows, create_df


@pytest.fixture
def dice() -> Random:
    return Random(7)


@pytest.fixture
def many_partitions(spark):
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def random_text(rng: Random, alphabet: str, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randrange(max_length + 1)))


def random_points(
    rng: Random, lat: float, lng: float, spread: float, count: int
) -> list[tuple]:
    offsets = [
        (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
        for _ in range(count)
    ]
    return [(lat + dlat, (lng + dlng + 180) % 360 - 180) for dlat, dlng in offsets]


def test_edit_distance_join_finds_all_pairs_when_buckets_split(spark, dice):
    def generate_names() -> set[tuple[int, str]]:
        suffixes = dice.choices(["", " cafe"], k=150)
        return {
            (dice.randrange(2), random_text(dice, "abé😀", 6) + suffix)
            for suffix in suffixes
        }

    left, right = generate_names(), generate_names()
    actual = similarity.edit_distance_join(
        create_df(spark, "site int, a string", [*left, (0, None), (None, "a")]),
        create_df(spark, "site int, b string", [*right, (0, None), (None, "a")]),
        "a",
        "b",
        max_edits=2,
        on=["site"],
        bucket_size=16,
    )
    distances = [
        (site, a, b, brute_force.edit_distance(a, b))
        for (site, a), (other_site, b) in product(left, right)
        if site == other_site
    ]
    assert_same_rows(actual, [row for row in distances if row[3] <= 2])


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_trigram_join_has_high_recall_when_buckets_split(spark, dice, threshold):
    suffixes = dice.choices(["", " holdings", " inc"], k=300)
    texts = [random_text(dice, "ab\n😀", 9) + suffix for suffix in suffixes]
    df = create_df(spark, "name string", [(text,) for text in [*texts, None]])
    actual = trigrams.trigram_similarity_join(df, "name", threshold, texts_per_group=2)
    assert_high_recall(actual, brute_force.find_similar_pairs(texts, threshold))


def test_names_with_common_words_have_fixed_bucket_count(spark, dice):
    vocabulary = ["".join(dice.choices("abcdefghij", k=6)) for _ in range(9)]
    texts = [" ".join(dice.choices(vocabulary, k=4)) for _ in range(1200)]
    df = create_df(spark, "name string", zip(texts))
    assert {
        len(row.buckets) for row in trigrams.build_sketches(df, "name", 0.7).collect()
    } == {50}
    actual = trigrams.trigram_similarity_join(df, "name", 0.7, texts_per_group=16)
    assert_high_recall(actual, brute_force.find_similar_pairs(texts, 0.7))


def test_count_nearby_matches_brute_force_in_dense_regions(spark, dice):
    points = random_points(dice, 10, 180, 0.005, 500) + random_points(
        dice, 10, 180, 0.02, 40
    )
    points += [points[0]] * 20 + random_points(dice, *points[1], 0.00001, 20)
    places = [(f"B{dice.randrange(900)}", *point) for point in points]
    centres = [*random_points(dice, 10, 180, 0.01, 25), points[0], (50.0, 0.0)]
    actual = spatial.count_nearby(
        create_df(spark, "lat double, lng double", centres),
        create_df(spark, "id string, lat double, lng double", places),
        "id",
        metres=500,
        crowd_size=4,
    )
    expected = []
    for centre in centres:
        distances = [
            (brute_force.haversine_metres(centre, point), name)
            for name, *point in places
        ]
        neighbours = [(metres, name) for metres, name in distances if metres <= 500]
        if neighbours:
            expected.append(
                (*centre, len({name for _, name in neighbours}), *min(neighbours))
            )
    assert_same_rows(actual.select("lat", "lng", "nearby", "nearest.*"), expected)


def test_dbscan_matches_brute_force_in_dense_regions(spark, dice):
    # Some gaps between dense regions are smaller than the radius and some are larger.
    centres = [(31 + dlat, -120.0) for dlat in (0, 0.00115, 0.00235, 0.00365, 0.0051)]
    points = {
        point
        for centre in centres
        for point in random_points(dice, *centre, 0.0002, 40)
    }
    points |= set(random_points(dice, 31.003, -120.004, 0.003, 60))
    df = create_df(spark, "lat double, lng double", points)
    actual = spatial.run_dbscan(df, metres=100, min_points=5, crowd_size=5)
    assert_same_rows(actual, brute_force.find_density_clusters(points, 100, 5))


def test_connected_components_handles_long_chain_and_hub(spark, dice):
    chain = dice.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(100, 150)],
        (300, 300),
    ]
    actual = graphs.connected_components(
        create_df(spark, "a int, b int", edges), edges_per_chunk=8
    )
    components = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    ]
    assert_same_rows(actual, expected)


def test_page_rank_matches_brute_force_when_hub_is_split(spark):
    edges = [(0, leaf) for leaf in range(1, 30)] + [(1, 2), (40, 41)]
    actual = graphs.page_rank(
        create_df(spark, "a int, b int", edges), 6, neighbours_per_slice=4
    )
    assert_same_rows(actual, brute_force.page_rank(edges, 6))


def test_resolve_chains_returns_terminal_node_or_null_for_cycles(spark):
    edges = [(node, node + 1) for node in range(20)] + [
        (50, 51),
        (51, 52),
        (52, 51),
        (60, 60),
    ]
    actual = graphs.resolve_chains(create_df(spark, "source int, target int", edges))
    cyclic_rows = [(source, None, None) for source in (50, 51, 52, 60)]
    assert_same_rows(
        actual, [(node, 20, 20 - node) for node in range(20)] + cyclic_rows
    )


def test_limit_rows_merges_top_n_in_multiple_stages(spark):
    df = spark.range(0, 1000, numPartitions=20).selectExpr("id * 37 % 101 AS value")
    actual = ordering.limit_rows(df, 15, [desc("value")], rows_per_merge=45)
    values = sorted((i * 37 % 101 for i in range(1000)), reverse=True)
    assert [row.value for row in actual.collect()] == values[:15]


def test_rank_handles_groups_spanning_partitions(spark, dice, many_partitions):
    rows = [
        (dice.choice("aaaabc"), dice.choice([None, *range(30)])) for _ in range(400)
    ]
    df = create_df(spark, "key string, value int", rows).repartition(5)

    def reference_rank(key: str, value: int) -> int:
        return 1 + sum(
            other_key == key and other_value is not None and other_value > value
            for other_key, other_value in rows
        )

    expected = [
        (key, value, None if value is None else reference_rank(key, value))
        for key, value in rows
    ]
    assert_same_rows(ordering.with_rank(df, ["key"], "value", "rank"), expected)


def test_duplicate_rows_get_consecutive_row_numbers(spark, many_partitions):
    df = spark.range(0, 300, numPartitions=6).selectExpr("if(id < 200, 5, id) AS at")
    actual = ordering.with_recency_row_number(df, "at", []).select("row_no", "at")
    assert_same_rows(actual, enumerate([*range(299, 199, -1), *[5] * 200], 1))


def test_nearest_non_null_values_propagate_across_empty_bands(spark, dice):
    positions = dice.sample(range(12 * ordering.BAND_WIDTH), 80)
    non_null_positions = positions[:6]
    rows = [
        ("street", pos, pos if pos in non_null_positions else None) for pos in positions
    ]
    df = create_df(spark, "key string, at int, value int", rows)
    actual = ordering.with_nearest_non_null(df, ["key"], "at", "value")
    expected = [
        (
            pos,
            max((other for other in non_null_positions if other <= pos), default=None),
            min((other for other in non_null_positions if other >= pos), default=None),
        )
        for pos in positions
    ]
    assert_same_rows(actual.select("at", "below", "above"), expected)
