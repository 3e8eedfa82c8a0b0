import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from civicpress.llm import queries, simhash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_df,
    find_component_min_ids,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = split_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def assert_groups_match_reference(actual, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    min_ids = find_component_min_ids(fingerprints, edges)
    assert {i: row[1:] for i, row in collect_by_id(actual).items()} == {
        i: (f"{fingerprints[i]:016x}", min_ids[i], min_ids[i] == i)
        for i in fingerprints
    }


def test_groups_match_reference_for_edge_case_long_and_overlapping_texts(spark):
    words = generate_text(1, 1500).split()
    overlapping_texts = [
        " ".join(words[start : start + 600]) for start in range(0, 900, 6)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A  b\nc d e",
        generate_text(2, 70_000),
        *overlapping_texts,
        *["same"] * 80,
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "id bits component fingerprint kept"
    )
    actual = simhash.find_near_duplicate_groups(docs, per_shard=4, sample_size=30)
    assert_groups_match_reference(actual, dict(enumerate(texts)))


def test_groups_match_reference_on_sample_data(spark, tiny_dir):
    texts = (
        queries.read_table(spark, tiny_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_groups_match_reference(
        queries.near_duplicate_documents(spark, tiny_dir), dict(texts)
    )


@pytest.mark.parametrize(
    ("distance", "per_shard", "sample_size"), [(4, 2**18, 2**16), (7, 40, 8)]
)
def test_finds_each_near_duplicate_pair_exactly_once(
    spark, distance, per_shard, sample_size
):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(64) for _ in range(3000)}
    for centre in [*fingerprints][:600] + [2**63] * 300:
        fingerprints.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 8)))
        )
    bits = np.array([*fingerprints], np.uint64)
    within_distance = np.triu(np.bitwise_count(bits[:, None] ^ bits) <= distance, 1)
    df = create_df(
        spark, enumerate(bits.view(np.int64).tolist()), "doc_id long, bits long"
    )
    actual = simhash.find_near_duplicate_pairs(df, distance, per_shard, sample_size)
    assert sorted(map(list, actual.collect())) == np.argwhere(within_distance).tolist()


def test_handles_duplicate_rows_and_empty_input(spark):
    docs = create_documents_df(spark, ["ka lo"])
    assert [
        row.kept
        for row in simhash.find_near_duplicate_groups(docs.union(docs)).collect()
    ] == [1, 1]
    assert simhash.find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
