"""Rows with null IDs are processed like any other row and never take priority over rows with IDs."""

import pytest
from pyspark.sql.functions import shiftright

import corpus_pipeline
from civicpress.llm import packing, queries
from civicpress.llm.decontamination import detect_contamination
from civicpress.llm.embedding_dedup import find_near_duplicate_vectors
from civicpress.llm.line_dedup import deduplicate_lines
from civicpress.llm.row_ids import (
    MIN_SURROGATE_ID,
    with_surrogate_ids,
    restore_original_ids,
)
from civicpress.llm.simhash import (
    compute_fingerprints,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
)
from civicpress.storage import checkpointed
from tests.llm.support import create_df, generate_text, with_conflicting_columns

TEXTS_SCHEMA = "doc_id long, text string"


def test_surrogate_ids_differ_by_text_and_round_trip(spark):
    rows = [
        (None, "ka"),
        (None, "ka"),
        (None, "lo"),
        (None, None),
        (2**63 - 1, "ka"),
        (-1, "ka"),
    ]
    docs = checkpointed(create_df(spark, rows, TEXTS_SCHEMA))
    surrogate_df = with_surrogate_ids(docs)
    assert len({row.doc_id for row in surrogate_df.collect()} - {None}) == 5
    restored_df = restore_original_ids(surrogate_df, docs)
    assert sorted(map(tuple, restored_df.collect()), key=str) == sorted(rows, key=str)
    assert (
        "IsNull(doc_id)" in restored_df._jdf.queryExecution().executedPlan().toString()
    )


def test_null_id_documents_are_scored_separately(spark, tmp_path):
    rows = [(None, "ka lo"), (2, "ka lo"), (None, "mi nu pe"), (None, None)]
    create_df(spark, rows, TEXTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scores = queries.language_model_scores(spark, str(tmp_path)).orderBy(
        "n_tokens", "doc_id"
    )
    null_text, without_id, with_id, other_text = scores.collect()
    assert (null_text[:5], other_text[:5]) == (
        (None, False, 1, 1, 11),
        (None, False, 4, 4, 11),
    )
    assert (without_id.doc_id, with_id.doc_id) == (None, 2) and without_id[
        1:
    ] == with_id[1:]


def test_simhash_keeps_duplicate_with_non_null_id(spark):
    docs = create_df(
        spark,
        [
            (None, generate_text(1, 50)),
            (9, generate_text(1, 50)),
            (None, generate_text(2, 50)),
        ],
        TEXTS_SCHEMA,
    )
    groups_df = (
        find_near_duplicate_groups(docs)
        .drop("fingerprint")
        .orderBy("component_id", "kept")
    )
    duplicate, original, singleton = groups_df.collect()
    assert (duplicate, original) == ((None, 9, False), (9, 9, True))
    assert (
        singleton.doc_id is None
        and singleton.component_id >= MIN_SURROGATE_ID
        and singleton.kept
    )
    assert find_near_duplicate_pairs(
        compute_fingerprints(docs), max_distance=64
    ).isEmpty()


def test_null_id_vector_connects_neighbours_into_one_component(spark):
    rows = [
        (1, [1.0, 0.3]),
        (None, [1.0, 0.0]),
        (2, [1.0, -0.3]),
        (None, [0.0, 1.0]),
        (None, None),
    ]
    result = find_near_duplicate_vectors(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )
    result = result.orderBy("component_id", "vec_id").collect()
    assert result[:3] == [(None, 2, 1, False), (1, 1, 1, True), (2, 1, 1, False)]
    assert [(row.vec_id, row.n_links, row.kept) for row in result[3:]] == [
        (None, 0, True)
    ] * 2


@pytest.mark.usefixtures("without_python")
def test_removes_duplicate_lines_from_null_id_rows(spark):
    rows = [(None, "Header lime\nkalo"), (7, "Header line"), (None, "minu\npera\nminu")]
    deduplicated_df = deduplicate_lines(
        create_df(spark, [*rows, (None, None)], TEXTS_SCHEMA)
    ).orderBy("text")
    assert deduplicated_df.collect() == [
        (None, None, 0, 0),
        (7, "Header line", 1, 0),
        (None, "kalo", 2, 1),
        (None, "minu\npera", 3, 1),
    ]


@pytest.mark.usefixtures("without_python")
def test_detects_contamination_within_but_not_across_null_id_rows(spark):
    docs = create_df(
        spark,
        [(None, "si ka lo to"), (None, "mi vu"), (None, "we nu xa")],
        TEXTS_SCHEMA,
    )
    benchmark = create_df(
        spark, [(1, "ka lo"), (2, "mi nu")], "item_id long, text string"
    )
    assert detect_contamination(docs, benchmark).orderBy("n_words").collect() == [
        (None, 2, [], [], False),
        (None, 3, [], [], False),
        (None, 4, [1, 2], ["1"], True),
    ]


def test_null_id_pieces_are_distributed_evenly_across_streams(spark):
    pieces = spark.range(1, 401).selectExpr(
        "bigint(NULL) AS doc_id", "0 AS piece", "id AS length"
    )
    packed = packing.pack(pieces, pieces_per_stream=100)
    stream_counts = packed.groupBy(shiftright("sequence_id", 32)).count().collect()
    assert len(stream_counts) == 4 and all(
        70 < row["count"] < 130 for row in stream_counts
    )


def test_pipeline_keeps_only_clean_rows(spark, tmp_path):
    leaked_text = generate_text(100, 20)
    long_text = generate_text(40, 30_000)
    clean_rows = [
        (0, long_text, "en"),
        (None, generate_text(1, 150), "en"),
        (2, generate_text(2, 150), "en"),
    ]
    faulty_texts = [
        "12 345",
        generate_text(2, 150),
        f"{long_text} kalo minu",
        f"{generate_text(3, 100)} {leaked_text}",
    ]
    benchmark = create_df(spark, [(1, leaked_text)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = create_df(
        spark,
        clean_rows + [(None, text, None) for text in faulty_texts],
        f"{TEXTS_SCHEMA}, lang string",
    )
    docs = with_conflicting_columns(docs, "unwanted_id given_id _stand_in")
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        docs = checkpointed(stage(spark, docs, str(tmp_path)))
        expected = {row[:2] for row in clean_rows} | {
            (None, text) for text in faulty_texts[stage_number:]
        }
        assert {row[:2] for row in docs.collect()} == expected
    pieces = corpus_pipeline.pack_into_sequences(spark, docs, str(tmp_path))
    assert {row.doc_id for row in pieces.collect()} == {0, None, 2}
