import math
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civicpress.llm import packing, queries, tokenizing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizing.resolve_tokenizer_path(queries.TOKENIZER_FILE)


def reference_pieces(texts_by_id, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in texts_by_id.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece_tokens), np.array(
                piece_tokens, "<u4"
            ).tobytes()


def filled_sequences(rows, max_length):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_length
    return sequence_lengths


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
@settings(deadline=None)
def test_best_fit_matches_linear_scan_of_open_bins(sizes, open_bins):
    packer, capacities = packing.BestFitPacker(20, open_bins), []
    for size in sizes:
        capacity = min(
            (capacity for capacity in capacities if capacity >= size), default=20
        )
        if capacity < 20 or len(capacities) == open_bins:
            capacities.remove(capacity if capacity < 20 else min(capacities))
        capacities += [capacity - size] * (capacity > size)
        assert packer.place(size)[1] == 20 - capacity


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 20)
    tokenizer_json = Path(tokenizing.resolve_tokenizer_path(name)).read_text(
        encoding="utf-8"
    )
    encoder = tokenizing.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_case_chars = " \n\t\x0b\x1c\x85\xa0\u0301\u030c'sSJΣİÉße1.,!<🙂"
    fragments = st.sampled_from([*edge_case_chars, "<|endoftext|>", "ka"])

    @given(st.lists(st.lists(fragments).map("".join) | st.text(), min_size=1))
    @settings(deadline=None)
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


def test_packed_sequences_preserve_all_tokens(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        generate_text(0, 40_000),
        *(generate_text(n, n) for n in range(60)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "piece length offset"
    )
    pieces = with_conflicting_columns(
        packing.tokenize_into_pieces(docs, path, 64), "sequence_id offset"
    )
    packed = packing.pack(
        pieces, 64, open_bins=4, pieces_per_stream=500, pieces_per_wave=50
    )
    rows = packed.collect()
    assert sorted(row[:5] for row in rows) == list(
        reference_pieces(dict(enumerate(texts)), path, 64)
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert {i: row.length for i, row in sequences.items()} == filled_sequences(rows, 64)
    for row in rows:
        assert (
            sequences[row.sequence_id]
            .token_ids[4 * row.offset :]
            .startswith(row.token_ids)
        )


def test_packing_is_near_optimal_on_sample_data(spark, sample_dir, path):
    texts = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*row[:4], crc32(row[4])) for row in reference_pieces(dict(texts), path, 4096)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = filled_sequences(rows, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1


def test_packing_is_order_independent_with_ties_duplicates_and_nulls(spark):
    rows = [(i % 40, 0, 3) for i in range(50)] + [
        (None, None, 4),
        (98, 0, None),
        (99, 0, 0),
    ]
    result, reversed_result = (
        packing.pack(create_df(spark, input_rows, PIECES_SCHEMA), 10).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert result == reversed_result and len(result) == len(rows)
    assert {row.doc_id for row in result if row.sequence_id is None} == {98, 99}
    assert len(filled_sequences([row for row in result if row.length], 10)) == 17


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert queries.packed(create_documents_df(spark, []), with_ids=True).isEmpty()
    with pytest.raises(ValueError, match="cannot pack"):
        packing.BestFitPacker(10, 2).place(11)


def test_invalid_utf8_is_decoded_as_replacement_character(spark, path):
    # The text is deliberately corrupted.
    invalid_utf8_df = spark.sql("SELECT 0L AS doc_id, string(X'6B61FF') AS text")
    expected = reference_pieces({0: "ka\ufffd"}, path, 4096)
    assert packing.tokenize_into_pieces(invalid_utf8_df, path).collect() == list(
        expected
    )
