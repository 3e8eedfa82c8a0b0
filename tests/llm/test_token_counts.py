import numpy as np
import pytest

from civicpress.llm.token_counts import (
    compute_document_lengths,
    aggregate_by_file,
    list_token_files,
)
from tests.llm.support import create_df, with_conflicting_columns

SEPARATOR_TOKEN_ID = 0x0101


def reference_lengths(tokens):
    start, doc_index = 0, 0
    for position, token in enumerate(tokens):
        if token == SEPARATOR_TOKEN_ID:
            yield doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(tokens):
        yield doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("token_type", "block_tokens"), [("<u2", 7), (">u4", 2**21), ("<u2", 1)]
)
def test_document_lengths_match_reference_across_blocks_and_bands(
    spark, tmp_path, token_type, block_tokens
):
    # Adjacent 0x0100 and 0x0001 tokens contain the separator's bytes at an unaligned offset.
    mixed_tokens = (
        np.random.default_rng(0)
        .choice([SEPARATOR_TOKEN_ID, 0x0100, 0x0001, 5, 6, 7], 500)
        .tolist()
    )
    files = {
        "mixed.bin": mixed_tokens,
        "long, with a space.bin": [9] * 200
        + [SEPARATOR_TOKEN_ID]
        + [9] * 8
        + [SEPARATOR_TOKEN_ID],
        "unterminated.bin": [9] * 21,
        "hollow.bin": [SEPARATOR_TOKEN_ID] * 15,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        # Each file deliberately ends with a truncated token.
        (tmp_path / name).write_bytes(np.array(tokens, token_type).tobytes() + b"\x01")
    files_df = list_token_files(spark, str(tmp_path))
    actual = compute_document_lengths(
        files_df, SEPARATOR_TOKEN_ID, token_type, block_tokens, blocks_per_band=4
    )
    assert sorted(
        (row.path.rpartition("/")[2], *row[1:]) for row in actual.collect()
    ) == sorted(
        (name, *row)
        for name, tokens in files.items()
        for row in reference_lengths(tokens)
    )


def test_file_listing_edge_cases(spark, tmp_path):
    path = tmp_path / "tokens.bin"
    path.write_bytes(np.array([4, 4, SEPARATOR_TOKEN_ID, 4], "<u2").tobytes())
    rows = [
        (str(path), 8),
        (str(path), 8),
        (None, 8),
        ("missing", None),
        ("missing too", 0),
    ]
    files_df = with_conflicting_columns(
        create_df(spark, rows, "path string, length long"), "block tokens ends"
    )
    totals = aggregate_by_file(
        compute_document_lengths(files_df, SEPARATOR_TOKEN_ID)
    ).collect()
    assert totals == [(str(path), 2, 3, 2, False)]
    assert compute_document_lengths(files_df.limit(0), SEPARATOR_TOKEN_ID).isEmpty()
    with pytest.raises(Exception, match="shorter than it was listed"):
        compute_document_lengths(
            create_df(spark, [(str(path), 10)], "path string, length long"),
            SEPARATOR_TOKEN_ID,
        )
