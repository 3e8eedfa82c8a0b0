import random
import re

import duckdb
import pytest

from civicpress.llm import queries, sql
from civicpress.llm.decontamination import detect_contamination
from civicpress.llm.positional_index import find_phrases, build_postings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("without_python")

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_overlap(text, items):
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, terms in ((item_id, words(item_text)) for item_id, item_text in items):
        ngram_size = min(len(terms), 10)
        ngrams = {
            tuple(terms[i : i + ngram_size])
            for i in range(len(terms) - ngram_size + 1)
            if terms
        }
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(doc_words),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
        bool(matched_positions),
    )


def test_edge_case_items_and_documents_match_reference(spark):
    passage = generate_text(1, 30).split()
    items = [
        (9, " ".join(passage)),
        (10, " ".join(passage[5:20])),
        (11, "ha " * 12),
        (12, "École"),
    ]
    items += [
        (None, "Nameless item"),
        (13, None),
        (14, "?!"),
        (12, "École"),
        (15, generate_text(2, 15)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Before, " + "; ".join(passage[3:17]).upper() + "_after",
        " ".join(passage[:9]),
        " ".join([*passage[:12], "broken", *passage[13:]]),
        "ha " * 25,
        "ÉCOLE, a nameless ITEM",
        generate_text(3, 60_000) + " " + " ".join(passage[-10:]),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "term position item_id n_words start"
    )
    benchmark = with_conflicting_columns(
        create_df(spark, items, ITEMS_SCHEMA), "terms doc_id phrase_id first"
    )
    rows_by_id = collect_by_id(detect_contamination(docs, benchmark))
    assert [rows_by_id[i][1:] for i in range(len(texts))] == [
        reference_overlap(text, items) for text in texts
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_with_high_frequency_terms(spark, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcdef", [9, 5, 3, 2, 1, 1], k=80) for _ in range(12)]
    phrases = [rng.choices("abcdefg", k=size % 6) for size in range(40)]
    expected = []
    for phrase_id, terms in enumerate(phrases):
        for doc_id, term_by_position in enumerate(map(dict, map(enumerate, texts))):
            for start in range(-slop, 80):
                shifts_per_term = [
                    [
                        shift
                        for shift in range(slop + 1)
                        if term_by_position.get(start + i + shift) == term
                    ]
                    for i, term in enumerate(terms)
                ]
                if all(shifts_per_term) and any(
                    0 in shifts for shifts in shifts_per_term
                ):
                    positions = {
                        start + i + shift
                        for i, shifts in enumerate(shifts_per_term)
                        for shift in shifts
                    }
                    expected.append((phrase_id, doc_id, start, sorted(positions)))
    index = build_postings(create_documents_df(spark, map(" ".join, texts)))
    phrases_df = create_df(
        spark, enumerate(phrases), "phrase_id long, terms array<string>"
    )
    assert sorted(find_phrases(index, phrases_df, slop).collect()) == expected


def test_duplicate_documents_and_empty_inputs(spark):
    docs = create_documents_df(spark, ["ka lo mi"])
    benchmark = create_df(spark, [(1, "lo mi")], ITEMS_SCHEMA)
    assert (
        detect_contamination(docs.union(docs), benchmark).collect()
        == [(0, 3, [1, 2], ["1"], True)] * 2
    )
    uncontaminated_df = detect_contamination(
        docs, benchmark.limit(0), index=build_postings(docs)
    )
    assert uncontaminated_df.collect() == [(0, 3, [], [], False)]
    assert detect_contamination(docs.limit(0), benchmark).isEmpty()


def test_sample_overlap_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{tiny_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql.BENCHMARK_OVERLAP).fetchall()
    assert any(row[-1] for row in expected)
    assert sorted(queries.benchmark_overlap(spark, tiny_dir).collect()) == sorted(
        expected
    )
