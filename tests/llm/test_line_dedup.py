import random

import pytest

from civicpress.llm.line_dedup import deduplicate_lines, find_duplicate_lines
from civicpress.session import session_conf
from civicpress.storage import ScratchTables
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sum_plan_metric

pytestmark = pytest.mark.usefixtures("without_python")


def is_within_edit_distance(a, b, max_edits):
    while a and a[:1] == b[:1]:
        a, b = a[1:], b[1:]
    suffix_pairs = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return (
        a == b
        or max_edits > 0
        and any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs)
    )


def is_near_duplicate(a, b, max_edits):
    if a == b or max_edits == 0:
        return a == b
    tokenizations = [(a, b), (a.split(), b.split())]
    return any(
        min(map(len, pair)) >= 10 and is_within_edit_distance(*pair, max_edits)
        for pair in tokenizations
    )


def reference_duplicate_lines(texts, max_edits):
    first_occurrences = {}
    for doc_id, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            if line.strip():
                candidates = [line] if line in first_occurrences else first_occurrences
                for other in [
                    other
                    for other in candidates
                    if is_near_duplicate(line, other, max_edits)
                ][:1]:
                    edit_distance = min(
                        n
                        for n in range(max_edits + 1)
                        if is_near_duplicate(line, other, n)
                    )
                    yield doc_id, line_no, *first_occurrences[other], edit_distance
                first_occurrences.setdefault(line, (doc_id, line_no))


def add_typos(line, rng):
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice(
            [0, 31, 32, 33, len(line) // 2, rng.randint(0, len(line)), len(line)]
        )
        line = (
            line[:pos] + rng.choice(["", "a", "🙂"]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def add_word_edits(line, rng):
    # These edits are synthetic test data.
    words = line.split()
    for _ in range(rng.randint(0, 3)):
        pos = rng.choice(
            [0, 31, 32, len(words) // 2, rng.randint(0, len(words)), len(words)]
        )
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], ["ka"], ["other"], ["\t"]]
        )
    return " ".join(words)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = ["", "a", "ab", "abab", "aaaaaaa", "ab" * 5, "a" * 11]
    base_lines += [generate_text(size, 40)[:size] for size in (31, 32, 33, 64, 65)]
    texts = [
        "\n".join(add_typos(rng.choice(base_lines), rng) for _ in range(8))
        for _ in range(50)
    ]
    sentences = [
        "ka " * 11,
        *(generate_text(n_words, n_words) for n_words in (9, 10, 11, 32, 33, 65)),
    ]
    texts += [add_word_edits(rng.choice(sentences), rng) for _ in range(200)]
    duplicates_df = find_duplicate_lines(create_documents_df(spark, texts), max_edits)
    assert sorted(duplicates_df.collect()) == list(
        reference_duplicate_lines(texts, max_edits)
    )


def test_texts_are_rebuilt_and_other_columns_pass_through(spark):
    long_line = generate_text(1, 50_000)[: 450**2]
    cases = [
        ("Header line\n\nfirst\n\nHeader line\n", "Header line\n\nfirst\n\n", 6, 1),
        ("Header lime\nsecond\n \nHeader limes", "second\n ", 4, 2),
        ("first", "", 1, 1),
        (None, None, 0, 0),
        ("", "", 1, 0),
        (long_line, long_line, 1, 0),
        (f"{long_line[:150_000]}{long_line[150_001:]}\nthird", "third", 2, 1),
    ]
    docs = create_documents_df(spark, [case[0] for case in cases])
    rows_by_id = collect_by_id(
        deduplicate_lines(
            with_conflicting_columns(docs, "line line_no key first i n_lines")
        )
    )
    assert [
        (row.text, row.n_lines, row.n_removed) for _, row in sorted(rows_by_id.items())
    ] == [case[1:] for case in cases]
    assert {(row.line, row.line_no, row.i) for row in rows_by_id.values()} == {
        ("clash",) * 3
    }


def test_removes_word_level_near_duplicates_and_keeps_distinct_short_lines(spark):
    prefix = generate_text(1, 6)
    suffix = generate_text(2, 6)
    first_text = f"{prefix} middle {suffix}\nSt.\nAnd."
    second_text = f"{prefix} centre {suffix}\nIt.\n{prefix} {suffix}\nUnd.\nSt.\n{prefix} middle {suffix} again"
    rows_by_id = collect_by_id(
        deduplicate_lines(create_documents_df(spark, [first_text, second_text]))
    )
    assert [rows_by_id[0].text, rows_by_id[1].text] == [first_text, "It.\nUnd."]


def test_large_near_duplicate_cluster_keeps_line_with_lowest_doc_id(spark):
    rows = [
        (5000 - i, f"Page {chr(0x4E00 + i % 2000)} of the index") for i in range(6000)
    ]
    deduplicated_df = deduplicate_lines(
        create_df(spark, rows, "doc_id long, text string")
    )
    assert [row.doc_id for row in deduplicated_df.filter("text <> ''").collect()] == [
        -999
    ]


def test_duplicate_rows_and_empty_input(spark):
    docs = create_documents_df(spark, ["kalo\nminu\nkalo"])
    assert [row.text for row in deduplicate_lines(docs.union(docs)).collect()] == [
        "kalo\nminu"
    ] * 2
    assert deduplicate_lines(create_documents_df(spark, [])).isEmpty()


def test_unmatched_variants_are_shuffled_only_once(spark, monkeypatch):
    original_write = ScratchTables.write
    shuffle_record_counts = []

    def write_with_shuffle_metrics(self, df):
        shuffle_record_counts.append(
            sum_plan_metric(df.select("*"), "Exchange", "shuffleRecordsWritten")
        )
        return original_write(self, df)

    monkeypatch.setattr(ScratchTables, "write", write_with_shuffle_metrics)
    texts = [
        generate_text(seed, 100) + suffix for seed in range(10) for suffix in (".", "!")
    ]
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert find_duplicate_lines(create_documents_df(spark, texts)).count() == 10
    n_variants = sum(len(text) + len(text.split()) for text in texts)
    assert 0 < sum(shuffle_record_counts) < 1.3 * n_variants


def test_ascii_whitespace_separates_words(spark):
    words = generate_text(3, 12).split()
    separators = ["  ", "\t", "\x0b", "\f", "\r", " \t "]
    texts = [
        " ".join(words),
        *(separator.join(words) for separator in separators),
        f" {' '.join(words[1:])} ",
    ]
    duplicates_df = find_duplicate_lines(
        create_documents_df(spark, [*texts, "\xa0".join(words)])
    )
    assert sorted(duplicates_df.collect()) == [
        (doc_id, 0, 0, 0, 1) for doc_id in range(1, len(texts))
    ]
