import pytest

import corpus_pipeline
from civicpress.llm.queries import read_table
from civicpress.storage import checkpointed
from tests.llm.support import (
    collect_by_id,
    create_df,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OTHER_SYLLABLES = "qu zh ith ogg awn eep".split()
LEAKED_TEXT = generate_text(100, 20)
CLEAN_DOCS = {i: (generate_text(i, 150), "en") for i in range(20)}
CLEAN_DOCS |= {i: (generate_text(i, 150, OTHER_SYLLABLES), "fr") for i in range(20, 40)}
CLEAN_DOCS |= {40: (generate_text(40, 30_000), None)}
FAULTY_DOCS = {
    50: (None, None),
    51: ("", "en"),
    52: ("12 345", "en"),
    53: (CLEAN_DOCS[0][0], "en"),
    54: (f"{generate_text(54, 150)}\n{CLEAN_DOCS[1][0]}!", "en"),
    55: (f"{CLEAN_DOCS[40][0]} kalo minu", "en"),
    56: (f"{generate_text(56, 100)} {LEAKED_TEXT}", "en"),
}


def write_corpus(spark, data_dir, docs_by_id):
    rows = [
        (i, text, lang, None, text and len(text) or 0)
        for i, (text, lang) in docs_by_id.items()
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "score kept n_lines others offset"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_df(spark, [(1, LEAKED_TEXT)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, CLEAN_DOCS | FAULTY_DOCS)
    docs = read_table(spark, data_dir, "documents")
    docs = docs.union(docs.filter("doc_id = 2"))
    expected_dtypes = docs.dtypes
    remaining_ids = {*CLEAN_DOCS, *FAULTY_DOCS}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{50, 51, 52}, {53}, {55}, {56}]
    ):
        docs, remaining_ids = (
            checkpointed(stage(spark, docs, data_dir)),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == expected_dtypes
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            [*remaining_ids, 2]
        )
    rows_by_id = collect_by_id(docs.distinct())
    assert all(rows_by_id[i].text == text for i, (text, _) in CLEAN_DOCS.items())
    assert (rows_by_id[54].text, rows_by_id[54].n_chars) == (
        generate_text(54, 150),
        len(generate_text(54, 150)),
    )
    assert rows_by_id[54].n_lines == rows_by_id[54].others == "clash"
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {row.doc_id for row in pieces} == remaining_ids


@pytest.mark.parametrize(
    ("texts", "expected"), [({}, set()), (CLEAN_DOCS | FAULTY_DOCS, {*CLEAN_DOCS, 54})]
)
def test_pipeline_end_to_end(spark, tmp_path, texts, expected):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts))
    assert {row.doc_id for row in pieces.collect()} == expected
