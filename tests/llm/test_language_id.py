import numpy as np
import pyarrow as pa
import pytest

from civicpress.llm import language_id, linear_svm, queries
from tests.llm.support import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)

# Synthetic languages: three closely related and one unrelated use real codes; "xx" is unlisted.
DIALECTS = {
    "da": [*SYLLABLES, "ej", "øg"],
    "nb": [*SYLLABLES, "ei", "øk"],
    "sv": [*SYLLABLES, "äj", "ök"],
    "ru": "ко ра ми ту же бы".split(),
    "xx": "qu zh ith ogg awn".split(),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    langs = [*DIALECTS] * 60 + ["da"] * 300
    rows = [
        (i, generate_text(i, 120, DIALECTS[lang]), lang) for i, lang in enumerate(langs)
    ]
    rows += [
        (-1, None, "fr"),
        (-2, "123", "es"),
        (-3, "ka lo", None),
        (-4, "ka lo", "und"),
    ]
    training_df = with_conflicting_columns(
        create_df(spark, rows, LABELLED_SCHEMA), "machine passage lot place positive"
    )
    return language_id.train(training_df, documents_per_language=50)


def test_trains_family_classifiers_and_pairwise_classifiers_within_families(model):
    assert model.families == [("da", "nb", "sv"), ("ru",), ("xx",)]
    assert len(model.machines) == 3 + 3


def test_distinguishes_related_languages_on_unseen_text(spark, model):
    langs = [*DIALECTS] * 20
    texts = [
        generate_text(5000 + i, 60, DIALECTS[lang]) for i, lang in enumerate(langs)
    ]
    predictions = collect_by_id(
        language_id.identify(create_documents_df(spark, texts), model)
    )
    assert [predictions[i].lang_pred for i in range(len(langs))] == langs
    assert all(row.accepted and row.score <= 1 for row in predictions.values())


def test_prediction_uses_full_text_and_ignores_other_columns(spark, model):
    long_text = (
        generate_text(1, 3000, DIALECTS["xx"])
        + " "
        + generate_text(2, 150_000, DIALECTS["ru"])
    )
    texts = [None, "", " \n", "12 + 3 €", long_text, "КОРА МИТУ!"]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "lang lang_pred score has_letter"
    )
    predictions = sorted(language_id.identify(docs.union(docs), model).collect())
    assert predictions[::2] == predictions[1::2]
    assert [row[1:] for row in predictions[:8]] == [("und", 0.0, False)] * 8
    assert [row.lang_pred for row in predictions[8:]] == ["ru"] * 4


def test_features_do_not_depend_on_the_step_size(monkeypatch):
    texts = pa.array([generate_text(1, 200), "", "Ünï", generate_text(2, 50)])
    baseline = linear_svm.ngram_features(texts)
    monkeypatch.setattr(linear_svm, "_STEP_BYTES", 97)
    for expected, actual in zip(baseline, linear_svm.ngram_features(texts)):
        np.testing.assert_array_equal(expected, actual)
    assert np.add.reduceat(
        baseline.values**2, baseline.offsets[:-1]
    ) == pytest.approx(1)


def test_tie_resolves_to_first_language_and_is_not_accepted(spark):
    zero_weights = {
        (("de",), ("en",)): np.zeros(2**linear_svm.FEATURE_BITS, np.float32)
    }
    model = language_id.LanguageModel([("de", "en")], zero_weights)
    assert language_id.identify(create_documents_df(spark, ["ka"]), model).first()[
        1:
    ] == ("de", 0.0, False)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "a", "en")], ("en", 1.0))]
)
def test_empty_or_single_language_training_set(spark, rows, expected):
    model = language_id.train(create_df(spark, rows, LABELLED_SCHEMA))
    assert (
        language_id.identify(create_documents_df(spark, ["ka lo"]), model).first()[1:3]
        == expected
    )
    assert language_id.identify(create_documents_df(spark, []), model).isEmpty()


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "documents")
    rows = (
        queries.document_languages(spark, sample_dir).join(labels, "doc_id").collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert (
        np.mean(is_correct) >= 0.98 and np.mean([row.accepted for row in rows]) >= 0.99
    )
