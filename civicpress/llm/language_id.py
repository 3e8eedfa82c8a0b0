"""Hierarchical language identification: predict the family, then the language within it.

A one-vs-rest SVM separates each family from the others. Closely related languages differ in subtle
features that a family classifier has no reason to learn, so each pair of languages within a family
has its own one-vs-one SVM.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    create_map,
    explode,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from civicpress.llm.batches import select_id_and_text, slice_batches
from civicpress.llm.linear_svm import SparseRows, fit_svm, ngram_features
from civicpress.llm.row_ids import with_surrogate_ids
from civicpress.llm.sampling import oversampled_size, hash_to_unit_interval
from civicpress.operators.ordering import top_n_per_group
from civicpress.session import create_literal_df

UNDETERMINED = "und"
# Maximum number of labelled documents per language to sample training passages from.
DOCUMENTS_PER_LANGUAGE = 1000
# Lengths, in characters, of the passages sampled at pseudorandom offsets in each document.
PASSAGE_CHARS = (16, 64, 512)
# Limits the broadcast size: each classifier takes 1 MB, and there is about one per language.
MAX_LANGUAGES = 256
# Below this score a text is about as close to another language as to the predicted one.
MIN_SCORE = 0.05

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Dravidian": ("kn", "ml", "ta", "te"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Iranian": ("fa", "ku", "ps", "tg"),
    "Malayo-Polynesian": ("id", "jv", "ms", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

_SLICE_BYTES = 2**18
_LETTER_PATTERN = r"\p{L}"


class LanguageModel(NamedTuple):
    """The trained languages grouped by family, and the weights of each SVM classifier.

    ``machines`` is keyed by each classifier's (positive languages, negative languages) pair.
    """

    families: list[tuple[str, ...]]
    machines: dict[tuple[tuple[str, ...], tuple[str, ...]], np.ndarray]


def train(
    labelled_df: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
) -> LanguageModel:
    """Train the classifiers, one per task, on the ``text`` and ``lang`` of a bounded sample.

    Rows with a null or ``und`` label, or with no letters, are ignored. ``doc_id`` is used only for
    sampling; where it is null, the text is used instead.
    """
    valid_df = with_surrogate_ids(labelled_df.select("doc_id", "text", "lang")).filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(_LETTER_PATTERN)
    )
    doc_counts = dict(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; does it hold language codes?"
        )
    family_by_lang = {
        lang: (name,) for name, members in families.items() for lang in members
    }
    langs_by_family = defaultdict(tuple)
    for lang in sorted(doc_counts):
        langs_by_family[family_by_lang.get(lang, lang)] += (lang,)
    model_families = list(langs_by_family.values())
    classifier_keys = _family_classifier_keys(model_families) + [
        key for family in model_families for key in _one_vs_one_keys(family)
    ]
    if not classifier_keys:
        return LanguageModel(model_families, {})

    def fit_classifier(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by(
            [("passage", "ascending"), ("positive", "ascending")]
        )
        batches = slice_batches(examples.to_batches(), _SLICE_BYTES, "passage")
        features = SparseRows.stacked(
            ngram_features(batch["passage"]) for batch in batches
        )
        weights = fit_svm(features, examples["positive"].to_numpy())
        return pa.table(
            {"machine": examples["machine"][:1], "weights": [weights.tobytes()]}
        )

    label_rows = (
        {"machine": classifier_id, "lang": lang, "positive": lang in positive_langs}
        for classifier_id, (positive_langs, negative_langs) in enumerate(
            classifier_keys
        )
        for lang in positive_langs + negative_langs
    )
    labels_df = create_literal_df(
        labelled_df.sparkSession,
        label_rows,
        "machine int, lang string, positive boolean",
    )
    weight_rows = (
        _sample_passages(valid_df, doc_counts, documents_per_language)
        .join(broadcast(labels_df), "lang")
        .repartitionById(len(classifier_keys), "machine")
        .groupBy("machine")
        .applyInArrow(fit_classifier, "machine int, weights binary")
        .collect()
    )
    return LanguageModel(
        model_families,
        {
            classifier_keys[i]: np.frombuffer(data, np.float32)
            for i, data in weight_rows
        },
    )


def identify(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each ``doc_id`` with its ``lang_pred``, ``score`` and ``accepted`` flag.

    Predictions use the full text and no other columns. The score increases from 0 to 1 with the
    smallest winning margin of the family and language decisions. Ties resolve to the first in
    language code order and score 0. Null text and text with no letters return ``und`` with score 0,
    as does all text if the model is empty. Duplicate rows are processed independently, a null id
    stays null, and empty input returns an empty result.
    """
    families = model.families
    broadcast_classifiers = documents.sparkSession.sparkContext.broadcast(
        model.machines
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            langs = np.full(len(batch), UNDETERMINED, object)
            margins = np.zeros(len(batch))
            valid_indices = np.flatnonzero(
                batch["has_letter"].to_numpy(zero_copy_only=False)
            )
            if families and len(valid_indices):
                features = ngram_features(batch["text"].take(valid_indices))
                langs[valid_indices], margins[valid_indices] = _predict_languages(
                    features, families, broadcast_classifiers.value
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": langs,
                    "score": np.tanh(2 * margins),
                }
            )

    is_accepted = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return (
        select_id_and_text(documents)
        .withColumn("has_letter", col("text").rlike(_LETTER_PATTERN))
        .mapInArrow(predict_batches, "doc_id long, lang_pred string, score double")
        .withColumn("accepted", is_accepted)
    )


def _family_classifier_keys(families: list[tuple[str, ...]]) -> list[tuple]:
    all_langs = [lang for family in families for lang in family]
    classifier_keys = [
        (family, tuple(lang for lang in all_langs if lang not in family))
        for family in families
    ]
    return classifier_keys if len(families) > 1 else []


def _one_vs_one_keys(family: tuple[str, ...]) -> list[tuple]:
    return [((first,), (second,)) for first, second in combinations(family, 2)]


def _sample_passages(
    documents: DataFrame, doc_counts: Mapping[str, int], documents_per_language: int
) -> DataFrame:
    count_map = create_map(
        *(lit(entry) for pair in doc_counts.items() for entry in pair)
    )
    sampled_df = documents.filter(
        hash_to_unit_interval("doc_id") * count_map[col("lang")]
        < oversampled_size(documents_per_language)
    )
    passages = []
    for i, length in enumerate(PASSAGE_CHARS):
        num_offsets = greatest(F.length("text") - length + 1, lit(1))
        start = pmod(xxhash64("doc_id", lit(i)), num_offsets).cast("int") + 1
        passages.append(substring("text", start, length))
    passages_df = sampled_df.select(
        "lang",
        hash_to_unit_interval("doc_id").alias("lot"),
        array(*passages).alias("passages"),
    )
    return top_n_per_group(
        passages_df, ["lang"], ["lot"], documents_per_language, "place"
    ).select("lang", explode("passages").alias("passage"))


def _predict_languages(
    features: SparseRows, families: list, classifiers: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted language and the smaller of its family and language margins."""
    num_rows = len(features.offsets) - 1
    predicted_families = np.zeros(num_rows, int)
    margins = np.full(num_rows, np.inf)
    if classifier_keys := _family_classifier_keys(families):
        scores = np.stack(
            [features.dot(classifiers[key]) for key in classifier_keys], axis=1
        )
        sorted_scores = np.sort(scores, axis=1).astype(float)
        predicted_families = scores.argmax(axis=1)
        margins = (sorted_scores[:, -1] - sorted_scores[:, -2]) / 2
    langs = np.empty(num_rows, object)
    for family_index in np.unique(predicted_families):
        row_indices = np.flatnonzero(predicted_families == family_index)
        family = families[family_index]
        predictions, min_margins = _predict_one_vs_one(
            features.take(row_indices), family, classifiers
        )
        langs[row_indices] = np.array(family, object)[predictions]
        margins[row_indices] = np.minimum(
            margins[row_indices], np.maximum(min_margins, 0)
        )
    return langs, margins


def _predict_one_vs_one(
    features: SparseRows, family: tuple, classifiers: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's predicted language index within the family and its minimum margin.

    The language with the most one-vs-one votes is chosen; ties go to the largest minimum margin.
    """
    margins = np.full((len(features.offsets) - 1, len(family), len(family)), np.inf)
    for (i, j), key in zip(
        combinations(range(len(family)), 2), _one_vs_one_keys(family)
    ):
        margins[:, i, j] = features.dot(classifiers[key])
        margins[:, j, i] = -margins[:, i, j]
    min_margins = margins.min(axis=2)
    predictions = ((margins > 0).sum(axis=2) + np.tanh(min_margins) / 4).argmax(axis=1)
    return predictions, min_margins[np.arange(len(predictions)), predictions]
