import math
import time
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from civicpress.llm import bit_predictors, context_mixing, logistic_mixer, queries
from civicpress.llm.batches import windows
from civicpress.llm.unigram import compute_unigram_scores
from civicpress.storage import ScratchTables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import sum_plan_metric

TRAINING_TEXTS = [generate_text(seed, 300) for seed in range(80)] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.train(create_documents_df(spark, TRAINING_TEXTS))


def reference_contexts(text, position):
    prefix = b" " * 7 + text[:position]
    _, previous_word, word = prefix.rsplit(b" ", 2)
    word_contexts = [(prefix[-2:], word), (prefix[-2:], previous_word, word)]
    return [prefix[-3:], prefix[-4:], prefix[-5:], *word_contexts]


def reference_decisions(texts, code):
    """Yield each byte's contexts and the (node, bit) decisions that encode it."""
    for text in texts:
        data, offsets = bit_predictors.encode_texts(pa.array([text or ""]))
        for position, symbol in enumerate(code.symbols(windows(data, offsets))):
            steps = slice(
                code.starts[symbol], code.starts[symbol] + code.lengths[symbol]
            )
            path = list(zip(code.nodes[steps].tolist(), code.bits[steps].tolist()))
            yield reference_contexts(data.tobytes(), position), path


def reference_unigram_scores(texts, training_texts):
    counts = Counter(
        token for text in training_texts for token in [*split_on_whitespace(text), None]
    )
    for text in texts:
        frequencies = [counts[token] for token in [*split_on_whitespace(text), None]]
        score = sum(
            math.log10((c + 1) / (counts.total() + len(counts) + 1))
            for c in frequencies
        )
        yield len(frequencies), sum(
            c > 0 for c in frequencies
        ), counts.total(), pytest.approx(score)


@pytest.mark.parametrize("frequent_tokens", [0, 40, 10**6])
def test_unigram_scores_are_independent_of_broadcast_size(spark, frequent_tokens):
    texts = [*EDGE_CASE_TEXTS, generate_text(500, 200), "unheard of", "x" * 100]
    training_texts = [*TRAINING_TEXTS, "x" * 100]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "token count row rare n_tokens"
    )
    actual = collect_by_id(
        compute_unigram_scores(
            docs.union(docs),
            create_documents_df(spark, training_texts),
            frequent_tokens,
        )
    )
    assert [actual[i][1:] for i in range(len(texts))] == list(
        reference_unigram_scores(texts, training_texts)
    )


@pytest.mark.parametrize(
    "start", [b"", generate_text(7, 90).encode(), b"kalo mi nupe ra " * 40 + b"ka"]
)
def test_next_byte_probabilities_sum_to_one(model, start):
    def compute_bits(texts):
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.arange(len(texts) + 1) * len(texts[0])
        rows = np.arange(len(texts))
        positions = np.arange(len(data))
        batch = bit_predictors.SequenceBatch(
            windows(data, offsets), offsets, rows, positions
        )
        predictions = model.counts.opinions_on(data, offsets)
        return logistic_mixer.read(batch, model.counts.code, predictions, model.mixer)[
            0
        ]

    prefix_bits = compute_bits([start])[0] if start else 0
    probabilities = 2 ** (
        prefix_bits - compute_bits([start + bytes([byte]) for byte in range(256)])
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("leave_out", [False, True])
def test_distributed_counts_match_reference(model, leave_out):
    counts = defaultdict(lambda: [0, 0])
    for contexts, path in reference_decisions(
        TRAINING_TEXTS[2 * leave_out :], model.counts.code
    ):
        for context_type, context in enumerate(contexts):
            for node, bit in path:
                counts[context_type, context, node][bit] += 1
    texts = TRAINING_TEXTS[:2] + (
        [] if leave_out else [generate_text(700, 200), "quite unheard of 🙂", ""]
    )
    predictions = model.counts.opinions_on(
        *bit_predictors.encode_texts(pa.array(texts)), leave_out
    )
    actual, expected = [], []
    for position, (contexts, path) in enumerate(
        reference_decisions(texts, model.counts.code)
    ):
        for context_type, (context, (logits, starts)) in enumerate(
            zip(contexts, predictions, strict=True)
        ):
            actual.extend(logits[starts[position] :][: len(path)])
            for zeros, ones in (
                counts[context_type, context, node] for node, _ in path
            ):
                expected.append(
                    bit_predictors.LOGIT_SCALE * math.log((ones + 0.4) / (zeros + 0.4))
                )
    np.testing.assert_allclose(actual, expected, atol=0.5001)


def test_unseen_prose_bits_per_byte_is_between_repetition_and_noise(spark, model):
    noise = bytes(np.random.default_rng(0).integers(33, 127, 3000, np.uint8)).decode()
    texts = [generate_text(900, 600), noise, (generate_text(901, 30) + " ") * 20]
    scores = collect_by_id(
        context_mixing.score(create_documents_df(spark, texts), model)
    )
    prose_bpb, noise_bpb, repeated_bpb = (scores[i].bits_per_byte for i in range(3))
    assert repeated_bpb < 0.6 and 1.6 < prose_bpb < 2.0 and noise_bpb > 6


@pytest.mark.parametrize("between", ["minuperasito", "minuperasito "])
def test_model_learns_word_and_bigram_contexts(spark, between):
    training_texts = [f"ka{between}bre", f"lo{between}dal"]
    swapped_texts = [f"ka{between}dal", f"lo{between}bre"]
    model = context_mixing.train(create_documents_df(spark, training_texts * 40))
    scores = collect_by_id(
        context_mixing.score(
            create_documents_df(spark, training_texts + swapped_texts), model
        )
    )
    assert scores[0].bits + scores[1].bits + 2 < scores[2].bits + scores[3].bits


def test_mixer_adapts_within_short_document(model, monkeypatch):
    encoded = bit_predictors.encode_texts(pa.array([generate_text(902, 200)[:330]]))
    (batch,) = bit_predictors.batch_sequences(*encoded)
    predictors = model.counts.code, model.counts.opinions_on(*encoded), model.mixer
    adaptive_bits = logistic_mixer.read(batch, *predictors)[0]
    monkeypatch.setattr(logistic_mixer, "MIXER_RATE", 0)
    assert adaptive_bits != logistic_mixer.read(batch, *predictors)[0]


def test_mixer_adapts_to_out_of_domain_document(spark, model, monkeypatch):
    out_of_domain = pa.array(
        [generate_text(1, 4000, ["sik", "lam", "ur", "ne", "pov"])]
    )
    encoded = bit_predictors.encode_texts(out_of_domain)
    (batch,) = bit_predictors.batch_sequences(*encoded)
    predictors = model.counts.code, model.counts.opinions_on(*encoded), model.mixer
    adaptive_bits = logistic_mixer.read(batch, *predictors)[0]
    monkeypatch.setattr(logistic_mixer, "MIXER_RATE", 0)
    monkeypatch.setattr(logistic_mixer, "REFINER_RATE", 0)
    assert adaptive_bits < 0.8 * logistic_mixer.read(batch, *predictors)[0]


def test_long_range_repeat_costs_fewer_bits(spark, model):
    # Use random noise so that its contexts do not recur in the filler text.
    noise = np.random.default_rng(1).integers(33, 65, (2, 2000), np.uint8)
    passage, unseen_passage = (bytes(row).decode() for row in noise)
    prefix = f"{passage} {generate_text(904, 30_000)} "
    texts = [prefix, prefix + passage, prefix + unseen_passage]
    scores = collect_by_id(
        context_mixing.score(create_documents_df(spark, texts), model)
    )
    assert scores[1].bits - scores[0].bits < 0.8 * (scores[2].bits - scores[0].bits)


def test_scores_are_independent_of_partitioning_and_duplicates(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_text(3, 120_000), "KA  lo\n", "ka lo"]
    docs = with_conflicting_columns(
        create_documents_df(spark, texts), "score bits n_bytes"
    )
    baseline = collect_by_id(context_mixing.score(docs.coalesce(1), model))
    repartitioned = context_mixing.score(
        docs.union(docs).repartition(5), model
    ).collect()
    assert sorted(repartitioned) == sorted([*baseline.values()] * 2)
    for i, text in enumerate(texts):
        assert (
            baseline[i].n_bytes == len(" ".join(split_on_whitespace(text)).encode()) + 1
        )
        assert -math.inf < baseline[i].score < 0
    assert baseline[0].score == baseline[1].score == baseline[2].score
    assert baseline[len(texts) - 1].score == baseline[len(texts) - 2].score


def test_handles_empty_training_and_scoring_inputs(spark):
    empty_df = create_documents_df(spark, [])
    single_doc_df = create_documents_df(spark, ["ka lo"])
    untrained = context_mixing.train(empty_df)
    assert context_mixing.score(
        single_doc_df, untrained
    ).first().bits_per_byte == pytest.approx(8)
    assert context_mixing.score(empty_df, untrained).isEmpty()
    assert compute_unigram_scores(single_doc_df, empty_df).first()[1:] == (3, 0, 0, 0.0)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_mask = [
        crc32(str(i).encode()) % 7 == 2 for i in range(len(TRAINING_TEXTS))
    ]
    altered = [
        "something else" if is_held_out else text
        for text, is_held_out in zip(TRAINING_TEXTS, held_out_mask)
    ]
    results = []
    for name, texts in [("plain", TRAINING_TEXTS), ("altered", altered)]:
        create_documents_df(spark, texts).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        results.append(
            collect_by_id(queries.language_model_scores(spark, str(tmp_path / name)))
        )
    assert [results[0][i].held_out for i in range(len(held_out_mask))] == held_out_mask
    assert [
        results[0][i] != results[1][i] for i in range(len(held_out_mask))
    ] == held_out_mask


def test_bigrams_are_shuffled_once_rather_than_per_byte(spark, monkeypatch):
    original_write = ScratchTables.write
    shuffle_bytes = []

    def write_with_metrics(self, df):
        shuffle_bytes.append(
            sum_plan_metric(df.select("*"), "Exchange", "shuffleBytesWritten")
        )
        return original_write(self, df)

    monkeypatch.setattr(ScratchTables, "write", write_with_metrics)
    texts = [generate_text(seed, 2000) for seed in range(40)]
    context_mixing.train(create_documents_df(spark, texts).coalesce(1))
    assert 0 < sum(shuffle_bytes) < 1.5 * sum(map(len, texts))


def test_counts_match_reference_for_short_long_and_unicode_words(spark):
    words = [
        "a",
        "of",
        "the",
        "that",
        "these",
        "é🙂",
        *("x" * n for n in (15, 16, 20, 21, 60)),
    ]
    texts = [
        f"{first} {second} {first}" for first in words for second in words
    ] + EDGE_CASE_TEXTS[1:]
    model = context_mixing.train(create_documents_df(spark, texts[::2] * 2))
    counts = Counter(
        (context_type, context, *decision)
        for contexts, path in reference_decisions(texts[::2] * 2, model.counts.code)
        for context_type, context in enumerate(contexts)
        for decision in path
    )
    predictions = model.counts.opinions_on(
        *bit_predictors.encode_texts(pa.array(texts))
    )
    actual, odds = [], []
    for position, (contexts, path) in enumerate(
        reference_decisions(texts, model.counts.code)
    ):
        for context_type, (context, (logits, starts)) in enumerate(
            zip(contexts, predictions, strict=True)
        ):
            actual.extend(logits[starts[position] :][: len(path)])
            for node, _ in path:
                zeros, ones = (
                    counts[context_type, context, node, bit] for bit in (0, 1)
                )
                odds.append((ones + 0.4) / (zeros + 0.4))
    np.testing.assert_allclose(
        actual, bit_predictors.LOGIT_SCALE * np.log(odds), atol=0.5001
    )


def test_shuffle_bytes_per_scoring_step_are_bounded_by_input_size(
    spark, model, monkeypatch
):
    texts = [generate_text(seed, 5000) for seed in range(36)]
    expected = collect_by_id(
        context_mixing.score(create_documents_df(spark, texts), model)
    )
    original_write = ScratchTables.write
    shuffle_bytes = []

    def write_with_metrics(self, df):
        shuffle_bytes.append(
            sum_plan_metric(df.select("*"), "Exchange", "shuffleBytesWritten")
        )
        return original_write(self, df)

    monkeypatch.setattr(ScratchTables, "write", write_with_metrics)
    repartitioned_df = (
        create_documents_df(spark, texts).coalesce(1).repartition(len(texts))
    )
    assert collect_by_id(context_mixing.score(repartitioned_df, model)) == expected
    assert 0 < max(shuffle_bytes) < 3 * sum(map(len, texts))


def test_training_and_scoring_clean_up_shuffle_files(spark):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    docs = create_documents_df(spark, TRAINING_TEXTS)
    context_mixing.score(docs, context_mixing.train(docs))
    deadline = time.monotonic() + 10
    while (
        remaining_files := list_shuffle_files() - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not remaining_files


def test_scores_are_independent_of_broadcast_ngrams(spark, model):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(905, 400),
        generate_text(906, 200, ["sik", "lam", "ka", "lo"]),
    ]
    encoded = bit_predictors.encode_texts(pa.array(texts))
    (batch,) = bit_predictors.batch_sequences(*encoded)
    shard_predictions = model.counts.opinions_on(*encoded)
    expected, _ = logistic_mixer.read(
        batch, model.counts.code, shard_predictions, model.mixer
    )
    actual = collect_by_id(
        context_mixing.score(create_documents_df(spark, texts), model)
    )
    assert [actual[row].bits for row in batch.rows] == list(expected)
    assert len(model.counts.common_grams().grams) > 1000


def test_leave_out_counts_are_clamped_at_zero_for_truncated_passages(model):
    code = model.counts.code
    passages = [TRAINING_TEXTS[0][3:501], TRAINING_TEXTS[1][8:703], "kalomix zubreq"]
    successor_counts = defaultdict(Counter)
    for texts, weight in [(TRAINING_TEXTS, 1), (passages, -1)]:
        for contexts, path in reference_decisions(texts, code):
            for key in enumerate(contexts):
                successor_counts[key][tuple(path)] += weight
    predictions = model.counts.opinions_on(
        *bit_predictors.encode_texts(pa.array(passages)), True
    )
    actual, odds = [], []
    for position, (contexts, path) in enumerate(reference_decisions(passages, code)):
        for key, (logits, starts) in zip(enumerate(contexts), predictions, strict=True):
            actual.extend(logits[starts[position] :][: len(path)])
            positive_counts = (+successor_counts[key]).items()
            for node, _ in path:
                zeros, ones = (
                    sum(
                        n
                        for symbol_path, n in positive_counts
                        if (node, bit) in symbol_path
                    )
                    for bit in (0, 1)
                )
                odds.append((ones + 0.4) / (zeros + 0.4))
    np.testing.assert_allclose(
        actual, bit_predictors.LOGIT_SCALE * np.log(odds), atol=0.5001
    )
