"""Score documents by how well a context-mixing model of the corpus predicts them.

Each byte is encoded as a few binary decisions. Hashed contexts predict each decision from counts
over the whole training corpus, and one additional predictor uses the document itself. A gated
logistic mixer combines them and an adaptive probability map refines the result; both keep learning
online within each document. Garbage costs many bits per byte, while boilerplate and repetition
cost very few.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    substring,
)

from civicpress.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    select_id_and_text,
    slice_batches,
    windows,
)
from civicpress.llm.bit_predictors import PrefixCode, batch_sequences, encode_texts
from civicpress.llm.context_counts import (
    BUNDLE_BYTES,
    SPAN_COUNTS_SCHEMA,
    ContextCounts,
    decode_logits,
    partition_spans,
)
from civicpress.llm.context_reading import CommonGrams, TextContexts
from civicpress.llm.logistic_mixer import Mixer, read
from civicpress.llm.sampling import bounded_sample, hash_to_unit_interval
from civicpress.session import session_conf
from civicpress.storage import ScratchTables, checkpointed

# Maximum number of documents, one passage each, used to fit the mixer's initial weights.
TUNING_DOCUMENTS = 512
TUNING_PASSAGE_CHARS = 4096

_TUNING_SHARE = 8
_TUNING_STEPS = 200
_TUNING_GROUP_BYTES = 2**13
# Lookup requests and responses are larger than the texts, so bundles are processed in waves with
# only one wave's lookups on disk at a time. Each wave rescans the counts table.
_MAX_WAVES = 3
_MIN_BUNDLES_PER_WAVE = 12
# Spark otherwise keeps the shuffle files of a finished step until its next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ContextModel(NamedTuple):
    counts: ContextCounts
    mixer: Mixer


def train(
    documents: DataFrame, tuning_documents: int = TUNING_DOCUMENTS
) -> ContextModel:
    """Build context counts over all texts and fit the mixer's initial weights.

    The mixer is fitted on a bounded sample that is held out from the counts, so it learns how to
    weight each context on unseen text. Null text is treated as empty and duplicate rows are counted
    each time. With empty input, the model relies only on online learning within each document.
    """
    texts = select_id_and_text(documents)
    with session_conf(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        row_count, text_bytes = texts.agg(
            count("*"), F.sum(octet_length("text"))
        ).first()
        passages = _sample_tuning_passages(texts, tuning_documents, row_count)
        sample = encode_texts(passages)
        code = PrefixCode.fitted(windows(*sample))
        counts = ContextCounts.of(texts, code, text_bytes or 0)
        held_out_logits = (
            counts.opinions_on(*sample, leave_out=True) if len(passages) else []
        )

    batches = list(batch_sequences(*sample, _TUNING_GROUP_BYTES))
    mixer = Mixer.untrained()
    rng = np.random.default_rng(0)
    for _ in range(min(_TUNING_STEPS, 8 * len(batches))):
        _, mixer = read(
            batches[rng.integers(len(batches))], code, held_out_logits, mixer
        )
    return ContextModel(counts, mixer)


def score(documents: DataFrame, model: ContextModel) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``bits``, ``bits_per_byte`` and ``score`` for each document.

    The score is the log10 probability of the normalized text: A-Z lowercased, words separated by
    single spaces, and an end-of-text marker that counts as one byte. A null or blank text consists
    of the marker only. Identical texts get the same score regardless of other rows, and duplicate
    rows are each scored. Null ids are preserved, other columns are ignored, and empty input gives
    an empty result. Each text is processed whole, so task memory scales with the longest text.
    """
    broadcast_code = model.counts.shared_code
    num_shards = model.counts.shards
    mixer = model.mixer
    spark = documents.sparkSession
    with session_conf(spark, _SHUFFLE_CLEANUP_CONF):
        broadcast_grams = spark.sparkContext.broadcast(
            tuple(model.counts.common_grams())
        )

    def build_contexts(batch: pa.RecordBatch) -> TextContexts:
        return TextContexts(
            *flatten_to_bytes(batch["text"]), CommonGrams(*broadcast_grams.value)
        )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, payload in zip(batch["bundle"].to_pylist(), batch["rows"]):
                yield partition_spans(
                    build_contexts(_deserialize_bundle(payload)).spans(),
                    None,
                    num_shards,
                    bundle_id,
                )

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        batch = _deserialize_bundle(bundle["rows"][0])
        code = PrefixCode(*broadcast_code.value)
        data, offsets = flatten_to_bytes(batch["text"])
        context_logits = build_contexts(batch).opinions(code, decode_logits(responses))
        pa.default_memory_pool().release_unused()
        bits = np.zeros(len(batch))
        for sequences in batch_sequences(data, offsets):
            np.add.at(
                bits, sequences.rows, read(sequences, code, context_logits, mixer)[0]
            )
        return pa.table(
            {"doc_id": batch["doc_id"], "n_bytes": np.diff(offsets), "bits": bits}
        )

    def score_wave(bundles: DataFrame) -> DataFrame:
        responses = model.counts.answers(
            bundles.mapInArrow(build_requests, SPAN_COUNTS_SCHEMA)
        )
        return checkpointed(
            bundles.groupBy("bundle")
            .cogroup(responses.groupBy("bundle"))
            .applyInArrow(score_bundle, "doc_id long, n_bytes long, bits double")
        )

    with session_conf(spark, _SHUFFLE_CLEANUP_CONF), ScratchTables() as scratch:
        serialized = select_id_and_text(documents).mapInArrow(
            _serialize_bundles, "rows binary"
        )
        bundles = scratch.write(
            serialized.withColumn("bundle", monotonically_increasing_id())
        )
        num_waves = min(max(bundles.count() // _MIN_BUNDLES_PER_WAVE, 1), _MAX_WAVES)
        # A bundle id has the partition id in its upper bits and the row number in the lower 33.
        wave_id = (shiftright("bundle", 33) + col("bundle")) % num_waves
        scored = reduce(
            DataFrame.union,
            [score_wave(bundles.filter(wave_id == n)) for n in range(num_waves)],
        )
    broadcast_grams.destroy()
    return scored.withColumns(
        {"bits_per_byte": expr("bits / n_bytes"), "score": col("bits") * -math.log10(2)}
    )


def _sample_tuning_passages(
    texts: DataFrame, tuning_documents: int, row_count: int
) -> pa.Array:
    sample = bounded_sample(
        texts, "doc_id", min(tuning_documents, row_count // _TUNING_SHARE), row_count
    )
    max_offset = greatest(length("text") - TUNING_PASSAGE_CHARS, lit(0))
    passage = substring(
        "text",
        (hash_to_unit_interval("text") * max_offset).cast("int") + 1,
        TUNING_PASSAGE_CHARS,
    )
    return pa.array([text for (text,) in sample.select(passage).collect()], pa.string())


def _serialize_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each slice of encoded texts as one value, to cogroup intact with its responses."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in slice_batches(batches, BUNDLE_BYTES):
        encoded = to_binary_array(*encode_texts(batch["text"]))
        batch = pa.record_batch({"doc_id": batch["doc_id"], "text": encoded})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_bundle(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()
