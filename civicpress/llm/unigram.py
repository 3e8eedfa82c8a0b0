"""A word-level unigram model with add-one smoothing, used as a language model baseline."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from civicpress.llm.batches import (
    select_id_and_text,
    slice_batches,
    sizes_to_offsets,
    append_suffix,
)
from civicpress.llm.row_ids import with_surrogate_ids, restore_original_ids
from civicpress.storage import ScratchTables, checkpointed

# Maximum number and byte length of tokens whose counts are broadcast. The rest are joined.
FREQUENT_TOKENS = 2**18
FREQUENT_TOKEN_BYTES = 64

_BATCH_BYTES = 2**22


def compute_unigram_scores(
    documents: DataFrame,
    training_df: DataFrame,
    max_frequent_tokens: int = FREQUENT_TOKENS,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. The score sums
    log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's training count, N is the
    number of training tokens and V is the vocabulary size. Null or blank text has only the end
    token. With no training rows, every score is 0. Duplicate training rows are all counted, while
    the output is deduplicated by ``doc_id``. Texts with a null id are scored individually.

    Counts are exact. Frequent tokens would skew a join, so they use a broadcast lookup and only the
    remaining tokens are joined.
    """
    with ScratchTables() as scratch:
        counts = scratch.write(count_tokens(training_df))
        total_tokens, vocab_size, frequent_counts = _summarize_vocabulary(
            counts, max_frequent_tokens
        )
        partial_scores = scratch.write(
            _score_frequent_tokens(with_surrogate_ids(documents), frequent_counts)
        )
        rare_scores = (
            partial_scores.select("row", explode("rare").alias("token"))
            .join(counts, "token")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(log10(col("count") + 1)).alias("rare_sum"),
            )
        )
        log_sum = col("log_sum") + coalesce("rare_sum", lit(0.0))
        score = log_sum - col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        scores = (
            partial_scores.join(rare_scores, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                expr("n_known + coalesce(n_rare, 0) AS n_known"),
                lit(total_tokens).cast("long").alias("train_tokens"),
                score.alias("base_score"),
            )
            .dropDuplicates(["doc_id"])
        )
        return checkpointed(restore_original_ids(scores, documents))


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its ``count``. The end token is the empty string."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BATCH_BYTES):
            counts = pc.value_counts(_tokenize(batch["text"]).values)
            yield pa.record_batch(counts.flatten(), ["token", "count"])

    partial_counts = select_id_and_text(documents).mapInArrow(
        count_batches, "token string, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase and split texts, appending a space so that each ends with the empty token."""
    padded = pc.ascii_ltrim_whitespace(append_suffix(pc.ascii_lower(texts), " "))
    return pc.ascii_split_whitespace(padded)


def _summarize_vocabulary(
    counts: DataFrame, max_frequent_tokens: int
) -> tuple[int, int, pa.Table]:
    """Return the token total, vocabulary size and up to ``max_frequent_tokens`` top token counts.

    The top tokens are selected by log-frequency bucket to avoid a global sort.
    """
    bucket = floor(4 * log2("count"))
    histogram = counts.groupBy(bucket).agg(count("*"), F.sum("count")).collect()
    total_tokens = 0
    vocab_size = 0
    min_bucket = math.inf
    for bucket_id, num_types, num_tokens in sorted(histogram, reverse=True):
        total_tokens = total_tokens + num_tokens
        vocab_size = vocab_size + num_types
        if vocab_size <= max_frequent_tokens:
            min_bucket = bucket_id
    frequent_counts = counts.filter(
        (bucket >= min_bucket) & (octet_length("token") <= FREQUENT_TOKEN_BYTES)
    )
    return total_tokens, vocab_size, frequent_counts.toArrow()


def _score_frequent_tokens(
    documents: DataFrame, frequent_counts: pa.Table
) -> DataFrame:
    """Return each document's partial sums over frequent tokens and its list of ``rare`` tokens."""
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(frequent_counts)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = broadcast_counts.value["token"].combine_chunks()
        log_counts = np.append(
            np.log10(broadcast_counts.value["count"].to_numpy() + 1), 0
        )
        for batch in slice_batches(batches, _BATCH_BYTES):
            tokens = _tokenize(batch["text"])
            offsets = tokens.offsets.to_numpy().astype(np.int64)
            vocab_indices = (
                pc.index_in(tokens.values, vocab).fill_null(len(vocab)).to_numpy()
            )
            is_rare = vocab_indices == len(vocab)
            n_rare = np.add.reduceat(is_rare, offsets[:-1], dtype=np.int64)
            rare_tokens = pa.ListArray.from_arrays(
                sizes_to_offsets(n_rare), tokens.values.filter(is_rare)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "n_known": np.diff(offsets) - n_rare,
                    "log_sum": np.add.reduceat(log_counts[vocab_indices], offsets[:-1]),
                    "rare": rare_tokens,
                }
            )

    schema = (
        "doc_id long, n_tokens long, n_known long, log_sum double, rare array<string>"
    )
    scores = select_id_and_text(documents).mapInArrow(score_batches, schema)
    return scores.withColumn("row", monotonically_increasing_id())
