"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from civicpress.llm.positional_index import as_term, find_phrases, build_postings, words
from civicpress.llm.row_ids import id_or_surrogate
from civicpress.storage import ScratchTables, checkpointed

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``item_id`` and ``terms`` for every sliding window of ``window_words`` words.

    A shorter item produces a single window, and an item with no words produces none.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    last_start = greatest(size("terms") - window_words + 1, lit(1))
    return (
        benchmark.select(
            "item_id", transform(words(col("text")), as_term).alias("terms")
        )
        .select(
            "item_id", "terms", explode(sequence(lit(1), last_start)).alias("first")
        )
        .select("item_id", F.slice("terms", col("first"), window_words).alias("terms"))
        .filter("size(terms) > 0")
    )


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_words``, ``hit_positions``, ``item_ids`` and ``contaminated`` per ``doc_id``.

    A word is a hit if it is part of any match of a benchmark window; see ``find_phrases`` for
    ``slop``. ``item_ids`` lists the matching items as sorted strings, excluding null ids.
    ``index`` is the documents' materialized ``build_postings`` output; if omitted, a temporary
    index is built for this call.

    Null text has no words. Duplicate benchmark items count once, while duplicate documents are
    preserved in the output. Documents with null ids are still searched. Other columns are ignored.
    An empty benchmark flags no documents, and empty ``documents`` gives an empty result.
    """
    with ScratchTables() as scratch:
        if index is None:
            index = scratch.write(build_postings(documents), compression="zstd")
        windows = build_benchmark_windows(benchmark, window_words)
        phrases = scratch.write(
            windows.select("terms")
            .distinct()
            .withColumn("phrase_id", monotonically_increasing_id())
        )
        matches = find_phrases(index, phrases, slop)
        phrase_items = (
            windows.join(phrases, "terms").select("phrase_id", "item_id").distinct()
        )
        matched_items = (
            matches.select("doc_id", "phrase_id")
            .distinct()
            .join(phrase_items, "phrase_id")
            .groupBy("doc_id")
            .agg(
                sort_array(collect_set(col("item_id").cast("string"))).alias("item_ids")
            )
        )
        hits = (
            matches.select("doc_id", explode("positions").alias("position"))
            .groupBy("doc_id")
            .agg(sort_array(collect_set("position")).alias("hit_positions"))
        )
        last_positions = index.groupBy("doc_id").agg(F.max("position").alias("last"))
        # Handle null ids separately to avoid rereading the text column for rows that have an id.
        with_id = documents.filter("doc_id IS NOT NULL").select("doc_id", "doc_id")
        without_id = documents.filter("doc_id IS NULL").select(
            "doc_id", id_or_surrogate()
        )
        return checkpointed(
            with_id.toDF("given_id", "doc_id")
            .union(without_id)
            .join(last_positions, "doc_id", "left")
            .join(hits, "doc_id", "left")
            .join(matched_items, "doc_id", "left")
            .selectExpr(
                "given_id AS doc_id",
                "coalesce(last + 1L, 0L) AS n_words",
                "coalesce(hit_positions, array()) AS hit_positions",
                "coalesce(item_ids, array()) AS item_ids",
                "hit_positions IS NOT NULL AS contaminated",
            )
        )
