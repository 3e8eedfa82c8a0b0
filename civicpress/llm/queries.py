"""Queries that run each operator with default parameters on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from civicpress.llm import context_mixing, html_extraction, language_id, packing
from civicpress.llm.chat_formatting import format_conversations
from civicpress.llm.decontamination import detect_contamination
from civicpress.llm.embedding_dedup import find_near_duplicate_vectors
from civicpress.llm.line_dedup import deduplicate_lines
from civicpress.llm.row_ids import with_surrogate_ids, restore_original_ids
from civicpress.llm.sampling import held_out
from civicpress.llm.simhash import find_near_duplicate_groups
from civicpress.llm.tokenizing import resolve_tokenizer_path
from civicpress.llm.unigram import compute_unigram_scores

TOKENIZER_FILE = "word_bpe_49k.json"
# The number of folds, and the index of the fold held out from training.
SCORING_HOLDOUT = (7, 2)
LANGUAGE_HOLDOUT = (3, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context-mixing model and a unigram model.

    Documents with a null id are used for training and scored like any other.
    """
    documents = read_table(spark, data_dir, "documents")
    documents_with_ids = with_surrogate_ids(documents)
    train_documents = with_surrogate_ids(documents.filter(~held_out(*SCORING_HOLDOUT)))
    mixing_scores = context_mixing.score(
        documents_with_ids, context_mixing.train(train_documents)
    )
    scores = mixing_scores.join(
        compute_unigram_scores(documents_with_ids, train_documents), "doc_id"
    )
    return restore_original_ids(scores, documents).select(
        "doc_id",
        held_out(*SCORING_HOLDOUT).alias("held_out"),
        *(
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels of two thirds of the documents."""
    return languages_of(read_table(spark, data_dir, "documents"))


def languages_of(documents: DataFrame) -> DataFrame:
    is_held_out = held_out(*LANGUAGE_HOLDOUT)
    predictions = language_id.identify(
        documents, language_id.train(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    labelled = html_extraction.label_by_markup(
        html_extraction.sample_training_pages(pages)
    )
    return html_extraction.extract(pages, html_extraction.train(labelled)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_main_blocks",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packed(read_table(spark, data_dir, "documents"), with_ids=False)


def packed(documents: DataFrame, with_ids: bool) -> DataFrame:
    """Return packed pieces with a checksum of their token ids, and optionally the token ids."""
    pieces = packing.tokenize_into_pieces(
        documents, resolve_tokenizer_path(TOKENIZER_FILE)
    )
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids"))
    pieces_to_pack = pieces if with_ids else pieces.drop("token_ids")
    return packing.pack(pieces_to_pack, expected_pieces=documents.count())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage."""
    documents = read_table(spark, data_dir, "documents")
    return detect_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_positions)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document's text."""
    return deduplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-neighbour count and near-duplicate group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation for training, with valid turns."""
    return format_conversations(read_table(spark, data_dir, "conversations"))
