"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve their input columns; extra
columns pass through unchanged, regardless of name. Empty input produces empty output. Rows with a
null ``doc_id`` are filtered on their text as usual, but deduplication prefers rows that have an id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from civicpress.llm.decontamination import detect_contamination
from civicpress.llm.line_dedup import deduplicate_lines
from civicpress.llm.queries import languages_of, packed, read_table
from civicpress.llm.row_ids import id_or_surrogate, with_surrogate_ids
from civicpress.llm.simhash import find_near_duplicate_groups
from civicpress.storage import ScratchTables, checkpointed


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters, or no confidently identified language.

    The model is trained on the documents' own labels; without labels, no language is identified.
    """
    return _exclude_documents(
        docs, languages_of(with_surrogate_ids(docs)).filter("NOT accepted")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    ``n_chars`` is recomputed. Text that was already null or blank is left unchanged.
    """
    extra_columns = [name for name in docs.columns if name not in ("doc_id", "text")]
    extra_struct = struct(*(docs[f"`{name}`"] for name in extra_columns)).alias(
        "others"
    )
    deduplicated = deduplicate_lines(docs.select("doc_id", "text", extra_struct))
    retained_docs = deduplicated.filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    column_exprs = {name: col("others")[name] for name in extra_columns}
    column_exprs |= {"n_chars": length("text").cast("long")}
    return retained_docs.select(
        *(column_exprs.get(name, col(name)).alias(name) for name in docs.columns)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each SimHash group. Null and blank texts form one group."""
    return _exclude_documents(
        docs, find_near_duplicate_groups(with_surrogate_ids(docs)).filter("NOT kept")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Null texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _exclude_documents(
        docs,
        detect_contamination(with_surrogate_ids(docs), benchmark).filter(
            "contaminated"
        ),
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and its position in a training sequence.

    Null text is encoded as a single end-of-text token. Duplicate rows are each packed.
    """
    return packed(docs, with_ids=True)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_tables = ScratchTables()
    for _, stage in STAGES:
        docs = scratch_tables.write(stage(spark, docs, sf_dir))
        scratch_tables.release(keep_last=1)
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ids in ``excluded_docs``.

    Checkpointing the ids first gives Spark their size, so it can broadcast a small set of ids
    instead of shuffling the document text.
    """
    excluded_ids = checkpointed(excluded_docs.selectExpr("doc_id AS unwanted_id"))
    return docs.join(
        excluded_ids, id_or_surrogate() == excluded_ids["unwanted_id"], "left_anti"
    )
