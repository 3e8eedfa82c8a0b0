"""A positional inverted index stored as a table, with phrase and proximity search.

Only built-in Spark functions are used. The index is partitioned by document, like the corpus, so
building it needs no shuffle and frequent terms are spread across all tasks.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from civicpress.llm.joins import prefilter_by_keys
from civicpress.llm.row_ids import with_surrogate_ids
from civicpress.operators.joins import skew_join
from civicpress.storage import ScratchTables, checkpointed

# A word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_MATCH_KEY = ["phrase_id", "doc_id", "start"]


def words(text: Column) -> Column:
    """Split a text into words, preserving case. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def as_term(word: Column) -> Column:
    """Normalize a word to an index term by lowercasing A-Z only."""
    lowered = lower(word)
    can_use_lower = (octet_length(word) == length(word)) | (lowered == word)
    ascii_lowered = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(can_use_lower, lowered).otherwise(ascii_lowered)


def build_postings(documents: DataFrame) -> DataFrame:
    """Return the ``term``, ``doc_id`` and ``position`` (0-based) of every word in the corpus.

    Store the result to reuse it across benchmarks. Null ids are replaced with surrogate ids.
    """
    return (
        with_surrogate_ids(documents)
        .select("doc_id", posexplode(words(col("text"))).alias("position", "word"))
        .select(as_term(col("word")).alias("term"), "doc_id", "position")
    )


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all matches of phrases (unique ``phrase_id``, ``terms``) in a stored postings table.

    Returns ``phrase_id``, ``doc_id``, ``start`` and the matched ``positions``. A phrase matches at
    ``start`` if every term ``i`` occurs at ``start + i`` or up to ``slop`` words later. So a slop
    of 0 finds exact phrases, 1 allows an inserted word, and 2 a transposition. With slop, one word
    may match two equal terms within that distance. An empty phrase never matches.

    Candidate starts come from the postings of each phrase's rarest term, intersected with those of
    the second rarest. Frequent terms are looked up only in the remaining documents.
    """
    if slop < 0:
        raise ValueError("slop must not be negative")
    delay = explode(lit(list(range(slop + 1)))).alias("delay")
    with ScratchTables() as scratch:
        ranked_terms = scratch.write(_rank_terms_by_rarity(index, phrases))
        rarest = ranked_terms.filter("rank = 0")
        second_rarest = ranked_terms.filter("rank = least(1, n_terms - 1)")
        rare_postings = scratch.write(
            prefilter_by_keys(index, ranked_terms.filter("rank <= 1"), ["term"])
        )

        def find_starts(terms: DataFrame) -> DataFrame:
            matches = rare_postings.join(terms, "term").select("*", delay)
            return matches.selectExpr(
                "phrase_id", "doc_id", "position - offset - delay AS start"
            )

        candidates = scratch.write(
            find_starts(rarest).join(
                find_starts(second_rarest), _MATCH_KEY, "left_semi"
            )
        )
        expected_postings = (
            candidates.join(ranked_terms, "phrase_id")
            .select("*", delay)
            .withColumn("position", expr("start + offset + delay"))
        )
        candidate_postings = prefilter_by_keys(
            prefilter_by_keys(index, candidates, ["doc_id"]), ranked_terms, ["term"]
        )
        # Keep only the greatest start of a proximity match: the one where some term has zero delay.
        is_full_match = expr(
            "size(collect_set(offset)) = max(n_terms) AND min(delay) = 0"
        )
        return checkpointed(
            expected_postings.join(candidate_postings, ["doc_id", "position", "term"])
            .groupBy(*_MATCH_KEY)
            .agg(
                sort_array(collect_set("position")).alias("positions"),
                is_full_match.alias("all"),
            )
            .filter(col("all"))
            .drop("all")
        )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Rank each phrase's terms, rarest first. Drop phrases with a term missing from the corpus."""
    terms = phrases.select(
        "phrase_id",
        size("terms").alias("n_terms"),
        posexplode("terms").alias("offset", "term"),
    )
    frequencies = prefilter_by_keys(index, terms, ["term"]).groupBy("term").count()
    return (
        skew_join(terms, frequencies, ["term"])
        .groupBy("phrase_id", "n_terms")
        .agg(sort_array(collect_list(struct("count", "offset", "term"))).alias("known"))
        .filter("size(known) = n_terms")
        .select("phrase_id", "n_terms", posexplode("known").alias("rank", "entry"))
        .select("phrase_id", "n_terms", "rank", "entry.term", "entry.offset")
    )
