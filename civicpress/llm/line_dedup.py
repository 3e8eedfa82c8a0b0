"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence.

Near duplicates are found with a deletion-neighbourhood join (Bocek et al., "Fast similarity search
in large dictionaries", 2007): two lines within ``k`` edits become equal once at most ``k`` units
are deleted from each. The join runs at character level for typos and at word level for rewordings.
Only built-in Spark functions are used. Lines are ordered by ``doc_id`` and then by line number,
and the smallest such key is the earliest.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    length,
    levenshtein,
    lit,
    posexplode,
    regexp_replace,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from civicpress.llm.joins import prefilter_by_keys
from civicpress.llm.row_ids import id_or_surrogate, with_surrogate_ids
from civicpress.operators.joins import skew_join
from civicpress.storage import ScratchTables, checkpointed

MAX_EDITS = 1
# Below this many characters or words, one edit can change the meaning, e.g. "St." to "It.".
MIN_UNITS = 10

_LINE_KEY = ["doc_id", "line_no"]
_DIGEST_COLUMNS = ["digest", "check"]
_MIN_CHUNK_UNITS = 32


class _EditUnit(NamedTuple):
    """An edit granularity: SQL for a line's ``sequence`` of units, and its size/slice functions."""

    name: str
    sequence: str
    size: str
    part: str


_CHARACTERS = _EditUnit("characters", "line", "length", "substring")
_WORDS = _EditUnit(
    "words", r"array_remove(split(line, r'\s+'), '')", "array_size", "slice"
)
_UNITS = (_CHARACTERS, _WORDS)
_IRREGULAR_WHITESPACE = ("  ", "\t", "\x0b", "\f", "\r")


def deduplicate_lines(documents: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines``, and add ``n_lines`` and ``n_removed``.

    The remaining lines keep their order. A null text stays null and has no lines; a text that loses
    every line becomes empty. Rows sharing a ``doc_id`` are treated as duplicates and get the same
    result. Other columns pass through, but existing ``n_lines`` and ``n_removed`` are replaced. A
    null id stays null, and its row sorts late, by its surrogate id (see ``row_ids``). Empty input
    gives empty output.
    """
    removals = (
        find_duplicate_lines(documents, max_edits)
        .groupBy(col("doc_id").alias("n_lines"))
        .agg(collect_list("line_no").alias("n_removed"))
    )
    # To avoid name collisions, reuse the count columns for the join key and the arrays to count.
    kept_indices_sql = "array_except(transform(n_lines, (line, i) -> i), n_removed)"
    deduped_text_sql = (
        f"array_join(transform({kept_indices_sql}, i -> n_lines[i]), '\\n')"
    )
    return (
        documents.drop("n_lines", "n_removed")
        .join(removals, id_or_surrogate() == col("n_lines"), "left")
        .withColumn("n_lines", split("text", "\n"))
        .withColumns(
            {
                "text": expr(f"if(n_removed IS NULL, text, {deduped_text_sql})"),
                "n_lines": coalesce(array_size("n_lines"), lit(0)).cast("long"),
                "n_removed": coalesce(array_size("n_removed"), lit(0)).cast("long"),
            }
        )
    )


def find_duplicate_lines(documents: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """Return each line within ``max_edits`` of an earlier line, along with its earliest match.

    Returns ``doc_id``, ``line_no`` (0-based), ``first_doc_id``, ``first_line_no`` and ``edits``.
    Lines are split on line feeds. An edit inserts, deletes or substitutes either a code point or a
    whitespace-delimited word, and ``edits`` is the smaller of the two distances. Each distance
    applies only if both lines have at least ``MIN_UNITS`` of that unit, so very short lines must
    match exactly. The earlier line may itself be a duplicate. Exact duplicates are detected by a
    128-bit digest and point to their first occurrence. Blank lines are treated as formatting and
    never match. A null id is reported as its surrogate id. Only identical lines have distance 0: a
    whitespace-only change counts as one edit.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = with_surrogate_ids(documents.select("doc_id", "text"))
    with ScratchTables() as scratch:
        lines = scratch.write(_with_blocking_keys(_explode_lines(texts), max_edits))
        duplicates = scratch.write(
            _find_exact_duplicates(lines.select(*_LINE_KEY, *_DIGEST_COLUMNS), scratch)
        )
        if max_edits:
            duplicates = duplicates.union(
                _find_near_duplicates(texts, lines, duplicates, max_edits, scratch)
            )
        return checkpointed(
            duplicates.selectExpr(
                *_LINE_KEY,
                "first.doc_id AS first_doc_id",
                "first.line_no AS first_line_no",
                "edits",
            ).distinct()
        )


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(col("line").rlike(r"\S"))


def _with_blocking_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Replace each line's text with its digest and its ``_segment_keys`` for each edit unit.

    Word segments are substrings of the whitespace-normalized line, which is far cheaper than
    splitting it.
    """
    has_irregular_whitespace = reduce(
        or_, (col("line").contains(whitespace) for whitespace in _IRREGULAR_WHITESPACE)
    )
    normalized = trim(
        when(has_irregular_whitespace, regexp_replace("line", r"\s+", " ")).otherwise(
            col("line")
        )
    )

    def slice_chars_sql(text: str, count: str, from_end: bool) -> str:
        return f"{'right' if from_end else 'left'}({text}, {count})"

    def slice_words_sql(text: str, count: str, from_end: bool) -> str:
        return f"substring_index({text}, ' ', {'-' if from_end else ''}({count}))"

    lines_with_lengths = lines.withColumn("spaced", normalized).selectExpr(
        "*",
        "length(line) AS n_characters",
        "octet_length(spaced) - octet_length(replace(spaced, ' ')) + 1 AS n_words",
    )
    return lines_with_lengths.select(
        *_LINE_KEY,
        xxhash64("line").alias("digest"),
        xxhash64(lit("check"), "line").alias("check"),
        _segment_keys("line", "n_characters", slice_chars_sql, max_edits).alias(
            _CHARACTERS.name
        ),
        _segment_keys("spaced", "n_words", slice_words_sql, max_edits).alias(
            _WORDS.name
        ),
    )


def _find_exact_duplicates(lines: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Return the exact duplicates of earlier lines, each with its ``first`` occurrence."""
    duplicate_digests = scratch.write(
        lines.groupBy("digest").count().filter("count > 1")
    )
    candidates = prefilter_by_keys(lines, duplicate_digests, ["digest"])
    first_occurrences = candidates.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(struct(*_LINE_KEY)).alias("first")
    )
    return (
        skew_join(candidates, first_occurrences, _DIGEST_COLUMNS)
        .filter(struct(*_LINE_KEY) > col("first"))
        .select(*_LINE_KEY, "first", lit(0).alias("edits"))
    )


def _find_near_duplicates(
    texts: DataFrame,
    keyed_lines: DataFrame,
    exact_duplicates: DataFrame,
    max_edits: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return first occurrences that are within ``max_edits`` of an earlier, different line."""

    def find_candidate_keys(unit: _EditUnit) -> DataFrame:
        segments = keyed_lines.select(
            *_LINE_KEY, "digest", explode(unit.name).alias("key")
        )
        line_keys = (
            _filter_shared_keys(segments, col("digest"), scratch)
            .select(*_LINE_KEY)
            .distinct()
        )
        return scratch.write(line_keys.join(exact_duplicates, _LINE_KEY, "left_anti"))

    keys_per_unit = [find_candidate_keys(unit) for unit in _UNITS]
    candidate_keys = keys_per_unit[0].union(keys_per_unit[1]).distinct()
    lines = prefilter_by_keys(
        _explode_lines(prefilter_by_keys(texts, candidate_keys, ["doc_id"])),
        candidate_keys,
        _LINE_KEY,
    )
    candidates = scratch.write(lines.join(candidate_keys, _LINE_KEY))
    char_matches, word_matches = (
        _match_lines(candidates.join(unit_keys, _LINE_KEY), unit, max_edits, scratch)
        for unit, unit_keys in zip(_UNITS, keys_per_unit)
    )
    return (
        char_matches.union(word_matches)
        .groupBy(*_LINE_KEY)
        .agg(F.min(when(col("edits") >= 0, struct("first", "edits"))).alias("match"))
        .filter("match IS NOT NULL")
        .select(*_LINE_KEY, "match.*")
    )


def _match_lines(
    lines: DataFrame, unit: _EditUnit, max_edits: int, scratch: ScratchTables
) -> DataFrame:
    """Pair lines with earlier candidates (``first``); ``edits`` is -1 if above ``max_edits``."""
    sequences = scratch.write(lines.selectExpr(*_LINE_KEY, f"{unit.sequence} AS line"))
    word_hashes = expr("transform(line, word -> xxhash64(word))")
    encoded = sequences.withColumn("line", word_hashes) if unit is _WORDS else sequences
    with ScratchTables() as local_scratch:
        all_variants = local_scratch.write(
            _generate_deletion_variants(local_scratch.write(encoded), unit, max_edits)
        )
        variants = scratch.write(
            _filter_shared_keys(all_variants, xxhash64(*_LINE_KEY), local_scratch)
        )

    # Lines with the same variant and gaps all match the same lines. Join only to the earliest of
    # each group, so that a hot key produces no more pairs than rows.
    earliest = variants.groupBy("key", col("gaps").alias("first_gaps")).agg(
        F.min(struct(*_LINE_KEY)).alias("first")
    )
    candidates = (
        skew_join(variants, earliest, ["key"])
        .filter(col("first") < struct(*_LINE_KEY))
        .withColumn(
            "edits",
            F.size(
                array_union(
                    _number_gap_occurrences("gaps"),
                    _number_gap_occurrences("first_gaps"),
                )
            ),
        )
        .filter(col("edits") <= max_edits)
        .groupBy(*_LINE_KEY, "first")
        .agg(F.min(struct("edits", "gaps", "first_gaps")).alias("proof"))
    )
    other_lines = sequences.select(
        struct(*_LINE_KEY).alias("first"), col("line").alias("other")
    )
    pairs = candidates.join(sequences, _LINE_KEY).join(other_lines, "first")
    scored_pairs = (
        _with_word_edit_distance(pairs)
        if unit is _WORDS
        else _with_edit_distance(pairs, max_edits)
    )
    return scored_pairs.select(*_LINE_KEY, "first", "edits")


def _filter_shared_keys(
    keyed_lines: DataFrame, line_id: Column, scratch: ScratchTables
) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one line. Few other rows are shuffled twice."""
    shared_keys = scratch.write(
        keyed_lines.groupBy("key")
        .agg((F.min(line_id) != F.max(line_id)).alias("shared"))
        .filter("shared")
        .select("key")
    )
    return skew_join(
        prefilter_by_keys(keyed_lines, shared_keys, ["key"]),
        shared_keys,
        ["key"],
        "left_semi",
    )


def _segment_keys(
    text_column: str,
    length_column: str,
    slice_sql: Callable[[str, str, bool], str],
    max_edits: int,
) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, one segment is unchanged and occurs
    at nearly the same offset in the longer line (Li et al., "Pass-Join", 2011). A line that shares
    no key has no match, so its deletion variants need not be generated. Short lines get no keys.

    ``slice_sql`` returns the SQL that takes a number of units from the start or end of a text.
    """
    keys = []
    for length_diff in range(max_edits + 1):
        shorter_length = f"bigint(greatest({length_column} - {length_diff}, 0))"
        boundaries = [
            f"int({shorter_length} * {i} div {max_edits + 1})"
            for i in range(max_edits + 2)
        ]
        for segment, (start, stop) in enumerate(pairwise(boundaries)):
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                prefix_sql = (
                    slice_sql(text_column, f"{stop} + {shift}", False)
                    if segments_after
                    else text_column
                )
                segment_sql = (
                    slice_sql(prefix_sql, f"{stop} - {start}", True)
                    if segment
                    else prefix_sql
                )
                keys.append(f"xxhash64({shorter_length}, {segment}, {segment_sql})")
    return expr(f"if({length_column} >= {MIN_UNITS}, array({', '.join(keys)}), NULL)")


def _generate_deletion_variants(
    lines: DataFrame, unit: _EditUnit, max_edits: int
) -> DataFrame:
    """Return the hash ``key`` and ``gaps`` of every variant with up to ``max_edits`` deletions.

    A gap is an offset in the variant at which a unit was deleted. Deletions are applied from left
    to right, so each combination is generated once.
    """
    shortened = lines.select(
        *_LINE_KEY, "line", array().cast("array<int>").alias("gaps")
    )
    variants = _with_chunk_hashes(shortened, unit, 0).selectExpr(
        *_LINE_KEY, "gaps", f"{_xor_hashes_sql('in_place')} AS key"
    )
    min_gap_sql = "coalesce(try_element_at(gaps, -1), 0)"
    shortened_line_sql = _delete_unit_sql("line", "gap", unit)
    for _ in range(max_edits):
        shortened = shortened.filter(f"{unit.size}(line) > {min_gap_sql}")
        variants = variants.union(
            _hash_deletions(shortened, unit)
            .filter(f"gap >= {min_gap_sql}")
            .selectExpr(*_LINE_KEY, "concat(gaps, array(gap)) AS gaps", "key")
        )
        shortened = shortened.selectExpr(
            "*", f"explode(sequence({min_gap_sql}, {unit.size}(line) - 1)) AS gap"
        ).selectExpr(
            *_LINE_KEY,
            f"{shortened_line_sql} AS line",
            "concat(gaps, array(gap)) AS gaps",
        )
    return variants


def _delete_unit_sql(line: str, offset: str, unit: _EditUnit) -> str:
    suffix_sql = f"{unit.part}({line}, {offset} + 2, {unit.size}({line}))"
    return f"concat({unit.part}({line}, 1, {offset}), {suffix_sql})"


def _with_chunk_hashes(
    lines: DataFrame, unit: _EditUnit, num_deletions: int
) -> DataFrame:
    """Split each line into chunks and hash them, ahead of deleting ``num_deletions`` units.

    A text's key combines its chunk hashes. A deletion leaves earlier chunks ``in_place`` and shifts
    later chunks by one (``moved``), so only one chunk needs rehashing. The chunk width is about the
    square root of the line length, which limits the cost of very long lines.
    """
    width_sql = (
        f"greatest({_MIN_CHUNK_UNITS}, int(sqrt({unit.size}(line) - {num_deletions})))"
    )
    chunks_sql = f"""transform(
        sequence(0, int(({unit.size}(line) - 1) div width)),
        i -> {unit.part}(line, i * width + 1, width + 1))"""
    unshifted_hash_sql, shifted_hash_sql = (
        _chunk_hash_sql(f"{unit.part}(c, {start}, width)", unit) for start in (1, 2)
    )
    return (
        lines.selectExpr("*", f"{width_sql} AS width")
        .selectExpr(*_LINE_KEY, "gaps", "width", f"{chunks_sql} AS chunks")
        .selectExpr(
            "*",
            f"transform(chunks, (c, i) -> {unshifted_hash_sql}) AS in_place",
            f"transform(chunks, (c, i) -> {shifted_hash_sql}) AS moved",
        )
    )


def _chunk_hash_sql(chunk: str, unit: _EditUnit) -> str:
    """Return SQL that hashes chunk ``i``. An empty chunk hashes to zero, so XOR ignores it."""
    empty = "array()" if unit is _WORDS else "''"
    return f"xxhash64(i, {chunk}) ^ xxhash64(i, {empty})"


def _xor_hashes_sql(hashes: str) -> str:
    return f"aggregate({hashes}, 0L, (so_far, next) -> so_far ^ next)"


def _hash_deletions(lines: DataFrame, unit: _EditUnit) -> DataFrame:
    """Return the ``key`` and ``gap`` of every single-unit deletion from each non-empty line."""
    other_hashes_sql = _xor_hashes_sql(
        "concat(slice(in_place, 1, i), slice(moved, i + 2, size(moved)))"
    )
    chunks_sql = f"transform(chunks, (c, i) -> named_struct('i', i, 'chunk', c, 'others', {other_hashes_sql}))"
    edited_hash_sql = _chunk_hash_sql(_delete_unit_sql("chunk", "offset", unit), unit)
    return (
        _with_chunk_hashes(lines, unit, 1)
        .selectExpr(*_LINE_KEY, "gaps", "width", f"inline({chunks_sql})")
        .selectExpr(
            "*", f"explode(sequence(0, least({unit.size}(chunk), width) - 1)) AS offset"
        )
        .selectExpr(
            *_LINE_KEY,
            "gaps",
            "i * width + offset AS gap",
            f"others ^ {edited_hash_sql} AS key",
        )
    )


def _number_gap_occurrences(gaps: str) -> Column:
    """Make sorted gaps unique by pairing each with its occurrence number among equal gaps.

    A gap in both lines is one substitution, and any other is an insertion or deletion. The size of
    the union of two lines' gaps is therefore the number of edits implied by this variant.
    """
    return expr(
        f"transform({gaps}, (gap, i) -> array(gap, i - array_position({gaps}, gap)))"
    )


def _with_word_edit_distance(pairs: DataFrame) -> DataFrame:
    """Add ``edits`` from ``proof``, or -1 if the variants matched only by hash collision."""

    def build_variant_sql(words: str, gaps: str) -> str:
        is_deleted_sql = (
            f"exists(transform(proof.{gaps}, (gap, n) -> gap + n), at -> at = i)"
        )
        return f"filter({words}, (word, i) -> NOT {is_deleted_sql})"

    variants_equal_sql = f"{build_variant_sql('line', 'gaps')} = {build_variant_sql('other', 'first_gaps')}"
    return pairs.withColumn(
        "edits", expr(f"if({variants_equal_sql}, greatest(proof.edits, 1), -1)")
    )


def _with_edit_distance(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Add the edit distance between ``line`` and ``other``, or -1 if it exceeds ``max_edits``.

    The common prefix and suffix do not affect it, so they are found by binary search and stripped.
    """

    def common_affix_length_sql(side: str, max_length: str) -> str:
        return f"""aggregate(
            transform(sequence(int(log2({max_length} + 1)), 0, -1), bit -> shiftleft(1, bit)), 0,
            (run, step) -> if(
                run + step <= {max_length} AND {side}(line, run + step) = {side}(other, run + step),
                run + step, run))"""

    def strip_common_affixes(text: str) -> Column:
        return expr(f"substring({text}, head + 1, length({text}) - head - tail)")

    return (
        pairs.withColumn("most", least(length("line"), length("other")))
        .withColumn("head", expr(common_affix_length_sql("left", "most")))
        .withColumn("tail", expr(common_affix_length_sql("right", "most - head")))
        .withColumn(
            "edits",
            levenshtein(
                strip_common_affixes("line"), strip_common_affixes("other"), max_edits
            ),
        )
    )
