"""Entity resolution for officials across name variants, years and departments.

A *statement* is a distinct combination of filer name, department, position and year. Statements
with compatible names resolve to one official if they share attributes, such as a financial interest
or a position, that another person with that name is unlikely to share by chance. Common attributes
and common names require more evidence. Matching ignores years, so an official may leave a position,
hold two at once or return. Each statement is linked to the first one with the same name and
attributes, which avoids pairwise comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from civicpress.functions.keys import fingerprint, name_key_or_null
from civicpress.functions.nested import coalesce_json_fields
from civicpress.functions.text import words
from civicpress.operators.columns import evaluate_once
from civicpress.operators.documents import extract_json_fields
from civicpress.operators.filters import drop_blank
from civicpress.operators.graphs import with_connected_component
from civicpress.operators.joins import skew_join
from civicpress.storage import ScratchTables, checkpointed

STATEMENT_KEY = ["filer_name", "department", "position", "year"]
# Attributes establish a match if the expected number of false matches is at most this threshold.
MAX_COINCIDENCES = 0.04
# JSON paths of the financial interests that a filer tends to keep from year to year.
INTEREST_PATHS = (
    "NameOfBusinessEntity",
    "EntityName",
    "NameOfIncomeSource",
    "ParcelNumber",
)

# Smoothing prior for attribute frequencies: a pseudo-count of statements without the attribute.
_PRIOR_STATEMENTS = 200
_NAME_SUFFIX_PATTERN = r"(?i),?\s+(jr|sr|ii|iii|iv)\.?(?=\s*(?:,|\z))"


def parse_name_candidates(df: DataFrame, column: str) -> DataFrame:
    """Return one row per candidate parse of each name, with ``family`` and ordered ``given`` names.

    Without a comma the family name may come first or last, but it is never a single letter.
    """
    suffix = lower(regexp_extract(column, _NAME_SUFFIX_PATTERN, 1))
    base_name = regexp_replace(column, _NAME_SUFFIX_PATTERN, "")
    given_first = regexp_replace(base_name, r"(?s)\A([^,]*),(.*)\z", "$2 $1")
    parts = coalesce(
        when(size(words(base_name)) > 0, words(given_first)), array(column)
    )
    orderings = """CASE
        WHEN has_comma OR length(parts[0]) = 1 THEN array(parts)
        WHEN length(element_at(parts, -1)) = 1 THEN array(turned)
        ELSE array_distinct(array(parts, turned)) END"""
    return (
        evaluate_once(
            df, parts=parts, generation=suffix, has_comma=base_name.contains(",")
        )
        .withColumn(
            "turned", expr("array_append(slice(parts, 2, size(parts)), parts[0])")
        )
        .withColumn("reading", explode(expr(orderings)))
        .selectExpr(
            *df.columns,
            "trim(element_at(reading, -1) || ' ' || generation) AS family",
            "slice(reading, 1, size(reading) - 1) AS given",
        )
    )


def resolve_identities(items: DataFrame) -> DataFrame:
    """Map each ``STATEMENT_KEY`` in the typed items to an ``official_id`` and longest name variant.

    The id derives from the official's earliest statement, so it is stable across later job changes.
    """
    parsed = extract_json_fields(
        drop_blank(items, "filer_name"), "content", INTEREST_PATHS, "item"
    )
    interest = name_key_or_null(coalesce_json_fields(col("item"), INTEREST_PATHS))
    year = lpad(coalesce(col("year").cast("string"), lit("9999")), 4, "0")
    with ScratchTables() as scratch:
        mentions = scratch.write(
            parsed.select(
                *STATEMENT_KEY, _hash_attribute(interest).alias("interest")
            ).distinct()
        )
        # Use a numeric surrogate key for each statement until official ids are assigned.
        statements, num_statements = scratch.write_counted(
            mentions.groupBy(*STATEMENT_KEY)
            .agg(count("interest").alias("interests"))
            .withColumn("statement", monotonically_increasing_id())
        )
        edges = _build_match_edges(
            _build_blocking_keys(statements, mentions, num_statements, scratch)
        )
        components = scratch.write(
            with_connected_component(statements, "statement", edges)
        )
        name_length = length(array_join(words("filer_name"), ""))
        identities = components.groupBy("component").agg(
            md5(F.min(concat(year, md5(fingerprint(*STATEMENT_KEY))))).alias(
                "official_id"
            ),
            F.max(struct(name_length, "filer_name"))["filer_name"].alias(
                "official_name"
            ),
        )
        resolved = skew_join(components, identities, ["component"])
        return checkpointed(
            resolved.select(*STATEMENT_KEY, "official_id", "official_name")
        )


def with_official_id(df: DataFrame, identities: DataFrame) -> DataFrame:
    """Add ``official_id`` by joining on ``STATEMENT_KEY``, dropping unmatched rows."""
    join_key = fingerprint(*STATEMENT_KEY).alias("_statement")
    ids = identities.select(join_key, "official_id")
    return df.select("*", join_key).join(ids, "_statement").drop("_statement")


def _hash_attribute(attribute: Column) -> Column:
    """Hash an attribute, preserving nulls. A hash suffices because only equality is checked."""
    return when(attribute.isNotNull(), xxhash64(attribute))


def _build_blocking_keys(
    statements: DataFrame,
    mentions: DataFrame,
    num_statements: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Build a blocking ``key`` per statement, name candidate and sufficiently rare attribute set.

    Each key includes the family name and first initial, which all variants of a name share. Names,
    departments and positions are scored once per statement, and only then joined to its many
    interests.
    """
    candidates = scratch.write(
        parse_name_candidates(statements, "filer_name").select(
            "statement",
            "given",
            expr("xxhash64(family, left(get(given, 0), 1)) AS name"),
            "interests",
            _hash_attribute(name_key_or_null("department")).alias("department"),
            _hash_attribute(name_key_or_null("position")).alias("position"),
        )
    )

    def estimate_frequencies(
        attribute: str, occurrences: DataFrame, by_name: DataFrame
    ) -> DataFrame:
        """Estimate value frequencies among other names. ``by_name`` is per statement and name."""
        name_counts = by_name.groupBy(attribute, "name").agg(count("*").alias("own"))
        total_counts = occurrences.groupBy(attribute).agg(count("*").alias("everyone"))
        frequency = (col("everyone") - col("own") + 1) / (
            num_statements + _PRIOR_STATEMENTS
        )
        return skew_join(name_counts, total_counts, [attribute]).select(
            attribute, "name", frequency.alias(f"{attribute}_share")
        )

    num_positions = greatest(
        count_distinct("department", "position"), count_distinct("department")
    )
    scored = skew_join(
        candidates,
        candidates.groupBy("name").agg((num_positions - 1).alias("rivals")),
        ["name"],
    )
    statement_names = scratch.write(
        candidates.select("statement", "name", "department", "position").distinct()
    )
    for attribute in ("department", "position"):
        frequencies = estimate_frequencies(
            attribute,
            statement_names.select("statement", attribute).distinct(),
            statement_names,
        )
        scored = skew_join(scored, frequencies, ["name", attribute], "left")
    scored = scratch.write(scored)

    digest = unhex(md5(fingerprint(*STATEMENT_KEY))).alias("digest")
    holdings = scratch.write(
        mentions.filter("interest IS NOT NULL")
        .select(digest, "interest")
        .join(statements.select(digest, "statement"), "digest")
        .drop("digest")
    )
    name_holdings = scratch.write(
        holdings.join(statement_names.select("statement", "name"), "statement")
    )
    name_holdings = skew_join(
        name_holdings,
        estimate_frequencies("interest", holdings, name_holdings),
        ["name", "interest"],
    )
    # Scale by the statement's interest count, since each interest could match by chance.
    name_holdings = name_holdings.join(scored, ["statement", "name"]).withColumn(
        "interest_share", col("interest_share") * col("interests")
    )
    return _with_blocking_keys(scored, [], ["department", "position"]).union(
        _with_blocking_keys(
            name_holdings,
            ["interest"],
            ["interest", "department"],
            ["interest", "position"],
        )
    )


def _with_blocking_keys(scored: DataFrame, *attribute_sets: Sequence[str]) -> DataFrame:
    def blocking_key_sql(attributes: Sequence[str]) -> str:
        expected_false_matches = " * ".join(
            ["rivals", *(f"{attr}_share" for attr in attributes)]
        )
        values = ", ".join(["name", *(f"'{attr}', {attr}" for attr in attributes)])
        return f"if({expected_false_matches} <= {MAX_COINCIDENCES}, xxhash64({values}), NULL)"

    keys = f"explode(array_compact(array({', '.join(map(blocking_key_sql, attribute_sets))}))) AS key"
    return scored.selectExpr("statement", "name", "given", keys)


def _build_match_edges(blocking_keys: DataFrame) -> DataFrame:
    """Build edges between statements in a block whose given names resolve to the same full name.

    A name resolves to its longest compatible variant. If it is compatible with several longer
    variants that conflict with each other, it is ambiguous and is left unresolved.

    Attributes shared by many people with the same name produce no key, so each block fits in one
    window partition. Each statement is linked to the first with the same variant, and only that
    first statement is linked to the first with the longest variant.
    """
    block_window = Window.partitionBy("key", "name")
    sort_key = "struct(length(array_join(given, ' ')) letters, given, first)"
    return (
        blocking_keys.repartition("key", "name")
        .withColumn(
            "first", F.min("statement").over(Window.partitionBy("key", "name", "given"))
        )
        .withColumn("own", expr(f"if(statement = first, {sort_key}, NULL)"))
        .withColumn(
            "known", when(isnotnull("own"), collect_list("own").over(block_window))
        )
        .selectExpr(
            "*",
            f"filter(known, other -> other >= own AND {_given_names_match_sql('own')}) AS fuller",
        )
        .selectExpr("*", "array_max(fuller) AS fullest")
        .selectExpr(
            "*",
            f"forall(fuller, other -> {_given_names_match_sql('fullest')}) AS undisputed",
        )
        .transform(evaluate_once, b=expr("if(undisputed, fullest.first, first)"))
        .selectExpr("statement AS a", "b")
        .distinct()
    )


def _given_names_match_sql(variant: str) -> str:
    """Build SQL matching given names against ``other``, exactly or by initial, where both exist."""
    return f"""NOT array_contains(
        zip_with({variant}.given, other.given,
            (x, y) -> (x = y OR x = left(y, 1) OR y = left(x, 1)) IS FALSE),
        true)"""
