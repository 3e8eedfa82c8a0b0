"""Audit and maintain the mapping from sheet school names to directory names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit

from civicpress.operators.aggregates import get_min_row_per_key
from civicpress.operators.columns import with_school_key
from civicpress.operators.filters import drop_blank
from civicpress.operators.graphs import resolve_chains
from civicpress.operators.joins import skew_join
from civicpress.operators.similarity import edit_distance_join
from civicpress.plans.waitlists.staging import with_directory_key
from civicpress.storage import checkpointed


def _get_sheet_schools(sheet: DataFrame, aliases: DataFrame) -> DataFrame:
    by_school = drop_blank(sheet, "school_name").groupBy("school_name")
    return with_directory_key(
        by_school.agg(count("*").alias("sheet_rows")), "school_name", aliases
    )


def audit_school_matches(
    sheet: DataFrame, aliases: DataFrame, schools: DataFrame
) -> DataFrame:
    """Count the directory rows matching each sheet school's join key and assign a match status."""
    directory_counts = schools.groupBy("name_key").count()
    alias_lookup = aliases.selectExpr("alias_name AS school_name", "canonical_name")
    sheet_schools = _get_sheet_schools(sheet, aliases).join(
        alias_lookup, "school_name", "left"
    )
    return skew_join(sheet_schools, directory_counts, ["name_key"], "left").selectExpr(
        "school_name",
        "name_key",
        "sheet_rows",
        "canonical_name IS NOT NULL AS aliased",
        "coalesce(count, 0) AS directory_rows",
        """CASE directory_rows WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END
           AS match_status""",
    )


def suggest_aliases(
    sheet: DataFrame, aliases: DataFrame, schools: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest directory match for each unmatched school in the sheet.

    A directory key is a candidate if it is within ``max_edits`` edits of the sheet key, or has
    the sheet key as a whole-word prefix.
    """
    directory = checkpointed(
        schools.groupBy("name_key").agg(F.min("school").alias("school"))
    )
    unmatched = checkpointed(
        _get_sheet_schools(sheet, aliases).join(directory, "name_key", "left_anti")
    )
    unmatched_keys = unmatched.select("name_key").distinct()
    directory_lookup = drop_blank(directory, "name_key").withColumnRenamed(
        "name_key", "listed_key"
    )

    fuzzy_matches = edit_distance_join(
        unmatched_keys, directory_lookup, "name_key", "listed_key", max_edits
    )
    prefixes = (
        directory_lookup.selectExpr("listed_key", "split(listed_key, ' ') AS words")
        .selectExpr("*", "posexplode(words)")
        .filter("pos > 0")
        .selectExpr("array_join(slice(words, 1, pos), ' ') AS name_key", "listed_key")
    )
    prefix_matches = prefixes.join(unmatched_keys, "name_key", "left_semi").withColumn(
        "edit_distance", length("listed_key") - length("name_key")
    )
    candidates = fuzzy_matches.unionByName(prefix_matches).join(
        directory_lookup, "listed_key"
    )
    best_matches = get_min_row_per_key(
        candidates, ["name_key"], ["edit_distance", "school"]
    )
    return skew_join(unmatched, best_matches, ["name_key"], "left").selectExpr(
        "school_name", "name_key", "school AS suggested_school", "edit_distance"
    )


def resolve_aliases(aliases: DataFrame, schools: DataFrame) -> DataFrame:
    """Resolve each alias chain and report whether its final name exists in the directory."""
    resolved_aliases = resolve_chains(
        aliases.selectExpr("alias_name AS source", "canonical_name AS target")
    )
    directory_keys = (
        schools.select("name_key").distinct().withColumn("is_listed", lit(True))
    )
    return skew_join(
        with_school_key(resolved_aliases, "target"),
        directory_keys,
        ["name_key"],
        "left",
    ).selectExpr(
        "source AS alias_name",
        "target AS final_name",
        "int(hops) AS hops",
        """CASE WHEN target IS NULL THEN 'circular' WHEN is_listed THEN 'resolved' ELSE 'dead' END
           AS alias_status""",
    )
