"""Equi-joins between sources. Null keys never match.

No broadcast hints are used: Spark broadcasts a side if its measured size is small enough, and
shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from civicpress.operators.columns import with_address_key, with_name_key

SITE_KEYS = ("name_key", "addr_key")


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table aggregated by key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A table just aggregated by the join keys would keep its partitioning, leaving the hot
    key in a single task. An extra join column derived from the keys forces a new shuffle.
    """
    derived_key = F.hash(col(keys[0]).cast("string"))
    return (
        df.withColumn("_derived_key", derived_key)
        .join(
            lookup_df.withColumn("_derived_key", derived_key),
            [*keys, "_derived_key"],
            how,
        )
        .drop("_derived_key")
    )


def shuffle_skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``skew_join`` as a sort-merge join, for two tables that both grow with the input.

    Spark estimates a stored table by its compressed size and collects it in full for each broadcast.
    """
    return skew_join(df, lookup_df.hint("merge"), keys, how)


def with_site_keys(df: DataFrame, name_column: str, address_column: str) -> DataFrame:
    """Add ``name_key`` and ``addr_key``, a composite key that distinguishes a chain's branches."""
    return with_address_key(with_name_key(df, name_column), address_column)


def join_by_name_address(
    entities: DataFrame,
    sites: DataFrame,
    name_column: str,
    address_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join entities on normalized name and address to ``sites``, which has one row per key pair."""
    return skew_join(
        with_site_keys(entities, name_column, address_column), sites, SITE_KEYS, how
    )


def apply_aliases(
    df: DataFrame, column: str, aliases: DataFrame, output: str
) -> DataFrame:
    """Add ``output``: the ``canonical_name`` of a matching ``alias_name``, or the original value.

    Alias names must be unique. Matching is exact, and aliases are not resolved transitively.
    """
    alias_lookup = aliases.selectExpr(
        f"alias_name AS `{column}`", f"canonical_name AS `{output}`"
    )
    return df.join(alias_lookup, column, "left").withColumn(
        output, coalesce(output, column)
    )


def enrich_by_name_key(
    facts: DataFrame, dimension: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each fact to every dimension row with its ``name_key``, dropping unmatched facts."""
    return facts.join(dimension.select("name_key", *columns), "name_key")


def join_prior_snapshot(
    current: DataFrame, prior: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to the prior snapshot. New rows get null prior values; deleted rows are omitted."""
    return current.join(prior, list(keys), "left")
