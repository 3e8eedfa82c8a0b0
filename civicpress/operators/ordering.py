"""Sorting, row numbering and as-of lookups that avoid processing a whole group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from civicpress.functions import ColumnOrName
from civicpress.operators.joins import skew_join
from civicpress.storage import checkpointed

# Positions per band in ``with_nearest_non_null``. Nine-digit positions yield at most 30,518 bands.
BAND_WIDTH = 2**15
# Maximum number of rows a task merges when computing an ordered limit.
ROWS_PER_MERGE = 10_000_000


def limit_rows(
    df: DataFrame,
    limit: int | None,
    order_by: Sequence[ColumnOrName] = (),
    rows_per_merge: int = ROWS_PER_MERGE,
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by`` (arbitrary if unordered); None keeps all.

    Spark sends the top rows of every partition to a single task. If that would exceed
    ``rows_per_merge``, groups of partitions are merged and truncated first.
    """
    if limit is None:
        return df
    if not order_by:
        return df.limit(limit)
    num_partitions = df.rdd.getNumPartitions()
    fan_in = max(rows_per_merge // max(limit, 1), 2)
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        top_rows = df.sortWithinPartitions(*order_by).filter(
            _row_index_in_partition() < limit
        )
        df = top_rows.repartition(num_partitions)
    return df.orderBy(*order_by).limit(limit)


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``output``.

    Spark limits every group to ``n`` rows within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output, row_number).filter(col(output) <= n)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], output: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across the table if ``keys`` is empty.

    Rows are range-partitioned, sorted and numbered locally, then offset using each group's row
    counts per partition. The source partition id breaks ties, so even large numbers of equal rows
    are spread across partitions. The keys must not be null.
    """
    sorted_rows = checkpointed(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_origin")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_local": monotonically_increasing_id()}
        )
        .drop("_origin")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*keys or [lit(0)]).orderBy("_range")
    )
    offsets = (
        sorted_rows.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.max("_local").alias("_last"))
        .select(*keys, "_range", (running_count - col("_last")).alias("_shift"))
    )
    if not keys:
        # Safe to broadcast: one row per partition, regardless of table size.
        offsets = broadcast(offsets)
    return (
        sorted_rows.join(offsets, [*keys, "_range"])
        .withColumn(output, col("_local") + col("_shift"))
        .drop("_range", "_local", "_shift")
    )


def with_rank(df: DataFrame, keys: Sequence[str], value: str, output: str) -> DataFrame:
    """Rank each group's rows by descending ``value``. Ties share a rank; nulls get a null rank."""
    numbered = with_row_number(df, keys, [desc_nulls_last(value)], "_place")
    ranks = numbered.groupBy(*keys, value).agg(F.min("_place").alias(output))
    return skew_join(numbered.drop("_place"), ranks, [*keys, value], "left")


def with_recency_row_number(
    df: DataFrame, time_column: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``row_no``, the row number by descending timestamp, with nulls last."""
    return with_row_number(
        df, [], [desc_nulls_last(time_column), *tiebreakers], "row_no"
    )


def with_nearest_non_null(
    df: DataFrame, keys: Sequence[str], position: str, value: str
) -> DataFrame:
    """Add ``below`` and ``above``: ``value`` forward-filled and backward-filled within each group.

    Both include the current row. There must be one row per key and integer position. Windows run
    over bands of positions and over one summary row per band, so window partitions stay small
    regardless of group size.
    """
    banded = checkpointed(df.withColumn("_band", floor(col(position) / BAND_WIDTH)))
    band_keys = [*keys, "_band"]
    non_null_position = when(isnotnull(value), col(position))
    group_window = Window.partitionBy(*keys)
    fill_values = (
        banded.groupBy(*band_keys)
        .agg(
            min_by(value, non_null_position).alias("_lowest"),
            max_by(value, non_null_position).alias("_highest"),
        )
        .select(
            *band_keys,
            _last_non_null("_highest", group_window.orderBy("_band"), -1).alias(
                "_from_below"
            ),
            _last_non_null("_lowest", group_window.orderBy(desc("_band")), -1).alias(
                "_from_above"
            ),
        )
    )
    band_window = Window.partitionBy(*band_keys)
    below = _last_non_null(value, band_window.orderBy(position), 0)
    above = _last_non_null(value, band_window.orderBy(desc(position)), 0)
    return (
        banded.join(fill_values, band_keys)
        .withColumns(
            {
                "below": coalesce(below, "_from_below"),
                "above": coalesce(above, "_from_above"),
            }
        )
        .drop("_band", "_from_below", "_from_above")
    )


def _last_non_null(column: str, window: WindowSpec, frame_end: int) -> Column:
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )
