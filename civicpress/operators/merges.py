"""Upserts and snapshot merges into existing tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from civicpress.functions.casts import timestamp_ntz_literal
from civicpress.operators.aggregates import union_batches, with_next_timestamp
from civicpress.operators.joins import skew_join


def upsert_latest(
    target: DataFrame, updates: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Replace all rows of each updated key with the distinct rows of its latest version.

    Target rows with a null version were never updated and are superseded by any update. Versioned
    target rows are compared like updates, so merges are idempotent and order-independent.
    Columns present on only one side are kept.
    """
    target = union_batches(target, updates.limit(0))
    is_unversioned = isnull(version_columns[0])
    candidates = union_batches(target.filter(~is_unversioned), updates)
    latest_versions = (
        candidates.groupBy(key)
        .agg(F.max(struct(*version_columns)).alias("_newest"))
        .select(key, "_newest.*")
    )
    unchanged = skew_join(
        target.filter(is_unversioned), latest_versions, [key], "left_anti"
    )
    latest_rows = skew_join(
        candidates, latest_versions, [key, *version_columns], "left_semi"
    ).distinct()
    return unchanged.unionByName(latest_rows).select(*target.columns)


def join_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Full outer join two uniquely keyed snapshots, returning one row per key.

    ``old`` and ``new`` are structs of the value columns, null on the side that lacks the key.
    """
    old_rows = old.select(*keys, struct(*values).alias("old"))
    return old_rows.join(
        new.select(*keys, struct(*values).alias("new")), list(keys), "full"
    )


def build_validity_intervals(
    snapshots: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    time_column: str,
    calendar: DataFrame,
) -> DataFrame:
    """Collapse snapshots taken at the ``calendar`` times into SCD Type 2 validity intervals.

    ``valid_to`` is the first time at which the key was absent or changed, and null for an open
    interval. A key has at most one row per snapshot, so the calendar bounds its window size.
    """
    next_times = with_next_timestamp(calendar, "_next")
    window = Window.partitionBy(*keys).orderBy(time_column)
    state = struct(*values)
    is_continuation = (lag("_next").over(window) == col(time_column)) & (
        lag(state).over(window) == state
    )
    interval_start = when(is_continuation, None).otherwise(col(time_column))
    return (
        snapshots.join(next_times, time_column)
        .withColumn("_start", interval_start)
        .withColumn("valid_from", F.max("_start").over(window))
        .groupBy(*keys, "valid_from", *values)
        .agg(max_by("_next", time_column).alias("valid_to"))
        .select(*keys, "valid_from", "valid_to", *values)
    )


def merge_snapshot_into_intervals(
    intervals: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot_time: datetime,
) -> DataFrame:
    """Merge the latest snapshot into validity intervals. Only open intervals are shuffled."""
    snapshot_ts = timestamp_ntz_literal(snapshot_time)
    open_intervals = intervals.filter("valid_to IS NULL").select(
        *keys, "valid_from", struct(*values).alias("old")
    )
    joined = open_intervals.join(
        snapshot.select(*keys, struct(*values).alias("new")), list(keys), "full"
    )
    has_changed = ~equal_null("old", "new")
    existing_interval = struct(
        "valid_from",
        when(has_changed, snapshot_ts).alias("valid_to"),
        col("old").alias("state"),
    )
    new_interval = struct(
        snapshot_ts.alias("valid_from"),
        lit(None).alias("valid_to"),
        when(has_changed, col("new")).alias("state"),
    )
    merged = (
        joined.select(*keys, inline(array(existing_interval, new_interval)))
        .filter("state IS NOT NULL")
        .select(*keys, "valid_from", "valid_to", "state.*")
    )
    return intervals.filter("valid_to IS NOT NULL").unionByName(merged)
