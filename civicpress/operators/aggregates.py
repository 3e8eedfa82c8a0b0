"""Aggregation operators. Each pre-aggregates within tasks to limit shuffle volume for hot keys."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping_id,
    lead,
    lit,
    struct,
    to_date,
)

from civicpress.functions.casts import timestamp_ntz_literal
from civicpress.storage import checkpointed

# Maximum number of timestamps collected to the driver at once while iterating.
TIMESTAMPS_PER_FETCH = 1000
# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )


def dedupe_page_overlap(df: DataFrame) -> DataFrame:
    """Drop exact duplicates caused by pagination drift. Rows that only share an id are kept."""
    return df.distinct()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each ``key`` across all micro-batches of a stream.

    A streaming ``dropDuplicates`` shuffles every duplicate, so a hot key would overload one task.
    To avoid this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def get_first_event_time(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Return the earliest non-null timestamp of each group as ``output_col``."""
    return df.groupBy(*keys).agg(F.min(time_col).alias(output_col))


def get_min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, ordered by ``columns`` with nulls first."""
    min_row = F.min(struct(*columns)).alias("_least")
    return df.groupBy(*keys).agg(min_row).select(*keys, "_least.*")


def count_feed_rows(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``feed`` name and ``row_count``."""
    return union_batches(
        *[
            df.select(lit(name).alias("feed"), count("*").alias("row_count"))
            for name, df in feeds.items()
        ]
    )


def rollup_with_totals(
    df: DataFrame, levels: Sequence[Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate at each of ``levels`` (finest first) and compute a grand total in one pass.

    Adds ``rows`` and ``grouping_id``. Spark omits the grand total for empty input, so an all-null
    placeholder row is added to preserve it; the measures must ignore nulls.
    """
    keys = list(levels[0])
    placeholder = df.sparkSession.range(1, numPartitions=1).select()
    return (
        union_batches(df.withColumn("_real", lit(True)), placeholder)
        .groupingSets([*map(list, levels), []], *keys)
        .agg(
            count("_real").alias("rows"), grouping_id().alias("grouping_id"), *measures
        )
        .filter(f"rows > 0 OR grouping_id = {2 ** len(keys) - 1}")
    )


def get_distinct_timestamps(df: DataFrame, time_col: str) -> DataFrame:
    """Return the distinct non-null timestamps in a column, such as export or fetch times."""
    return checkpointed(df.select(time_col).dropna().distinct())


def iter_timestamps_after(
    timestamps: DataFrame, start: datetime | None, per_visit: int = TIMESTAMPS_PER_FETCH
) -> Iterator[datetime]:
    """Yield timestamps after ``start`` in ascending order, fetching ``per_visit`` at a time."""
    time_col = col(timestamps.columns[0])
    while True:
        remaining_df = (
            timestamps
            if start is None
            else timestamps.filter(time_col > timestamp_ntz_literal(start))
        )
        page = [
            ts for (ts,) in remaining_df.orderBy(time_col).limit(per_visit).collect()
        ]
        yield from page
        if len(page) < per_visit:
            return
        start = page[-1]


def with_next_timestamp(timestamps: DataFrame, output_col: str) -> DataFrame:
    """Add the next timestamp as ``output_col``, which is null for the last row.

    Uses one window within each day and another across days to keep window partitions small.
    """
    (time_col,) = timestamps.columns
    dated_df = timestamps.withColumn("_day", to_date(time_col))
    next_day_min = lead(F.min(time_col)).over(
        Window.partitionBy(lit(0)).orderBy("_day")
    )
    days_df = dated_df.groupBy("_day").agg(next_day_min.alias("_later"))
    next_in_day = lead(time_col).over(Window.partitionBy("_day").orderBy(time_col))
    return dated_df.join(days_df, "_day").select(
        time_col, coalesce(next_in_day, "_later").alias(output_col)
    )
