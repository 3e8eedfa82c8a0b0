"""Posting history derived from consecutive full snapshots of the job boards.

Only complete fetches are used, so a missing page never makes a posting look closed. Every window
partition holds at most one row per fetch of a board.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    equal_null,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from civicpress.functions.casts import hours_between
from civicpress.operators.aggregates import get_min_row_per_key, rollup_with_totals
from civicpress.plans.postings.mart import is_allowed_posting
from civicpress.settings import Settings

_FETCH_KEYS = ["board_id", "fetched_at"]
_TRACKED_COLUMNS = ["title", "class_code", "employment_type", "department"]


def with_next_fetch_time(fetches: DataFrame) -> DataFrame:
    """Add ``next_fetched_at``, the timestamp of the same board's next fetch."""
    board_window = Window.partitionBy("board_id").orderBy("fetched_at")
    return fetches.withColumn("next_fetched_at", lead("fetched_at").over(board_window))


def _with_adjacent_fetch_flags(
    snapshots: DataFrame, complete_fetches: DataFrame
) -> DataFrame:
    """Flag postings also in the previous or next fetch. Expects one row per posting and fetch."""
    fetch_intervals = with_next_fetch_time(complete_fetches.select(*_FETCH_KEYS))
    expected_at = lag("next_fetched_at").over(_posting_history_window())
    next_seen_at = lead("fetched_at").over(_posting_history_window())
    return snapshots.join(fetch_intervals, _FETCH_KEYS).withColumns(
        {
            "was_listed": equal_null(expected_at, "fetched_at"),
            "stays_listed": equal_null(next_seen_at, "next_fetched_at"),
        }
    )


def _posting_history_window() -> WindowSpec:
    return Window.partitionBy("board_id", "id").orderBy("fetched_at")


def build_change_log(postings: DataFrame, complete_fetches: DataFrame) -> DataFrame:
    """Derive opened, edited and closed events from the staged postings of ``complete_fetches``."""
    snapshots = get_min_row_per_key(
        postings.filter("id <> ''"), [*_FETCH_KEYS, "id"], _TRACKED_COLUMNS
    )
    state = struct(*_TRACKED_COLUMNS)
    open_or_edit_event = when(~col("was_listed"), "opened").when(
        lag(state).over(_posting_history_window()) != state, "edited"
    )
    return (
        _with_adjacent_fetch_flags(snapshots, complete_fetches)
        .withColumn("event", open_or_edit_event)
        .selectExpr(
            "board_id",
            "id",
            *_TRACKED_COLUMNS,
            """inline(array(
                struct(fetched_at, event),
                struct(next_fetched_at AS fetched_at, if(stays_listed, NULL, 'closed') AS event)
            ))""",
        )
        .filter("event IS NOT NULL")
        .select(*_FETCH_KEYS, "id", "event", *_TRACKED_COLUMNS)
    )


def compute_lifetimes(postings: DataFrame, complete_fetches: DataFrame) -> DataFrame:
    """Compute each posting's first and last seen times, listing period count and closing time."""
    snapshots = (
        postings.filter("id <> ''")
        .groupBy(*_FETCH_KEYS, "id")
        .agg(F.min("released_date").alias("released_date"))
    )
    closed_at = max_by("next_fetched_at", "fetched_at")
    return (
        _with_adjacent_fetch_flags(snapshots, complete_fetches)
        .groupBy("board_id", "id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            count("*").alias("fetches_seen"),
            count_if(~col("was_listed")).alias("spells"),
            closed_at.alias("closed_at"),
            hours_between(F.min("released_date"), closed_at).alias("hours_listed"),
        )
    )


def summarize_hiring(postings: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate distinct staged postings by department and employment type; nulls mark totals."""
    age_days = datediff(lit(settings.run_date), col("released_date").cast("date"))
    distinct_postings = postings.distinct().withColumns(
        {"is_wanted": is_allowed_posting(settings), "age": age_days}
    )
    totals = rollup_with_totals(
        distinct_postings,
        [["department", "employment_type"], ["department"], ["employment_type"]],
        count_distinct("board_id").alias("boards"),
        count_if("is_wanted").alias("wanted"),
        avg("age").alias("mean_age_days"),
    )
    return totals.withColumnRenamed("rows", "postings").drop("grouping_id")
