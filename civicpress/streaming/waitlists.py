"""Streaming job that processes waitlist sheet rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, collect_set, struct
from pyspark.sql.streaming import StreamingQuery

from civicpress.operators.columns import with_snapshot_deltas
from civicpress.plans.waitlists.staging import WAITLIST_KEYS, filter_complete_keys
from civicpress.streaming.runner import KeyedTableSpec, Streams

LATEST_MOVES = KeyedTableSpec("waitlist_moves", list(WAITLIST_KEYS))


def maintain_latest_moves(sheet: DataFrame, streams: Streams) -> list[StreamingQuery]:
    """Upsert each waitlist's two latest snapshots and their delta into ``LATEST_MOVES``.

    State holds the distinct (export time, length) pairs of each waitlist, so a batch only updates
    the waitlists that appear in it.
    """
    snapshots = collect_set(struct("exported_at", "current_waitlist"))
    latest_snapshots = (
        filter_complete_keys(sheet)
        .groupBy(*WAITLIST_KEYS)
        .agg(snapshots.alias("seen"))
        .withColumn("now", array_max("seen"))
        .selectExpr(
            "*",
            "array_max(filter(seen, r -> r.exported_at < now.exported_at)) AS prior",
        )
        .selectExpr(
            *WAITLIST_KEYS,
            "now.*",
            "prior.exported_at AS prior_exported_at",
            "prior.current_waitlist AS prior_waitlist",
        )
    )
    changes = with_snapshot_deltas(
        latest_snapshots, {"waitlist_change": ("current_waitlist", "prior_waitlist")}
    )
    return [streams.upsert(LATEST_MOVES, changes)]
