"""Read the previously published snapshot as input to the run that replaces it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from civicpress.operators.columns import select_and_rename, to_utc_naive
from civicpress.session import create_literal_df
from civicpress.sinks.snapshots import Snapshot


def to_prior_snapshot(
    published_df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Select the keys, ``measures`` renamed to their prior names, and ``prior_data_as_of`` in UTC.

    Older feeds include a UTC offset in ``data_as_of``. Unparseable timestamps become null.
    """
    column_mapping = {
        **{key: key for key in keys},
        **measures,
        "data_as_of": "prior_data_as_of",
    }
    return to_utc_naive(
        select_and_rename(published_df, column_mapping),
        ["prior_data_as_of"],
        strict=False,
    )


def read_prior_snapshot(
    feed: Snapshot, schema_ddl: str, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Read the feed's current version with ``schema_ddl`` and apply ``to_prior_snapshot``.

    The result stays pinned to that version when the feed is replaced. A feed that was never
    published is treated as empty; an unreadable feed raises an error.
    """
    if feed.latest() is None:
        return to_prior_snapshot(
            create_literal_df(feed.location.spark, [], schema_ddl), keys, measures
        )
    return to_prior_snapshot(feed.read(schema_ddl), keys, measures)
