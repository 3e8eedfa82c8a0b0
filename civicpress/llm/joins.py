"""Join helpers that use bounded-size broadcasts to prefilter a large table before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# Maximum number of bucket ids that ``prefilter_by_keys`` broadcasts, regardless of table size.
NUM_FILTER_BUCKETS = 2**22


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose join keys may be in ``keys_df``, without shuffling ``df``.

    Uses a broadcast semi join on the occupied hash buckets. There are no false negatives, but the
    false positive rate grows with ``keys_df``, so an exact join must follow.
    """
    bucket = pmod(xxhash64(*join_keys), lit(NUM_FILTER_BUCKETS))
    buckets_df = keys_df.select(bucket.alias("_occupied_bucket")).distinct()
    return df.join(
        broadcast(buckets_df), bucket == col("_occupied_bucket"), "left_semi"
    )
