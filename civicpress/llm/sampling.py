"""Deterministic row sampling for model training and holdout splits."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, shiftrightunsigned, xxhash64


def held_out(num_folds: int, holdout_fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``holdout_fold``.

    Rows with a null id are never held out.
    """
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        holdout_fold
    )


def hash_to_unit_interval(id_column: str) -> Column:
    """Hash an id to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(id_column, lit("lot")), 11) / 2.0**53


def oversampled_size(sample_size: int) -> float:
    """Return the expected row count needed to get ``sample_size`` rows with high probability."""
    return sample_size + 6 * math.sqrt(sample_size) + 20


def bounded_sample(
    df: DataFrame, id_column: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``total_rows`` rows, independently of partitioning."""
    oversampled = df.filter(
        hash_to_unit_interval(id_column) * total_rows < oversampled_size(sample_size)
    )
    return oversampled.orderBy(hash_to_unit_interval(id_column), id_column).limit(
        sample_size
    )
