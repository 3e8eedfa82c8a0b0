"""Surrogate ids, so that rows with a null id are processed like any other.

A surrogate id is a hash of the row's content, in the range from 2**62 up. It sorts after all
smaller ids, so deduplication prefers a row with one of those, and null ids never form a hot key.
Two null-id rows with equal content count as duplicates of one row. Rows that share an id are
assumed to be duplicates, so set unreliable ids to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    shiftrightunsigned,
    when,
    xxhash64,
)

MIN_SURROGATE_ID = 2**62


def id_or_surrogate(id_column: str = "doc_id", content_column: str = "text") -> Column:
    surrogate_id = shiftrightunsigned(xxhash64(content_column), 2) + MIN_SURROGATE_ID
    return coalesce(col(id_column).cast("long"), surrogate_id)


def with_surrogate_ids(documents: DataFrame) -> DataFrame:
    """Replace each null ``doc_id`` with a surrogate id."""
    return documents.withColumn("doc_id", id_or_surrogate())


def restore_original_ids(result: DataFrame, documents: DataFrame) -> DataFrame:
    """Undo ``with_surrogate_ids`` on ``result``, restoring the null ids of ``documents``.

    The filter is pushed down to the scan, so text is not reread from files without null ids.
    """
    surrogate_ids = documents.filter("doc_id IS NULL").select(
        id_or_surrogate().alias("_stand_in")
    )
    return (
        result.join(surrogate_ids.distinct(), col("doc_id") == col("_stand_in"), "left")
        .withColumn("doc_id", when(isnull("_stand_in"), col("doc_id")))
        .drop("_stand_in")
    )
