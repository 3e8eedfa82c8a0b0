"""Scan large sources with predicate pushdown and column pruning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from civicpress.functions import ColumnOrName
from civicpress.operators.ordering import limit_rows


def scan_prefiltered(
    source_df: DataFrame,
    select: Sequence[ColumnOrName] | None = None,
    where: Column | str | None = None,
    max_rows: int | None = None,
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Filter, project, then limit. Spark pushes the filter and projection down into the scan.

    The filter may reference columns that are not selected. There is no limit by default. Setting
    ``max_rows`` adds ``qualifying_rows``, the row count before the limit, so truncation is visible.
    """
    filtered_df = source_df if where is None else source_df.filter(where)
    projected_df = filtered_df.select(*select) if select else filtered_df
    if max_rows is None:
        return projected_df
    row_count = filtered_df.agg(count("*")).scalar()
    return limit_rows(projected_df, max_rows, order_by).withColumn(
        "qualifying_rows", row_count
    )
