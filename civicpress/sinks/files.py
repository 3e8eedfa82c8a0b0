"""DataFrame writers that write to a new folder from the executors and return the row count."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, struct, to_json

from civicpress.storage import Location

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Cap the rows per file in a multi-file feed, since importers load a whole array into memory.
ROWS_PER_FEED_FILE = 100_000


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Write Parquet files."""
    observed_df, observation = _observe_row_count(df)
    observed_df.write.parquet(path, partitionBy=partition_by)
    return observation.get["rows"]


def write_csv_snapshot(df: DataFrame, path: str, header: bool = True) -> int:
    """Write CSV files that round-trip losslessly.

    Quotes are escaped by doubling and whitespace is preserved. Null is written as an empty field
    and '' as a quoted empty field. An empty DataFrame produces only the header.
    """
    observed_df, observation = _observe_row_count(df)
    observed_df.write.options(timestampNTZFormat=TIMESTAMP_FORMAT).csv(
        path,
        header=header,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


def write_json_feed(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    rows_per_file: int = ROWS_PER_FEED_FILE,
) -> int:
    """Write files that each contain one top-level JSON array of objects, including null fields.

    Each task streams its rows to its own files, avoiding a shuffle or collect. Files keep Spark's
    ``.txt`` names because a rename is a copy on an object store. ``single_file`` sends all rows
    through one task, so use it only for small feeds. An empty DataFrame produces ``[]``.
    """
    options = {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_FORMAT}
    json_df = df.select(to_json(struct("*"), options).alias("value"))
    if single_file:
        json_df = json_df.repartition(1)
        rows_per_file = np.iinfo(np.int64).max
    lines_df, observation = _observe_row_count(
        _to_json_array_lines(json_df, rows_per_file)
    )
    lines_df.write.option("maxRecordsPerFile", rows_per_file).text(
        path, compression="none"
    )

    # Spark's first task writes a file even if it has no rows.
    for first_file in Location(df.sparkSession, path).glob("part-00000-*-c000.txt"):
        if first_file.size() == 0:
            first_file.write_text("[]")
    return observation.get["rows"]


def _to_json_array_lines(json_df: DataFrame, rows_per_file: int) -> DataFrame:
    """Add JSON array delimiters to each object, closing an array every ``rows_per_file`` lines.

    A column expression cannot detect the last row of a partition, so this looks one Arrow batch
    ahead.
    """

    def add_delimiters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
            json_strings = batch.column(0)
            positions = (
                np.arange(row_offset, row_offset + len(json_strings)) % rows_per_file
            )
            is_array_end = positions == rows_per_file - 1
            is_array_end[-1] |= next_batch is None
            lines = pc.binary_join_element_wise(
                pc.if_else(positions == 0, "[", "").cast(json_strings.type),
                json_strings,
                pc.if_else(is_array_end, "]", ",").cast(json_strings.type),
                pa.scalar("", json_strings.type),
            )
            row_offset += len(json_strings)
            yield pa.record_batch([lines], ["value"])

    return json_df.mapInArrow(add_delimiters, json_df.schema)
