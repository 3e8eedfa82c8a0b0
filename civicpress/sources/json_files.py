"""Readers for files that each contain one top-level JSON array of objects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, forall, inline, isnotnull, lit
from pyspark.sql.types import StructType

from civicpress.operators.columns import ParseResult
from civicpress.operators.documents import parse_json
from civicpress.sources.landed import (
    Files,
    get_metadata_columns,
    read_file_bodies,
    split_valid_files,
)


def read_json_array(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read JSON arrays into one row per element. A malformed file fails the job.

    If no schema is given it is inferred, which costs an extra scan and omits columns that are
    absent from every record.
    """
    paths = paths if isinstance(paths, str) else list(paths)
    return spark.read.json(paths, schema=schema, multiLine=True, mode="FAILFAST")


def with_json_records(files_df: DataFrame, record_type: str) -> DataFrame:
    """Parse ``body`` into a ``records`` array and add an ``is_good`` validity flag.

    ``is_good`` is true if the entire body is a valid JSON array of objects.
    """
    parsed_df = parse_json(files_df, "body", f"array<{record_type}>", "records")
    return parsed_df.withColumn(
        "is_good", coalesce(forall("records", isnotnull), lit(False))
    )


def read_json_array_files(files: Files, record_ddl: str) -> ParseResult:
    """Read JSON array files into one table, tolerating schema drift and malformed files.

    Keys not in ``record_ddl`` are ignored, and columns missing from the files are null. A malformed
    file is rejected in full and produces no rows.
    """
    files = read_file_bodies(files)
    valid_df, rejected_df = split_valid_files(
        with_json_records(files, f"struct<{record_ddl}>"), files, "is_good"
    )
    return ParseResult(
        valid_df.select(*get_metadata_columns(files), inline("records")), rejected_df
    )
