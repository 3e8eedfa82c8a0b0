"""Readers for CSV files that escape quotes by doubling them. Backslashes are read literally."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    get,
    length,
    lit,
    map_from_arrays,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from civicpress.functions.casts import day, number
from civicpress.functions.text import regexp_extract_or_null
from civicpress.operators.columns import ParseResult, evaluate_once
from civicpress.sources.landed import (
    Files,
    get_metadata_columns,
    read_file_bodies,
    split_valid_files,
)
from civicpress.storage import checkpointed

# Spark cannot plan queries on tables much wider than this.
MAX_TYPED_COLUMNS = 10_000

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"\G({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\n)"
# Spark reads a quoted empty cell as null unless nullValue is set to another string.
_NULL_SENTINEL = "\U0010ffff null \U0010ffff"


def read_csv_snapshot(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    header: bool = True,
) -> DataFrame:
    """Read files written by ``write_csv_snapshot``, distinguishing empty strings from nulls.

    A malformed record or a header that does not match the schema fails the job.
    """
    return spark.read.csv(
        paths if isinstance(paths, str) else list(paths),
        schema=schema,
        header=header,
        enforceSchema=False,
        multiLine=True,
        lineSep="\n",
        escape='"',
        nullValue=_NULL_SENTINEL,
        mode="FAILFAST",
    )


def read_headerless_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read headerless CSV by position, with empty cells as null. Malformed records fail the job."""
    return spark.read.csv(
        path,
        schema=schema,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def _with_csv_records(files_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``records``, an array of cell arrays with empty cells as null.

    ``records`` is null if the file has an unclosed quote. Spark's CSV reader silently repairs
    unclosed quotes and validates records individually, so it cannot validate a whole file.
    """
    text = concat("body", lit("\n"))
    lines_df = evaluate_once(
        files_df, _lines=regexp_extract_all(text, lit(_RECORD_PATTERN))
    )
    is_fully_parsed = octet_length(array_join("_lines", "")) == octet_length("body") + 1

    def parse_cell(cell: Column) -> Column:
        unquoted = substr(cell, lit(2), length(cell) - 2)
        return (
            when(cell.isin("", '""'), None)
            .when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"')))
            .otherwise(cell)
        )

    def parse_line(line: Column) -> Column:
        return transform(
            regexp_extract_all(line, lit(rf"\G({_CELL_PATTERN})(?:,|\r?\n)")),
            parse_cell,
        )

    non_empty_lines = array_remove(array_remove("_lines", "\n"), "\r\n")
    records = when(is_fully_parsed, transform(non_empty_lines, parse_line))
    return evaluate_once(lines_df, records=records).drop("_lines")


def read_sheet_csv(files: Files, columns: Sequence[str]) -> ParseResult:
    """Read headerless spreadsheet exports into string columns by position.

    The whole file is rejected if it has an unclosed quote or a record with the wrong cell count.
    """
    files = read_file_bodies(files)
    is_valid = f"forall(records, cells -> size(cells) = {len(columns)}) IS TRUE"
    valid_df, rejected_df = split_valid_files(_with_csv_records(files), files, is_valid)
    cell_columns = [
        get("cells", index).alias(name) for index, name in enumerate(columns)
    ]
    rows_df = valid_df.withColumn("cells", explode("records")).select(
        *get_metadata_columns(files), *cell_columns
    )
    return ParseResult(rows_df, rejected_df)


def read_csv_with_header(files: Files) -> ParseResult:
    """Parse each valid file into one row with its ``header`` and data ``records`` as string arrays.

    The whole file is rejected if it has an unclosed quote, a missing or duplicate header name, or
    a record whose cell count differs from the header's.
    """
    files = read_file_bodies(files)
    parsed_df = _with_csv_records(files).withColumn("header", get("records", 0))
    is_valid = """(size(array_distinct(array_compact(header))) = size(header)
                  AND forall(records, cells -> size(cells) = size(header))) IS TRUE"""
    valid_df, rejected_df = split_valid_files(parsed_df, files, is_valid)
    rows_df = valid_df.selectExpr(
        *get_metadata_columns(files),
        "header",
        "slice(records, 2, size(records)) AS records",
    )
    return ParseResult(rows_df, rejected_df)


def get_cell_by_header(name: str) -> Column:
    """Look up a cell by header name in an ``explode_csv_records`` row, or return null if absent."""
    return get("cells", array_position("header", name).cast("int") - 1)


def explode_csv_records(parsed_df: DataFrame) -> DataFrame:
    """Explode ``read_csv_with_header`` rows into one row per record with ``header`` and ``cells``."""
    return parsed_df.withColumn("cells", explode("records")).drop("records")


# Cell parsers for each inferable type, narrowest first. A parser returns null on a type mismatch.
_CELL_PARSERS = {
    "boolean": lambda cell: regexp_extract_or_null(cell, r"(?i)\A(true|false)\z").cast(
        "boolean"
    ),
    "bigint": lambda cell: regexp_extract_or_null(cell, r"\A([+-]?\d+)\z").try_cast(
        "bigint"
    ),
    "double": number,
    "date": lambda cell: day(regexp_extract_or_null(cell, r"\A(\d{4}-\d\d-\d\d)\z")),
    "string": lambda cell: cell,
}


class InferredCsv(NamedTuple):
    """Typed records, rejected files, and a type inference report with one row per column."""

    rows: DataFrame
    rejected: DataFrame
    columns: DataFrame


def read_csv_inferred(files: Files) -> InferredCsv:
    """Read CSV files with headers, inferring the narrowest type that fits each column's values.

    Inference scans every cell of every file, and files may differ in their columns or column order.
    The report covers any number of columns. With more than ``MAX_TYPED_COLUMNS`` columns, each
    record is returned as a single ``cells`` map from header name to string value.
    """
    parsed_df, rejected_df = read_csv_with_header(files)
    profile_df = checkpointed(_profile_columns(parsed_df))
    column_profiles = (
        profile_df.orderBy("place", "column_name")
        .limit(MAX_TYPED_COLUMNS + 1)
        .collect()
    )
    if len(column_profiles) > MAX_TYPED_COLUMNS:
        map_df = explode_csv_records(parsed_df).select(
            map_from_arrays("header", "cells").alias("cells")
        )
        return InferredCsv(map_df, rejected_df, profile_df.drop("place"))

    typed_columns, used_names = [], set()
    for profile in column_profiles:
        # Spark column names are case-insensitive, but CSV headers are case-sensitive.
        name = profile.column_name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        parser = _CELL_PARSERS[profile.inferred_type]
        typed_columns.append(
            parser(get_cell_by_header(profile.column_name)).alias(name)
        )
    return InferredCsv(
        explode_csv_records(parsed_df).select(*typed_columns),
        rejected_df,
        profile_df.drop("place"),
    )


def _profile_columns(parsed_df: DataFrame) -> DataFrame:
    cells_df = (
        parsed_df.select("header", explode_outer("records").alias("cells"))
        .select("cells", posexplode("header").alias("place", "column_name"))
        .select("place", "column_name", "cells", get("cells", "place").alias("cell"))
    )
    non_null_count = count("cell")
    matching_types = [
        when(count(parser(col("cell"))) == non_null_count, dtype)
        for dtype, parser in _CELL_PARSERS.items()
    ]
    return cells_df.groupBy("column_name").agg(
        when(non_null_count > 0, coalesce(*matching_types))
        .otherwise("string")
        .alias("inferred_type"),
        non_null_count.alias("filled_cells"),
        (count("cells") - non_null_count).alias("null_cells"),
        F.min("place").alias("place"),
    )
