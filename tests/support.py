"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civicpress.session import session_conf, create_literal_df
from civicpress.sinks.versions import Version, VersionedFolder
from civicpress.sources.tables import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def create_raw_table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named raw table's schema. Omitted columns are null."""
    return create_literal_df(spark, rows, SCHEMAS[name])


def list_data_files(output: VersionedFolder) -> list[Path]:
    """List the data files in the current version of an output."""
    folders = [
        Path(output.location.path) / part for part in output.current().parts.values()
    ]
    return sorted(file for folder in folders for file in folder.glob("part-*"))


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum a metric over plan nodes whose names start with ``node_prefix``."""
    with session_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += map(node.children().apply, range(node.children().size()))
    matching_nodes = (node for node in nodes if node.nodeName().startswith(node_prefix))
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


def crash_before_commit(output: str, version_number: int) -> AbstractContextManager:
    """Simulate a crash after the given output version is written but before it is committed."""
    return _crash_on_commit(output, version_number, committed=False)


def crash_after_commit(output: str, version_number: int) -> AbstractContextManager:
    """Simulate a crash immediately after the given output version is committed."""
    return _crash_on_commit(output, version_number, committed=True)


def _crash_on_commit(
    output: str, version_number: int, committed: bool
) -> AbstractContextManager:
    original_commit = VersionedFolder.commit

    def commit_or_crash(folder: VersionedFolder, version: Version) -> Version:
        if (
            not folder.location.path.endswith(output)
            or version.number != version_number
        ):
            return original_commit(folder, version)
        if committed:
            original_commit(folder, version)
        raise SimulatedCrash(output)

    return patch.object(VersionedFolder, "commit", commit_or_crash)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _normalize_value(value):
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows and their duplicate counts match, ignoring order and rounding error."""
    actual_counts = Counter(
        map(
            _normalize_value,
            actual.collect() if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_counts = Counter(map(_normalize_value, expected))

    def floats_last_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    surplus = sorted((actual_counts - expected_counts).elements(), key=floats_last_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=floats_last_key)
    assert len(surplus) == len(
        missing
    ), f"surplus: {surplus[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(surplus, missing):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def assert_high_recall(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert no duplicates or false positives, and at least 99% recall or at most one miss."""
    actual_rows = [tuple(row) for row in actual.collect()]
    expected_rows = set(map(tuple, expected))
    assert (
        len(actual_rows) == len(set(actual_rows)) and set(actual_rows) <= expected_rows
    )
    assert len(expected_rows) - len(actual_rows) <= max(1, len(expected_rows) / 100)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        try:
            assert actual.dtypes == list(
                zip(expected.columns, types)
            ), f"{actual.dtypes}, {types}"
            assert_same_rows(actual, expected.fetchall())
        except AssertionError as error:
            error.add_note(f"on the tables in {data_dir}")
            raise
