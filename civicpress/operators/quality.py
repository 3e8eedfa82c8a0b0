"""Data quality checks. Each ``check_`` function returns violations; an empty result is a pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from civicpress.functions.casts import number, wall_time, whole_number
from civicpress.functions.text import is_blank
from civicpress.operators.aggregates import union_batches
from civicpress.operators.filters import drop_nulls
from civicpress.session import create_literal_df

# Tests to run, by model and column: {"orders": {"id": ("not_null", "unique")}}.
DeclaredTests = Mapping[str, Mapping[str, Sequence[str]]]

_PARSERS = {"time": wall_time, "number": number, "whole_number": whole_number}


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's name, position in ``columns``, row count and null count in one scan."""
    non_null_counts = ", ".join(f"count(`{name}`)" for name in columns)
    return (
        df.selectExpr("count(*) AS row_count", f"array({non_null_counts}) AS filled")
        .select("row_count", posexplode("filled"))
        .select(
            get(lit(list(columns)), "pos").alias("column_name"),
            (col("pos") + 1).alias("column_no"),
            "row_count",
            (col("row_count") - col("col")).alias("null_count"),
        )
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for each required column that contains nulls."""
    return (
        count_nulls(df, columns)
        .filter("null_count > 0")
        .select("column_name", "null_count")
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Null keys are ignored."""
    key_counts = (
        drop_nulls(df, keys).groupBy(*keys).agg(F.count("*").alias("row_count"))
    )
    return key_counts.filter("row_count > 1")


def run_declared_tests(
    models: Mapping[str, DataFrame], declared_tests: DeclaredTests
) -> DataFrame:
    """Return one row per declared test, with its ``failures`` and whether it ``passed``.

    ``not_null`` counts null rows and ``unique`` counts duplicated values.
    """
    results = []
    for model, columns in declared_tests.items():
        unknown = {test for tests in columns.values() for test in tests} - {
            "not_null",
            "unique",
        }
        if unknown:
            raise ValueError(f"{model} declares unknown tests: {sorted(unknown)}")
        required = [name for name, tests in columns.items() if "not_null" in tests]
        if required:
            null_counts = count_nulls(models[model], required)
            failures = null_counts.selectExpr("column_name", "null_count AS failures")
            results.append(_format_test_results(failures, model, "not_null"))
        for name in (name for name, tests in columns.items() if "unique" in tests):
            failures = check_unique(models[model], [name]).select(
                lit(name).alias("column_name"), F.count("*").alias("failures")
            )
            results.append(_format_test_results(failures, model, "unique"))
    return union_batches(*results)


def _format_test_results(failures: DataFrame, model: str, test_name: str) -> DataFrame:
    return failures.select(
        lit(model).alias("model"),
        "column_name",
        lit(test_name).alias("test_name"),
        "failures",
        (col("failures") == 0).alias("passed"),
    )


def is_missing_location() -> Column:
    """Whether a row has neither a complete ``lat``/``lng`` pair nor a non-blank ``address``."""
    return (isnull("lat") | isnull("lng")) & is_blank("address")


def check_feed_contract(df: DataFrame, date_columns: Sequence[str] = ()) -> DataFrame:
    """Return violations of the map feed contract as ``rule``, ``id`` and ``bad_rows``.

    A feed requires a unique ``id``, a ``name``, either ``lat`` and ``lng`` or an ``address``, and
    parseable dates. If required columns are absent, the result has one ``missing_column`` row for
    each, with the column name in ``id`` and the total row count in ``bad_rows``.
    """
    present = set(df.columns)
    missing = [name for name in ("id", "name", *date_columns) if name not in present]
    if "address" not in present and not {"lat", "lng"} <= present:
        missing.append("lat and lng, or address")
    if missing:
        return df.agg(F.count("*").alias("bad_rows")).select(
            lit("missing_column").alias("rule"),
            explode(lit(missing)).alias("id"),
            "bad_rows",
        )

    null_columns = {
        name: lit(None) for name in ("lat", "lng", "address") if name not in present
    }
    has_invalid_date = lit(False)
    for name in date_columns:
        has_invalid_date |= isnotnull(name) & isnull(
            wall_time(col(name).cast("string"))
        )
    row_count = F.count("*")
    violation_counts = {
        "missing_id": when(isnull("id"), row_count),
        "repeated_id": when(isnotnull("id") & (row_count > 1), row_count),
        "missing_name": count_if(is_blank("name")),
        "no_place": count_if(is_missing_location()),
        "bad_date": count_if(has_invalid_date),
    }
    return (
        df.withColumns({**null_columns, "id": col("id").cast("string")})
        .groupBy("id")
        .agg(*[count.alias(rule) for rule, count in violation_counts.items()])
        .unpivot("id", list(violation_counts), "rule", "bad_rows")
        .filter("bad_rows > 0")
        .select("rule", "id", "bad_rows")
    )


def count_cast_failures(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Count the blank, parseable and unparseable values in each string column.

    ``types`` maps a column to ``'time'``, ``'number'`` or ``'whole_number'``. ``top_unreadable``
    is the most frequent value that a lenient cast turns into null; ties go to the smallest value.
    """

    def classify_value(name: str) -> Column:
        is_valid = isnotnull(_PARSERS[types[name]](name))
        state = (
            when(is_valid, "readable")
            .when(is_blank(name), "blank")
            .otherwise("unreadable")
        )
        return struct(
            lit(name).alias("column_name"),
            state.alias("state"),
            col(name).alias("text"),
        )

    counts = (
        df.select(inline(array(*map(classify_value, types))))
        .groupBy(
            "column_name", "state", expr("if(state = 'unreadable', text, NULL) AS text")
        )
        .count()
    )
    column_names_df = create_literal_df(
        df.sparkSession, [{"column_name": name} for name in types], "column_name string"
    )
    return (
        union_batches(counts, column_names_df)
        .groupBy("column_name")
        .agg(
            *[
                expr(f"sum(if(state = '{state}', count, 0)) AS {state}_rows")
                for state in ("blank", "readable", "unreadable")
            ],
            expr("min_by(text, (text IS NULL, -count, text)) AS top_unreadable"),
        )
    )
