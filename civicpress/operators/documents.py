"""Parsing of JSON strings that may be malformed or deviate from the expected schema."""

from collections.abc import Iterable
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from civicpress.operators.columns import evaluate_once

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'refused')"""
# Randomly generated after the input was written, so no input can contain it.
_SENTINEL = f"seal{uuid4().hex}"


def parse_json(df: DataFrame, column: str, shape: str, output: str) -> DataFrame:
    """Parse a JSON column into ``output``; ``shape`` is the DDL of an object or array of objects.

    An object is a struct or a string-to-string map. The result is null unless the entire string is
    a single valid JSON value of that type. A nested value of the wrong type becomes null without
    affecting its siblings. Duplicate keys are allowed, and a struct keeps the last value.

    Spark's parser stops after the first value, so the input is wrapped in an array ending in a
    sentinel. The parser reaches the sentinel only after valid JSON, and no input can forge it.
    Parsing the full schema in one pass is fast, but one mismatched element nulls its whole array;
    those rows fall back to parsing one level at a time. Both paths use the same parser, so values
    are parsed consistently.
    """
    fast_path_expr, result_expr = _build_parse_exprs(f"`{column}`", shape)
    parsed = df.withColumn("_frame", expr(fast_path_expr))
    return evaluate_once(parsed, **{output: expr(result_expr)}).drop("_frame")


@cache
def _build_parse_exprs(text: str, shape: str) -> tuple[str, str]:
    """Build SQL for the fast-path ``_frame`` and for the result, which uses it or the fallback."""
    dtype = DataType.fromDDL(shape)
    sentinel_ddl, sentinel_json = _add_sentinel_field(dtype)
    fast_path_expr = f"""from_json(concat('{{"{_SENTINEL}":[', {text}, ',{sentinel_json}]}}'),
        'struct<{_SENTINEL}: array<{sentinel_ddl}>, refused: string>', {_STRICT_JSON_OPTIONS})"""
    values = f"_frame.{_SENTINEL}"
    last = (
        f"get(get({values}, 1), 0)"
        if isinstance(dtype, ArrayType)
        else f"get({values}, 1)"
    )

    # Prefix JSON-like strings with the sentinel so the fallback does not parse them as nested values.
    escaped = (
        rf"""regexp_replace({text}, r'"(?=[{{\[]|\\u00[57][bB])', '"{_SENTINEL}')"""
    )
    raw_values = f"""from_json(concat('[', {escaped}, ',"{_SENTINEL}"]'),
        'array<string>', {_STRICT_JSON_OPTIONS})"""
    validated = (
        f"if(size(texts) = 2 AND get(texts, 1) = '{_SENTINEL}', get(texts, 0), NULL)"
    )
    result_expr = f"""CASE
        WHEN _frame.refused IS NOT NULL
            THEN transform(array({raw_values}), texts -> {_build_recursive_parse_expr(validated, dtype)})[0]
        WHEN size({values}) = 2 AND {last}.{_SENTINEL} IS NOT NULL
            THEN {_drop_sentinel_field(f"get({values}, 0)", dtype)} END"""
    return fast_path_expr, result_expr


def _to_ddl(dtype: DataType, *extra_fields: str) -> str:
    if isinstance(dtype, StructType):
        fields = [f"`{field.name}`: {_to_ddl(field.dataType)}" for field in dtype]
        return f"struct<{', '.join([*fields, *extra_fields])}>"
    if isinstance(dtype, ArrayType):
        return f"array<{_to_ddl(dtype.elementType)}>"
    return dtype.simpleString()


def _add_sentinel_field(dtype: DataType) -> tuple[str, str]:
    """Return the DDL with a sentinel field added, and a JSON value containing only that field."""
    if isinstance(dtype, ArrayType):
        element_ddl, sentinel_json = _add_sentinel_field(dtype.elementType)
        return f"array<{element_ddl}>", f"[{sentinel_json}]"
    return _to_ddl(dtype, f"{_SENTINEL}: boolean"), f'{{"{_SENTINEL}":true}}'


def _drop_sentinel_field(value: str, dtype: DataType) -> str:
    if isinstance(dtype, ArrayType):
        return f"transform({value}, record -> {_drop_sentinel_field('record', dtype.elementType)})"
    if isinstance(dtype, MapType):
        return value
    fields = ", ".join(f"'{name}', {value}.`{name}`" for name in dtype.names)
    return f"if({value} IS NULL, NULL, named_struct({fields}))"


def _build_recursive_parse_expr(text: str, dtype: DataType, depth: int = 0) -> str:
    """Build SQL that splits valid JSON ``text`` into its members and parses each independently."""
    lambda_var = f"level{depth}"
    if isinstance(dtype, ArrayType):
        element = _build_recursive_parse_expr(lambda_var, dtype.elementType, depth + 1)
        elements = (
            f"from_json(if(startswith({text}, '['), {text}, NULL), 'array<string>')"
        )
        return f"transform({elements}, {lambda_var} -> {element})"
    if isinstance(dtype, StructType):
        string_fields = ", ".join(
            f"`{name}`: string" for name in [*dtype.names, _SENTINEL]
        )
        members = f"""from_json(
            if(startswith({text}, '{{'), {text}, NULL), 'struct<{string_fields}>', {_STRICT_JSON_OPTIONS})"""
        fields = ", ".join(
            f"'{name}', {_build_recursive_parse_expr(f'{lambda_var}.`{name}`', dtype[name].dataType, depth + 1)}"
            for name in dtype.names
        )
        record = f"if({lambda_var} IS NULL, NULL, named_struct({fields}))"
        return f"transform(array({members}), {lambda_var} -> {record})[0]"
    unescaped = f"replace({text}, '{_SENTINEL}')"
    if isinstance(dtype, MapType):
        return f"from_json(if(startswith({text}, '{{'), {unescaped}, NULL), '{_to_ddl(dtype)}')"
    if isinstance(dtype, StringType):
        return unescaped
    return f"try_cast({text} AS {dtype.simpleString()})"


def extract_json_fields(
    df: DataFrame, column: str, paths: Iterable[str], output: str
) -> DataFrame:
    """Parse a JSON object once and add ``output``, a struct of the string value at each path.

    A path is a sequence of case-sensitive, dot-separated keys, with ``[]`` marking an array:
    ``'Address.City'``, ``'Gifts[].Amount'``. A missing key or a JSON null yields null.
    """
    return parse_json(
        df,
        column,
        _build_schema_from_paths([path.split(".") for path in paths]),
        output,
    )


def _build_schema_from_paths(paths: list[list[str]]) -> str:
    fields = []
    for segment in dict.fromkeys(path[0] for path in paths):
        subpaths = [path[1:] for path in paths if path[0] == segment and path[1:]]
        ddl = _build_schema_from_paths(subpaths) if subpaths else "string"
        key = segment.removesuffix("[]")
        fields.append(f"`{key}`: {ddl}" if key == segment else f"`{key}`: array<{ddl}>")
    return f"struct<{', '.join(fields)}>"
