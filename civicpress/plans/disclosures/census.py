"""Schema profiling for the undocumented JSON content of disclosure items."""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, regexp_replace, udf

# Patterns for JSON strings (without the enclosing quotes) and numbers, per RFC 8259.
_JSON_CHARACTERS_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"


def profile_content_schema(items: DataFrame) -> DataFrame:
    """Count occurrences and staged items for each schedule, JSON path and type.

    Masking string and number values leaves a skeleton that most items share with many others. Only
    distinct skeletons are parsed, so most rows never reach the Python UDF.
    """
    return (
        items.groupBy("schedule_code", _mask_json_values("content").alias("skeleton"))
        .count()
        .select("schedule_code", "count", inline(_count_values_by_path("skeleton")))
        .groupBy("schedule_code", "path", "json_type")
        .agg(expr("sum(count * times) AS occurrences"), F.sum("count").alias("items"))
    )


def _mask_json_values(column: str) -> Column:
    """Mask values: ``{"a":"x","b":12}`` to ``{"a":" 0","b": 0}``. Invalid JSON stays invalid."""
    structure_pattern = rf'(?:[^"\d-]++|"{_JSON_CHARACTERS_PATTERN}"\s*+:)*+'
    value_pattern = rf'(?:("){_JSON_CHARACTERS_PATTERN}"|{_JSON_NUMBER_PATTERN})'
    return regexp_replace(
        column, rf"\G({structure_pattern}){value_pattern}", "$1$2 0$2"
    )


def _count_values_by_path(column: str) -> Column:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        bool: "boolean",
    }

    def count_values(text: str | None) -> list[tuple[str, str, int]]:
        try:
            # NaN and Infinity are not valid JSON; parsing them with int raises ValueError.
            document = json.loads(text or "", parse_constant=int)
        except (ValueError, RecursionError):
            document = None
        if not isinstance(document, dict):
            return [("$", "invalid", 1)]
        nodes = [(f"$.{key}", value) for key, value in document.items()]
        for path, value in nodes:
            if isinstance(value, dict):
                nodes.extend((f"{path}.{key}", child) for key, child in value.items())
            elif isinstance(value, list):
                nodes.extend((f"{path}[]", child) for child in value)
        counts = Counter(
            (path, json_types.get(type(value), "null")) for path, value in nodes
        )
        return [(path, json_type, count) for (path, json_type), count in counts.items()]

    return_type = "array<struct<path: string, json_type: string, times: bigint>>"
    return udf(count_values, return_type, useArrow=True)(column)
