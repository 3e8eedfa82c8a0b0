"""Extract values from nested records: custom fields, fallback paths and amounts."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    get,
    lit,
    transform,
)

from civicpress.functions.casts import number


def get_custom_field(entries: Column, label: str) -> Column:
    """Return the value of the first ``{fieldLabel, valueLabel}`` entry with this label, or ''."""
    position = array_position(entries["fieldLabel"], label).cast("int")
    return coalesce(get(entries, position - 1)["valueLabel"], lit(""))


def coalesce_json_fields(
    document: Column,
    paths: Sequence[str],
    parser: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the first non-null value among the dotted ``paths`` of a parsed document.

    ``parser`` converts each value first, so an unparseable value falls through to the next path.
    """
    values = [
        reduce(lambda parent, key: parent[key], path.split("."), document)
        for path in paths
    ]
    return coalesce(*(map(parser, values) if parser else values))


def sum_json_amounts(amount: Column, itemized: Column) -> Column:
    """Parse ``amount``, falling back to the sum of the parseable ``itemized`` amounts.

    Returns null rather than 0 if there are no valid amounts.
    """
    itemized_total = aggregate(
        transform(itemized, number),
        lit(None).cast("double"),
        lambda total, item: coalesce(total + item, total, item),
    )
    return coalesce(number(amount), itemized_total)
