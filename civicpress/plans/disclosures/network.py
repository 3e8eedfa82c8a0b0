"""Graph analysis of officials linked to companies and donors by their current holdings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, split

from civicpress.operators.filters import drop_nulls
from civicpress.operators.graphs import connected_components, page_rank
from civicpress.operators.joins import shuffle_skew_join
from civicpress.plans.disclosures.mart import (
    PRIVATE_INTEREST_SCHEDULES,
    filter_by_schedules,
)


def _build_edges(holdings: DataFrame) -> DataFrame:
    """Build distinct edges, prefixing nodes with ``filer:`` or ``entity:`` to avoid collisions."""
    keyed = drop_nulls(holdings, ["filer_key", "entity_key"])
    return keyed.selectExpr(
        "'filer:' || filer_key AS a", "'entity:' || entity_key AS b"
    ).distinct()


def _with_kind_and_key(nodes: DataFrame) -> DataFrame:
    parts = split("node", ":", 2)
    return nodes.withColumns({"node_kind": parts[0], "node_key": parts[1]})


def find_shared_interest_groups(holdings: DataFrame) -> DataFrame:
    """Group officials with private interests into connected components by shared entity.

    Entities are graph nodes, so a widely shared one adds no pairwise edges between officials.
    """
    edges = _build_edges(filter_by_schedules(holdings, PRIVATE_INTEREST_SCHEDULES))
    nodes = _with_kind_and_key(connected_components(edges))
    # A component's root has no row. Entities sort first, so the root is an entity, hence the + 1.
    groups = nodes.groupBy("component").agg(
        expr("min(node_key) FILTER (WHERE node_kind = 'filer') AS group_key"),
        expr("count_if(node_kind = 'filer') AS group_filers"),
        expr("count_if(node_kind = 'entity') + 1 AS group_entities"),
    )
    filers = nodes.filter("node_kind = 'filer'").selectExpr(
        "node_key AS filer_key", "component"
    )
    return shuffle_skew_join(filers, groups, ["component"]).drop("component")


def compute_influence_rank(holdings: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of every official and entity. The scores sum to 1."""
    ranked = _with_kind_and_key(page_rank(_build_edges(holdings), iterations))
    return ranked.select("node_kind", "node_key", "degree", "score")
