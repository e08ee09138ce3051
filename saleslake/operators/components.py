"""Connected components by iterative randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from saleslake.operators.lookup import lookup
from saleslake.sources.scratch import Intermediates, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for a graph of undirected ``(node, neighbour)`` edges.

    The label is an arbitrary node in the component. Nodes with only self-loops are omitted.

    Each pass maps every node to the one with the smallest hash among itself and its neighbours,
    then drops the edges within merged nodes. The graph shrinks by a constant factor per pass, so a
    chain of n nodes takes about log n passes of decreasing cost. Alternate passes compare node ids
    instead, which collapses a dense cluster in one step. Neighbourhoods are only aggregated and
    joined, so neither a high-degree node nor a giant component is gathered in a single task.
    """
    with Intermediates(edges.sparkSession) as intermediates:
        mappings: list[DataFrame] = []
        edges = _deduplicate_edges(edges)
        while not edges.isEmpty():
            mapping = materialize(_contraction_mapping(edges, pass_no=len(mappings)))
            mappings.append(mapping)
            for endpoint in ("node", "neighbour"):
                edges = lookup(edges, mapping, {"node": endpoint}).drop(endpoint)
                edges = edges.withColumnRenamed("component", endpoint)
            edges = _deduplicate_edges(edges)

        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            resolved = lookup(
                mapping, labels.toDF("node", "final"), {"node": "component"}
            )
            labels = resolved.select(
                "node", coalesce("final", "component").alias("component")
            )
        return intermediates.keep(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges, and materialize to truncate lineage between passes."""
    ordered = edges.filter("node != neighbour").selectExpr(
        "least(node, neighbour) AS node", "greatest(node, neighbour) AS neighbour"
    )
    return materialize(ordered.distinct())


def _contraction_mapping(edges: DataFrame, pass_no: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        priority = xxhash64(lit(pass_no), endpoint) if pass_no % 2 else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    min_endpoint = least(build_sort_key("node"), build_sort_key("neighbour"))
    candidates = edges.select(
        explode(array("node", "neighbour")).alias("end"), min_endpoint.alias("offer")
    )
    return (
        candidates.groupBy("end").agg(F.min("offer")["node"]).toDF("node", "component")
    )
