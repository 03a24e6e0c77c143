"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of a component's size rather than with its diameter, and the edge count never increases.
Neighbourhoods are only aggregated to their minimum, so a high-degree node's edges are never collected in one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotflow.operators.joins import join_dimension
from slotflow.sources.folders import ScratchCopy, materialize, materialized


def connected_components(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the smallest node in that component.

    ``edges`` has non-null endpoints ``a`` and ``b``; a self-loop only declares the node. ``group_cols`` must be
    non-null, and nodes in different groups are treated as distinct.
    """
    unique_edges = materialize(
        edges.selectExpr(
            *group_cols, "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    star_edges = unique_edges.filter("high <> low")
    prev_checkpoint = None
    while True:
        with materialized(_large_star(star_edges, group_cols)) as large_star_edges:
            checkpoint = ScratchCopy(_small_star(large_star_edges, group_cols))
        if prev_checkpoint:
            prev_checkpoint.release()
        star_edges = checkpoint.rows
        prev_checkpoint = checkpoint
        if star_edges.filter("moved").isEmpty():
            break
    nodes = unique_edges.selectExpr(
        *group_cols, "explode(array(high, low)) AS high"
    ).distinct()
    labelled = nodes.join(star_edges, [*group_cols, "high"], "left")
    return labelled.selectExpr(
        *group_cols, "high AS node", "coalesce(low, high) AS component"
    )


def _min_neighbours(
    edges: DataFrame, group_cols: Sequence[str], node_col: str
) -> DataFrame:
    """Return each node that has a smaller neighbour as ``node_col``, with its minimum neighbour as ``root``."""
    return edges.groupBy(*group_cols, F.col("high").alias(node_col)).agg(
        F.min("low").alias("root")
    )


def _dedup_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_cols, "high", "low").agg(F.max("moved").alias("moved"))


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if smaller."""
    with_roots = join_dimension(
        edges, _min_neighbours(edges, group_cols, "low"), [*group_cols, "low"], ["root"]
    )
    updated_edges = with_roots.selectExpr(
        *group_cols, "high", "coalesce(root, low) AS low", "root IS NOT NULL AS moved"
    )
    return _dedup_edges(updated_edges, group_cols)


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    with_roots = join_dimension(
        edges,
        _min_neighbours(edges, group_cols, "high"),
        [*group_cols, "high"],
        ["root"],
    )
    updated_edges = with_roots.selectExpr(
        *group_cols,
        "IF(low = root, high, low) AS high",
        "root AS low",
        "moved OR low <> root AS moved"
    )
    return _dedup_edges(updated_edges, group_cols)
