"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from darkhours.functions.shaping import explode_records
from darkhours.session import materialize_without_stats


def _deduplicate_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return materialize_without_stats(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
        )
        .distinct()
    )


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the lowest step-seeded hash among itself and its neighbours."""
    candidate = when(xxhash64(lit(step), "a") < xxhash64(lit(step), "b"), col("a"))
    candidate = candidate.otherwise(col("b"))
    return materialize_without_stats(
        edges.select(
            explode_records(
                {"node": col(end), "choice": candidate} for end in ("a", "b")
            )
        )
        .groupBy("node")
        .agg(min_by("choice", xxhash64(lit(step), "choice")).alias("component"))
    )


def _propagate_components(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Assign each node from an earlier contraction step to its leader's final component."""
    return (
        earlier.toDF("node", "leader")
        .join(later.toDF("leader", "component"), "leader", "left")
        .select("node", coalesce("component", "leader").alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node with an edge (``a``, ``b``) to another node.

    The component ID is the ID of one of its nodes. Each step merges nodes into neighbours and is
    expected to shrink the graph by a constant factor, so even a long chain needs only O(log n)
    steps. No step collects a whole component or adjacency list into a single task.
    """
    edges = _deduplicate_edges(edges, "a", "b")
    mappings = []
    for step in count():
        if edges.isEmpty():
            break
        leaders = _select_leaders(edges, step)
        mappings.append(leaders)
        merged = edges.join(leaders.toDF("a", "new_a"), "a").join(
            leaders.toDF("b", "new_b"), "b"
        )
        edges = _deduplicate_edges(merged, "new_a", "new_b")
    return (
        reduce(_propagate_components, reversed(mappings))
        if mappings
        else edges.toDF("node", "component")
    )
