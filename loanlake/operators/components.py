"""Connected components by randomised contraction.

The method is that of Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from loanlake.operators.joins import ROW_OVERHEAD_BYTES, lookup_join
from loanlake.sources.storage import checkpoint, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every linked ``node`` of the undirected edges ``(a, b)``.

    The label is the id of some node in the component. In each iteration, every node selects the neighbour
    with the lowest hash (including itself) as its leader and merges into that leader's leader. For any graph,
    this is expected to remove at least a quarter of the nodes, so even a long chain takes a logarithmic
    number of progressively smaller iterations, and finished components drop out. High-degree nodes only
    go through partial aggregations and skew-resistant joins.
    """
    iterations = []
    edges = _normalize_edges(edges)
    while leader_bytes := _estimate_label_bytes(edges):
        initial_leaders = _select_leaders(edges, seed=len(iterations))
        leaders = checkpoint(
            _propagate_leaders(initial_leaders, initial_leaders, leader_bytes)
        )
        iterations.append((leaders, leader_bytes))
        edges = _normalize_edges(_contract_edges(edges, leaders, leader_bytes))
    if not iterations:
        return edges.toDF("node", "component")

    labels, label_bytes = iterations.pop()
    for leaders, leader_bytes in reversed(iterations):
        labels = _propagate_leaders(leaders, labels, label_bytes)
        label_bytes = leader_bytes
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter(col("a") != col("b")).distinct())


def _estimate_label_bytes(edges: DataFrame) -> int:
    """Return an upper bound on the size of a table that maps each node in ``edges`` to a node id."""
    max_id_bytes = F.max(
        greatest(*(octet_length(col(end).cast("string")) for end in "ab"))
    )
    return (
        edges.agg(2 * count("*") * (ROW_OVERHEAD_BYTES + 2 * max_id_bytes)).first()[0]
        or 0
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_nodes = [
        struct(xxhash64(lit(seed), end).alias("draw"), col(end).alias("id"))
        for end in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed_nodes).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _propagate_leaders(
    leaders: DataFrame, mapping: DataFrame, mapping_bytes: int
) -> DataFrame:
    """Replace each node's leader with that leader's entry in ``mapping``, if it has one."""
    joined = lookup_join(
        leaders,
        mapping.toDF("leader", "next"),
        ["leader"],
        col("node"),
        "left",
        mapping_bytes,
    )
    return joined.select("node", coalesce("next", "leader").alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, leader_bytes: int
) -> DataFrame:
    for end, other_end in ("ab", "ba"):
        edges = lookup_join(
            edges,
            leaders.toDF(end, f"new_{end}"),
            [end],
            col(other_end),
            "inner",
            leader_bytes,
        )
    return edges.select(col("new_a").alias("a"), col("new_b").alias("b"))
