"""Cluster sets by Jaccard similarity from candidate buckets, using only DataFrame operations.

A single bucket may hold a third of all sets, so its pairs are never enumerated. Instead:

1. Each bucket has a leader, and each set is compared with the few leaders it shares the most buckets with. This
   connects most near-duplicate clusters.
2. Buckets whose members are already connected are skipped. Members of the remaining buckets go through exact prefix
   and positional filtering (Xiao, Wang, Lin and Yu, WWW 2008), which only pairs sets from different components.
3. The filter cannot prune dense groups (the ``crowd`` column), where many sets are close to the threshold. These are
   split into bounded blocks and compared in tiles (pairs of blocks) that emit only edges. The largest component of a
   dense group is never compared with itself.

Any two similar sets that share a bucket end up in the same component, and every edge is verified on the full sets.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from loanlake.operators.components import connected_components
from loanlake.operators.joins import lookup_join, salted_join, source_partition
from loanlake.sources.storage import materialize

_LEADERS_TRIED_FIRST = 3

# Rows that carry a full set are wide, so each leader's rows are salted into small groups.
_COMPARISONS_PER_PIECE = 100

# An element with more candidate sets than this forms a dense group, whose pairs are not enumerated.
MAX_ENUMERATED_NEIGHBOURS = 16
BLOCK_ELEMENTS = 1 << 20
TILE_KEY = ("crowd", "left_block", "right_block")


class Tiling(NamedTuple):
    """Strategy for comparing dense groups in blocks of about ``block_sets`` sets, or fewer if the sets are large.

    ``compare`` takes the left and right sides of all tiles, with ``component`` and ``members`` columns, and a
    similarity threshold in percent. It returns edges ``a``, ``b`` that connect the components of similar sets.
    """

    block_sets: int
    compare: Callable[[DataFrame, DataFrame, int], DataFrame]


def _compare_by_join(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    pairs = left.toDF(*TILE_KEY, "a", "a_members").join(
        right.toDF(*TILE_KEY, "b", "b_members"), list(TILE_KEY)
    )
    return pairs.filter((col("a") != col("b")) & _are_similar(percent)).select("a", "b")


JOINED_TILES = Tiling(block_sets=200, compare=_compare_by_join)


def deduplicate_sets(docs: DataFrame, payload_col: str) -> DataFrame:
    """Deduplicate documents to one ``node`` per non-null ``set_key``, so exact duplicates are processed only once.

    Each node has its document count (``copies``), its ``first`` document by id, and their shared ``payload_col``.
    """
    grouped = docs.filter(col("set_key").isNotNull()).groupBy("set_key")
    deduplicated = grouped.agg(
        count("*").alias("copies"),
        F.min(_document_sort_key()).alias("first"),
        first(payload_col).alias(payload_col),
    )
    return materialize(deduplicated.withColumn("node", monotonically_increasing_id()))


def assign_component_ids(
    docs: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``component_id``, the smallest document id in each component, and flag that document as ``kept``."""
    node_components = nodes.select("node", "set_key", "copies", "first").join(
        components, "node", "left"
    )
    clustered = node_components.filter(
        col("component").isNotNull() | (col("copies") > 1)
    )
    clustered = materialize(
        clustered.withColumn("component", coalesce("component", "node"))
    )
    representatives = clustered.groupBy("component").agg(F.min("first").alias("head"))
    set_representatives = salted_join(
        clustered, representatives, ["component"], col("node")
    ).select("set_key", "head")
    # Fill null join keys, which would otherwise all be shuffled to one task and match nothing.
    keyed_docs = docs.withColumn("set_key", coalesce("set_key", lit(b"")))
    representative = coalesce("head", _document_sort_key())
    joined = salted_join(
        keyed_docs, set_representatives, ["set_key"], source_partition(), "left"
    )
    return joined.withColumns(
        {
            "component_id": representative["doc_id"],
            "kept": representative == _document_sort_key(),
        }
    ).drop("head")


def filter_shared_keys(
    df: DataFrame, key: str, *aggregations: Column, having: Column | None = None
) -> DataFrame:
    """Keep node rows whose ``key`` is shared, adding its row count as ``holders`` and any other ``aggregations``.

    If given, ``having`` replaces the default ``holders > 1`` condition.
    """
    key_stats = df.groupBy(key).agg(count("*").alias("holders"), *aggregations)
    key_stats = materialize(
        key_stats.filter(col("holders") > 1 if having is None else having)
    )
    return salted_join(df, key_stats, [key], col("node"), counted_in="holders")


def find_similarity_components(
    buckets: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    percent: int,
    tiling: Tiling = JOINED_TILES,
) -> DataFrame:
    """Return the ``component`` of each ``node`` linked to another by a similarity of at least ``percent``.

    ``buckets`` has the columns ``bucket``, ``node`` and ``weight``, which is constant per node. The member with the
    highest weight is the bucket's leader. ``load_sets`` maps a DataFrame of nodes to ``node`` and ``members``, an
    array of distinct longs.
    """
    leader = max_by(
        "node", col("weight") + pmod(xxhash64("node"), lit(1 << 20)) / (1 << 20)
    )
    followers = filter_shared_keys(buckets, "bucket", leader.alias("leader")).filter(
        col("node") != col("leader")
    )
    grouped_pairs = followers.groupBy(col("leader").alias("a"), col("node").alias("b"))
    pairs = grouped_pairs.agg(
        F.max("holders").alias("holders"), count("*").alias("buckets")
    )
    rank = row_number().over(Window.partitionBy("b").orderBy(desc("buckets"), "a"))
    pairs = materialize(pairs.withColumn("tried", rank <= _LEADERS_TRIED_FIRST))
    sets = materialize(load_sets(_distinct_endpoints(pairs)))
    components = materialize(
        connected_components(_verify_pairs(pairs.filter("tried"), sets, percent))
    )

    unresolved_nodes = materialize(_find_unresolved_nodes(pairs, components))
    if unresolved_nodes.isEmpty():
        return components
    unresolved_sets = lookup_join(sets, unresolved_nodes, ["node"], col("node"))
    entries = _build_prefix_entries(unresolved_sets, percent)
    if entries.isEmpty():
        return components
    edges = _find_pairwise_edges(
        entries.filter(~col("crowded")), unresolved_sets, percent
    )
    dense_entries = entries.filter("crowded")
    if not dense_entries.isEmpty():
        edges = edges.union(
            tiling.compare(
                *_build_tiles(dense_entries, unresolved_sets, tiling.block_sets),
                percent
            )
        )
    merged = materialize(connected_components(edges))
    remapped = lookup_join(
        components,
        merged.toDF("component", "merged"),
        ["component"],
        col("node"),
        "left",
    )
    return (
        remapped.select("node", coalesce("merged", "component").alias("component"))
        .union(merged)
        .distinct()
    )


def _document_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")


def _distinct_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias("node")).distinct()


def _spans_components() -> Column:
    return (F.min("component") != F.max("component")).alias("spread")


def _are_similar(percent: int) -> Column:
    overlap = size(array_intersect("a_members", "b_members")).cast("long")
    return (100 + percent) * overlap >= percent * (
        size("a_members").cast("long") + size("b_members")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    sets = sets.select("node", "members")
    with_a_members = salted_join(
        pairs,
        sets.toDF("a", "a_members"),
        ["a"],
        col("b"),
        rows_per_piece=_COMPARISONS_PER_PIECE,
    )
    return (
        with_a_members.join(sets.toDF("b", "b_members"), "b")
        .filter(_are_similar(percent))
        .select(*pairs.columns)
    )


def _find_unresolved_nodes(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each leader and its followers, if they span multiple components.

    A two-node bucket is skipped if its only pair has already been compared.
    """
    candidate_pairs = pairs.filter("holders > 2 OR NOT tried")
    leader_groups = candidate_pairs.select(
        col("a").alias("leader"), explode(array("a", "b")).alias("node")
    ).distinct()
    leader_groups = leader_groups.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    unresolved = filter_shared_keys(
        materialize(leader_groups), "leader", _spans_components(), having=col("spread")
    )
    return unresolved.select("node", "component").distinct()


def _build_prefix_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Build a prefix index in which similar sets from different components share at least one element.

    Elements found in only one component cannot contribute to such a pair's overlap. The rest are ordered by ascending
    frequency. The overlap of two sets is bounded by the number of elements each has from their first shared element
    onward, which caps the other set's size at ``reach``. Texts that only quote the same passage get no entries.
    """
    elements = sets.select(
        "node",
        "component",
        size("members").alias("size"),
        explode("members").alias("element"),
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("holders"), desc("element"))
    suffix_length = row_number().over(suffix_window).cast("long")
    max_match_size = floor(suffix_length * (100 + percent) / percent) - col("size")
    entries = filter_shared_keys(
        elements, "element", _spans_components(), having=col("spread")
    )
    entries = entries.select(
        "element", "node", "component", "size", max_match_size.alias("reach")
    )
    entries = materialize(
        entries.filter(100 * col("reach") >= percent * col("size").cast("long"))
    )

    min_size = F.min(when(_can_be_smaller_set(), col("size"))).alias("smallest")
    candidates = filter_shared_keys(
        entries, "element", min_size, _spans_components(), having=col("spread")
    ).filter("reach >= smallest")
    is_dense = (count_if(_can_be_smaller_set()) > MAX_ENUMERATED_NEIGHBOURS).alias(
        "crowded"
    )
    aggregations = (is_dense, F.min("node").alias("anchor"), _spans_components())
    entries = materialize(candidates.select(*entries.columns))
    return materialize(
        filter_shared_keys(entries, "element", *aggregations, having=col("spread"))
    )


def _can_be_smaller_set() -> Column:
    return col("reach") >= col("size")


def _find_pairwise_edges(
    entries: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges between the components of similar sets that share a prefix element and pass the size filter."""
    entries = entries.select("element", "node", "component", "size", "reach")
    larger = entries.toDF("element", "b", "b_component", "b_size", "b_reach")
    smaller = entries.filter(_can_be_smaller_set()).toDF(
        "element", "a", "a_component", "a_size", "a_reach"
    )
    joined = salted_join(larger, smaller, ["element"], col("b"))
    candidates = joined.filter(
        "a_component != b_component AND a_size <= least(b_size, b_reach) AND b_size <= a_reach"
    )
    pairs = materialize(
        candidates.select("a", "b", "a_component", "b_component").distinct()
    )
    candidate_sets = lookup_join(
        sets, _distinct_endpoints(pairs), ["node"], col("node")
    )
    return (
        _verify_pairs(pairs, candidate_sets, percent)
        .select("a_component", "b_component")
        .toDF("a", "b")
    )


def _build_tiles(
    entries: DataFrame, sets: DataFrame, sets_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of each dense group's tiles. Its largest component fills the last blocks, on the right only."""
    dense_groups = connected_components(
        entries.select("anchor", "node").toDF("a", "b")
    ).toDF("node", "crowd")
    dense_sets = materialize(sets.join(dense_groups, "node"))
    load = F.sum(
        greatest(size("members"), lit(BLOCK_ELEMENTS // sets_per_block))
    ).alias("load")
    # If the other sets are few, they are cheap to replicate, so the largest component gets smaller blocks and more tasks.
    other_load = F.sum("load") - F.max("load")
    last_block_load = least(
        greatest(other_load, lit(BLOCK_ELEMENTS // 32)), lit(BLOCK_ELEMENTS)
    )
    layouts = (
        dense_sets.groupBy("crowd", "component")
        .agg(load)
        .groupBy("crowd")
        .agg(
            F.max(struct("load", "component"))["component"].alias("largest"),
            ceil(F.max("load") / last_block_load).alias("last_blocks"),
            ceil(other_load / BLOCK_ELEMENTS).alias("first_blocks"),
        )
    )
    num_first_blocks = col("first_blocks")
    num_last_blocks = col("last_blocks")
    node_hash = xxhash64("node")
    block = when(
        col("component") == col("largest"),
        num_first_blocks + pmod(node_hash, num_last_blocks),
    ).otherwise(pmod(node_hash, num_first_blocks))
    sets_with_layout = salted_join(
        dense_sets,
        layouts,
        ["crowd"],
        col("node"),
        rows_per_piece=_COMPARISONS_PER_PIECE,
    )

    def build_side(df: DataFrame, left_block: Column, right_block: Column) -> DataFrame:
        return df.select("crowd", left_block, right_block, "component", "members").toDF(
            *TILE_KEY, "component", "members"
        )

    return (
        build_side(
            sets_with_layout.filter(block < num_first_blocks),
            block,
            explode(sequence(block, num_first_blocks + num_last_blocks - 1)),
        ),
        build_side(
            sets_with_layout,
            explode(sequence(lit(0), least(block, num_first_blocks - 1))),
            block,
        ),
    )
