"""Connected components and chain traversal, with iteration counts logarithmic in path length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    struct,
    try_element_at,
    when,
)

from shelftrail.operators.skew import join_lookup, join_summary
from shelftrail.session import checkpoint, register_module_by_value

register_module_by_value(__name__)

EDGES_PER_TASK = 250_000
MAX_SHORT_CHAIN_LENGTH = 256


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. In each iteration, tasks first compute components within their own
    partition. These are merged across partitions by the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). The edge list never grows.
    """
    src, dst = map(col, edges.columns)
    links = edges.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        links = checkpoint(links.distinct())
        num_partitions = links.count() // edges_per_task + 1
        links = links.repartitionByRange(num_partitions, "root", "node").mapInArrow(
            _local_components, links.schema
        )
        if num_partitions == 1:
            return links
        links = checkpoint(links.distinct())
        if _is_star_forest(links):
            return links
        links = _small_star(checkpoint(_large_star(links).distinct()))


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest, where ``roots`` maps each index to the smallest in its component."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node to the smallest node connected to it within this partition."""
    partition_batches = list(batches)
    if not partition_batches:
        return
    links = pa.Table.from_batches(partition_batches)
    node_ids = (
        pa.chunked_array(links["node"].chunks + links["root"].chunks).unique().sort()
    )
    src, dst = (
        pc.index_in(links[endpoint], node_ids).to_numpy()
        for endpoint in ("node", "root")
    )
    roots = union_components(np.arange(len(node_ids)), src, dst)
    non_root_idx = np.flatnonzero(roots != np.arange(len(node_ids)))
    yield pa.record_batch(
        {
            "node": node_ids.take(non_root_idx),
            "root": node_ids.take(roots[non_root_idx]),
        }
    )


def _summarise_neighbourhoods(links: DataFrame) -> DataFrame:
    """Return each node's degree, its count of smaller neighbours and the minimum of itself and its neighbours."""
    endpoints = array(struct("node", "root"), struct(col("root").alias("node"), "root"))
    return (
        links.select(inline(endpoints))
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            count_if(col("root") < col("node")).alias("roots"),
            F.min("root").alias("lowest"),
        )
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node is either a root or a leaf whose only link is to its root."""
    return _summarise_neighbourhoods(links).filter("roots > 0 and degree > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Relink each node to the smallest node in its root's neighbourhood."""
    root_stats = _summarise_neighbourhoods(links).select(
        col("node").alias("root"), "degree", "lowest"
    )
    return join_summary(links, root_stats, ["root"], "degree").select(
        "node", col("lowest").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Relink each node and all its roots to the smallest of those roots."""
    node_stats = links.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("root").alias("lowest")
    )
    relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return join_summary(links, node_stats, ["node"], "degree").select(
        relinked_node.alias("node"), col("lowest").alias("root")
    )


def follow_links(
    links: DataFrame, start_nodes: DataFrame, short_chain: int = MAX_SHORT_CHAIN_LENGTH
) -> DataFrame:
    """Traverse each group's chain and return ``group, node, step``, with the start node at step 0.

    ``links`` has one row per ``group`` and ``node`` with its ``next`` node. ``start_nodes`` has one row
    per ``group`` with its ``start`` and its number of ``nodes``. Groups of up to ``short_chain``
    nodes are traversed in a single expression; larger ones use iterative joins.
    """
    is_short = col("nodes") <= short_chain
    if start_nodes.filter(~is_short).isEmpty():
        return _traverse_short_chains(links.join(start_nodes, "group"))
    links_with_size = checkpoint(join_summary(links, start_nodes, ["group"], "nodes"))
    long_paths = _traverse_long_chains(
        links_with_size.filter(~is_short).select(links.columns),
        start_nodes.filter(~is_short),
    )
    return _traverse_short_chains(links_with_size.filter(is_short)).unionByName(
        long_paths
    )


def _traverse_short_chains(links: DataFrame) -> DataFrame:
    successor_map = map_from_entries(collect_list(struct("node", "next")))
    groups = links.groupBy("group", "start").agg(successor_map.alias("next_of"))

    def extend_path(path: Column, _: Column) -> Column:
        next_node = try_element_at("next_of", element_at(path, -1))
        can_visit = array_contains(map_keys("next_of"), next_node) & ~array_contains(
            path, next_node
        )
        return when(can_visit, concat(path, array(next_node))).otherwise(path)

    initial_path = array("start").cast(
        f"array<{links.schema['node'].dataType.simpleString()}>"
    )
    path = aggregate(map_keys("next_of"), initial_path, extend_path)
    return groups.select("group", posexplode(path).alias("step", "node"))


def _traverse_long_chains(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Traverse chains by pointer doubling until no new nodes are reached.

    A node's in-degree is unbounded, so link targets are resolved with a skew-aware lookup join.
    """
    node_keys = ["group", "node"]
    valid_targets = links.select("group", col("node").alias("next"))
    jumps = checkpoint(
        join_lookup(links.filter("next is not null"), valid_targets, ["group", "next"])
    )
    visited = start_nodes.select(
        "group", col("start").alias("node"), lit(0).cast("bigint").alias("step")
    )
    stride, previous_count = 1, 0
    while (count := visited.count()) > previous_count:
        reached = visited.join(jumps, node_keys).select(
            "group", col("next").alias("node"), (col("step") + stride).alias("step")
        )
        visited = checkpoint(
            visited.unionByName(reached)
            .groupBy(*node_keys)
            .agg(F.min("step").alias("step"))
        )
        first_hop = jumps.select(
            "group", col("node").alias("origin"), col("next").alias("node")
        )
        two_hops = join_lookup(first_hop, jumps, node_keys)
        jumps = checkpoint(
            two_hops.select("group", col("origin").alias("node"), "next")
        )
        stride, previous_count = stride * 2, count
    return visited
