"""Connected components and shortest paths, implemented as iterative joins.

Each iteration is materialised, so query plans stay short and losing an executor costs at most one
iteration.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial, reduce
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    spark_partition_id,
    when,
    xxhash64,
)

from balancete.operators.lookup import LookupTable
from balancete.scratch import stage

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_RUN = 20
_PASSES_PER_MERGE = 8
_MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def link_by_shared_value(
    members: DataFrame, guests: DataFrame | None = None
) -> DataFrame:
    """Convert ``(node, value)`` rows into edges ``(a, b)`` connecting members that share a value.

    Each node links only to the smallest member with that value, so the edge count is linear rather
    than quadratic. Nodes in ``guests`` are linked to members, but not to each other.
    """
    node_values = members.withColumn("member", col("node"))
    if guests is not None:
        node_values = node_values.unionByName(guests, allowMissingColumns=True)
    node_values = stage(node_values)
    hubs = node_values.groupBy("value").agg(
        F.min("member").alias("a"), count("*").alias("n_holders")
    )
    hub_lookup = LookupTable(
        hubs.where(col("n_holders") > 1).select("value", "a").dropna(), "value"
    )
    edges = hub_lookup.attach(node_values.drop("member"), "inner").select(
        "a", col("node").alias("b")
    )
    return edges.where(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in edges ``(a, b)`` with its ``component`` (minimum node id) and ``size``.

    Nodes are 64-bit integers. Uses randomised contraction (Bögeholz, Brand and Todor, 2020).
    Each iteration merges a node into the lowest-hash node that any single task can connect it to,
    considering at least its direct neighbours. This removes a constant fraction of the nodes, so
    even a long chain converges in a logarithmic number of iterations.
    """
    merge_maps: list[LookupTable] = []
    edges = stage(_deduplicate_edges(edges))
    while not merge_maps or not edges.isEmpty():
        merge_maps.append(
            LookupTable(_select_merge_targets(edges, seed=len(merge_maps)), "node")
        )
        contracted = _relabel(_relabel(edges, "a", merge_maps[-1]), "b", merge_maps[-1])
        edges = stage(_deduplicate_edges(contracted.where(col("a") != col("b"))))

    # Compose the mappings in reverse, smallest first, so only the last join is as large as the graph.
    root_map = merge_maps.pop()
    while merge_maps:
        composed = _relabel(
            merge_maps.pop().table.toDF("member", "root"), "root", root_map
        )
        root_map = LookupTable(composed.toDF("node", "target"), "node")

    components = root_map.table.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return (
        LookupTable(components, "target")
        .attach(root_map.table)
        .select("node", "component", "size")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    # xxhash64 is injective on 64-bit integers, so no two nodes share a rank.
    ranks = (
        xxhash64(endpoint, lit(seed)).alias(f"rank_{endpoint}")
        for endpoint in ("a", "b")
    )
    candidates = edges.select("a", "b", *ranks).mapInArrow(
        _propose_merge_targets, "node bigint, target bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("target", "rank").alias("target"))


def _propose_merge_targets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each chunk of edges, map every node to the lowest-ranked node in its local component."""
    for chunk in _chunk_batches(batches):
        a, b, rank_a, rank_b = (values.to_numpy() for values in chunk.columns)
        ranks, first_indices, endpoints = np.unique(
            np.r_[rank_a, rank_b], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][first_indices]
        roots = np.arange(len(ranks))
        left, right = np.split(endpoints, 2)
        while (left != right).any():
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            left, right = roots[left], roots[right]
        yield pa.record_batch(
            {"node": nodes, "target": nodes[roots], "rank": ranks[roots]}
        )


def _relabel(df: DataFrame, node_col: str, merge_map: LookupTable) -> DataFrame:
    other_cols = [name for name in df.columns if name != node_col]
    joined = merge_map.attach(df.withColumnRenamed(node_col, "node"))
    return joined.select(*other_cols, coalesce("target", "node").alias(node_col))


def compute_hop_distances(nodes: DataFrame) -> DataFrame:
    """Compute each node's hop distance from the nearest start node.

    ``nodes`` has one row per string ``node``, with its adjacency list ``targets`` and an
    ``is_start`` flag. The result has ``node`` and ``depth``, which is null for unreachable nodes.

    The adjacency lists are staged once, range-partitioned by node to co-locate the pages of a site.
    Each task traverses as far as it can within its own nodes (Tian et al., "From Think Like a
    Vertex to Think Like a Graph", 2013), so it takes one iteration per partition crossing rather
    than per hop. An iteration reads only the frontier's partitions and writes only improved depths.
    """
    sorted_nodes = nodes.repartitionByRange("node").sortWithinPartitions("node")
    adjacency = stage(sorted_nodes.withColumn("slice", spark_partition_id()))
    initial_depths = adjacency.select(
        "node", "slice", when(col("is_start"), 0).alias("depth")
    )
    build_lookup = partial(LookupTable, max_bytes=_MAX_BROADCAST_BYTES)
    frontier = build_lookup(initial_depths.dropna(subset="depth"), "node")
    updates = []
    while partition_ids := frontier.table.agg(collect_set("slice")).first()[0]:
        active_adjacency = adjacency.where(col("slice").isin(partition_ids)).select(
            "node", "targets"
        )
        # If the frontier is too large to broadcast, the shuffle breaks locality, so advance one hop.
        joined = frontier.attach(
            active_adjacency, "left" if frontier.is_small else "inner"
        )
        candidates = joined.drop("slice").mapInArrow(
            _propagate_depths, "node string, offer int"
        )
        best_candidates = build_lookup(
            candidates.groupBy("node").agg(F.min("offer").alias("offer")), "node"
        )
        known_depths = best_candidates.attach(
            reduce(DataFrame.union, updates, initial_depths), "inner"
        )
        compared = known_depths.groupBy("node", "slice", "offer").agg(
            F.min("depth").alias("depth")
        )
        improved = compared.where(isnull("depth") | (col("offer") < col("depth")))
        frontier = build_lookup(
            improved.select("node", "slice", col("offer").alias("depth")), "node"
        )
        updates.append(frontier.table)
        if len(updates) > _PASSES_PER_MERGE:
            updates = [stage(reduce(DataFrame.union, updates).hint("rebalance"))]
    depths = reduce(DataFrame.union, updates, initial_depths)
    return depths.groupBy("node").agg(F.min("depth").alias("depth"))


def _propagate_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate frontier depths within each chunk of nodes using Dijkstra's algorithm."""
    for chunk in _chunk_batches(batches):
        nodes, targets, depths = (values.to_pylist() for values in chunk.columns)
        adjacency, known_depths, updates = (
            dict(zip(nodes, targets)),
            dict(zip(nodes, depths)),
            {},
        )
        queue = sorted(
            (depth, node) for node, depth in known_depths.items() if depth is not None
        )
        while queue:
            depth, node = heappop(queue)
            for target in adjacency.get(node) or ():
                if known_depths.get(target) is None or depth + 1 < known_depths[target]:
                    known_depths[target] = updates[target] = depth + 1
                    heappush(queue, (depth + 1, target))
        columns = [
            pa.array(updates.keys(), pa.string()),
            pa.array(updates.values(), pa.int32()),
        ]
        yield pa.record_batch(columns, ["node", "offer"])


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Group a task's record batches into chunks that fit in memory."""
    while chunk := list(islice(batches, _BATCHES_PER_RUN)):
        yield pa.Table.from_batches(chunk)
