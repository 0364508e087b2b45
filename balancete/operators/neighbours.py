"""Approximate nearest neighbours for every point in a set of sparse vectors, in O(n log n).

A forest of random trees partitions the space. Each oversized cell samples a few points as pivots
and assigns every point to the nearest one. Points are compared only within leaves. One tree may
separate true neighbours, but it is unlikely that all trees do. Distances are always exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from balancete.operators.lookup import LookupTable
from balancete.operators.ranking import top_n_per_group
from balancete.scratch import stage
from balancete.session import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_SIZE = 2048
N_TREES = 10

_MAX_PIVOTS = 32
_DIMENSIONS_PER_BATCH = 256


def nearest_neighbours(
    points: DataFrame, k: int, cell_size: int = CELL_SIZE, n_trees: int = N_TREES
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each point by Euclidean distance.

    ``points`` has a unique ``id`` and a ``vector`` of ``(index, value)`` structs sorted by index.
    The result has ``id``, ``position`` (1-based), ``neighbour`` and ``distance``. Ties are broken by
    smallest id. Inputs of up to ``cell_size`` points fit in one leaf, so their results are exact.
    """
    points = stage(points.select("id", "vector"))
    # Only the first k + 1 duplicates of a vector can be neighbours, and one query covers them all.
    candidates = stage(top_n_per_group(points, ["vector"], ["id"], k + 1, "copy"))

    def search_leaf(leaf: pa.Table) -> pa.Table:
        return nearest_in_leaf(leaf, k + 1)

    id_type = points.schema["id"].dataType.simpleString()
    leaf_results = (
        _assign_leaves(
            candidates.drop("copy"), max(cell_size, 4 * (k + 1)), n_trees, k + 1
        )
        .repartition(get_shuffle_partitions(points.sparkSession), "cell")
        .groupBy("cell")
        .applyInArrow(
            search_leaf,
            f"id {id_type}, best array<struct<distance double, id {id_type}>>",
        )
    )
    sorted_neighbours = sort_array(flatten(collect_list("best")))
    merged_results = leaf_results.groupBy("id").agg(sorted_neighbours.alias("best"))
    deduplicated = F.filter(
        "best", lambda x, i: array_position("best.id", x["id"]) == i + 1
    )
    nearest = merged_results.select("id", F.slice(deduplicated, 1, k + 1).alias("best"))

    query_points = candidates.where(col("copy") == 1)
    neighbour_lookup = LookupTable(
        query_points.join(nearest, "id").select("vector", "best"), "vector"
    )
    excluding_self = F.filter("best", lambda x: x["id"] != col("id"))
    ranked = neighbour_lookup.attach(points).select(
        "id", posexplode(F.slice(excluding_self, 1, k))
    )
    return ranked.selectExpr(
        "id", "pos + 1 AS position", "col.id AS neighbour", "col.distance"
    )


def nearest_in_leaf(leaf: pa.Table, k: int) -> pa.Table:
    """Return each ``id`` with its ``k`` nearest points in the leaf (``best``), including itself."""
    leaf = leaf.sort_by("id").combine_chunks()
    n_points = len(leaf)
    vectors = _SparseRows(leaf["vector"])
    indices, k = np.arange(n_points), min(k, n_points)
    sq_distances = vectors.squared_distances(indices, indices)
    cutoff = np.partition(sq_distances, k - 1, axis=1)[:, k - 1, None]
    rows, columns = np.nonzero(sq_distances <= cutoff)
    sort_order = np.lexsort((sq_distances[rows, columns], rows))
    columns = columns[sort_order][
        np.searchsorted(rows, indices)[:, None] + np.arange(k)
    ].ravel()
    # The matrix product loses precision, so recompute distances directly for the selected pairs.
    distances = vectors.distances(np.repeat(indices, k), columns)
    ids = leaf["id"].chunk(0)
    neighbours = pa.StructArray.from_arrays(
        [distances, ids.take(columns)], ["distance", "id"]
    )
    neighbour_lists = pa.ListArray.from_arrays(np.arange(n_points + 1) * k, neighbours)
    return pa.table({"id": ids, "best": neighbour_lists})


def _assign_leaves(
    points: DataFrame, cell_size: int, n_trees: int, min_size: int
) -> DataFrame:
    """Assign each point to its leaf ``cell`` in every tree, adding one tree level per iteration."""
    assignments = points.withColumn("cell", lit(0).cast("long"))
    leaves = []
    for depth in count():
        sizes = assignments.groupBy("cell").agg(F.count("*").alias("size"))
        oversized_cells = LookupTable(sizes.where(col("size") > cell_size), "cell")
        if oversized_cells.table.isEmpty():
            return reduce(DataFrame.unionByName, leaves, assignments)
        leaves.append(oversized_cells.attach(assignments, "left_anti"))
        assignments = oversized_cells.attach(assignments, "inner")
        if depth == 0:
            tree_ids = sequence(lit(1).cast("long"), lit(n_trees))
            assignments = assignments.withColumn("cell", explode(tree_ids))
        assignments = stage(_split_cells(assignments, cell_size, min_size))


def _split_cells(assignments: DataFrame, cell_size: int, min_size: int) -> DataFrame:
    """Split cells by pivot. Each cell is tiled across tasks, with its pivots replicated per tile."""
    n_tiles = ceil(col("size") / cell_size)
    hashed = assignments.withColumn("draw", xxhash64("cell", "id"))
    pivots = top_n_per_group(hashed, ["cell"], ["draw"], _MAX_PIVOTS).where(
        col("position") <= 2 * n_tiles
    )
    # Both sides derive from the same DataFrame, so alias the columns to avoid ambiguous references.
    aliased_cols = [col(name).alias(name) for name in ("cell", "id", "vector", "draw")]
    replicated_pivots = pivots.select(
        *aliased_cols, explode(sequence(lit(0), n_tiles - 1)).alias("tile")
    )
    tiles = hashed.withColumn("tile", pmod("draw", n_tiles)).drop("size")

    def assign_cells(tile: pa.Table, tile_pivots: pa.Table) -> pa.Table:
        cell_ids = _choose_pivots(tile, tile_pivots.sort_by("draw"), min_size)
        return tile.select(["id", "vector"]).append_column("cell", [cell_ids])

    n_partitions = get_shuffle_partitions(assignments.sparkSession)
    keys = ["cell", "tile"]
    left, right = (
        df.repartition(n_partitions, *keys).groupBy(keys)
        for df in (tiles, replicated_pivots)
    )
    return left.cogroup(right).applyInArrow(
        assign_cells, assignments.select("id", "vector", "cell").schema
    )


def _choose_pivots(tile: pa.Table, pivots: pa.Table, min_size: int) -> np.ndarray:
    """Return each point's new cell id, which is the ``draw`` hash of its pivot.

    Pivots that would get fewer than ``min_size`` points are skipped, so every leaf has enough
    candidate neighbours. If a pivot would get most of the points, the farther half goes to a
    separate cell, which keeps the tree depth logarithmic.
    """
    vectors = _SparseRows(
        pa.chunked_array([*tile["vector"].chunks, *pivots["vector"].chunks])
    )
    sq_distances = vectors.squared_distances(
        np.arange(len(tile)), len(tile) + np.arange(len(pivots))
    )
    sizes = np.bincount(sq_distances.argmin(axis=1), minlength=len(pivots))
    sq_distances[:, sizes < min(min_size, sizes.max())] = np.inf
    nearest_pivots = sq_distances.argmin(axis=1)
    cell_ids = pivots["draw"].to_numpy()[nearest_pivots]
    largest_cell = np.flatnonzero(
        nearest_pivots == np.bincount(nearest_pivots, minlength=1).argmax()
    )
    if 4 * len(largest_cell) > 3 * len(tile):
        distance_order = np.lexsort(
            (
                tile["draw"].to_numpy()[largest_cell],
                sq_distances.min(axis=1)[largest_cell],
            )
        )
        cell_ids[largest_cell[distance_order[len(largest_cell) // 2 :]]] ^= 1
    return cell_ids


class _SparseRows:
    """Sparse vectors that are densified one batch of dimensions at a time.

    A dimension used by only one vector adds a constant to its squared distance from every other
    vector, so it does not need to be densified.
    """

    def __init__(self, vectors: pa.ChunkedArray):
        vectors = vectors.combine_chunks()
        rows = vectors.value_parent_indices().to_numpy()
        indices, values = (field.to_numpy() for field in vectors.flatten().flatten())
        _, columns, column_counts = np.unique(
            indices, return_inverse=True, return_counts=True
        )
        is_unique = column_counts[columns] == 1
        self._own = np.bincount(
            rows[is_unique], values[is_unique] ** 2, len(vectors)
        ).astype(float)
        self._rows = rows[~is_unique]
        self._values = values[~is_unique]
        self._columns = np.unique(columns[~is_unique], return_inverse=True)[1]

    def squared_distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute squared distances between all ``left`` and ``right`` rows using matrix products."""
        sq_distances = (self._own[left, None] + self._own[right]) * (
            left[:, None] != right
        )
        for block in self._blocks():
            # Centre on the median to preserve precision for clusters of nearly identical points.
            block -= np.median(block, axis=0)
            sq_norms = (block**2).sum(axis=1, keepdims=True)
            ones = np.ones((len(block), 1))
            sq_distances += (
                np.c_[block, sq_norms, ones][left]
                @ np.c_[-2 * block, ones, sq_norms][right].T
            )
        return sq_distances

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the Euclidean distance for each pair of rows ``(left[i], right[i])``."""
        sq_distances = (self._own[left] + self._own[right]) * (left != right)
        for block in self._blocks():
            sq_distances += ((block[left] - block[right]) ** 2).sum(axis=1)
        return np.sqrt(sq_distances)

    def _blocks(self) -> Iterator[np.ndarray]:
        n_columns = self._columns.max(initial=-1) + 1
        for start in range(0, n_columns, _DIMENSIONS_PER_BATCH):
            block = np.zeros(
                (len(self._own), min(_DIMENSIONS_PER_BATCH, n_columns - start))
            )
            in_block = (self._columns >= start) & (
                self._columns < start + _DIMENSIONS_PER_BATCH
            )
            block[self._rows[in_block], self._columns[in_block] - start] = self._values[
                in_block
            ]
            yield block
