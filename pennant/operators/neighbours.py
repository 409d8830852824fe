"""Exact k-nearest-neighbour self-join for low-dimensional points.

The space is partitioned at quantiles, one dimension at a time, into cells with similar point counts.
A first search within each cell gives an upper bound on each point's neighbour distance. A second
search covers only the cells within that radius. A task holds only one cell and its query points
in memory at a time, and the cost scales linearly with the number of points.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.operators.joins import broadcast_if_small, union_by_name
from pennant.session import shuffle_tasks
from pennant.sources.workspace import checkpoint_reliably, materialize_with_metrics

POINTS_PER_CELL = 1000

# Maximum jitter added to coordinates when partitioning, so equal values can be split across cells.
_TIE_BREAK = 1e-6


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    coordinates: Sequence[str],
    k: int,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find each point's `k` nearest neighbours by Euclidean distance, or all other points if there are fewer.

    Args:
        points: Rows with a unique id and finite coordinates of roughly unit scale.

    Returns:
        `id`, `closeness` (1 for the nearest; ties in any order), `neighbour` and `distance`.
    """
    axes = [f"x{index}" for index in range(len(coordinates))]
    points, (n_points,) = materialize_with_metrics(
        points.select(id_col, *coordinates).toDF("id", *axes), "count(*)"
    )
    target_cells = max(math.ceil(n_points / points_per_cell), 1)
    indexed, levels = _assign_cells(points, axes, target_cells)
    n_tasks = min(target_cells, shuffle_tasks(points.sparkSession))

    local_matches = checkpoint_reliably(
        _search_cells(
            indexed.withColumn("radius", F.lit(math.inf)), indexed, axes, k, n_tasks
        )
    )
    radii = local_matches.groupBy("id").agg(
        F.when(F.count("*") == k, F.max("distance")).alias("radius")
    )
    # A zero radius cannot be improved, so points with k exact duplicates skip the cross-cell search.
    queries = (
        indexed.join(radii, "id", "left")
        .fillna({"radius": math.inf})
        .filter(F.col("radius") > 0)
    )
    cross_cell_matches = _search_cells(
        _candidate_cells(queries, levels), indexed, axes, k, n_tasks
    )

    by_distance = Window.partitionBy("id").orderBy("distance", "neighbour")
    ranked = union_by_name([local_matches, cross_cell_matches]).withColumn(
        "closeness", F.row_number().over(by_distance)
    )
    return ranked.filter(F.col("closeness") <= k).select(
        "id", "closeness", "neighbour", "distance"
    )


def _assign_cells(
    points: DataFrame, axes: Sequence[str], target_cells: int
) -> tuple[DataFrame, list[tuple[str, DataFrame]]]:
    """Return the points with their `cell`, plus each level's split axis and per-cell bin `edges`."""
    indexed = points.withColumn("cell", F.lit(0).cast("long"))
    levels = []
    n_cells = 1
    for level, axis in enumerate(axes):
        n_bins = math.ceil((target_cells / n_cells) ** (1 / (len(axes) - level)))
        if n_bins <= 1:
            break
        indexed = indexed.withColumn(
            "position",
            F.col(axis) + F.xxhash64("id", F.lit(axis)) * (_TIE_BREAK / 2**63),
        )
        quantiles = F.percentile_approx(
            "position",
            [bin_index / n_bins for bin_index in range(n_bins + 1)],
            20 * n_bins,
        )
        n_cells *= n_bins
        edges = broadcast_if_small(
            checkpoint_reliably(indexed.groupBy("cell").agg(quantiles.alias("edges"))),
            n_cells,
        )
        levels.append((axis, edges))

        bin_index = F.size(
            F.filter(
                F.slice("edges", 2, n_bins - 1), lambda edge: edge < F.col("position")
            )
        )
        indexed = _join_cell_edges(indexed, edges, level).select(
            "id", *axes, _child_cell_id(bin_index).alias("cell")
        )
    return checkpoint_reliably(indexed), levels


def _candidate_cells(
    queries: DataFrame, levels: Sequence[tuple[str, DataFrame]]
) -> DataFrame:
    """Pair each query point with every cell, except its own, whose bounding box is within its search radius."""
    candidates = queries.withColumns(
        {"home": F.col("cell"), "cell": F.lit(0).cast("long"), "gap": F.lit(0.0)}
    )
    for level, (axis, edges) in enumerate(levels):
        bin_index = F.col("slab")
        axis_gap = (
            F.greatest(
                F.col("edges")[bin_index] - F.col(axis),
                F.col(axis) - F.col("edges")[bin_index + 1],
            )
            - _TIE_BREAK
        )
        candidates = (
            _join_cell_edges(candidates, edges, level)
            .withColumn("slab", F.explode(F.sequence(F.lit(0), F.size("edges") - 2)))
            .withColumns(
                {
                    "gap": F.hypot("gap", F.greatest(axis_gap, F.lit(0.0))),
                    "cell": _child_cell_id(bin_index),
                }
            )
            .filter(F.col("gap") <= F.col("radius"))
            .drop("edges", "slab")
        )
    return candidates.filter(F.col("cell") != F.col("home")).drop("home", "gap")


def _join_cell_edges(df: DataFrame, edges: DataFrame, level: int) -> DataFrame:
    """Add the bin edges of each row's cell. The top level has a single cell, so it needs no join."""
    return (
        df.withColumn("edges", edges.select("edges").scalar())
        if level == 0
        else df.join(edges, "cell")
    )


def _child_cell_id(bin_index: Column) -> Column:
    return F.col("cell") * (F.size("edges") - 1) + bin_index


def _search_cells(
    queries: DataFrame, points: DataFrame, axes: Sequence[str], k: int, n_tasks: int
) -> DataFrame:
    """Find up to `k` nearest points in each query row's `cell` that lie within its `radius`."""
    id_type = points.schema["id"].dataType.simpleString()

    def search_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        query_indices = [np.empty(0, int)]
        neighbour_indices = [np.empty(0, int)]
        distances = [np.empty(0)]
        point_ids = cell_points["id"].to_numpy()
        # Take k + 1 because the nearest point may be the query point itself.
        n_nearest = min(k + 1, len(cell_points))
        for start in range(0, len(cell_queries) if n_nearest else 0, 128):
            batch = cell_queries.slice(start, 128)
            sq_distances = sum(
                np.subtract.outer(batch[x].to_numpy(), cell_points[x].to_numpy()) ** 2
                for x in axes
            )
            nearest = np.argpartition(sq_distances, n_nearest - 1, axis=1)[
                :, :n_nearest
            ]
            distance = np.sqrt(np.take_along_axis(sq_distances, nearest, axis=1))
            not_self = point_ids[nearest] != batch["id"].to_numpy()[:, None]
            mask = (
                not_self
                & (not_self.cumsum(axis=1) <= k)
                & (distance <= batch["radius"].to_numpy()[:, None])
            )
            query_indices.append(start + mask.nonzero()[0])
            neighbour_indices.append(nearest[mask])
            distances.append(distance[mask])
        return pa.table(
            {
                "id": cell_queries["id"].take(np.concatenate(query_indices)),
                "neighbour": cell_points["id"].take(np.concatenate(neighbour_indices)),
                "distance": np.concatenate(distances),
            }
        )

    # The search is CPU-bound, so set the partition count explicitly to stop AQE coalescing small partitions.
    cell_queries, cell_points = (
        df.toDF(*df.columns).repartition(n_tasks, "cell").groupBy("cell")
        for df in (queries, points)
    )
    return cell_queries.cogroup(cell_points).applyInArrow(
        search_cell, f"id {id_type}, neighbour {id_type}, distance double"
    )
