"""Connected components of matching pairs within groups, computed without materializing the pairs.

Groups are split into blocks of bounded size, and each task compares one tile (at most two blocks) at a time.
Tasks skip pairs that are already connected and emit only a spanning forest.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.operators.components import connected_components
from pennant.operators.joins import broadcast_if_small
from pennant.session import shuffle_tasks
from pennant.sources.workspace import materialize, materialize_with_metrics

# Takes a tile's payloads and returns a function mapping (query index, candidate indices) to a match mask.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]

# Graphs with up to this many edges (16 MB) are processed in one task. Larger ones use distributed contraction.
ONE_TASK_LINKS = 1_000_000

# A tile's forest consists of stars centered on minimum labels, so a few id-ordered steps resolve nearly all of them.
_STEPS_BY_ID = 3
_TILE_KEYS = ("group", "low", "high")


def find_matching_components(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the `component` of each `node` that matches another node in any of its groups.

    The first pass compares every block with its group's first block. For a group of duplicates of any size,
    this connects nearly all members in linear time. The second pass compares only the members outside the
    group's largest component with all the others, so no match is missed.

    Args:
        members: Rows of `group`, `node` and `load` (the node's size as a fraction of block capacity).
        payloads: Each `node` with the `payload` that the matcher compares.
    """
    members = materialize(members)
    large_groups = (
        members.groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("n_blocks"))
        .filter("n_blocks > 2")
    )
    large_groups, (n_large_groups,) = materialize_with_metrics(large_groups, "count(*)")
    blocked = members.join(
        broadcast_if_small(large_groups, n_large_groups), "group", "left"
    ).fillna({"n_blocks": 2})
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))

    high_blocks = F.when(
        F.col("block") == 0, F.sequence(F.lit(1), F.col("n_blocks") - 1)
    ).otherwise(F.array("block"))
    tiles = blocked.withColumns({"low": F.lit(0), "label": F.col("node")}).withColumn(
        "high", F.explode(high_blocks)
    )
    components = find_connected_components(
        _build_spanning_forests(tiles, payloads, matcher)
    )
    if not n_large_groups:
        return components

    labelled = blocked.filter("n_blocks > 2 AND block > 0").join(
        components, "node", "left"
    )
    labelled = materialize(
        labelled.select(
            "group", "node", "load", F.coalesce("component", "node").alias("label")
        )
    )
    return find_connected_components(
        components.union(
            _build_spanning_forests(_build_remaining_tiles(labelled), payloads, matcher)
        )
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its `component`, identified by one of the component's nodes."""
    edges, (n_edges,) = materialize_with_metrics(edges.toDF("a", "b"), "count(*)")
    if n_edges > ONE_TASK_LINKS:
        return connected_components(edges, steps_by_id=_STEPS_BY_ID)
    return materialize(
        edges.coalesce(1).mapInArrow(_union_find, "node long, component long")
    )


def _build_remaining_tiles(labelled: DataFrame) -> DataFrame:
    """Build tiles pairing each block outside a group's largest component with every block in that group."""
    component_loads = labelled.groupBy("group", "label").agg(
        F.sum("load").alias("load")
    )
    group_stats = component_loads.groupBy("group").agg(
        F.count("*").alias("n_labels"),
        F.max(F.struct("load", "label")).label.alias("largest"),
        F.ceil(F.max("load")).alias("n_inner"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_outer"),
    )
    is_outer = F.col("label") != F.col("largest")
    n_inner = F.col("n_inner")
    n_outer = F.col("n_outer")

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("group", "node"), n_blocks)

    blocked = labelled.join(materialize(group_stats.filter("n_labels > 1")), "group")
    blocked = blocked.withColumn(
        "block",
        F.when(is_outer, hash_to_block(n_outer)).otherwise(
            n_outer + hash_to_block(n_inner)
        ),
    )
    n_partners = F.when(is_outer, n_outer + n_inner).otherwise(n_outer)
    paired = blocked.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    return paired.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _build_spanning_forests(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return the spanning forest edges between labels connected by matches within each tile."""

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        tile_columns = (
            list(zip(*tile))
            for _, tile in groupby(rows, itemgetter(slice(len(_TILE_KEYS))))
        )
        edges = (
            edge
            for *_, labels, tile_payloads in tile_columns
            for edge in spanning_forest(np.array(labels), matcher(tile_payloads))
        )
        while edge_batch := list(islice(edges, 100_000)):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), names=["a", "b"]
            )

    # Most tiles have two or three rows, too few to justify a UDF call each. The work is CPU-bound,
    # so set the partition count explicitly to prevent coalescing.
    tile_rows = tiles.join(payloads, "node").select(*_TILE_KEYS, "label", "payload")
    sorted_rows = tile_rows.repartition(
        shuffle_tasks(tiles.sparkSession), *_TILE_KEYS
    ).sortWithinPartitions(*_TILE_KEYS, "label")
    return sorted_rows.mapInArrow(link_tiles, "a long, b long").distinct()


def spanning_forest(
    labels: np.ndarray, matches: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield (label, root) edges, rooting each component at its first label. Members sharing a label are never compared."""
    unvisited = np.arange(len(labels))
    while len(unvisited) > 1:
        root = labels[unvisited[0]]
        is_reached = labels[unvisited] == root
        stack = unvisited[is_reached].tolist()
        unvisited = unvisited[~is_reached]
        while stack and len(unvisited):
            matched = unvisited[matches(stack.pop(), unvisited)]
            if len(matched):
                reached_labels = set(labels[matched].tolist())
                yield from ((label, root) for label in reached_labels)
                is_reached = np.fromiter(
                    map(reached_labels.__contains__, labels[unvisited].tolist()), bool
                )
                stack = stack + unvisited[is_reached].tolist()
                unvisited = unvisited[~is_reached]


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find, attaching each root to its smallest adjacent root until no edge spans two trees."""
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *[np.array([batch["a"], batch["b"]]) for batch in batches],
        ]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parents = np.arange(len(nodes))
    while np.not_equal(*(roots := parents[endpoints.reshape(2, -1)])).any():
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]})
