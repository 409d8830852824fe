"""Exact top-k inner product search, using a dual-tree algorithm whose top level is distributed across the cluster.

Queries and vectors are partitioned into cells by a shared set of centres. A first search within each
query's own cell gives a lower bound on the kth score for every query cell. Cell pairs whose score upper
bound, derived from their covering radii, falls below it are pruned before the shuffle. The remaining
pairs are searched block by block, with a cover tree on each side.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.llm.columns import total, deterministic_uniform
from pennant.llm.cover_tree import EPSILON, dual_tree_search, score_upper_bound
from pennant.session import shuffle_tasks
from pennant.sources.workspace import materialize

# Squares of larger components would overflow a double.
MAX_ABS_COMPONENT = 1e100
# Limits the broadcast table of cell pairs to about a million narrow rows.
MAX_CELLS = 1024

_SAMPLES_PER_CELL = 8
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


class _CellStats(NamedTuple):
    """Per-cell vector count, covering radius and minimum score lower bound (`floor`)."""

    sizes: np.ndarray
    radii: np.ndarray
    floors: np.ndarray


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    *,
    skip_own_id: bool = True,
    block_rows: int = 8192
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns; other columns are ignored. Ties go to the smaller id, and
    all vectors are returned if there are fewer than `k`. Scores are doubles, so integers are exact up
    to 2^53. Rows with a null id, a null vector, or a component that is null, non-finite or larger in magnitude
    than `MAX_ABS_COMPONENT` are dropped. Shorter vectors are zero-padded. Duplicate vectors count as
    separate candidates; queries are deduplicated by id, keeping the lexicographically smallest vector.
    If either input is empty, the result is empty.

    Args:
        skip_own_id: Whether to exclude vectors with the same id as the query.
        block_rows: Approximate number of queries, and of vectors, that a task holds at once. Larger cells,
            such as one containing a heavily duplicated vector, are split.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("k and block_rows must be positive.")
    vectors = _filter_valid_vectors(vectors)
    queries = (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    (n_vectors, vector_dim), (n_queries, query_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (vectors, queries)
    )
    if not n_vectors or not n_queries:
        return _rank_top_k(
            vectors.sparkSession.createDataFrame([], _CANDIDATE_SCHEMA), k
        )

    vectors, queries = (
        _pad_vectors(df, max(vector_dim, query_dim, 1)) for df in (vectors, queries)
    )
    centres = _select_centres(
        vectors, n_vectors, min(-(-n_vectors // block_rows), MAX_CELLS)
    )
    vectors, queries = (
        materialize(_assign_cells(df, centres)) for df in (vectors, queries)
    )
    vector_stats = _collect_cell_stats(vectors, len(centres))

    def search(
        query_df: DataFrame,
        reaches: np.ndarray,
        query_counts: np.ndarray,
        *,
        whole_cells: bool
    ) -> DataFrame:
        blocks = _paired_blocks(
            query_df,
            vectors,
            reaches,
            query_counts,
            vector_stats.sizes,
            block_rows,
            whole_cells,
        )
        return _rank_top_k(_search_blocks(*blocks, k, skip_own_id), k)

    local_top_k = search(
        queries,
        np.eye(len(centres), dtype=bool),
        _collect_cell_stats(queries, len(centres)).sizes,
        whole_cells=False,
    )
    max_vector_norm = float(
        np.max(np.linalg.norm(centres, axis=1) + vector_stats.radii)
    )
    queries = materialize(
        _tighten_lower_bounds(
            queries, local_top_k.filter(F.col("rank") == k), max_vector_norm
        )
    )
    query_stats = _collect_cell_stats(queries, len(centres))
    upper_bounds = np.array(
        [
            score_upper_bound(*ball, centres, vector_stats.radii)
            for ball in zip(centres, query_stats.radii)
        ]
    )
    return search(
        queries,
        upper_bounds >= query_stats.floors[:, None],
        query_stats.sizes,
        whole_cells=True,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    return typed.filter(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x) <= MAX_ABS_COMPONENT)
    )


def _pad_vectors(df: DataFrame, dim: int) -> DataFrame:
    return df.withColumn(
        "vector", F.concat("vector", F.array_repeat(F.lit(0.0), dim - F.size("vector")))
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _select_centres(vectors: DataFrame, n_vectors: int, n_cells: int) -> np.ndarray:
    """Select centres by farthest-first traversal of a bounded sample. They affect performance, never the result."""
    sample_size = _SAMPLES_PER_CELL * n_cells
    sample_key = deterministic_uniform(0, "id")
    candidates = vectors.filter(sample_key < 4 * sample_size / n_vectors)
    sample = np.array(
        [
            row.vector
            for row in candidates.orderBy(sample_key).take(sample_size)
            or vectors.take(1)
        ]
    )
    selected = [0]
    min_distances = np.linalg.norm(sample - sample[0], axis=1)
    while len(selected) < n_cells and min_distances.max() > 0:
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - sample[selected[-1]], axis=1)
        )
    return sample[selected]


def _assign_cells(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each vector's nearest centre as `cell`, its `distance` to it, an initial `floor` of -inf and a `row` id."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_matrix(batch["vector"])
            cells = np.argmax(2 * points @ centres.T - (centres**2).sum(axis=1), axis=1)
            distances = np.linalg.norm(points - centres[cells], axis=1)
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "distance", pa.array(distances)
            )

    assigned = df.mapInArrow(
        assign_batches, "id long, vector array<double>, cell long, distance double"
    )
    # The row id distinguishes duplicate rows. It is stable once the DataFrame is materialized.
    return assigned.withColumns(
        {"floor": F.lit(-np.inf), "row": F.monotonically_increasing_id()}
    )


def _collect_cell_stats(df: DataFrame, n_cells: int) -> _CellStats:
    stats = _CellStats(
        np.zeros(n_cells, np.int64), np.zeros(n_cells), np.full(n_cells, np.inf)
    )
    aggregated = df.groupBy("cell").agg(F.count("*"), F.max("distance"), F.min("floor"))
    for cell, size, radius, lower_bound in aggregated.collect():
        stats.sizes[cell], stats.radii[cell], stats.floors[cell] = (
            size,
            radius,
            lower_bound,
        )
    return stats


def _paired_blocks(
    queries: DataFrame,
    vectors: DataFrame,
    reaches: np.ndarray,
    n_queries: np.ndarray,
    n_vectors: np.ndarray,
    block_rows: int,
    whole_cells: bool,
) -> tuple[DataFrame, DataFrame]:
    """Replicate queries and vectors to each pair of query block (`party`) and vector `block` they belong to.

    Args:
        reaches: Boolean matrix marking which query cells (rows) search which vector cells (columns).
        whole_cells: Whether to search all blocks of a vector cell, or only the first.
    """
    spark = queries.sparkSession
    query_cells, target_cells = np.nonzero(
        reaches & (n_queries[:, None] > 0) & (n_vectors > 0)
    )
    block_counts = {
        "n_blocks": -(-n_vectors // block_rows),
        "n_parties": -(-(n_queries @ reaches) // block_rows),
    }

    def build_routing_table(**keys: np.ndarray) -> DataFrame:
        columns = keys | {
            name: counts[keys["target"]] for name, counts in block_counts.items()
        }
        return F.broadcast(spark.createDataFrame(pa.table(columns)))

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("row"), count_col)

    def explode_blocks(n_blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), n_blocks.cast("long") - 1))

    query_df = queries.join(
        build_routing_table(cell=query_cells, target=target_cells), "cell"
    ).withColumn("party", hash_to_block("n_parties"))
    query_df = query_df.withColumn(
        "block", explode_blocks(F.col("n_blocks") if whole_cells else F.lit(1))
    )
    searched_cells = np.unique(target_cells)
    vector_df = vectors.join(
        build_routing_table(cell=searched_cells, target=searched_cells), "cell"
    ).withColumn("block", hash_to_block("n_blocks"))
    vector_df = vector_df.filter(F.lit(whole_cells) | (F.col("block") == 0)).withColumn(
        "party", explode_blocks(F.col("n_parties"))
    )
    return query_df, vector_df


def _search_blocks(
    query_df: DataFrame, vector_df: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    def search_pair(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(query_block) and len(vector_block):
            query_arrays = (
                _to_matrix(query_block["vector"].combine_chunks()),
                query_block["id"].to_numpy(),
                query_block["floor"].to_numpy(),
            )
            points = _to_matrix(vector_block["vector"].combine_chunks())
            found = dual_tree_search(
                *query_arrays,
                points,
                vector_block["id"].to_numpy(),
                k,
                skip_own_id=skip_own_id
            )[:3]
        return pa.table(list(found), names=["query_id", "vec_id", "score"])

    # The search is CPU-bound, so its partitions must not be coalesced based on their small size in bytes.
    pair_keys = ("target", "block", "party")
    n_tasks = shuffle_tasks(query_df.sparkSession)
    query_blocks = (
        query_df.select(*pair_keys, "id", "vector", "floor")
        .repartition(n_tasks, *pair_keys)
        .groupBy(*pair_keys)
    )
    vector_blocks = (
        vector_df.select(*pair_keys, "id", "vector")
        .repartition(n_tasks, *pair_keys)
        .groupBy(*pair_keys)
    )
    return query_blocks.cogroup(vector_blocks).applyInArrow(
        search_pair, _CANDIDATE_SCHEMA
    )


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` candidates per query. Spark also applies this limit within each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _tighten_lower_bounds(
    queries: DataFrame, kth_best: DataFrame, max_vector_norm: float
) -> DataFrame:
    """Raise each query's lower bound (`floor`) to its kth best score so far, minus a rounding tolerance."""
    tolerance = (
        EPSILON
        * max_vector_norm
        * F.sqrt(total(F.transform("vector", lambda x: x * x), 0.0))
    )
    joined = queries.join(
        kth_best.select(F.col("query_id").alias("id"), "score"), "id", "left"
    )
    return joined.withColumn(
        "floor", F.coalesce(F.col("score") - tolerance, "floor")
    ).drop("score")
