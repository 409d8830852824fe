"""Sharding that balances bytes, tokens and rows simultaneously, using dot-product vector bin packing.

The heuristic is from Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing" (2011).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.llm.columns import get_quoted_columns, free_name, text_or_empty, word_count
from pennant.operators.joins import union_by_name
from pennant.session import shuffle_tasks
from pennant.sources.tables import read_output_table
from pennant.sources.workspace import materialize, materialize_with_metrics

DIMENSIONS = ("n_bytes", "n_tokens", "n_rows")
# Imbalance weight for each dimension. Bytes weigh most because they determine the time to fetch a shard.
WEIGHTS = (1.0, 0.5, 0.05)

# A group is heavy if fewer than this many groups of its size fit into one bucket's share of a shard.
_FIT_GROUPS_PER_BUCKET = 4
# With this many groups per bucket and shard, at most half of all groups can be heavy.
_MIN_GROUPS_PER_SHARD = 4 * _FIT_GROUPS_PER_BUCKET * len(DIMENSIONS)
# Each file's path and first slot take about 200 bytes.
_MAX_BROADCAST_FILES = 200_000


class _ShardingConfig(NamedTuple):
    n_shards: int
    weights: Sequence[float]
    lane_groups: int


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int = 16,
    *,
    group: Column | None = None,
    tokens: Column | None = None,
    weights: Sequence[float] = WEIGHTS,
) -> DataFrame:
    """Write the documents to a new path as Parquet, partitioned by shard, and return the written table.

    The result has `shard` and `slot` columns, replacing any existing ones. `slot` is the zero-based position
    within the shard, in file and row order. A null `doc_id` sorts first in its file.
    Texts are shuffled once, and a large group of duplicates is written by multiple tasks.

    A document's size is its UTF-8 bytes plus one, its token count and one row. Null texts form one group and
    empty texts another. Duplicate rows are all kept, in the same shard. A group that exceeds the target shard
    size is not split, and the rest is balanced across the other shards. Empty input gives empty output.

    Args:
        group: Grouping key. Rows with the same value go to the same shard. Defaults to the text.
        tokens: Token count per row. Defaults to the word count plus one.
        weights: Imbalance weights for bytes, tokens and rows.
    """
    key_col = free_name("group")
    group_value = F.col("text") if group is None else group.cast("string")
    keyed = docs.withColumn(
        key_col,
        F.coalesce(F.substring(F.unhex(F.sha2(group_value, 256)), 1, 16), F.lit(b"")),
    )
    groups = keyed.groupBy(F.col(key_col).alias("group")).agg(
        F.sum(F.octet_length(text_or_empty()).cast("long") + 1).alias("n_bytes"),
        F.sum(
            word_count(text_or_empty()) + 1
            if tokens is None
            else F.zeroifnull(tokens).cast("long")
        ).alias("n_tokens"),
        F.count("*").alias("n_rows"),
    )
    assignments = materialize(
        assign_shards(groups, n_shards, weights).select(
            F.col("group").alias(key_col), "shard"
        )
    )
    sharded = keyed.drop("shard", "slot").join(assignments, key_col).drop(key_col)
    sharded.sortWithinPartitions("shard", "doc_id").write.partitionBy("shard").parquet(
        path
    )
    return with_slots(read_output_table(docs.sparkSession, path, sharded.schema))


def assign_shards(
    groups: DataFrame,
    n_shards: int,
    weights: Sequence[float] = WEIGHTS,
    lane_groups: int = 20_000,
) -> DataFrame:
    """Assign each `group` a `shard`, based on its non-negative `n_bytes`, `n_tokens` and `n_rows`.

    Groups are assigned largest first, each to the shard whose residual capacity has the highest dot product
    with its demand. Each dimension is normalised by its total. Equal-sized groups are processed in key order.

    Groups are hashed into buckets of about `lane_groups` groups, and each bucket fills its own share of every
    shard. Groups too heavy for that share are assigned first, recursively with fewer buckets.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive.")
    sum_exprs = [f"greatest(sum({name}), 1)" for name in DIMENSIONS]
    groups, (n_groups, *totals) = materialize_with_metrics(
        groups.select("group", *DIMENSIONS), "count(*)", *sum_exprs
    )
    # Cap demand at one shard: the excess cannot be balanced, and must not keep that shard empty in other dimensions.
    demand = [
        F.least(F.col(name) / total * n_shards, F.lit(1.0))
        for name, total in zip(DIMENSIONS, totals)
    ]
    config = _ShardingConfig(
        n_shards, weights, max(lane_groups, _MIN_GROUPS_PER_SHARD * n_shards)
    )
    return _assign_groups(
        groups.select("group", F.array(*demand).alias("demand")), n_groups, config
    ).drop("demand")


def with_slots(df: DataFrame) -> DataFrame:
    """Number the rows in each `shard` of a file-backed table, using per-file row counts to avoid shuffling the rows."""
    file_col, row_col, offset_col = map(free_name, ("file", "row", "first"))
    metadata = df.metadataColumn("_metadata")
    with_metadata = df.select(
        "*", metadata.file_path.alias(file_col), metadata.row_index.alias(row_col)
    )
    preceding_files = (
        Window.partitionBy("shard")
        .orderBy(file_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_offsets = (
        with_metadata.groupBy("shard", file_col)
        .count()
        .select(
            file_col,
            F.zeroifnull(F.sum("count").over(preceding_files)).alias(offset_col),
        )
    )
    file_offsets, (n_files,) = materialize_with_metrics(file_offsets, "count(*)")
    joined = with_metadata.join(
        F.broadcast(file_offsets) if n_files <= _MAX_BROADCAST_FILES else file_offsets,
        file_col,
    )
    return joined.select(
        *get_quoted_columns(df), (F.col(offset_col) + F.col(row_col)).alias("slot")
    )


def pack_by_dot_product(
    demands: np.ndarray,
    capacities: np.ndarray,
    weights: Sequence[float],
    passes: int = 3,
) -> np.ndarray:
    """Assign each demand vector, largest first, to the bin whose residual capacity gives the highest dot product.

    Later passes remove and reassign each vector by the same rule, which never increases the imbalance.
    """
    weighted = demands * weights
    residuals = capacities.astype(float)
    bins = np.empty(len(demands), np.int32)
    largest_first = np.argsort(-weighted.sum(axis=1), kind="stable")
    for pass_index in range(passes):
        for item in largest_first:
            if pass_index:
                residuals[bins[item]] += demands[item]
            bins[item] = best_bin = (residuals @ weighted[item]).argmax()
            residuals[best_bin] -= demands[item]
    return bins


def _assign_groups(
    groups: DataFrame, n_groups: int, config: _ShardingConfig
) -> DataFrame:
    n_buckets = max(1, -(-n_groups // config.lane_groups))
    capacities = np.ones((config.n_shards, len(DIMENSIONS)))
    is_heavy = F.array_max("demand") * n_buckets * _FIT_GROUPS_PER_BUCKET > 1
    n_heavy = groups.filter(is_heavy).count() if n_buckets > 1 else 0
    if not n_heavy:
        return _assign_by_bucket(groups, n_buckets, capacities, config.weights)

    heavy_assignments = materialize(
        _assign_groups(groups.filter(is_heavy), n_heavy, config)
    )
    loads = [F.sum(F.col("demand")[dimension]) for dimension in range(len(DIMENSIONS))]
    for shard, *load in heavy_assignments.groupBy("shard").agg(*loads).collect():
        capacities[shard] -= np.round(load, 12)
    return union_by_name(
        [
            heavy_assignments,
            _assign_by_bucket(
                groups.filter(~is_heavy), n_buckets, capacities, config.weights
            ),
        ]
    )


def _assign_by_bucket(
    groups: DataFrame, n_buckets: int, capacities: np.ndarray, weights: Sequence[float]
) -> DataFrame:
    def pack_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        bucket = bucket.drop_columns("lane").sort_by("group")
        demands = (
            bucket["demand"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(bucket), -1)
        )
        # Each bucket breaks ties towards a different shard, so that remainders do not skew a single shard.
        shards = np.roll(np.arange(len(capacities), dtype=np.int32), -key[0].as_py())
        return bucket.append_column(
            "shard",
            pa.array(
                shards[
                    pack_by_dot_product(
                        demands, capacities[shards] / n_buckets, weights
                    )
                ]
            ),
        )

    # Packing is CPU-bound, so its partitions must not be coalesced based on their small size in bytes.
    bucketed = groups.withColumn("lane", F.pmod(F.xxhash64("group"), F.lit(n_buckets)))
    bucketed = bucketed.repartition(
        min(2 * n_buckets - 1, shuffle_tasks(groups.sparkSession)), "lane"
    )
    return bucketed.groupBy("lane").applyInArrow(
        pack_bucket, groups.withColumn("shard", F.lit(0)).schema
    )
