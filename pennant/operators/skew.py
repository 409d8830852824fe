"""Skew mitigation: pre-aggregate hot keys so that all other rows can be shuffled unchanged."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.session import shuffle_tasks

# A key that does not double its bucket's size adds only about 1/16 to a task's share of the rows.
_BUCKETS_PER_TASK = 16

# Buckets of up to this many rows are cheap to process, regardless of their relative size.
SMALL_BUCKET_ROWS = 10_000


def pre_aggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], condense: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pre-aggregate hot keys with `condense`, which must return fewer, equivalent rows with the same columns.

    Keys are counted by hash bucket, which requires a scan but almost no shuffle. Keys that share a
    bucket with a hot key are pre-aggregated too. If any key is hot, the result scans `df` twice.
    """
    n_buckets = _BUCKETS_PER_TASK * shuffle_tasks(df.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(n_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(2 * sum(bucket_sizes.values()) / n_buckets, SMALL_BUCKET_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    if not hot_buckets:
        return df
    is_hot = bucket.isin(hot_buckets)
    return df.filter(~is_hot).unionByName(condense(df.filter(is_hot)))
