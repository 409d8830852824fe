"""Join and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions import quoted
from pennant.session import shuffle_tasks

# A million rows with an id and a few numeric columns take well under 200 MB as a hash table.
BROADCAST_ROW_LIMIT = 1_000_000

_MIN_ROWS_PER_TASK = 50_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames on shared key columns, treating nulls as equal.

    Also use this when `right` was just aggregated by the join keys. A plain join would reuse the
    aggregation's shuffle, where adaptive query execution (AQE) cannot split a skewed key. Null-safe
    keys hash differently, so both sides get a new shuffle that AQE can split.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.expr(f"{quoted(key)} <=> {quoted(alias)}") for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def can_broadcast(n_rows: int) -> bool:
    """Return whether a narrow DataFrame with `n_rows` rows is small enough to broadcast."""
    return n_rows <= BROADCAST_ROW_LIMIT


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `n_rows` is within the limit; otherwise return it unchanged."""
    return F.broadcast(df) if can_broadcast(n_rows) else df


def repartition_by_key(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition a narrow DataFrame by `key`, scaling the partition count to `n_rows` to avoid tiny tasks.

    Use this before caching, since AQE does not coalesce cached partitions.
    """
    return df.repartition(
        min(1 + n_rows // _MIN_ROWS_PER_TASK, shuffle_tasks(df.sparkSession)), key
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
