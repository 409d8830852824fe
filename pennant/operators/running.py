"""Running sums and maxima over groups of any size.

A window sends all rows of a group to one task, which is fine for all but the largest groups. Those
are range-partitioned into equal-sized slices instead. Each slice is aggregated separately, the partial
aggregates give each slice's carry-in value, and the window then runs per slice, starting from that value.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pennant.functions import ColumnOrName, as_column
from pennant.operators.joins import null_safe_join, union_by_name
from pennant.session import shuffle_tasks
from pennant.sources.workspace import checkpoint_reliably

# Groups of up to this many rows are never split, regardless of their share of the total.
SMALL_GROUP_ROWS = 10_000

_SIZE = "_size"
_SLICE = "_slice"
_IS_CARRY = "_is_carry"

Values = Mapping[str, ColumnOrName]


class LargeGroups(NamedTuple):
    """The keys of the groups that must be split into slices, or None if there are none."""

    keys: DataFrame | None


class _WindowAggregates(NamedTuple):
    sums: Values
    maxima: Values
    totals: Values

    def of_row(self) -> dict[str, Column]:
        return {
            name: as_column(value) for values in self for name, value in values.items()
        }

    def of_slice(self) -> list[Column]:
        sum_exprs = [F.sum(name).alias(name) for name in [*self.sums, *self.totals]]
        return sum_exprs + [F.max(name).alias(name) for name in self.maxima]

    def accumulated(self, group: WindowSpec) -> dict[str, Column]:
        preceding_window = group.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{
                name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                for name in self.sums
            },
            **{name: F.max(name).over(preceding_window) for name in self.maxima},
            **{name: F.sum(name).over(full_window) for name in self.totals},
        }


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    sized_by: DataFrame | LargeGroups | None = None,
    sums: Values | None = None,
    maxima: Values | None = None,
    totals: Values | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group. Triggers Spark jobs to compute group sizes.

    Args:
        keys: The grouping columns; null is a valid key. If empty, all rows form one group.
        order: The sort order within a group. It should have few ties, since tied rows cannot be split across slices.
        sized_by: A DataFrame that is cheaper to count than `df` and has a similar key distribution,
            such as the one `df` was aggregated from. Alternatively, precomputed large groups for
            a subset of the keys. Neither affects the result.
        sums: Maps each output column to the value to sum over the preceding rows; 0 for the first row.
        maxima: Like `sums`, for the maximum over the preceding rows; null for the first row.
        totals: Like `sums`, for the sum over the whole group.
    """
    aggregates = _WindowAggregates(sums or {}, maxima or {}, totals or {})
    values_df = df.withColumns(aggregates.of_row())
    if not keys:
        return _accumulate_by_slice(values_df, keys, order, aggregates)

    window_columns = aggregates.accumulated(Window.partitionBy(*keys).orderBy(*order))
    if not isinstance(sized_by, LargeGroups):
        sized_by = find_large_groups(df if sized_by is None else sized_by, keys)
    if (large_keys := sized_by.keys) is None:
        return values_df.withColumns(window_columns)
    small_df, large_df = (
        null_safe_join(values_df, F.broadcast(large_keys), large_keys.columns, how)
        for how in ("anti", "semi")
    )
    return union_by_name(
        [
            small_df.withColumns(window_columns),
            _accumulate_by_slice(large_df, keys, order, aggregates),
        ]
    )


def find_large_groups(df: DataFrame, keys: Sequence[str]) -> LargeGroups:
    """Find the groups with more than one task's share of the rows. There are fewer such groups than tasks."""
    n_tasks = shuffle_tasks(df.sparkSession)
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias(_SIZE))
    largest = (
        group_sizes.filter(f"{_SIZE} > {SMALL_GROUP_ROWS}")
        .orderBy(F.desc(_SIZE))
        .limit(n_tasks)
        .toArrow()
    )
    if largest.num_rows:
        largest = largest.filter(pc.field(_SIZE) > df.count() // n_tasks)
    spark = df.sparkSession
    return LargeGroups(
        spark.createDataFrame(largest, group_sizes.schema).drop(_SIZE)
        if largest.num_rows
        else None
    )


def _accumulate_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: _WindowAggregates,
) -> DataFrame:
    # Checkpoint to fix the range boundaries, which would be resampled on recomputation.
    sliced_df = checkpoint_reliably(
        df.repartitionByRange(*keys, *order).withColumn(_SLICE, F.spark_partition_id())
    )

    # This window processes one row per slice, so its size is bounded by the number of tasks.
    carry_columns = aggregates.accumulated(Window.partitionBy(*keys).orderBy(_SLICE))
    # Each slice adds its own rows to a total later, so its carry-in covers only the other slices.
    carry_columns |= {
        name: carry_columns[name] - F.zeroifnull(name) for name in aggregates.totals
    }
    carry_df = (
        sliced_df.groupBy(*keys, _SLICE)
        .agg(*aggregates.of_slice())
        .withColumns({**carry_columns, _IS_CARRY: F.lit(True)})
    )

    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(
        F.desc_nulls_last(_IS_CARRY), *order
    )
    accumulated_df = union_by_name([sliced_df, carry_df]).withColumns(
        aggregates.accumulated(slice_window)
    )
    return accumulated_df.filter(F.isnull(_IS_CARRY)).drop(_SLICE, _IS_CARRY)
