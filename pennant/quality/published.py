"""Checks that validate a published aggregate against its source tables.

Each check returns one row: the number of items `checked`, the number of `violations`, and whether it `passed`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.operators.joins import union_by_name
from pennant.quality.gate import all_not_null


class _CheckCounts(NamedTuple):
    """Aggregate expressions that count the items checked and the violations found."""

    checked: Column
    violations: Column

    def verdict(self) -> list[Column]:
        return [
            self.checked.alias("checked"),
            self.violations.alias("violations"),
            (self.violations == 0).alias("passed"),
        ]


def check_grain(table: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check that the table's row count equals the source's distinct key count, including null keys."""
    counts = _count_per_key(
        keys,
        table.select(*keys, _indicator("in_table")),
        source.select(*keys, _indicator("in_left")),
    )
    return counts.agg(*_grain_counts().verdict())


def check_unmatched_preserved(
    table: DataFrame,
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    joined_column: str,
) -> DataFrame:
    """Check that keys in `left` with no match in `right` appear in the table with a null `joined_column`."""
    tagged = table.select(
        *keys, _indicator("in_table"), _indicator("joined", F.isnotnull(joined_column))
    )
    return _count_per_key(keys, tagged, *_tag_input_keys(left, right, keys)).agg(
        *_unmatched_counts().verdict()
    )


def check_bounds(
    table: DataFrame, column: str, lower_bound: float, upper_bound: float
) -> DataFrame:
    """Check that every non-null value in the column is within the inclusive bounds."""
    return table.select(*_bounds_indicators(column, lower_bound, upper_bound)).agg(
        *_bounds_counts().verdict()
    )


def check_team_efficiency(
    table: DataFrame, batting: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Run all three team efficiency checks in one pass over each input, returning one row per `check_name`."""
    keys = ["teamid", "yearid"]
    tagged = table.select(
        *keys,
        _indicator("in_table"),
        _indicator("joined", F.isnotnull("total_payroll")),
        *_bounds_indicators("ba", 0, 1)
    )
    checks = {
        "grain": _grain_counts(),
        "unmatched_kept": _unmatched_counts(),
        "ba_bounds": _bounds_counts(),
    }
    results = [
        F.struct(F.lit(name).alias("check_name"), *counts.verdict())
        for name, counts in checks.items()
    ]
    key_counts = _count_per_key(keys, tagged, *_tag_input_keys(batting, salaries, keys))
    return key_counts.agg(F.array(*results).alias("rows")).select(F.inline("rows"))


def _grain_counts() -> _CheckCounts:
    return _CheckCounts(
        F.count("in_left"), F.abs(F.count("in_left") - F.zeroifnull(F.sum("in_table")))
    )


def _unmatched_counts() -> _CheckCounts:
    is_unmatched = F.isnotnull("in_left") & F.isnull("in_right")
    return _CheckCounts(
        F.count_if(is_unmatched),
        F.count_if(is_unmatched & (F.isnull("in_table") | F.isnotnull("joined"))),
    )


def _bounds_counts() -> _CheckCounts:
    return _CheckCounts(F.zeroifnull(F.sum("known")), F.zeroifnull(F.sum("outside")))


def _bounds_indicators(column: str, lower: float, upper: float) -> list[Column]:
    return [
        _indicator("known", F.isnotnull(column)),
        _indicator("outside", ~F.col(column).between(lower, upper)),
    ]


def _tag_input_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    return [
        left.select(*keys, _indicator("in_left")),
        right.filter(all_not_null(keys)).select(*keys, _indicator("in_right")),
    ]


def _indicator(name: str, condition: Column | bool = True) -> Column:
    return F.when(F.lit(condition), 1).alias(name)


def _count_per_key(keys: Sequence[str], *tagged_dfs: DataFrame) -> DataFrame:
    """Sum each indicator column per key. The sum is null if the indicator is never set."""
    unioned = union_by_name(tagged_dfs)
    return unioned.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in unioned.columns if name not in keys]
    )
