"""Validation between the raw and curated layers: drop rows with null keys and count out-of-range years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions import quoted
from pennant.sources.datasets import SEASON_KEYS

FIRST_YEAR = 1850
LAST_YEAR = 2030


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all columns are non-null. Whitespace and NaN count as non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def year_in_range() -> Column:
    """Return whether `yearid` is within the valid range, or null if the year is null."""
    return F.col("yearid").between(FIRST_YEAR, LAST_YEAR)


def drop_null_keys(
    df: DataFrame, required_keys: Sequence[str] = SEASON_KEYS
) -> DataFrame:
    """Drop rows with a null in any required key. Keys missing from the schema are ignored."""
    return df.filter(_has_required_keys(df, required_keys))


def find_out_of_range_years(
    df: DataFrame, required_keys: Sequence[str] = SEASON_KEYS
) -> DataFrame:
    """Return rows that pass the null-key check but have an out-of-range year."""
    return drop_null_keys(df, required_keys).filter(_is_year_out_of_range(df))


def validation_counts(df: DataFrame, required_keys: Sequence[str]) -> list[Column]:
    """Return aggregates for `total_rows`, `dropped_rows` and, among retained rows, `out_of_range_rows`."""
    has_keys = _has_required_keys(df, required_keys)
    return [
        F.count("*").alias("total_rows"),
        F.count_if(~has_keys).alias("dropped_rows"),
        F.count_if(has_keys & _is_year_out_of_range(df)).alias("out_of_range_rows"),
    ]


def validation_report(
    df: DataFrame, table_name: str, required_keys: Sequence[str]
) -> DataFrame:
    """Return a one-row validation summary for a table, computed in a single pass over its keys."""
    counts = df.agg(
        F.lit(table_name).alias("table_name"), *validation_counts(df, required_keys)
    )
    return counts.withColumn("passed_rows", F.col("total_rows") - F.col("dropped_rows"))


def _has_required_keys(df: DataFrame, required_keys: Sequence[str]) -> Column:
    existing_columns = {name.lower() for name in df.columns}
    return all_not_null(
        [key for key in required_keys if key.lower() in existing_columns]
    )


def _is_year_out_of_range(df: DataFrame) -> Column:
    return ~year_in_range() if "yearid" in map(str.lower, df.columns) else F.lit(False)
