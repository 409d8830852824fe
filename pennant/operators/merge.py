"""Deduplication and upsert helpers for merging changes into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.operators.joins import null_safe_join


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest version for each key, treating null keys as equal.

    Uses an aggregation so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), version_col).alias("newest")
    )
    return latest.select(*keys, "newest.*").select(*df.columns)


def upsert(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `stored`, replacing all rows with a matching key and inserting new keys.

    `changes` must have one row per key. Unmatched stored rows are preserved, including duplicates.
    """
    unchanged = null_safe_join(stored, changes.select(*keys), keys, "left_anti")
    return unchanged.unionByName(changes.select(*stored.columns))
