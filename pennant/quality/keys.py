"""Uniqueness and referential integrity checks, which the load does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.quality.gate import all_not_null
from pennant.sources.workspace import materialize

# The columns expected to uniquely identify a row in each table.
UNIQUE_KEYS = {
    "batting": ("playerid", "yearid", "stint"),
    "salaries": ("playerid", "yearid", "teamid"),
    "people": ("playerid",),
    "schools": ("schoolid",),
    "college_playing": ("playerid", "schoolid", "yearid"),
}

# (table, foreign key column, referenced table)
FOREIGN_KEYS = (
    ("batting", "playerid", "people"),
    ("salaries", "playerid", "people"),
    ("college_playing", "playerid", "people"),
    ("college_playing", "schoolid", "schools"),
)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with no null columns. `n_variants` is 1 for exact duplicates, higher for conflicts.

    The first pass shuffles only a hash of each key. Full rows are compared only for duplicate
    hashes, so a hash collision adds a little work but does not affect the result.
    """
    hashed = df.filter(all_not_null(keys)).withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    variants = (
        hashed.join(duplicate_hashes, "_key_hash", "semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("n_copies"))
    )
    counts = variants.groupBy(*keys).agg(
        F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_variants")
    )
    return counts.filter(F.col("n_rows") > 1)


def find_orphan_ids(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    """Return the ids missing from the reference table, with the row count and year range of each."""
    id_stats = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("yearid").alias("first_year"),
            F.max("yearid").alias("last_year"),
        )
    )
    # Avoid an anti join: the optimiser would push it below the aggregate and shuffle every row.
    reference_ids = (
        reference_df.select(column).distinct().withColumn("is_known", F.lit(True))
    )
    orphans = (
        id_stats.join(reference_ids, column, "left")
        .filter(F.isnull("is_known"))
        .drop("is_known")
    )
    return orphans.withColumnRenamed(column, "missing_id")
