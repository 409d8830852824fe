"""Batting corrections: full replacement rows, each with a `change_id` (higher is newer) and a `batch_date`."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.baseball.teams import TEAM_YEAR_KEYS, aggregate_batting
from pennant.functions.batting import total_bases
from pennant.operators.joins import null_safe_join, union_by_name
from pennant.operators.merge import latest_per_key, upsert
from pennant.quality.gate import all_not_null, drop_null_keys
from pennant.sources.datasets import SEASON_KEYS
from pennant.sources.partitioned import touched_by

# Merge key for corrections. The team is excluded because a correction may change it.
RECORD_KEY = ("playerid", "yearid", "stint")


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with a null player, year or team."""
    return changes.filter(~all_not_null(SEASON_KEYS))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each record across all batches."""
    return latest_per_key(drop_null_keys(changes), RECORD_KEY, "change_id")


def apply_corrections(batting: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest changes into batting, replacing all rows with a matching record key."""
    return upsert(drop_null_keys(batting), get_latest_changes(changes), RECORD_KEY)


def compute_correction_impact(batting: DataFrame, changes: DataFrame) -> DataFrame:
    """Return unrounded before and after batting metrics for each team-year the changes would alter.

    This is a dry run of the merge: nothing is written, and only the affected years are read.
    """
    affected_batting = drop_null_keys(batting).filter(
        touched_by(drop_null_keys(changes), "yearid")
    )
    before, after = (
        aggregate_batting(df).select(
            *TEAM_YEAR_KEYS,
            F.struct("ab", "h", "hr", total_bases().alias("bases")).alias(state),
        )
        for state, df in (
            ("before", affected_batting),
            ("after", apply_corrections(affected_batting, changes)),
        )
    )
    return (
        before.join(after, list(TEAM_YEAR_KEYS), "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            *TEAM_YEAR_KEYS,
            "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS status",
            "before.ab AS ab_before",
            "after.ab AS ab_after",
            "before.hr AS hr_before",
            "after.hr AS hr_after",
            "try_divide(before.h, before.ab) AS ba_before",
            "try_divide(after.h, after.ab) AS ba_after",
            "try_divide(before.bases, before.ab) AS slg_before",
            "try_divide(after.bases, after.ab) AS slg_after",
        )
    )


def build_version_history(batting: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with versions valid from `valid_from` (inclusive) to `valid_to` (exclusive).

    The original batting rows are the initial versions, with a null `change_id` and `valid_from`.
    An out-of-order change that arrives after a newer one never takes effect and creates no version.
    """
    valid_changes = drop_null_keys(changes).withColumnRenamed(
        "batch_date", "valid_from"
    )
    first_change_dates = valid_changes.groupBy(*RECORD_KEY).agg(
        F.min("valid_from").alias("valid_to")
    )
    initial_versions = null_safe_join(
        drop_null_keys(batting), first_change_dates, RECORD_KEY, "left"
    )

    # Changes are deduplicated per record and day, so the number of days bounds each window partition.
    record_window = Window.partitionBy(*RECORD_KEY).orderBy("valid_from")
    corrected_versions = (
        latest_per_key(valid_changes, [*RECORD_KEY, "valid_from"], "change_id")
        .withColumn("newest_so_far", F.max("change_id").over(record_window))
        .filter(F.col("change_id") == F.col("newest_so_far"))
        .withColumn("valid_to", F.lead("valid_from").over(record_window))
    )
    value_cols = [name for name in batting.columns if name not in RECORD_KEY]
    return union_by_name([initial_versions, corrected_versions]).select(
        *RECORD_KEY, "change_id", "valid_from", "valid_to", *value_cols
    )


def as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return a snapshot of the batting table as of the given date, including that day's batch."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_date)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_date)
    return history.filter(has_started & not_expired).drop(
        "change_id", "valid_from", "valid_to"
    )
