"""Apply batting corrections incrementally, rewriting only the affected year partitions."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.baseball.corrections import (
    RECORD_KEY,
    apply_corrections,
    rejected_changes,
    get_latest_changes,
)
from pennant.baseball.teams import team_efficiency
from pennant.operators.joins import null_safe_join
from pennant.operators.merge import upsert
from pennant.quality.gate import all_not_null, drop_null_keys
from pennant.session import run_concurrently
from pennant.sources.datasets import BATTING, SEASON_KEYS
from pennant.sources.folders import join_path, exists
from pennant.sources.partitioned import PartitionedTable, touched_by
from pennant.sources.tables import (
    read_output_table,
    replace_partitions,
    require_parquet,
    store,
)
from pennant.sources.workspace import materialize

# Log of applied change IDs, in a table subdirectory that readers ignore. A full load clears it.
_APPLIED_CHANGES_DIR = "_applied/changes"


def merge_corrections(
    changes: DataFrame,
    table_path: str,
    rejected_path: str,
    *,
    years: Sequence[int] | None = None
) -> DataFrame:
    """Upsert changes into the year-partitioned batting table at `table_path`, and return the table.

    Applied changes are tracked, and a change older than one already applied to its record is ignored.
    Batches can therefore be merged out of order or replayed, and an interrupted merge is safe to rerun.
    Changes with null keys are appended to `rejected_path`.
    Pass the `years` of all accepted changes, if known, to avoid a scan of `changes`.
    """
    spark = changes.sparkSession
    applied_path = join_path(table_path, _APPLIED_CHANGES_DIR)
    require_parquet(spark, table_path)
    table = PartitionedTable(spark, table_path, BATTING.schema, "yearid")
    latest_changes = materialize(
        _drop_stale_changes(get_latest_changes(changes), applied_path, years)
    )
    change_ids = latest_changes.select(*RECORD_KEY, "change_id").sortWithinPartitions(
        "yearid"
    )
    write_tasks = [
        lambda: table.merge(
            latest_changes,
            lambda target_df, updates_df: upsert(target_df, updates_df, RECORD_KEY),
        ),
        lambda: change_ids.write.parquet(applied_path, mode="append"),
        lambda: _append_changes(rejected_changes(changes), rejected_path),
    ]
    run_concurrently(spark, write_tasks)
    return table.read()


def merge_daily_batches(
    changes: DataFrame, table_path: str, rejected_path: str
) -> DataFrame:
    """Process a backlog with one merge per `batch_date`, so that a failure loses at most one batch's progress."""
    accepted_year = F.when(all_not_null(SEASON_KEYS), F.col("yearid")).alias("yearid")
    day_years = changes.select(
        F.unix_date("batch_date").alias("day"), accepted_year
    ).distinct()
    for day, rows in groupby(
        day_years.orderBy("day").collect(), key=lambda row: row.day
    ):
        years = [row.yearid for row in rows if row.yearid is not None]
        # Filter on the untransformed column so that predicate pushdown skips the row groups of other days.
        batch = changes.filter(
            F.col("batch_date").eqNullSafe(F.date_from_unix_date(F.lit(day)))
        )
        merge_corrections(batch, table_path, rejected_path, years=years)
    return read_output_table(changes.sparkSession, table_path, BATTING.schema)


def _drop_stale_changes(
    changes: DataFrame, applied_path: str, years: Sequence[int] | None
) -> DataFrame:
    spark = changes.sparkSession
    if not exists(spark, applied_path):
        return changes
    applied_df = read_output_table(
        spark, applied_path, changes.select(*RECORD_KEY, "change_id").schema
    )
    year_filter = (
        touched_by(changes, "yearid")
        if years is None
        else F.col("yearid").isin(list(years))
    )
    latest_applied_df = (
        applied_df.filter(year_filter)
        .groupBy(*RECORD_KEY)
        .agg(F.max("change_id").alias("applied_id"))
    )
    joined_df = null_safe_join(changes, latest_applied_df, RECORD_KEY, "left")
    return joined_df.filter("applied_id IS NULL OR change_id >= applied_id").drop(
        "applied_id"
    )


def _append_changes(changes: DataFrame, path: str) -> None:
    if exists(changes.sparkSession, path):
        changes = changes.join(
            read_output_table(changes.sparkSession, path, changes.schema),
            "change_id",
            "left_anti",
        )
    changes.hint("rebalance").write.parquet(path, mode="append")


def build_efficiency(
    batting: DataFrame, salaries: DataFrame, table_path: str
) -> DataFrame:
    """Build and write the efficiency table for all years, excluding input rows with null keys."""
    return store(
        team_efficiency(drop_null_keys(batting), drop_null_keys(salaries)),
        table_path,
        ["yearid"],
    )


def refresh_efficiency(
    batting: DataFrame, changes: DataFrame, salaries: DataFrame, table_path: str
) -> DataFrame:
    """Recompute the changed years of the efficiency table, and return it with those years flagged `refreshed`.

    Each affected partition is fully overwritten, so a team with no remaining rows in that year is
    removed. Inputs partitioned by year are pruned to those years. The refresh does not depend on the
    table's existing contents, so it is safe to rerun after an interruption.
    """
    is_changed_year = touched_by(drop_null_keys(changes), "yearid")
    refreshed_df = team_efficiency(
        apply_corrections(batting.filter(is_changed_year), changes),
        drop_null_keys(salaries).filter(is_changed_year),
    )
    replace_partitions(refreshed_df, table_path, ["yearid"])
    return read_output_table(
        batting.sparkSession, table_path, refreshed_df.schema
    ).withColumn("refreshed", is_changed_year)
