"""Incremental writes to Parquet tables: partition-level merges and idempotent appends."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pennant.sources.folders import (
    OwnedFolder,
    join_path,
    exists,
    write_marker,
    make_folder,
    move_files,
    list_folder,
)
from pennant.sources.tables import (
    read_output_table,
    replace_partitions,
    require_parquet,
    store,
)

# Table readers ignore files and directories whose names start with an underscore.
_STAGING = "_staging"
_COMPLETE = "_COMPLETE"
_RECOVERED = "_RECOVERED"


def touched_by(rows: DataFrame, partition_column: str) -> Column:
    """Build a partition-pruning filter that matches the partitions present in `rows`.

    Collects one value per partition to the driver, no more than Spark needs for partition discovery.
    """
    values = [row[0] for row in rows.select(partition_column).distinct().collect()]
    # PySpark's literal conversion fails for dates before the year 1000, which a typo in the input can produce.
    literals = [
        F.expr(f"DATE '{value}'") if type(value) is date else value
        for value in values
        if value is not None
    ]
    predicate = F.col(partition_column).isin(literals)
    return predicate | F.isnull(partition_column) if None in values else predicate


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with a single partition column. Concurrent writers are not supported.

    Spark overwrites partitions one at a time, so a failure mid-commit could lose a partition. New data
    is therefore fully staged first, and the next write completes any interrupted overwrite.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return read_output_table(self.spark, self.path, self.schema)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(their existing rows, changes)`.

        `changes` is evaluated more than once. A missing table is treated as empty.
        """
        require_parquet(self.spark, self.path)
        make_folder(self.spark, self.path)
        self.recover()
        existing = self.read().filter(touched_by(changes, self.partition_column))
        self._stage_and_publish(merge_fn(existing, changes))

    def recover(self) -> None:
        """Publish any fully staged data left by an interrupted run."""
        staging_root = join_path(self.path, _STAGING)
        for name in list_folder(self.spark, staging_root):
            markers = list_folder(self.spark, join_path(staging_root, name), "_*")
            if _COMPLETE in markers and _RECOVERED not in markers:
                self._publish(join_path(staging_root, name))
                write_marker(self.spark, join_path(staging_root, name, _RECOVERED))

    def _stage_and_publish(self, rows: DataFrame) -> None:
        staging_dir = OwnedFolder(self.spark, join_path(self.path, _STAGING))
        rows.select(*self.schema.names).write.parquet(staging_dir.path)
        write_marker(self.spark, join_path(staging_dir.path, _COMPLETE))
        self._publish(staging_dir.path)
        # Remove the marker first so that a partially deleted directory is never treated as complete.
        staging_dir.remove_marker(_COMPLETE)
        staging_dir.remove()

    def _publish(self, staging_path: str) -> None:
        replace_partitions(
            read_output_table(self.spark, staging_path, self.schema),
            self.path,
            [self.partition_column],
        )


def append_idempotent(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    staging_path: str,
    n_expected: int,
) -> None:
    """Idempotently append rows to a Parquet table by moving data files into its partitions.

    The rows are written to `staging_path`, which identifies this append across retries, and their count is
    validated before the move. A retry moves only the remaining files, so it is safe even after a later merge.
    """
    spark = rows.sparkSession
    require_parquet(spark, path)
    if not exists(spark, join_path(staging_path, _COMPLETE)):
        if (n_written := store(rows, staging_path, partition_by).count()) != n_expected:
            raise OSError(f"{staging_path} holds {n_written} rows, not {n_expected}.")
        write_marker(spark, join_path(staging_path, _COMPLETE))
    if partition_by:
        # Recover any interrupted merge first; recovering it later would overwrite the appended rows.
        PartitionedTable(spark, path, rows.schema, *partition_by).recover()
    make_folder(spark, path)
    move_files(spark, staging_path, "*/" * len(partition_by) + "part-*.parquet", path)
