"""Streaming ingestion of CSV files from the landing zone into the curated tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pennant.quality.gate import drop_null_keys, validation_counts
from pennant.sources.datasets import BASEBALL, Dataset
from pennant.sources.folders import join_path
from pennant.sources.landing import dataset_path, parse_file_id, stream_with_schema
from pennant.sources.partitioned import append_idempotent
from pennant.sources.tables import overwrite
from pennant.sources.workspace import cached
from pennant.streaming.job import StreamJob

_COUNT_COLUMNS = ("total_rows", "dropped_rows", "out_of_range_rows", "passed_rows")
_FILE_LOG_SCHEMA = "dataset string, file_id bigint, source_file string, " + ", ".join(
    f"{c} bigint" for c in _COUNT_COLUMNS
)


@dataclass(frozen=True)
class LandingIngest(StreamJob):
    """Appends each new file's records to `<folder>/<table name>` exactly once, and logs row counts per file.

    The tables use the daily load's schema and layout, so the daily load, this job and merges can all
    write to the same root, one at a time.
    """

    datasets: Sequence[Dataset] = BASEBALL

    def watching(self, landing_root: str) -> list[DataStreamWriter]:
        """Build one stream writer per dataset, each reading that dataset's directory under the landing root."""
        writers = []
        for dataset in self.datasets:
            input_dir = dataset_path(self.spark, landing_root, dataset)
            records = stream_with_schema(
                self.spark, input_dir, dataset, self.max_batch_bytes
            )
            writers.append(
                self._writer(records, dataset.table_name).foreachBatch(
                    partial(self._append, dataset)
                )
            )
        return writers

    def read(self) -> DataFrame:
        """Return the total, dropped, out-of-range and appended row counts for each file that has records."""
        file_log_df = self._stored(join_path(self.folder, "file_log"), _FILE_LOG_SCHEMA)
        return file_log_df.groupBy("dataset", "file_id").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )

    def _append(self, dataset: Dataset, batch_df: DataFrame, batch_id: int) -> None:
        partition_dirs = (f"dataset={dataset.name}", f"batch={batch_id}")
        with cached(batch_df) as records:
            valid_df = drop_null_keys(records, dataset.required).select(
                *dataset.columns
            )
            table_path = join_path(self.folder, dataset.table_name)
            staging_path = join_path(self.folder, "appended", *partition_dirs)
            append_idempotent(
                valid_df,
                table_path,
                dataset.partition_by,
                staging_path,
                valid_df.count(),
            )
            file_counts_df = records.groupBy("source_file").agg(
                *validation_counts(records, dataset.required)
            )
            file_log_df = file_counts_df.withColumns(
                {
                    "file_id": parse_file_id("source_file"),
                    "passed_rows": F.expr("total_rows - dropped_rows"),
                }
            )
            overwrite(file_log_df, join_path(self.folder, "file_log", *partition_dirs))
