"""Daily ingestion of delivered CSV files into typed curated tables with validated keys."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession

from pennant.quality.gate import drop_null_keys, validation_counts
from pennant.session import run_concurrently
from pennant.sources.datasets import BASEBALL, get_baseball_dataset
from pennant.sources.folders import join_path
from pennant.sources.landing import dataset_path, read_with_schema, validate_headers
from pennant.sources.tables import (
    PARQUET,
    rebalance_for_write,
    overwrite,
    read_output_table,
)

log = logging.getLogger(__name__)

ALL_DATASETS = tuple(dataset.name for dataset in BASEBALL)


class LoadReport(NamedTuple):
    """Row counts for one dataset load. Rows with an out-of-range year are included in `passed_rows`."""

    table_name: str
    total_rows: int
    dropped_rows: int
    out_of_range_rows: int
    passed_rows: int


class IncompleteLoadError(RuntimeError):
    """A written table's row count does not match the number of rows that passed validation."""


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and delay for a failed load. `on_failure` is called with each error that triggers a retry."""

    times: int = 0
    wait: timedelta = timedelta(minutes=1)
    on_failure: Callable[[Exception], None] | None = None

    def run(self, operation: Callable[[], None]) -> None:
        """Run `operation` with retries, raising the last error if they are exhausted."""
        for retry in range(1, self.times + 1):
            try:
                return operation()
            except (PySparkException, Py4JJavaError, IncompleteLoadError) as error:
                log.warning(
                    "The load failed; retry %d of %d follows. %s",
                    retry,
                    self.times,
                    error,
                )
                if self.on_failure:
                    self.on_failure(error)
                time.sleep(self.wait.total_seconds())
        return operation()


NO_RETRIES = RetryPolicy()


def load_dataset(
    spark: SparkSession,
    name: str,
    landing_root: str,
    curated_root: str,
    *,
    table_format: str = PARQUET,
    check_headers: bool = False,
) -> LoadReport:
    """Overwrite the data and schema of `<curated_root>/<name in lower case>` with the delivered records.

    The files are parsed once, and validation counts are collected during the write.
    With `check_headers`, a header that differs from the declared one fails the load and leaves the table unchanged.
    """
    dataset = get_baseball_dataset(name)
    path = dataset_path(spark, landing_root, dataset)
    if check_headers:
        validate_headers(spark, path, dataset)
    records = read_with_schema(spark, path, dataset)

    # Observe after the shuffle. Spark only avoids double-counting a task that is retried
    # after executor loss if the task is in the final stage.
    observation = Observation()
    observed_df = rebalance_for_write(records, dataset.partition_by).observe(
        observation, *validation_counts(records, dataset.required)
    )
    valid_df = drop_null_keys(observed_df, dataset.required)
    overwrite(
        valid_df,
        join_path(curated_root, dataset.table_name),
        dataset.partition_by,
        table_format,
    )

    passed_rows = read_curated(spark, name, curated_root, table_format).count()
    report = LoadReport(dataset.table_name, **observation.get, passed_rows=passed_rows)
    if report.total_rows != report.dropped_rows + report.passed_rows:
        raise IncompleteLoadError(f"Rows are unaccounted for: {report}")
    log.info("Loaded %s", report)
    return report


def load_datasets(
    spark: SparkSession,
    landing_root: str,
    curated_root: str,
    names: Sequence[str] = ALL_DATASETS,
    *,
    table_format: str = PARQUET,
    check_headers: bool = False,
    in_order: bool = False,
    retries: RetryPolicy = NO_RETRIES,
) -> DataFrame:
    """Load the datasets, and return one report row for each.

    Loads run concurrently, or sequentially with `in_order` so that an error leaves later tables
    untouched. Tables written before an error are kept, and a retry loads only the remaining ones.
    Each table is fully overwritten, so the result is identical to a single successful run.
    """
    options = {"table_format": table_format, "check_headers": check_headers}
    reports: dict[str, LoadReport] = {}

    def load(name: str) -> None:
        reports[name] = load_dataset(spark, name, landing_root, curated_root, **options)

    def load_remaining() -> None:
        remaining = [name for name in dataset_names if name not in reports]
        if in_order:
            for name in remaining:
                load(name)
        else:
            run_concurrently(spark, [partial(load, name) for name in remaining])

    dataset_names = list(
        dict.fromkeys(get_baseball_dataset(name).name for name in names)
    )
    retries.run(load_remaining)
    return spark.createDataFrame(
        pa.Table.from_pylist([reports[name]._asdict() for name in dataset_names])
    )


def read_curated(
    spark: SparkSession, name: str, curated_root: str, table_format: str = PARQUET
) -> DataFrame:
    """Read a dataset's curated table."""
    dataset = get_baseball_dataset(name)
    return read_output_table(
        spark, join_path(curated_root, dataset.table_name), dataset.schema, table_format
    )
