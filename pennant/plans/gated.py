"""Validated load: files are checked first, and only valid records from valid files reach the curated tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.operators.joins import broadcast_if_small, union_by_name
from pennant.quality.deliveries import (
    FILE_KEYS,
    filter_data_lines,
    file_verdicts,
    find_malformed_lines,
)
from pennant.quality.gate import all_not_null
from pennant.session import run_concurrently
from pennant.sources.datasets import BASEBALL, Dataset
from pennant.sources.folders import join_path
from pennant.sources.landing import (
    is_malformed,
    read_numbered_lines,
    with_declared_columns,
)
from pennant.sources.tables import overwrite, read_output_table, store
from pennant.sources.workspace import materialize_with_metrics


def archive_lines(
    spark: SparkSession, landing_root: str, data_dir: str, datasets: Sequence[Dataset]
) -> DataFrame:
    """Write a landing folder's numbered lines to the `landing_lines` table used by the delivery checks."""
    lines = read_numbered_lines(spark, landing_root, datasets)
    path = join_path(data_dir, "landing_lines.parquet")
    overwrite(lines, path)
    return read_output_table(spark, path, lines.schema)


def load_validated(
    spark: SparkSession, landing_root: str, curated_root: str
) -> DataFrame:
    """Overwrite the curated tables, excluding files with mismatched headers, duplicate files and malformed lines.

    Also overwrites `landing_lines.parquet`, the `quarantine` table of malformed lines, and `file_verdicts`.
    Returns `file_verdicts`: each file's verdict, record counts by outcome, and first malformed line number.
    """
    lines = archive_lines(spark, landing_root, curated_root, BASEBALL)
    verdicts, (n_rejected_files,) = materialize_with_metrics(
        file_verdicts(lines), "count_if(verdict != 'loaded')"
    )
    rejected_files = verdicts.filter("verdict != 'loaded'").select(*FILE_KEYS)
    records = filter_data_lines(lines).join(
        broadcast_if_small(rejected_files, n_rejected_files),
        list(FILE_KEYS),
        "left_anti",
    )

    def write_curated(dataset: Dataset) -> DataFrame:
        dataset_df = records.filter(F.col("dataset") == dataset.name)
        well_formed_df = with_declared_columns(dataset_df, dataset).filter(
            ~is_malformed(dataset)
        )
        has_keys = all_not_null(dataset.required)
        store(
            well_formed_df.filter(has_keys).select(*dataset.columns),
            join_path(curated_root, dataset.table_name),
            dataset.partition_by,
        )
        return well_formed_df.filter(~has_keys).select(
            *FILE_KEYS, F.lit(True).alias("is_dropped")
        )

    def write_quarantine() -> DataFrame:
        return store(
            find_malformed_lines(records), join_path(curated_root, "quarantine")
        ).select(*FILE_KEYS, "line_no")

    rejected_dfs = run_concurrently(
        spark,
        [write_quarantine, *[partial(write_curated, dataset) for dataset in BASEBALL]],
    )
    report = (
        union_by_name([verdicts, *rejected_dfs])
        .groupBy(*FILE_KEYS)
        .agg(
            F.expr("max(verdict) AS verdict"),
            F.expr("max(n_records) AS n_records"),
            F.expr("count(line_no) AS n_malformed"),
            F.expr("count(is_dropped) AS n_dropped"),
            F.expr(
                "if(max(verdict) = 'loaded', max(n_records), 0) - count(line_no) - count(is_dropped) AS n_loaded"
            ),
            F.expr("min(line_no) AS first_bad_line"),
        )
    )
    return store(report, join_path(curated_root, "file_verdicts"))
