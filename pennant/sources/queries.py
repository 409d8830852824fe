"""Standalone readers and writers exposed as named queries: raw file reads and source table copies."""

from pyspark.sql import DataFrame, SparkSession

from pennant.sources import landing
from pennant.sources.datasets import (
    BATTING,
    BILLING,
    COLLEGE_PLAYING,
    SALARIES,
    Dataset,
)
from pennant.sources.delivery import export_csv, restore_delivery
from pennant.sources.tables import (
    read_table,
    replace_catalog_table,
    store,
    write_with_fallback,
)
from pennant.sources.workspace import new_work_dir


def _restore_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> str:
    return landing.delivery_folder(
        restore_delivery(spark, data_dir, [dataset]), dataset
    )


def read_csv_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw batting files with an explicit schema, without dropping any rows."""
    return landing.read_with_schema(
        spark, _restore_dataset(spark, data_dir, BATTING), BATTING
    )


def read_csv_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw salary files, keeping each corrupt record's text alongside the fields that parsed."""
    return landing.read_with_corrupt_lines(
        spark, _restore_dataset(spark, data_dir, SALARIES), SALARIES
    )


def read_billing_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw billing exports, matching columns by header name. Unparseable amounts become null."""
    return landing.read_by_header(
        spark, _restore_dataset(spark, data_dir, BILLING), BILLING
    ).drop("source_file", "line")


def read_csv_with_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export `college_playing` to CSV and read it back with schema inference."""
    raw_dir = new_work_dir(spark, "raw")
    export_csv(read_table(spark, data_dir, "college_playing"), raw_dir, COLLEGE_PLAYING)
    path = landing.dataset_path(spark, raw_dir, COLLEGE_PLAYING)
    return landing.read_inferred(spark, path, COLLEGE_PLAYING)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register `salaries` as a temporary view and read it by name."""
    read_table(spark, data_dir, "salaries").createOrReplaceTempView("salaries")
    return spark.table("salaries")


def overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `people` as an unpartitioned table in overwrite mode and read it back."""
    return store(read_table(spark, data_dir, "people"), new_work_dir(spark, "people"))


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `batting` partitioned by year and read it back."""
    return store(
        read_table(spark, data_dir, "batting"),
        new_work_dir(spark, "batting"),
        BATTING.partition_by,
    )


def parquet_fallback_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `salaries` partitioned by year as Delta, or as Parquet if Delta is unavailable, and read it back."""
    salaries = read_table(spark, data_dir, "salaries")
    return write_with_fallback(
        salaries, new_work_dir(spark, "salaries"), SALARIES.partition_by
    ).rows


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the catalog table `staging.college_playing` and read it by name."""
    college = read_table(spark, data_dir, "college_playing")
    return replace_catalog_table(
        college, "staging", "college_playing", new_work_dir(spark, "staging")
    )
