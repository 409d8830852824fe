"""Three ways to publish the team efficiency table: from raw files, in the catalog, and through all layers."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pennant.baseball.teams import (
    sort_for_report,
    team_efficiency,
    team_efficiency_from_sql,
)
from pennant.plans.ingest import load_datasets, read_curated
from pennant.quality.published import check_team_efficiency
from pennant.session import run_concurrently
from pennant.sources.datasets import BATTING, SALARIES
from pennant.sources.folders import join_path
from pennant.sources.landing import dataset_path, read_inferred
from pennant.sources.tables import (
    PARQUET,
    DELTA,
    Stored,
    replace_catalog_table,
    store,
    write_with_fallback,
)

log = logging.getLogger(__name__)

TABLE_NAME = "team_efficiency"
PARTITION_COLUMNS = ("yearid",)
PREVIEW_ROWS = 10


def publish_from_files(
    spark: SparkSession,
    data_folder: str,
    output_path: str,
    *,
    table_format: str = DELTA,
    multiline: bool = False,
) -> Stored:
    """Build the table from the raw batting and salary files, write it partitioned by year, and preview it.

    Schemas are inferred and no rows are dropped. If the table format is not installed, the write falls
    back to `<output_path>_parquet`. The preview reads the written table rather than the source files.
    """
    read_tasks = [
        partial(
            read_inferred,
            spark,
            dataset_path(spark, data_folder, dataset),
            dataset,
            multiline=multiline,
        )
        for dataset in (BATTING, SALARIES)
    ]
    batting, salaries = run_concurrently(spark, read_tasks)
    output = write_with_fallback(
        team_efficiency(batting, salaries), output_path, PARTITION_COLUMNS, table_format
    )
    preview(output.rows)
    print(f"Stored as {output.table_format} at {output.path}")
    return output


def preview(df: DataFrame) -> None:
    """Print a stored efficiency table's first rows, sorted by year and team, and its row count."""
    # The top-N sort already scans every row, so collect the row count in the same pass.
    observation = Observation()
    sort_for_report(df.observe(observation, F.count("*").alias("n"))).show(
        PREVIEW_ROWS, truncate=False
    )
    print(f"{observation.get['n']} rows in all")


def publish_to_catalog(
    spark: SparkSession,
    batting_table: str = "batting",
    salaries_table: str = "salaries",
    schema: str = "analytics",
    schema_location: str | None = None,
) -> DataFrame:
    """Build the table with SQL from two named tables, and create or replace `<schema>.team_efficiency`."""
    efficiency = team_efficiency_from_sql(spark, batting_table, salaries_table)
    return replace_catalog_table(efficiency, schema, TABLE_NAME, schema_location)


def publish_through_layers(
    spark: SparkSession,
    landing_root: str,
    curated_root: str,
    analytics_root: str,
    *,
    table_format: str = PARQUET,
) -> DataFrame:
    """Load batting and salaries, build the table from the curated tables, and validate it against them.

    Check results are written to `<analytics_root>/team_efficiency_checks`. A failed check is logged
    but drops no rows: it usually indicates a source data issue that the provider must fix.
    """
    names = [BATTING.name, SALARIES.name]
    load_datasets(spark, landing_root, curated_root, names, table_format=table_format)
    batting, salaries = (
        read_curated(spark, name, curated_root, table_format) for name in names
    )
    efficiency = store(
        team_efficiency(batting, salaries),
        join_path(analytics_root, TABLE_NAME),
        PARTITION_COLUMNS,
        table_format,
    )

    checks_path = join_path(analytics_root, f"{TABLE_NAME}_checks")
    checks = store(
        check_team_efficiency(efficiency, batting, salaries),
        checks_path,
        table_format=table_format,
    )
    for check in checks.filter("NOT passed").collect():
        log.warning(
            "Check %s failed for %d of %d.",
            check.check_name,
            check.violations,
            check.checked,
        )
    return efficiency
