"""Publish a delivery to the `raw`, `curated` and `analytics` catalog schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from pennant.baseball.rosters import rosters
from pennant.plans.ingest import load_datasets
from pennant.sources.datasets import BASEBALL_TABLES
from pennant.sources.folders import join_path
from pennant.sources.landing import dataset_path
from pennant.sources.tables import (
    PARQUET,
    TableFormatError,
    create_schema,
    supports_format,
    register_external_table,
    store,
)

_RAW_CSV_FORMAT = """csv OPTIONS (header true, escape '"', recursiveFileLookup true)"""


def publish_layers(
    spark: SparkSession,
    landing_root: str,
    curated_root: str,
    analytics_root: str,
    *,
    table_format: str = PARQUET,
    warehouse: str | None = None,
) -> DataFrame:
    """Load the five datasets, name them in `raw` and `curated`, and build and return `analytics.rosters`.

    A raw table is the delivered files themselves, with every field as text. A rerun replaces every table.
    For the transactional format, start the session with `build_session(settings=settings_for(table_format))`,
    as the command line does. Missing schemas are created below `warehouse`, by default the catalog's own.
    """
    if not supports_format(spark, table_format):
        raise TableFormatError(
            f"This session was not started with the settings for {table_format}."
        )
    load_datasets(spark, landing_root, curated_root, table_format=table_format)
    for schema in ("raw", "curated", "analytics"):
        create_schema(spark, schema, warehouse and join_path(warehouse, schema))
    curated = {}
    for name, dataset in BASEBALL_TABLES.items():
        raw_schema = StructType(
            [StructField(column, StringType()) for column in dataset.columns]
        )
        register_external_table(
            spark,
            f"raw.{name}",
            dataset_path(spark, landing_root, dataset),
            raw_schema,
            _RAW_CSV_FORMAT,
        )
        path = join_path(curated_root, dataset.table_name)
        curated[name] = register_external_table(
            spark,
            f"curated.{name}",
            path,
            dataset.schema,
            table_format,
            dataset.partition_by,
        )

    path = join_path(analytics_root, "rosters")
    rosters_df = rosters(
        curated["batting"],
        curated["salaries"],
        curated["people"],
        curated["college_playing"],
    )
    return register_external_table(
        spark,
        "analytics.rosters",
        path,
        store(rosters_df, path, table_format=table_format).schema,
        table_format,
    )
