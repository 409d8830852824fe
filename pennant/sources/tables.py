"""Table readers, writers and catalog helpers."""

import logging
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pennant.functions import quoted
from pennant.session import preferring
from pennant.sources.datasets import BASEBALL_TABLES
from pennant.sources.folders import qualify_path, join_path, exists, make_folder

log = logging.getLogger(__name__)

PARQUET = "parquet"
DELTA = "delta"

# Spark configuration required to read and write Delta tables, in addition to the Delta Lake package.
DELTA_SPARK_CONF = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}
_DELTA_LOG_DIR = "_delta_log"

# Approximate micro-batch size limit, so that a failure while processing a backlog loses little progress.
MAX_BATCH_BYTES = 64 * 1024**3


class TableFormatError(ValueError):
    """Raised when a table is in a format that the job cannot safely modify."""


class Stored(NamedTuple):
    """The result of a write: the table's path and format, and a DataFrame that reads it back."""

    path: str
    table_format: str
    rows: DataFrame


def get_format_conf(table_format: str | None) -> dict[str, str]:
    """Return the Spark configuration that a table format requires at session startup."""
    return DELTA_SPARK_CONF if table_format == DELTA else {}


def detect_table_format(spark: SparkSession, path: str) -> str:
    """Detect whether the table at `path` is Delta or Parquet."""
    return DELTA if exists(spark, join_path(path, _DELTA_LOG_DIR)) else PARQUET


def require_parquet(spark: SparkSession, path: str) -> None:
    """Raise `TableFormatError` for a Delta table, which must only be modified through its transaction log."""
    if detect_table_format(spark, path) != PARQUET:
        raise TableFormatError(
            f"{path} holds a {_DELTA_LOG_DIR}, and this job changes only plain Parquet tables."
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (file or directory), falling back to the curated table in `data_dir`."""
    path = join_path(data_dir, f"{name}.parquet")
    dataset = BASEBALL_TABLES.get(name)
    if (
        dataset
        and not exists(spark, path)
        and exists(spark, curated_path := join_path(data_dir, dataset.table_name))
    ):
        return read_output_table(
            spark,
            curated_path,
            dataset.schema,
            detect_table_format(spark, curated_path),
        )
    return spark.read.parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named source tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_output_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    table_format: str = PARQUET,
) -> DataFrame:
    """Read an output table. If `schema` is given, return its columns in order, even for an empty table."""
    reader = spark.read.format(table_format)
    if schema is not None and table_format != DELTA:
        reader = reader.schema(schema)
    # Run partition discovery with one task per core instead of the default of one task per partition.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with preferring(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        table = reader.load(path)
    return table if schema is None else table.selectExpr(*map(quoted, schema.names))


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`, creating the directory if it does not exist."""
    make_folder(spark, input_dir)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.parquet(input_dir)


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns so that each partition is written as a few well-sized files.

    Unlike `repartition`, rebalancing splits a skewed partition across multiple tasks.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str = PARQUET,
    *,
    keep_other_partitions: bool = False,
) -> None:
    """Overwrite a table's data and schema, or use dynamic partition overwrite if `keep_other_partitions` is set."""
    writer = rows.write.format(table_format).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if keep_other_partitions:
        writer = writer.options(partitionOverwriteMode="dynamic")
    else:
        writer = writer.options(partitionOverwriteMode="static", overwriteSchema="true")
    # Every file has a fixed open and commit overhead, so spread small partitions across
    # cores instead of letting AQE coalesce them into one task.
    with preferring(
        rows.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"},
    ):
        writer.save(path)


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in `rows`, leaving all other partitions unchanged."""
    require_parquet(rows.sparkSession, path)
    overwrite(
        rebalance_for_write(rows, partition_by),
        path,
        partition_by,
        keep_other_partitions=True,
    )


def store(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str = PARQUET,
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    overwrite(rebalance_for_write(rows, partition_by), path, partition_by, table_format)
    return read_output_table(rows.sparkSession, path, rows.schema, table_format)


def write_with_fallback(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    table_format: str = DELTA,
) -> Stored:
    """Write in the given format, falling back to Parquet at `<path>_parquet` if the format is unavailable.

    All other errors propagate, since falling back would mask an outage by writing a second table.
    """
    try:
        if supports_format(rows.sparkSession, table_format):
            return Stored(
                path, table_format, store(rows, path, partition_by, table_format)
            )
    except (PySparkException, Py4JJavaError) as error:
        if "DATA_SOURCE_NOT_FOUND" not in str(error):
            raise
    fallback_path = f"{path.rstrip('/')}_parquet"
    log.warning(
        "Table format %s is not available; writing Parquet to %s",
        table_format,
        fallback_path,
    )
    return Stored(fallback_path, PARQUET, store(rows, fallback_path, partition_by))


def supports_format(spark: SparkSession, table_format: str) -> bool:
    """Return whether the session is configured for a format. Only Delta is checked, as an extension or default source."""
    conf_keys = ("spark.sql.extensions", "spark.sql.sources.default")
    return table_format != DELTA or any(
        DELTA in (spark.conf.get(key) or "").lower() for key in conf_keys
    )


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist. The location defaults to the catalog's warehouse directory."""
    create_sql = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)"
    if location is None:
        spark.sql(create_sql, args={"schema": schema})
    else:
        spark.sql(
            f"{create_sql} LOCATION :location",
            args={"schema": schema, "location": location},
        )


def replace_catalog_table(
    rows: DataFrame, schema: str, name: str, schema_location: str | None = None
) -> DataFrame:
    """Create or replace the catalog table `<schema>.<name>` and read it back by name.

    A missing schema is created at `schema_location`, which defaults to the catalog's warehouse directory.
    Works with any catalog, unlike `CREATE OR REPLACE TABLE`, which Spark's built-in catalog rejects for Parquet.
    """
    spark = rows.sparkSession
    create_schema(spark, schema, schema_location)
    writer = rows.write.mode("overwrite").option("overwriteSchema", "true")
    database = spark.catalog.getDatabase(schema)
    if (
        database.catalog == "spark_catalog"
        and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    ):
        # The in-memory catalog loses its metadata between sessions and would reject the previous run's directory.
        writer = writer.option("path", join_path(unquote(database.locationUri), name))
    writer.saveAsTable(f"{schema}.{name}")
    return spark.table(f"{schema}.{name}")


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    table_schema: StructType,
    source: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Register `path` as an external table in an existing catalog schema, replacing any table of the same name.

    Args:
        source: The data source format and any options, as written after `USING` in SQL.
    """
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    create_sql = f"CREATE TABLE IDENTIFIER(:name) ({table_schema.toNullable().toDDL()}) USING {source} {partition_clause} LOCATION :path"
    spark.sql(create_sql, args={"name": name, "path": qualify_path(spark, path)})
    if partition_by and source != DELTA:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)
