"""Batch jobs exposed as named queries. Each runs on a directory of source tables, in a new work directory."""

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from pennant.baseball.corrections import RECORD_KEY, build_version_history
from pennant.costs.categories import DEFAULT_RULES_FILE
from pennant.plans import billing, efficiency, gated, incremental, ingest, layers
from pennant.quality.gate import drop_null_keys
from pennant.session import run_concurrently
from pennant.sources.datasets import BASEBALL, BATTING, BILLING, PEOPLE, SALARIES
from pennant.sources.delivery import export_csv, restore_delivery
from pennant.sources.landing import delivery_folder
from pennant.sources.tables import read_table, read_tables, store
from pennant.sources.workspace import new_work_dir


def ingest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five delivered baseball datasets into curated tables, and return a report row for each."""
    return ingest.load_datasets(
        spark,
        restore_delivery(spark, data_dir, BASEBALL),
        new_work_dir(spark, "curated"),
    )


def ingest_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the people dataset, and return its curated table."""
    curated_root = new_work_dir(spark, "curated")
    ingest.load_dataset(
        spark, PEOPLE.name, restore_delivery(spark, data_dir, [PEOPLE]), curated_root
    )
    return ingest.read_curated(spark, PEOPLE.name, curated_root)


def gated_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery, skipping files with header drift, duplicate files and malformed lines; return file verdicts."""
    return gated.load_validated(
        spark,
        restore_delivery(spark, data_dir, BASEBALL, timed=True),
        new_work_dir(spark, "curated"),
    )


def landing_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a delivery as named raw and curated tables, and build `analytics.rosters` from the latter."""
    roots = (
        restore_delivery(spark, data_dir, BASEBALL),
        new_work_dir(spark, "curated"),
        new_work_dir(spark, "analytics"),
    )
    return layers.publish_layers(
        spark, *roots, warehouse=new_work_dir(spark, "warehouse")
    )


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export batting and salaries as raw CSV files, then build and write the team efficiency table from them."""
    raw_folder = new_work_dir(spark, "raw")
    tables = {
        dataset: read_table(spark, data_dir, dataset.table_name)
        for dataset in (BATTING, SALARIES)
    }
    run_concurrently(
        spark,
        [
            partial(export_csv, df, raw_folder, dataset)
            for dataset, df in tables.items()
        ],
    )
    return efficiency.publish_from_files(
        spark, raw_folder, new_work_dir(spark, "team_efficiency")
    ).rows


def team_efficiency_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build team efficiency with one SQL query, and publish it as `analytics.team_efficiency`."""
    for name in ("batting", "salaries"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return efficiency.publish_to_catalog(
        spark, schema_location=new_work_dir(spark, "analytics")
    )


def landing_to_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered files into curated tables, then build and validate the team efficiency table."""
    landing_root = restore_delivery(spark, data_dir, [BATTING, SALARIES])
    curated_root = new_work_dir(spark, "curated")
    analytics_root = new_work_dir(spark, "analytics")
    return efficiency.publish_through_layers(
        spark, landing_root, curated_root, analytics_root
    )


def upsert_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write batting partitioned by year, upsert corrections into the affected partitions, and return the table."""
    batting, changes = read_tables(spark, data_dir, "batting", "batting_changes")
    table_path = new_work_dir(spark, "batting")
    store(drop_null_keys(batting), table_path, BATTING.partition_by)
    return incremental.merge_corrections(
        changes, table_path, new_work_dir(spark, "rejected_changes")
    )


def efficiency_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team efficiency table, then refresh only the years affected by batting corrections."""
    batting, changes, salaries = read_tables(
        spark, data_dir, "batting", "batting_changes", "salaries"
    )
    table_path = new_work_dir(spark, "team_efficiency")
    incremental.build_efficiency(batting, salaries, table_path)
    return incremental.refresh_efficiency(batting, changes, salaries, table_path)


def batting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of the batting rows with its validity dates (SCD Type 2), and return the main columns."""
    history = build_version_history(
        *read_tables(spark, data_dir, "batting", "batting_changes")
    )
    stored_df = store(history, new_work_dir(spark, "batting_history"))
    return stored_df.select(
        *RECORD_KEY, "change_id", "valid_from", "valid_to", "teamid", "ab", "h", "hr"
    )


def billing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered billing exports into one typed table, quarantining invalid lines."""
    billing_folder = delivery_folder(
        restore_delivery(spark, data_dir, [BILLING]), BILLING
    )
    return billing.load_billing(
        spark,
        billing_folder,
        new_work_dir(spark, "billing"),
        new_work_dir(spark, "quarantine"),
    )


def cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend, cost shares and tag coverage for the delivered billing exports."""
    billing_folder = delivery_folder(
        restore_delivery(spark, data_dir, [BILLING]), BILLING
    )
    return billing.write_cost_report(
        spark, billing_folder, new_work_dir(spark, "cost_report")
    )


def export_cost_review(
    spark: SparkSession, data_dir: str, rules: Path = DEFAULT_RULES_FILE
) -> DataFrame:
    """Apply a rules file to the billing exports, and report spend, share, monthly rate and savings per category."""
    billing_folder = delivery_folder(
        restore_delivery(spark, data_dir, [BILLING]), BILLING
    )
    return billing.write_cost_review(
        spark, billing_folder, rules, new_work_dir(spark, "cost_review")
    )
