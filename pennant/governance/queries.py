"""Platform audits exposed as named queries over a directory of source tables."""

from datetime import date, datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from pennant.governance import (
    access,
    backtests,
    clusters,
    failures,
    policy,
    runs,
    storage,
)
from pennant.governance.storage import RAW_FILE_RULE, LifecycleRule
from pennant.sources.tables import read_table, read_tables

# Default snapshot time of the logs and object listing. Queries can override it with `as_of`.
SNAPSHOT_TIME = datetime(2025, 7, 1)


def retention_tiers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    move_days: int = RAW_FILE_RULE.infrequent_from,
    expire_days: int = RAW_FILE_RULE.expired_from,
) -> DataFrame:
    """Assign each raw object a lifecycle tier and flag whether it is due for transition or expiration."""
    rule = LifecycleRule(infrequent_from=move_days, expired_from=expire_days)
    return storage.retention_tiers(
        read_table(spark, data_dir, "storage_objects"), as_of.date(), rule=rule
    )


def lifecycle_projection(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    move_days: int = RAW_FILE_RULE.infrequent_from,
    expire_days: int = RAW_FILE_RULE.expired_from,
) -> DataFrame:
    """Project each dataset's raw bytes per storage tier over the next 90 days."""
    rule = LifecycleRule(infrequent_from=move_days, expired_from=expire_days)
    return storage.project_lifecycle_storage(
        read_table(spark, data_dir, "storage_objects"), as_of.date(), rule=rule
    )


def lifecycle_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    move_days: tuple[int, ...] = (7, 14, 30),
    expire_days: tuple[int, ...] = (60, 90, 120),
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Backtest lifecycle thresholds on raw storage, comparing cost savings with the reads that would fail."""
    rules = [
        LifecycleRule(RAW_FILE_RULE.bucket, *thresholds)
        for thresholds in product(move_days, expire_days)
    ]
    objects, access_log = read_tables(spark, data_dir, "storage_objects", "access_log")
    return backtests.backtest_lifecycle_rules(
        objects, access_log, rules, first_day, last_day
    )


def bucket_restore_plan(
    spark: SparkSession,
    data_dir: str,
    bucket: str = "curated",
    restore_point: datetime = datetime(2025, 6, 1),
) -> DataFrame:
    """List the objects to revert, undelete or remove for a point-in-time restore of a versioned bucket."""
    return storage.build_restore_plan(
        read_table(spark, data_dir, "storage_objects"), bucket, restore_point
    )


def noncurrent_version_storage(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Measure the storage used by noncurrent object versions, per bucket and dataset."""
    return storage.summarize_noncurrent_versions(
        read_table(spark, data_dir, "storage_objects"), as_of.date()
    )


def dataset_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Flag datasets that are stale relative to their usual write interval."""
    return storage.check_freshness(
        read_table(spark, data_dir, "storage_objects"), as_of.date()
    )


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the folders that would benefit from small-file compaction."""
    return storage.small_files(read_table(spark, data_dir, "storage_objects"))


def reads_by_object_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads of raw files by object age, to check whether old files are still accessed."""
    return access.aggregate_reads_by_age(
        *read_tables(spark, data_dir, "access_log", "storage_objects")
    )


def access_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit requests for encrypted transport, no public access and least privilege per role."""
    return access.find_access_violations(read_table(spark, data_dir, "access_log"))


def unused_permissions(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """List the permissions that principals hold but have not used in 90 days."""
    return access.find_unused_permissions(
        read_table(spark, data_dir, "access_log"), as_of
    )


def role_assignment_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find roles that were used without a grant, and granted roles that were never used."""
    return access.audit_role_assignments(
        *read_tables(spark, data_dir, "access_log", "role_assignments"), as_of
    )


def approx_hot_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects that account for at least 0.2% of all reads."""
    return access.find_hot_objects(read_table(spark, data_dir, "access_log"))


def dataset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the transitive downstream lineage of each raw dataset."""
    return access.trace_dataset_lineage(read_table(spark, data_dir, "access_log"))


def policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cost policy violations of each cluster launch."""
    return policy.violations(read_table(spark, data_dir, "cluster_launches"))


def cluster_cost_attribution(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Attribute each app's daily compute bill to its clusters by the node time they used."""
    return clusters.attribute_cluster_costs(
        *read_tables(spark, data_dir, "cluster_launches", "billing_lines"), as_of
    )


def cluster_idle_time(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Measure each cluster's idle time and the potential savings from auto-termination after 15 minutes."""
    return clusters.compute_idle_time(
        *read_tables(spark, data_dir, "cluster_launches", "job_runs"), as_of
    )


def idle_cost_by_app(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate each app's idle cluster cost and potential auto-termination savings, in dollars."""
    return clusters.idle_cost(
        cluster_cost_attribution(spark, data_dir, as_of),
        cluster_idle_time(spark, data_dir, as_of),
    )


def policy_breach_cost(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report the compute spend of noncompliant clusters for each cost policy rule."""
    launches = read_table(spark, data_dir, "cluster_launches")
    return policy.compute_violation_cost(
        launches, cluster_cost_attribution(spark, data_dir, as_of)
    )


def pool_peak_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each pool's daily peak node usage and the time spent above its ten-node capacity."""
    return clusters.compute_pool_peaks(
        read_table(spark, data_dir, "cluster_launches"), as_of
    )


def pool_warm_reuse(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    idle_seconds: int = 600,
) -> DataFrame:
    """Replay launches against each pool's idle timeout to estimate warm starts and instance idle time."""
    return backtests.simulate_warm_reuse(
        read_table(spark, data_dir, "cluster_launches"),
        as_of,
        timedelta(seconds=idle_seconds),
    )


def job_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run's retries, duration and overlap against the job's settings."""
    return runs.audit_runs(read_table(spark, data_dir, "job_runs"))


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's success rate, runs recovered by retries, and duration relative to its timeout."""
    return runs.reliability(read_table(spark, data_dir, "job_runs"))


def missed_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a daily job did not start at 06:00 New York time."""
    return runs.find_missed_schedules(read_table(spark, data_dir, "job_runs"))


def failure_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the error messages of failed attempts into recurring causes."""
    return failures.summarize_failure_causes(read_table(spark, data_dir, "job_runs"))
