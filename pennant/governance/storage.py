"""Reports on object storage usage and the effects of lifecycle rules. No objects are moved or deleted.

All reports take the object listing, which has one row per object version.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.dates import date_of, moment
from pennant.functions.text import top_level_prefix

TIERS = ("standard", "infrequent", "expired")


@dataclass(frozen=True)
class LifecycleRule:
    """A bucket's transition and expiration thresholds, expressed as object age in days."""

    bucket: str = "landing"
    infrequent_from: int = 30
    expired_from: int = 90

    def covered(self, objects: DataFrame) -> DataFrame:
        """Return the object versions in the rule's bucket, excluding delete markers."""
        return objects.filter(
            (F.col("bucket_name") == self.bucket) & ~F.col("delete_marker")
        )

    def tier(self, age_days: Column) -> Column:
        """Return the storage tier for an object of the given age."""
        return (
            F.when(age_days >= self.expired_from, "expired")
            .when(age_days >= self.infrequent_from, "infrequent")
            .otherwise("standard")
        )


RAW_FILE_RULE = LifecycleRule()


def retention_tiers(
    objects: DataFrame, as_of: date, rule: LifecycleRule = RAW_FILE_RULE
) -> DataFrame:
    """Return each version covered by the rule with its age, tier and pending lifecycle action (`due`)."""
    age = F.datediff(F.lit(as_of), date_of("created_at"))
    tier = rule.tier(age)
    not_transitioned = ~F.col("storage_class").eqNullSafe("infrequent")
    action = (
        F.when(tier == "expired", "delete")
        .when((tier == "infrequent") & not_transitioned, "move")
        .otherwise("none")
    )
    return rule.covered(objects).select(
        "version_id",
        "object_key",
        "size_bytes",
        age.alias("age_days"),
        tier.alias("tier"),
        action.alias("due"),
    )


def project_lifecycle_storage(
    objects: DataFrame,
    start_date: date,
    days_ahead: int = 90,
    rule: LifecycleRule = RAW_FILE_RULE,
) -> DataFrame:
    """Project each dataset's daily bytes per tier from `start_date`, assuming no new objects are written."""
    # Objects of the same age transition together. Cap the age so that expired objects form one cohort.
    age = F.least(
        F.datediff(F.lit(start_date), date_of("created_at")), F.lit(rule.expired_from)
    )
    cohorts = (
        rule.covered(objects)
        .groupBy(top_level_prefix("object_key").alias("dataset"), age.alias("age"))
        .agg(F.sum("size_bytes").alias("bytes"))
    )
    tier = rule.tier(F.col("age") + F.col("day"))
    return (
        # Repartition the few cohort rows by dataset now to avoid a larger shuffle after the explode.
        cohorts.repartition("dataset")
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days_ahead))))
        .groupBy("dataset", F.date_add(F.lit(start_date), "day").alias("as_of"))
        .agg(
            *[
                F.zeroifnull(F.sum(F.when(tier == name, F.col("bytes")))).alias(
                    f"{name}_bytes"
                )
                for name in TIERS
            ]
        )
    )


def summarize_noncurrent_versions(
    objects: DataFrame, as_of: date, stale_days: int = 90
) -> DataFrame:
    """Summarize live objects and noncurrent versions per bucket and dataset.

    Avoids collecting each object's versions by subtracting the latest version from the totals.
    Stale bytes (superseded at least `stale_days` ago) are computed the same way, as of that cutoff.
    """
    size = F.zeroifnull("size_bytes")
    is_version = ~F.col("delete_marker")
    stored_bytes = F.when(is_version, size).otherwise(0)
    version = F.struct(
        "created_at",
        "version_id",
        is_version.alias("is_version"),
        stored_bytes.alias("bytes"),
    )
    existed_at_cutoff = date_of("created_at") <= F.lit(
        as_of - timedelta(days=stale_days)
    )
    per_object = objects.groupBy("bucket_name", "object_key").agg(
        F.count_if(is_version).alias("versions"),
        F.sum(stored_bytes).alias("bytes"),
        F.max(version).alias("last"),
        F.sum(F.when(existed_at_cutoff, stored_bytes)).alias("bytes_then"),
        F.max(F.when(existed_at_cutoff, version)).alias("last_then"),
    )
    live_objects = F.count_if("last.is_version")
    live_bytes = F.sum("last.bytes")
    return per_object.groupBy(
        "bucket_name", top_level_prefix("object_key").alias("dataset")
    ).agg(
        live_objects.alias("live_objects"),
        (F.count("*") - live_objects).alias("deleted_objects"),
        live_bytes.alias("live_bytes"),
        (F.sum("versions") - live_objects).alias("old_versions"),
        (F.sum("bytes") - live_bytes).alias("old_bytes"),
        F.zeroifnull(F.sum(F.col("bytes_then") - F.col("last_then.bytes"))).alias(
            "stale_bytes"
        ),
    )


def build_restore_plan(
    objects: DataFrame, bucket: str, restore_point: datetime
) -> DataFrame:
    """List the objects to revert, undelete or remove to restore a bucket to its exact state at `restore_point`."""
    version = F.struct("created_at", "version_id", "delete_marker", "size_bytes")
    latest_versions = {
        "current": F.max(version),
        "target": F.max(F.when(F.col("created_at") <= moment(restore_point), version)),
    }
    return (
        objects.filter(F.col("bucket_name") == bucket)
        .groupBy("object_key")
        .agg(
            *[
                F.when(~latest.delete_marker, latest).alias(name)
                for name, latest in latest_versions.items()
            ]
        )
        .filter("current.version_id IS DISTINCT FROM target.version_id")
        .selectExpr(
            "object_key",
            "CASE WHEN current IS NULL THEN 'undelete' WHEN target IS NULL THEN 'remove' ELSE 'revert' END AS action",
            "current.version_id AS current_version_id",
            "target.version_id AS target_version_id",
            "zeroifnull(target.size_bytes) AS restore_bytes",
        )
    )


def check_freshness(
    objects: DataFrame, as_of: date, overdue_factor: float = 3
) -> DataFrame:
    """Return the last write date and freshness status per bucket and dataset.

    A dataset is `overdue` after more than `overdue_factor` times its mean interval between write days,
    so the threshold suits both daily and monthly datasets. Datasets with one write day are never overdue.
    """
    write_days = (
        objects.filter("NOT delete_marker")
        .select(
            "bucket_name",
            top_level_prefix("object_key").alias("dataset"),
            date_of("created_at").alias("day"),
        )
        .filter(F.col("day") <= as_of)
        .distinct()
    )
    write_stats = write_days.groupBy("bucket_name", "dataset").agg(
        F.count("*").alias("write_days"),
        F.max("day").alias("last_written"),
        F.expr(
            "try_divide(datediff(max(day), min(day)), count(*) - 1) AS usual_pause_days"
        ),
        F.datediff(F.lit(as_of), F.max("day")).alias("days_since"),
    )
    return write_stats.withColumn(
        "overdue",
        (F.col("days_since") > overdue_factor * F.col("usual_pause_days")).eqNullSafe(
            True
        ),
    )


def small_files(objects: DataFrame, target_bytes: int = 128 * 1024**2) -> DataFrame:
    """Find folders where live files smaller than `target_bytes` could be compacted into fewer files.

    Each file incurs list and open request overhead, regardless of its size.
    """
    latest_version = F.expr(
        "max(struct(created_at, version_id, delete_marker, zeroifnull(size_bytes) AS bytes)) AS last"
    )
    return (
        objects.groupBy("bucket_name", "object_key")
        .agg(latest_version)
        .filter(f"NOT last.delete_marker AND last.bytes < {target_bytes}")
        .groupBy(
            "bucket_name",
            F.regexp_extract("object_key", r"(?s)\A.*/", 0).alias("folder"),
        )
        .agg(
            F.count("*").alias("small_files"), F.sum("last.bytes").alias("small_bytes")
        )
        .withColumn(
            "files_needed", F.expr(f"greatest(ceil(small_bytes / {target_bytes}), 1)")
        )
        .filter("small_files > files_needed")
    )
