"""Policy violations, read patterns and data lineage derived from the object store's access log.

The log has at-least-once delivery, and duplicates of a request are identical in all columns. Each report
therefore filters rows and prunes columns first, then deduplicates the result.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions import all_of, any_of
from pennant.functions.dates import date_of, moment
from pennant.functions.text import top_level_prefix
from pennant.governance.storage import RAW_FILE_RULE, LifecycleRule
from pennant.operators.joins import union_by_name
from pennant.operators.reachability import find_reachable_nodes
from pennant.operators.running import with_running_aggregates
from pennant.sources.workspace import materialize

BUCKETS = ("landing", "curated", "analytics")
READ_VERBS = ("get", "list")


class Grant(NamedTuple):
    """Permissions granted to a role. An empty `buckets` or `verbs` acts as a wildcard."""

    role: str
    buckets: tuple[str, ...] = ()
    verbs: tuple[str, ...] = ()

    def allows(self) -> Column:
        """Check whether the grant allows a request."""
        allowlists = {
            "role_name": (self.role,),
            "bucket_name": self.buckets,
            "verb": self.verbs,
        }
        return all_of(
            F.col(column).isin(*allowed)
            for column, allowed in allowlists.items()
            if allowed
        )

    def permissions(self) -> list[tuple[str, str, str]]:
        """Expand the grant into (role, bucket, access) tuples, where access is 'read' or 'write'."""
        access_types = {
            "read" if verb in READ_VERBS else "write" for verb in self.verbs
        } or {"read", "write"}
        return [
            (self.role, bucket, access)
            for bucket in self.buckets or BUCKETS
            for access in access_types
        ]


LEAST_PRIVILEGE = (
    Grant("admin"),
    Grant("engineer", ("landing", "curated")),
    Grant("etl", ("curated",)),
    Grant("etl", ("landing",), READ_VERBS),
    Grant("analyst", ("analytics",), READ_VERBS),
)


def is_successful_request() -> Column:
    """Check whether a request returned a 2xx status."""
    return F.col("http_status").between(200, 299)


def find_access_violations(
    log: DataFrame, grants: Sequence[Grant] = LEAST_PRIVILEGE
) -> DataFrame:
    """Summarize unencrypted, anonymous and unauthorized requests per rule, principal and bucket."""
    is_authorized = any_of(grant.allows() for grant in grants).eqNullSafe(True)
    violations = {
        "plain_transport": ~F.col("tls"),
        "public_access": F.isnull("principal"),
        "beyond_role": F.isnotnull("principal") & ~is_authorized,
    }
    violated_rule = F.explode(
        F.array(*[F.when(condition, name) for name, condition in violations.items()])
    )
    return (
        log.filter(any_of(violations.values()))
        .select(
            violated_rule.alias("rule_name"),
            "request_id",
            "principal",
            "bucket_name",
            "http_status",
            "requested_at",
        )
        .filter(F.isnotnull("rule_name"))
        .distinct()
        .groupBy("rule_name", "principal", "bucket_name")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(is_successful_request()).alias("n_succeeded"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
    )


def find_unused_permissions(
    log: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(days=90),
    grants: Sequence[Grant] = LEAST_PRIVILEGE,
) -> DataFrame:
    """Find revocation candidates: role permissions that a principal has not used within `lookback`, or ever."""
    principal_keys = ["principal", "role_name"]
    permission_keys = ["bucket_name", "access"]
    access = F.when(F.col("verb").isin(*READ_VERBS), "read").otherwise("write")
    usage = materialize(
        log.filter(F.isnotnull("principal"))
        .groupBy(*principal_keys, "bucket_name", access.alias("access"))
        .agg(
            F.max(F.when(is_successful_request(), F.col("requested_at"))).alias(
                "last_used_at"
            )
        )
    )
    permissions = sorted({entry for grant in grants for entry in grant.permissions()})
    permission_rows = F.inline(
        F.array(*[F.struct(*map(F.lit, entry)) for entry in permissions])
    ).alias("granted_to", *permission_keys)
    granted = (
        usage.select(*principal_keys)
        .distinct()
        .select(*principal_keys, permission_rows)
        .filter("role_name = granted_to")
        .drop("granted_to")
    )
    is_recently_used = (F.col("last_used_at") >= moment(as_of - lookback)).eqNullSafe(
        True
    )
    return granted.join(usage, [*principal_keys, *permission_keys], "left").filter(
        ~is_recently_used
    )


def audit_role_assignments(
    log: DataFrame, assignments: DataFrame, as_of: datetime
) -> DataFrame:
    """Find mismatches between the roles assigned to principals and the roles they used.

    The `finding` is 'used_without_grant' if requests succeeded under a role not assigned to the principal at
    the time, and 'never_used' if a role is assigned at `as_of` but was never used. A grant is valid up to, but
    not including, its revocation time.
    """
    principal_keys = ["principal", "role_name"]
    max_timestamp = moment(datetime.max)
    requests = (
        log.filter(is_successful_request())
        .select(*principal_keys, "request_id", F.col("requested_at").alias("at"))
        .dropna()
    )
    grants = assignments.select(
        *principal_keys,
        F.col("granted_at").alias("at"),
        F.coalesce("revoked_at", max_timestamp).alias("until"),
    )
    grants = grants.dropna()
    # Grants may overlap, so a request is covered if it precedes the latest end time of all earlier grants.
    timeline = with_running_aggregates(
        union_by_name([requests.distinct(), grants]),
        principal_keys,
        ["at", F.asc_nulls_first("request_id"), "until"],
        sized_by=union_by_name([requests, grants]),
        maxima={"held_until": "until"},
    )
    is_uncovered = F.expr("request_id IS NOT NULL AND (held_until > at) IS NOT TRUE")
    role_usage = timeline.groupBy(*principal_keys).agg(
        F.count("request_id").alias("n_requests"),
        F.count_if(is_uncovered).alias("n_uncovered"),
        F.max(F.when(is_uncovered, F.col("at"))).alias("last_uncovered_at"),
        (
            F.count_if(
                (F.col("at") <= moment(as_of)) & (F.col("until") > moment(as_of))
            )
            > 0
        ).alias("is_held"),
    )
    finding = F.expr("if(n_uncovered > 0, 'used_without_grant', 'never_used')")
    return role_usage.filter(
        "n_uncovered > 0 OR is_held AND n_requests = 0"
    ).withColumn("finding", finding)


def get_reads_with_age(
    log: DataFrame, objects: DataFrame, rule: LifecycleRule = RAW_FILE_RULE
) -> DataFrame:
    """Return successful reads of the rule's bucket with the `age` in days of the version read, or null if unlisted."""
    reads = (
        _filter_object_reads(log)
        .filter((F.col("bucket_name") == rule.bucket) & is_successful_request())
        .select(
            "request_id", "object_key", F.col("requested_at").alias("at"), "bytes_moved"
        )
    )
    versions = rule.covered(objects).selectExpr(
        "object_key", "version_id", "created_at", "created_at AS at"
    )
    # As-of join: in the combined timeline, each read sorts after the version it returned. Versions have a
    # null request id, so they sort first when timestamps tie.
    timeline = with_running_aggregates(
        union_by_name([reads.distinct(), versions]),
        ["object_key"],
        ["at", F.asc_nulls_first("request_id"), "version_id"],
        sized_by=union_by_name([reads, versions]),
        maxima={"version_at": "created_at"},
    )
    return timeline.filter(F.isnotnull("request_id")).withColumn(
        "age", F.datediff(date_of("at"), date_of("version_at"))
    )


def aggregate_reads_by_age(
    log: DataFrame,
    objects: DataFrame,
    rule: LifecycleRule = RAW_FILE_RULE,
    fresh_days: int = 7,
) -> DataFrame:
    """Aggregate successful reads of the rule's bucket by dataset and by age band of the version read."""
    age = F.col("age")
    age_band = (
        F.when(age.isNull(), "unknown")
        .when(age < fresh_days, f"under_{fresh_days}")
        .when(age < rule.infrequent_from, f"{fresh_days}_to_{rule.infrequent_from - 1}")
        .when(
            age < rule.expired_from,
            f"{rule.infrequent_from}_to_{rule.expired_from - 1}",
        )
        .otherwise(f"from_{rule.expired_from}")
    )
    return (
        get_reads_with_age(log, objects, rule)
        .groupBy(
            top_level_prefix("object_key").alias("dataset"), age_band.alias("age_band")
        )
        .agg(
            F.count("*").alias("n_reads"),
            F.count_distinct("object_key").alias("n_objects"),
            F.zeroifnull(F.sum("bytes_moved")).alias("bytes_read"),
        )
    )


def find_hot_objects(log: DataFrame, share_denominator: int = 500) -> DataFrame:
    """Find objects that receive at least 1 / `share_denominator` of all reads, regardless of HTTP status.

    The counts are exact. Deduplication already shuffles every read, and the partial counts
    that follow are smaller than that, so a frequency sketch would save little.
    """
    keys = ["bucket_name", "object_key"]
    counts = (
        _filter_object_reads(log)
        .select("request_id", *keys)
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("reads"))
    )
    with_total = counts.withColumn("total_reads", counts.agg(F.sum("reads")).scalar())
    return with_total.filter(F.col("reads") * share_denominator >= F.col("total_reads"))


def _filter_object_reads(log: DataFrame) -> DataFrame:
    return log.filter((F.col("verb") == "get") & F.isnotnull("object_key"))


def trace_dataset_lineage(log: DataFrame, source_bucket: str = "landing") -> DataFrame:
    """Find all datasets `downstream` of each raw dataset, with the shortest path length in `hops`.

    A lineage edge links two datasets if a job run read the first and wrote the second.
    """
    dataset = F.concat_ws("/", "bucket_name", top_level_prefix("object_key")).alias(
        "dataset"
    )
    accesses = materialize(
        log.filter(
            F.isnotnull("run_id")
            & F.isnotnull("object_key")
            & is_successful_request()
            & F.col("verb").isin("get", "put")
        )
        .select("run_id", "verb", "bucket_name", dataset)
        .distinct()
    )
    reads, writes = (
        accesses.filter(F.col("verb") == verb).select("run_id", "dataset")
        for verb in ("get", "put")
    )
    sources = accesses.filter(F.col("bucket_name") == source_bucket).select("dataset")
    return find_reachable_nodes(sources, reads, writes).withColumnRenamed(
        "node", "downstream"
    )
