"""Monitor cluster launches for policy violations and unused clusters."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pennant.functions.dates import date_of, start_of_month
from pennant.governance.policy import COST_POLICY, Rule, violates_any_rule
from pennant.operators.joins import null_safe_join, union_by_name
from pennant.streaming.job import BufferedAppendJob, UpsertJob

_LAUNCH_COLUMNS = (
    "cluster_id",
    "launched_at",
    "cluster_type",
    "num_workers",
    "tag_app",
)
_LAUNCH_SCHEMA = "cluster_id bigint, launched_at timestamp_ntz, cluster_type string, num_workers int, tag_app string"


@dataclass(frozen=True)
class PolicyViolations(UpsertJob):
    """Maintains the policy violation rate of cluster launches per instance pool over sliding windows.

    No watermark is used, so late launches are always counted and the latest windows are written
    without waiting for them to close. State is two counts per window and pool.
    """

    INPUTS = {
        "cluster_launches": (
            f"{_LAUNCH_SCHEMA}, node_type_id string, driver_node_type_id string, autotermination_minutes int, "
            "spark_version string, instance_pool_id string, tag_costcenter string, cluster_profile string"
        )
    }
    SCHEMA = (
        "window_start timestamp_ntz, instance_pool_id string, n_launches bigint, n_violating bigint, "
        "violating_share double, window_month date"
    )
    KEYS = ("window_start", "instance_pool_id")
    PARTITION_COLUMN = "window_month"

    rules: Sequence[Rule] = COST_POLICY
    window_length: str = "24 hours"
    window_slide: str = "6 hours"

    def writers(self, launches: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer for the cluster launch stream."""
        window_counts = (
            launches.withColumn("violates", violates_any_rule(self.rules))
            .groupBy(
                F.window("launched_at", self.window_length, self.window_slide),
                "instance_pool_id",
            )
            .agg(
                F.count("*").alias("n_launches"),
                F.count_if("violates").alias("n_violating"),
            )
        )
        derived_columns = {
            "window_start": F.col("window.start"),
            "violating_share": F.col("n_violating") / F.col("n_launches"),
            "window_month": start_of_month(date_of("window.start")),
        }
        return [
            self._upserting(window_counts.withColumns(derived_columns).drop("window"))
        ]

    def read(self) -> DataFrame:
        """Read the windowed violation metrics as of the latest batch."""
        return super().read().drop(self.PARTITION_COLUMN)


@dataclass(frozen=True)
class UnusedClusters(BufferedAppendJob):
    """Flags clusters on which no job run starts within the `grace` period after launch.

    Each stream arrives in event-time order, but either may be far ahead of the other. A launch is buffered until
    the job run stream passes its grace period, and a run until the launch stream passes its start time.
    """

    INPUTS = {
        "cluster_launches": _LAUNCH_SCHEMA,
        "job_runs": "cluster_id bigint, started_at timestamp_ntz",
    }
    ITEM_SCHEMA = f"{_LAUNCH_SCHEMA}, started_at timestamp_ntz"

    grace: timedelta = timedelta(minutes=15)

    def writers(
        self, launches: DataFrame, job_runs: DataFrame
    ) -> list[DataStreamWriter]:
        """Build the stream writer for the cluster launch and job run streams."""
        return [
            self._settling(
                union_by_name(
                    [
                        launches.select(*_LAUNCH_COLUMNS),
                        job_runs.select("cluster_id", "started_at"),
                    ]
                )
            )
        ]

    def settle(self, items: DataFrame, ended: bool) -> DataFrame:
        """Evict launches with a job run within the grace period, and runs that no future launch can match."""
        launched_at = F.col("launched_at")
        started_at = F.col("started_at")
        deadline = launched_at + F.lit(self.grace)
        max_launched_at, max_started_at = (
            items.agg(F.max(column)).scalar() for column in (launched_at, started_at)
        )
        launches = items.filter(launched_at.isNotNull()).select(*_LAUNCH_COLUMNS)
        job_runs = items.select("cluster_id", started_at).dropna()

        used_clusters = null_safe_join(job_runs, launches, ["cluster_id"]).filter(
            started_at.between(launched_at, deadline)
        )
        unmatched_launches = launches.join(
            used_clusters.select("cluster_id").distinct(), "cluster_id", "left_anti"
        )
        is_expired = (
            F.lit(True) if ended else (deadline < max_started_at).eqNullSafe(True)
        )
        pending_runs = job_runs.filter(
            started_at >= F.coalesce(max_launched_at, started_at)
        )
        return union_by_name(
            [
                unmatched_launches.withColumn("is_final", is_expired),
                pending_runs.withColumn("is_final", F.lit(False)),
            ]
        )

    def publish(self, items: DataFrame) -> DataFrame:
        """Return the launch details of flagged clusters."""
        return items.select(*_LAUNCH_COLUMNS)
