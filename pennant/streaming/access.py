"""Sessionize the access log by principal, handling late data and at-least-once delivery."""

from dataclasses import dataclass
from datetime import timedelta
from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pennant.functions.dates import as_instant, time_bucket
from pennant.streaming.job import BufferedAppendJob


@dataclass(frozen=True)
class AccessSessions(BufferedAppendJob):
    """Groups each principal's requests into sessions separated by more than `gap` of inactivity.

    Requests logged more than `max_delay` after they were made are dropped. The log arrives in
    `logged_at` order, so a session is final once `logged_at` exceeds its end plus `gap` and `max_delay`.
    Progress is never tracked by `requested_at`, since a single skewed clock could close every session.

    Each item is either a single request or a partial session.
    """

    INPUTS = {
        "access_log": (
            "request_id bigint, requested_at timestamp_ntz, logged_at timestamp_ntz, principal string, "
            "bytes_moved bigint, http_status int"
        )
    }
    ITEM_SCHEMA = (
        "principal string, first_at timestamp_ntz, last_at timestamp_ntz, n_requests bigint, n_refused bigint, "
        "bytes_moved bigint, logged_at timestamp_ntz"
    )

    gap: timedelta = timedelta(minutes=30)
    max_delay: timedelta = timedelta(hours=72)

    def writers(self, access_log: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer for the access log, deduplicating requests within and across batches."""
        is_on_time = F.col("logged_at") - F.col("requested_at") <= F.lit(self.max_delay)
        requests = (
            access_log.filter(F.isnotnull("principal") & is_on_time)
            .select(
                "request_id",
                as_instant("logged_at").alias("delivered"),
                "principal",
                F.col("requested_at").alias("first_at"),
                F.col("requested_at").alias("last_at"),
                F.lit(1).alias("n_requests"),
                (F.col("http_status") == HTTPStatus.FORBIDDEN.value)
                .cast("int")
                .alias("n_refused"),
                F.zeroifnull("bytes_moved").alias("bytes_moved"),
                "logged_at",
            )
            .withWatermark("delivered", f"{self.max_delay.total_seconds()} seconds")
            .dropDuplicatesWithinWatermark(["request_id"])
        )
        return [self._settling(requests.drop("request_id", "delivered"))]

    def condense(self, items: DataFrame) -> DataFrame:
        """Pre-aggregate each principal's items by start time into buckets of `gap / 2`, which never span sessions.

        This leaves a few rows per principal per hour, regardless of request volume.
        """
        bucket = time_bucket("first_at", self.gap / 2).alias("slot")
        return (
            items.groupBy("principal", bucket)
            .agg(*_session_merge_aggregates())
            .drop("slot")
        )

    def settle(self, items: DataFrame, ended: bool) -> DataFrame:
        """Merge items within `gap` of each other into sessions. A late request can merge two sessions."""
        window = Window.partitionBy("principal").orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessions = (
            items.withColumn(
                "follows_pause", F.col("first_at") - previous_end > F.lit(self.gap)
            )
            .withColumn("session", F.count_if("follows_pause").over(window))
            .groupBy("principal", "session")
            .agg(*_session_merge_aggregates())
            .drop("session")
        )
        is_expired = (
            F.col("last_at") + F.lit(self.gap + self.max_delay)
            < items.agg(F.max("logged_at")).scalar()
        )
        return sessions.withColumn("is_final", F.lit(True) if ended else is_expired)

    def publish(self, items: DataFrame) -> DataFrame:
        """Return sessions with their request counts, denied request counts and bytes transferred."""
        return items.drop("logged_at")


def _session_merge_aggregates() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *[
            F.sum(name).alias(name)
            for name in ("n_requests", "n_refused", "bytes_moved")
        ],
        F.max("logged_at").alias("logged_at"),
    ]
