"""Cluster cost attribution, idle time and pool utilization.

A cluster's lifetime runs from launch to termination, or to `as_of` if it is still running then.
Durations are kept as intervals with microsecond precision until they are reported.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.costs.categories import COMPUTE
from pennant.costs.lines import aggregate_daily_app_spend
from pennant.functions.dates import (
    clamp_to_zero,
    date_of,
    start_of_day,
    moment,
    seconds,
)
from pennant.operators.joins import null_safe_join, union_by_name
from pennant.operators.running import with_running_aggregates


def attribute_cluster_costs(
    launches: DataFrame, billing: DataFrame, as_of: datetime
) -> DataFrame:
    """Allocate each app's daily compute spend to its clusters in proportion to node time, summed per cluster."""
    join_keys = ["tag_app", "usage_date"]
    daily_usage = _explode_cluster_days(launches, as_of).select(
        "cluster_id",
        *join_keys,
        (F.col("nodes") * seconds(F.col("held_until") - F.col("held_from"))).alias(
            "node_seconds"
        ),
    )
    daily_spend = aggregate_daily_app_spend(
        billing.filter(COMPUTE.matches())
    ).withColumnRenamed("app", "tag_app")
    rates = (
        daily_usage.groupBy(*join_keys)
        .agg(F.sum("node_seconds").alias("all_node_seconds"))
        .join(daily_spend, join_keys)
        .select(
            *join_keys,
            (F.col("amount").cast("double") / F.col("all_node_seconds")).alias("rate"),
        )
    )
    return (
        null_safe_join(daily_usage, rates, join_keys, "left")
        .groupBy("cluster_id", "tag_app")
        .agg(
            F.zeroifnull(F.sum("node_seconds")).alias("node_seconds"),
            F.zeroifnull(F.sum(F.col("node_seconds") * F.col("rate"))).alias("cost"),
        )
    )


def compute_idle_time(
    launches: DataFrame,
    attempts: DataFrame,
    as_of: datetime,
    idle_timeout: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Compute each cluster's busy and idle time, and the idle time that auto-termination would have saved."""
    lifetimes = launches.select(
        "cluster_id", "launched_at", end_of_life(as_of).alias("end_of_life")
    )
    busy_intervals = attempts.join(lifetimes, "cluster_id").select(
        "cluster_id",
        "attempt_id",
        "launched_at",
        F.greatest("started_at", "launched_at").alias("start"),
        F.least("ended_at", "end_of_life").alias("end"),
    )
    # A zero-length sentinel attempt at the end time closes the final idle gap, even for an unused cluster.
    sentinels = lifetimes.selectExpr(
        "cluster_id", "launched_at", "end_of_life AS start", "end_of_life AS `end`"
    )
    timeline = with_running_aggregates(
        union_by_name(
            [busy_intervals.filter(F.col("start") < F.col("end")), sentinels]
        ),
        ["cluster_id"],
        ["start", "attempt_id"],
        sized_by=attempts.filter(F.isnotnull("cluster_id")),
        maxima={"busy_until": "end"},
    )

    idle_start = F.coalesce("busy_until", "launched_at")
    idle_gap = clamp_to_zero(F.col("start") - idle_start)
    total_busy = F.sum(clamp_to_zero(F.col("end") - F.greatest("start", idle_start)))
    total_idle = F.sum(idle_gap)
    return timeline.groupBy("cluster_id").agg(
        seconds(total_busy + total_idle).alias("life_seconds"),
        seconds(total_busy).alias("busy_seconds"),
        seconds(total_idle).alias("idle_seconds"),
        seconds(F.sum(clamp_to_zero(idle_gap - F.lit(idle_timeout)))).alias(
            "avoidable_seconds"
        ),
    )


def idle_cost(costs: DataFrame, idle_times: DataFrame) -> DataFrame:
    """Compute each app's total cluster cost, idle cost, and the cost that auto-termination would save.

    Args:
        costs: Output of `attribute_cluster_costs`. A cluster's cost is spread evenly over its lifetime.
        idle_times: Output of `compute_idle_time`.
    """
    return (
        costs.join(idle_times, "cluster_id")
        .groupBy("tag_app")
        .agg(
            F.count("*").alias("n_clusters"),
            F.expr("count_if(life_seconds > 0 AND busy_seconds = 0) AS n_never_used"),
            F.sum("cost").alias("cost"),
            F.expr(
                "zeroifnull(sum(try_divide(cost * idle_seconds, life_seconds))) AS idle_cost"
            ),
            F.expr(
                "zeroifnull(sum(try_divide(cost * avoidable_seconds, life_seconds))) AS avoidable_cost"
            ),
        )
    )


def compute_pool_peaks(
    launches: DataFrame, as_of: datetime, capacity: int = 10
) -> DataFrame:
    """Compute peak concurrent nodes, when the peak was first reached, and time over capacity per pool and day."""
    group_keys = ["instance_pool_id", "usage_date"]
    day_end = start_of_day(F.date_add("usage_date", 1))
    node_events = F.array(
        F.struct(F.col("held_from").alias("at"), F.col("nodes").alias("change")),
        F.struct(F.col("held_until").alias("at"), (-F.col("nodes")).alias("change")),
    )
    cluster_days = _explode_cluster_days(
        launches.filter(F.isnotnull("instance_pool_id")), as_of
    )
    # Net out changes at the same timestamp so that back-to-back clusters do not count as overlapping.
    deltas = (
        cluster_days.select(*group_keys, F.inline(node_events))
        .filter(F.col("at") < day_end)
        .groupBy(*group_keys, "at")
        .agg(F.sum("change").alias("change"))
    )
    usage = with_running_aggregates(
        deltas, group_keys, ["at"], sized_by=cluster_days, sums={"before": "change"}
    )

    # Exceeding capacity adds the time left in the day, and returning within capacity subtracts the time then left.
    before = F.col("before")
    after = F.col("before") + F.col("change")
    crossing_sign = (after > capacity).cast("int") - (before > capacity).cast("int")
    return usage.groupBy(*group_keys).agg(
        F.max(after).alias("peak_nodes"),
        F.min(F.struct(-after, "at"))["at"].alias("peak_at"),
        seconds(F.sum((day_end - F.col("at")) * crossing_sign)).alias("seconds_over"),
    )


def node_count() -> Column:
    """Return a cluster's node count: its workers, if any, plus the driver."""
    return F.greatest(F.col("num_workers").cast("long"), F.lit(0)) + 1


def end_of_life(as_of: datetime) -> Column:
    """Return a cluster's end time, capped at `as_of` but never earlier than its launch."""
    return F.greatest("launched_at", F.least("terminated_at", moment(as_of)))


def _explode_cluster_days(launches: DataFrame, as_of: datetime) -> DataFrame:
    """Explode to one row per cluster and `usage_date`, with the `nodes` in use from `held_from` to `held_until`.

    A cluster with a zero-length lifetime keeps one row, with a null date and null interval bounds.
    """
    end_time = end_of_life(as_of)
    last_date = date_of(end_time - F.lit(timedelta(microseconds=1)))
    epoch_days = F.sequence(F.unix_date(date_of("launched_at")), F.unix_date(last_date))
    cluster_days = launches.withColumn(
        "day", F.explode_outer(F.when(end_time > F.col("launched_at"), epoch_days))
    )
    usage_date = F.date_from_unix_date("day")
    return cluster_days.withColumns(
        {
            "usage_date": usage_date,
            "nodes": node_count(),
            "held_from": F.when(
                usage_date.isNotNull(),
                F.greatest("launched_at", start_of_day(usage_date)),
            ),
            "held_until": F.when(
                usage_date.isNotNull(),
                F.least(end_time, start_of_day(F.date_add(usage_date, 1))),
            ),
        }
    )
