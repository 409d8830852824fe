"""Backtests of alternative settings on historical data: raw file lifecycle rules and pool idle timeouts."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.dates import date_of, to_epoch_micros, moment
from pennant.governance.access import get_reads_with_age
from pennant.governance.clusters import end_of_life, node_count
from pennant.governance.storage import TIERS, LifecycleRule
from pennant.operators.joins import union_by_name
from pennant.operators.running import with_running_aggregates


def backtest_lifecycle_rules(
    objects: DataFrame,
    log: DataFrame,
    rules: Sequence[LifecycleRule],
    start_date: date,
    end_date: date,
    infrequent_price_ratio: float = 0.6,
) -> DataFrame:
    """Compare lifecycle rules for one bucket by the share of storage cost saved and the reads affected.

    Bytes are pre-aggregated by creation date and reads by age, so additional rules add little overhead.
    """
    if len({rule.bucket for rule in rules}) != 1:
        raise ValueError("The rules to compare must all be for one bucket.")
    cohorts = rules[0].covered(objects).groupBy(date_of("created_at").alias("created"))
    cohorts = cohorts.agg(
        F.sum(F.col("size_bytes").cast("decimal(28,0)")).cast("double").alias("bytes")
    )
    reads = get_reads_with_age(
        log.filter(date_of("requested_at").between(start_date, end_date)),
        objects,
        rules[0],
    )

    def sum_byte_days(min_age: int) -> Column:
        start_age, end_age = (
            F.datediff(F.lit(day), "created") for day in (start_date, end_date)
        )
        return F.sum(
            F.col("bytes")
            * F.greatest(end_age + 1 - F.greatest(start_age, F.lit(min_age)), F.lit(0))
        )

    def evaluate_rule(rule: LifecycleRule) -> Column:
        transitioned = sum_byte_days(min(rule.infrequent_from, rule.expired_from))
        expired = sum_byte_days(rule.expired_from)
        savings = (
            1 - infrequent_price_ratio
        ) * transitioned + infrequent_price_ratio * expired
        reads_by_tier = {
            tier: F.sum(F.when(rule.tier(F.col("age")) == tier, F.col("count")))
            for tier in TIERS
        }
        return F.struct(
            F.lit(rule.infrequent_from).alias("move_days"),
            F.lit(rule.expired_from).alias("expire_days"),
            F.try_divide(savings, sum_byte_days(0)).alias("saving_share"),
            F.zeroifnull(reads_by_tier["infrequent"]).alias("infrequent_reads"),
            F.zeroifnull(reads_by_tier["expired"]).alias("failed_reads"),
        )

    aggregates = union_by_name([cohorts, reads.groupBy("age").count()])
    return aggregates.agg(F.array(*map(evaluate_rule, rules)).alias("outcomes")).select(
        F.inline("outcomes")
    )


def simulate_warm_reuse(
    launches: DataFrame,
    as_of: datetime,
    idle_timeout: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Simulate instance reuse, returning warm and cold node starts and total instance idle time per pool.

    Launches reuse the most recently released instances first (LIFO), so the number of live instances always
    equals peak usage over the preceding timeout window and instances need not be tracked individually. A launch
    starts the instances above that trailing peak, and a release terminates those above the next window's peak.
    """
    timeout_micros = idle_timeout // timedelta(microseconds=1)
    if timeout_micros <= 0:
        raise ValueError("The idle timeout must be positive.")
    pool_key = "instance_pool_id"
    end_time = end_of_life(as_of)
    clusters = launches.filter(
        F.isnotnull(pool_key) & (end_time > F.col("launched_at"))
    )
    node_events = [
        F.struct(
            (to_epoch_micros(moment(as_of)) - to_epoch_micros(event_time)).alias("ago"),
            (sign * node_count()).alias("change"),
        )
        for event_time, sign in ((F.col("launched_at"), 1), (end_time, -1))
    ]
    deltas = clusters.select(pool_key, F.inline(F.array(*node_events))).groupBy(
        pool_key, "ago"
    )
    deltas = deltas.agg(F.sum("change").alias("change"))
    usage = with_running_aggregates(
        deltas,
        [pool_key],
        [F.desc("ago")],
        sized_by=clusters,
        sums={"before": "change"},
    )
    peaks = _with_rolling_max(
        usage.withColumn("after", F.expr("before + change")), pool_key, timeout_micros
    )

    started_sql = "greatest(after - peak_before, 0)"
    terminated_sql = "greatest(before - peak_after, 0)"
    idle_sql = f"({started_sql} - change) * ago - {terminated_sql} * greatest(ago - {timeout_micros}, 0)"
    peaks = peaks.withColumn("ago", F.col("ago").cast("decimal(19,0)"))
    event_metrics = peaks.selectExpr(
        pool_key, f"{started_sql} AS started", f"{idle_sql} AS idle"
    )
    return (
        union_by_name(
            [event_metrics, clusters.select(pool_key, node_count().alias("taken"))]
        )
        .groupBy(pool_key)
        .agg(
            F.count("taken").alias("n_clusters"),
            (F.sum("taken") - F.sum("started")).alias("warm_nodes"),
            F.sum("started").alias("cold_nodes"),
            (F.sum("idle").cast("double") / 1e6).alias("idle_seconds"),
        )
    )


def _with_rolling_max(usage: DataFrame, pool_key: str, window_micros: int) -> DataFrame:
    """Add the peak usage within `window_micros` before (`peak_before`) and after (`peak_after`) each event.

    Time is split into blocks of the window's length, so each window is a suffix of one block plus a prefix of
    the next. Running maxima are then sufficient, and a partition holds at most three blocks of a pool.
    """
    replicated = usage.withColumn("side", F.explode(F.lit([-1, 0, 1])))
    replicated = replicated.withColumns(
        {
            "block": F.expr(f"ago div {window_micros} - side"),
            "offset": F.col("ago") % window_micros,
        }
    )
    block_window = Window.partitionBy(pool_key, "block")
    forward_window = block_window.orderBy(F.desc("offset"))
    backward_window = block_window.orderBy("offset")

    def max_in_block(column: str, side: int) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    peaks = {
        "peak_before": F.greatest(
            max_in_block("before", 0).over(forward_window),
            max_in_block("before", 1).over(backward_window),
        ),
        "peak_after": F.greatest(
            max_in_block("after", 0).over(backward_window),
            max_in_block("after", -1).over(forward_window),
        ),
    }
    return replicated.withColumns(peaks).filter("side = 0")
