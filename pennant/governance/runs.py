"""Audit job runs against their schedule, timeout and retry settings."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.dates import clamp_to_zero, date_of, start_of_day, seconds
from pennant.operators.running import find_large_groups, with_running_aggregates

FAILED_OUTCOMES = ("failed", "timeout")


@dataclass(frozen=True)
class JobSettings:
    """Schedule, per-attempt timeout and retry policy for a daily job."""

    zone: str = "America/New_York"
    starts_after_midnight: timedelta = timedelta(hours=6)
    start_tolerance: timedelta = timedelta(minutes=10)
    time_limit: timedelta = timedelta(minutes=30)
    max_retries: int = 2
    retry_wait: timedelta = timedelta(minutes=1)


DAILY_JOB = JobSettings()


def audit_runs(attempts: DataFrame, settings: JobSettings = DAILY_JOB) -> DataFrame:
    """Return one row per run, flagging excessive or premature retries, exceeded time limits and overlaps."""
    run_keys = ["job_name", "run_id"]
    start = F.col("started_at")
    end = F.col("ended_at")
    attempts = attempts.select(
        *run_keys,
        "attempt_id",
        start,
        F.coalesce(end, start).alias("ended_at"),
        "outcome"
    )
    # A large run implies a large job, so a single count per job detects skew for both windows.
    large_jobs = find_large_groups(attempts, ["job_name"])

    # If an attempt starts too soon after any earlier attempt, then some attempt starts too soon after
    # its immediate predecessor. The running maximum end time therefore flags the same runs as lag().
    windowed = with_running_aggregates(
        attempts,
        run_keys,
        [start, "attempt_id"],
        sized_by=large_jobs,
        maxima={"earlier_end": end},
    )
    runs = windowed.groupBy(*run_keys).agg(
        F.count("*").alias("n_attempts"),
        F.min(start).alias("started_at"),
        F.max(end).alias("ended_at"),
        F.max_by("outcome", F.struct(start, "attempt_id")).alias("outcome"),
        (F.count("*") > 1 + settings.max_retries).alias("too_many_retries"),
        (
            F.count_if(start - F.col("earlier_end") < F.lit(settings.retry_wait)) > 0
        ).alias("retried_too_soon"),
        F.bool_or(end - start > F.lit(settings.time_limit)).alias("over_time"),
    )
    runs = with_running_aggregates(
        runs,
        ["job_name"],
        [start, "run_id"],
        sized_by=large_jobs,
        maxima={"earlier_end": end},
    )
    return runs.withColumn(
        "overlapped", (F.col("earlier_end") > start).eqNullSafe(True)
    ).drop("earlier_end")


def reliability(attempts: DataFrame, settings: JobSettings = DAILY_JOB) -> DataFrame:
    """Summarize each job's first-try successes, successes after retry, unsuccessful runs and time lost to failures.

    `time_limit_share` is the longest successful attempt as a fraction of the limit. Values near 1 signal timeout risk.
    """
    duration = clamp_to_zero(F.expr("ended_at - started_at"))
    succeeded = F.expr("outcome <=> 'success'")
    runs = attempts.groupBy("job_name", "run_id").agg(
        F.min_by(succeeded, F.struct("started_at", "attempt_id")).alias("at_once"),
        F.bool_or(succeeded).alias("at_all"),
        F.sum(F.when(F.col("outcome").isin(*FAILED_OUTCOMES), duration)).alias("lost"),
        F.max(F.when(succeeded, duration)).alias("longest"),
    )
    return runs.groupBy("job_name").agg(
        F.count("*").alias("n_runs"),
        F.expr("count_if(at_once) AS first_try_runs"),
        F.expr("count_if(at_all AND NOT at_once) AS rescued_runs"),
        F.expr("count_if(NOT at_all) AS unsuccessful_runs"),
        F.expr("count_if(at_all) / count(*) AS success_share"),
        F.zeroifnull(seconds(F.sum("lost"))).alias("lost_seconds"),
        (seconds(F.max("longest")) / settings.time_limit.total_seconds()).alias(
            "time_limit_share"
        ),
    )


def find_missed_schedules(
    attempts: DataFrame, settings: JobSettings = DAILY_JOB
) -> DataFrame:
    """Return the local dates with no on-time start, between each job's first and last scheduled run."""
    local_start = F.convert_timezone(F.lit("UTC"), F.lit(settings.zone), "started_at")
    delay = (
        local_start
        - start_of_day(date_of(local_start))
        - F.lit(settings.starts_after_midnight)
    )
    is_on_time = (delay >= F.lit(timedelta(0))) & (
        delay < F.lit(settings.start_tolerance)
    )
    daily_starts = (
        attempts.filter(
            (F.col("started_by") == "schedule") & (F.col("attempt_no") == 1)
        )
        .groupBy("job_name", date_of(local_start).alias("start_date"))
        .agg(
            F.min("started_at").alias("first_started_at"),
            F.bool_or(is_on_time).alias("on_time"),
        )
    )

    # Fill date gaps by expanding each start date into one row per day until the next start.
    next_date = F.lead("start_date").over(
        Window.partitionBy("job_name").orderBy("start_date")
    )
    has_start = F.col("days_later") == 0
    return (
        daily_starts.withColumn(
            "days_to_next", F.coalesce(F.datediff(next_date, "start_date"), F.lit(1))
        )
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.col("days_to_next") - 1))
        )
        .filter(~(has_start & F.col("on_time")))
        .select(
            "job_name",
            F.date_add("start_date", "days_later").alias("local_date"),
            F.when(has_start, "off_time").otherwise("missed").alias("status"),
            F.when(has_start, F.col("first_started_at")).alias("first_started_at"),
        )
    )
