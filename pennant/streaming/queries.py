"""Named queries for the streaming jobs.

Each query replays source tables through its job in several batches, restarting the job between
batches, and returns the job's stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.functions.dates import time_bucket
from pennant.plans.incremental import merge_daily_batches
from pennant.quality.gate import drop_null_keys
from pennant.sources.datasets import BATTING
from pennant.sources.folders import join_path
from pennant.sources.tables import read_table, store
from pennant.sources.workspace import new_work_dir
from pennant.streaming.access import AccessSessions
from pennant.streaming.baseball import NewestCorrections, TeamEfficiency
from pennant.streaming.billing import BudgetAlerts, DailySpend
from pennant.streaming.clusters import PolicyViolations, UnusedClusters
from pennant.streaming.landing import LandingIngest
from pennant.streaming.replay import N_BATCHES, Feed, replay, replay_files
from pennant.streaming.runs import FailureAlerts


def _build_timed_feed(
    spark: SparkSession, data_dir: str, table_name: str, arrival_col: str
) -> Feed:
    return Feed(read_table(spark, data_dir, table_name), time_bucket(arrival_col))


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Ingest CSV files into the curated tables as they arrive, and return data quality counts per file."""
    job = LandingIngest(spark, new_work_dir(spark, "curated"))
    replay_files(
        job, _build_timed_feed(spark, data_dir, "landing_lines", "landed_at"), n_batches
    )
    return job.read()


def curated_daily_cycle(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Run the daily load, streaming ingestion and daily correction merges in order on one curated batting table."""
    job = LandingIngest(spark, new_work_dir(spark, "curated"), [BATTING])
    table_path = join_path(job.folder, BATTING.table_name)
    store(
        drop_null_keys(read_table(spark, data_dir, "batting")),
        table_path,
        BATTING.partition_by,
    )
    replay_files(
        job, _build_timed_feed(spark, data_dir, "landing_lines", "landed_at"), n_batches
    )
    return merge_daily_batches(
        read_table(spark, data_dir, "batting_changes"),
        table_path,
        join_path(job.folder, "rejected_changes"),
    )


def stream_batting_upsert(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Upsert the latest batting corrections from a stream with late and duplicate changes."""
    job = NewestCorrections(spark, new_work_dir(spark, "corrections"))
    changes = Feed(
        read_table(spark, data_dir, "batting_changes"), F.unix_date("batch_date")
    )
    replay(job, changes, n_batches=n_batches)
    return job.read()


def stream_team_efficiency(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Update team efficiency as batting and salary records arrive in year order on independent streams."""
    job = TeamEfficiency(spark, new_work_dir(spark, "team_efficiency"))
    batting, salaries = (
        Feed(read_table(spark, data_dir, name), F.col("yearid"))
        for name in ("batting", "salaries")
    )
    replay(job, batting, salaries, n_batches=n_batches)
    return job.read()


def stream_budget_alerts(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Emit one alert per app and month when incoming billing lines push spend above 80% of the budget."""
    job = BudgetAlerts(spark, new_work_dir(spark, "budget_alerts"))
    replay(
        job,
        _build_timed_feed(spark, data_dir, "billing_lines", "exported_at"),
        n_batches=n_batches,
    )
    job.finish()
    return job.read()


def stream_daily_spend(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Maintain daily spend per service, excluding billing lines that arrive more than 35 days late."""
    job = DailySpend(spark, new_work_dir(spark, "daily_spend"))
    replay(
        job,
        _build_timed_feed(spark, data_dir, "billing_lines", "exported_at"),
        n_batches=n_batches,
    )
    return job.read()


def stream_policy_violations(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Track the fraction of launches that violate the cost policy, per pool, over a one-day sliding window."""
    job = PolicyViolations(spark, new_work_dir(spark, "policy_violations"))
    replay(
        job,
        _build_timed_feed(spark, data_dir, "cluster_launches", "launched_at"),
        n_batches=n_batches,
    )
    return job.read()


def stream_unused_clusters(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Match launches with job attempts to flag clusters that are still unused 15 minutes after launch."""
    job = UnusedClusters(spark, new_work_dir(spark, "unused_clusters"))
    launches = _build_timed_feed(spark, data_dir, "cluster_launches", "launched_at")
    replay(
        job,
        launches,
        _build_timed_feed(spark, data_dir, "job_runs", "started_at"),
        n_batches=n_batches,
    )
    job.finish()
    return job.read()


def stream_access_sessions(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Sessionize the access log by principal, reporting denied requests and bytes transferred."""
    job = AccessSessions(spark, new_work_dir(spark, "access_sessions"))
    replay(
        job,
        _build_timed_feed(spark, data_dir, "access_log", "logged_at"),
        n_batches=n_batches,
    )
    job.finish()
    return job.read()


def stream_failure_alerts(
    spark: SparkSession, data_dir: str, n_batches: int = N_BATCHES
) -> DataFrame:
    """Emit one alert per job run as soon as it has failed and exhausted its two retries."""
    job = FailureAlerts(spark, new_work_dir(spark, "failure_alerts"))
    replay(
        job,
        _build_timed_feed(spark, data_dir, "job_runs", "ended_at"),
        n_batches=n_batches,
    )
    return job.read()
