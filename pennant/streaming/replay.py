"""Backfill streaming jobs by replaying stored tables in their original arrival order.

Each table is staged once, partitioned by batch, and the partitions are moved to the input directory one at a time.
The job stops after each batch and resumes from its checkpoint for the next, as it does in scheduled runs.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pennant.session import preferring, run_concurrently
from pennant.sources.delivery import write_landing_files, prepare_landing
from pennant.sources.folders import join_path, exists, move_folder
from pennant.sources.landing import delivery_folder
from pennant.sources.workspace import new_work_dir
from pennant.streaming.job import TableJob
from pennant.streaming.landing import LandingIngest
from pennant.streaming.runner import run_available

N_BATCHES = 3


class Feed(NamedTuple):
    """A table to replay, with an integer expression that defines the arrival order of its rows."""

    rows: DataFrame
    arrival: Column

    def in_deliveries(self, n_batches: int) -> DataFrame:
        """Add a `delivery` number that splits rows into roughly equal batches by arrival. Ties share a batch."""
        arrival = F.zeroifnull(self.arrival)
        quantiles = F.percentile_approx(
            arrival, [(i + 1) / n_batches for i in range(n_batches)], 100
        )
        bounds = self.rows.agg(quantiles).first()[0] or []
        return self.rows.withColumn(
            "delivery",
            sum(((arrival > bound).cast("int") for bound in bounds[:-1]), F.lit(0)),
        )


def replay(job: TableJob, *feeds: Feed, n_batches: int = N_BATCHES) -> None:
    """Replay feeds through a job, one feed per job input."""
    spark = job.spark
    staging_tasks = [
        partial(_stage_batches, feed, ddl, n_batches)
        for feed, ddl in zip(feeds, job.INPUTS.values(), strict=True)
    ]
    routes = {
        staging_dir: new_work_dir(spark, "inbox")
        for staging_dir in run_concurrently(spark, staging_tasks)
    }
    writers = job.watching(*routes.values())
    spark_conf = {
        # AQE never coalesces state partitions, so start with one per core.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Skip no-data micro-batches: the next batch follows immediately and can evict expired state instead.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    for batch_number in range(n_batches):
        _deliver_batch(spark, routes, batch_number)
        with preferring(spark, spark_conf):
            run_available(writers)


def replay_files(job: LandingIngest, lines: Feed, n_batches: int = N_BATCHES) -> None:
    """Replay archived lines through the landing job as CSV files under a new landing root."""
    spark = job.spark
    staging_dir = new_work_dir(spark, "outbox")
    landing_root = new_work_dir(spark, "landing")
    write_landing_files(
        lines.in_deliveries(n_batches), staging_dir, job.datasets, group_by=["delivery"]
    )
    prepare_landing(spark, landing_root, job.datasets)
    routes = {
        delivery_folder(staging_dir, dataset): delivery_folder(landing_root, dataset)
        for dataset in job.datasets
    }
    writers = job.watching(landing_root)
    for batch_number in range(n_batches):
        _deliver_batch(spark, routes, batch_number)
        run_available(writers)


def _stage_batches(feed: Feed, ddl: str, n_batches: int) -> str:
    """Write the job's input columns to a new staging directory, partitioned by batch, and return its path."""
    staging_dir = new_work_dir(feed.rows.sparkSession, "outbox")
    batched_df = feed.in_deliveries(n_batches).select(
        "delivery", *StructType.fromDDL(ddl).names
    )
    batched_df.write.partitionBy("delivery").parquet(staging_dir)
    return staging_dir


def _deliver_batch(spark: SparkSession, routes: dict[str, str], number: int) -> None:
    partition_dir = f"delivery={number}"
    for staging_dir, input_dir in routes.items():
        if exists(spark, join_path(staging_dir, partition_dir)):
            move_folder(
                spark,
                join_path(staging_dir, partition_dir),
                join_path(input_dir, partition_dir),
            )
