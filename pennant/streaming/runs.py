"""Alerts for permanently failed job runs, computed from the stream of completed attempts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pennant.governance.runs import DAILY_JOB, FAILED_OUTCOMES
from pennant.operators.joins import broadcast_if_small, union_by_name
from pennant.operators.running import with_running_aggregates
from pennant.session import run_concurrently
from pennant.sources.folders import join_path
from pennant.sources.tables import overwrite, store
from pennant.sources.workspace import cached
from pennant.streaming.job import TableJob

_RUN_KEY = ["job_name", "run_id"]
_ATTEMPT_SCHEMA = "job_name string, run_id long, attempt_id long, ended_at timestamp_ntz, outcome string, error_text string"
_SUCCESS_SCHEMA = "job_name string, ended_at timestamp_ntz"
_ALERT_SCHEMA = f"{_ATTEMPT_SCHEMA.replace('ended_at', 'alerted_at')}, last_success_at timestamp_ntz"


@dataclass(frozen=True)
class FailureAlerts(TableJob):
    """Emits one alert per run, in the batch where the run exhausts its retries without succeeding.

    Attempts must arrive in `ended_at` order; ties within a run must arrive in the same batch or in ID order.
    State is append-only: each batch writes only what later batches need to two tables, one for
    each run's first few attempts and one for each job's latest successes.
    """

    INPUTS = {"job_runs": _ATTEMPT_SCHEMA}

    max_retries: int = DAILY_JOB.max_retries

    def writers(self, attempts: DataFrame) -> list[DataStreamWriter]:
        """Build the stream writer for a stream of attempts."""
        completed_attempts = attempts.filter(
            F.isnotnull("ended_at") & F.col("outcome").isin("success", *FAILED_OUTCOMES)
        )
        return [self._writer(completed_attempts, "table").foreachBatch(self._apply)]

    def read(self) -> DataFrame:
        """Read all alerts so far, each with the final failure's error and the job's last prior success time."""
        return self._stored(self.table_path, _ALERT_SCHEMA)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_batch_path(table_name: str) -> str:
            return join_path(self.folder, table_name, f"batch={batch_id}")

        def read_history(table_name: str, ddl: str) -> DataFrame:
            df = self._stored(
                join_path(self.folder, table_name), f"{ddl}, batch bigint"
            )
            return df.filter(F.col("batch") < batch_id).drop("batch")

        with cached(batch_df):
            successes = (
                batch_df.filter("outcome = 'success'")
                .select("job_name", "ended_at")
                .distinct()
            )
            # Keep two successes: a later failure may tie with the latest on `ended_at` and need the previous one.
            recency_rank = F.row_number().over(
                Window.partitionBy("job_name").orderBy(F.desc("ended_at"))
            )
            latest_successes = (
                successes.withColumn("recency", recency_rank)
                .filter("recency <= 2")
                .drop("recency")
            )
            write_tasks = [
                lambda: store(
                    self._first_attempts(batch_df), get_batch_path("attempts")
                ),
                lambda: overwrite(latest_successes, get_batch_path("successes")),
            ]
            first_attempts, _ = run_concurrently(self.spark, write_tasks)

            with cached(
                first_attempts.filter("outcome != 'success'")
                .select(*_RUN_KEY)
                .distinct()
            ) as failing_runs:
                all_attempts = union_by_name(
                    [read_history("attempts", _ATTEMPT_SCHEMA), first_attempts]
                )
                attempts, existing_alerts = _filter_by_runs(
                    failing_runs, all_attempts, read_history("table", _ALERT_SCHEMA)
                )
                new_alerts = self._last_failures(attempts).join(
                    existing_alerts, _RUN_KEY, "left_anti"
                )
                overwrite(
                    _with_last_success(
                        new_alerts,
                        union_by_name(
                            [read_history("successes", _SUCCESS_SCHEMA), successes]
                        ),
                    ),
                    get_batch_path("table"),
                )

    def _first_attempts(self, attempts: DataFrame) -> DataFrame:
        """Keep each run's first `max_retries + 1` attempts. Spark applies the limit per task before the shuffle."""
        attempt_rank = F.row_number().over(
            Window.partitionBy(*_RUN_KEY).orderBy("ended_at", "attempt_id")
        )
        return (
            attempts.withColumn("place", attempt_rank)
            .filter(F.col("place") <= self.max_retries + 1)
            .drop("place")
        )

    def _last_failures(self, attempts: DataFrame) -> DataFrame:
        runs = (
            self._first_attempts(attempts)
            .groupBy(*_RUN_KEY)
            .agg(
                F.expr("count_if(outcome != 'success') AS n_failures"),
                F.expr(
                    "max(struct(ended_at, attempt_id, outcome, error_text)) AS last"
                ),
            )
        )
        return runs.filter(F.col("n_failures") > self.max_retries).select(
            *_RUN_KEY, "last.*"
        )


def _filter_by_runs(runs: DataFrame, *dfs: DataFrame) -> list[DataFrame]:
    """Filter each DataFrame to the given runs. If IDs increase over time, the range filter lets scans skip old data."""
    n_runs, min_run_id, max_run_id = runs.agg(
        F.count("*"), F.min("run_id"), F.max("run_id")
    ).first()
    in_range = F.col("run_id").between(min_run_id, max_run_id)
    return [
        df.filter(in_range).join(
            broadcast_if_small(runs, n_runs), _RUN_KEY, "left_semi"
        )
        for df in dfs
    ]


def _with_last_success(alerts: DataFrame, successes: DataFrame) -> DataFrame:
    # As-of join. Successes have a null run ID, so they sort after alerts with the same timestamp.
    timeline = with_running_aggregates(
        union_by_name(
            [alerts, successes.withColumn("succeeded_at", F.col("ended_at"))]
        ),
        ["job_name"],
        ["ended_at", F.asc_nulls_last("run_id")],
        maxima={"last_success_at": "succeeded_at"},
    )
    return timeline.filter("run_id IS NOT NULL").selectExpr(
        *_RUN_KEY,
        "attempt_id",
        "ended_at AS alerted_at",
        "outcome",
        "error_text",
        "last_success_at",
    )
