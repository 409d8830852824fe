"""Test that streaming results are independent of batch boundaries and that batch retries are idempotent."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pennant.catalog import load_expected_sql, discover_queries
from pennant.sources.tables import read_table
from pennant.streaming import queries, replay
from pennant.streaming.access import AccessSessions
from pennant.streaming.baseball import NewestCorrections
from pennant.streaming.billing import BudgetAlerts, DailySpend
from pennant.streaming.clusters import UnusedClusters
from pennant.streaming.job import TableJob
from pennant.streaming.runner import run_available, run_at_interval
from pennant.streaming.runs import FailureAlerts
from tests.helpers import assert_matches_sql, list_data_files, rows_of, table

STREAM_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ == queries.__name__
}


def deliver_and_run(job: TableJob, *batches: DataFrame) -> None:
    """Append one batch to each of the job's input directories, then process all available data."""
    input_dirs = [f"{job.folder}/inbox/{name}" for name in job.INPUTS]
    for batch_df, input_dir in zip(batches, input_dirs, strict=True):
        batch_df.coalesce(1).write.parquet(input_dir, mode="append")
    run_available(job.watching(*input_dirs))


@pytest.fixture
def crashes(monkeypatch) -> set:
    """Fail each query once between writing and committing its second batch, then restart it."""
    crashed_batch_fns = set()
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, batch_fn):
        def write_then_crash(batch_df, batch_id):
            batch_fn(batch_df, batch_id)
            if batch_id == 1 and batch_fn not in crashed_batch_fns:
                crashed_batch_fns.add(batch_fn)
                raise InterruptedError("made-up crash")

        return original_foreach_batch(writer, write_then_crash)

    def run_with_restart(writers):
        for writer in writers:
            try:
                run_available([writer])
            except StreamingQueryException as error:
                assert "made-up crash" in str(error)
                run_available([writer])

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(replay, "run_available", run_with_restart)
    return crashed_batch_fns


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_rebatching_and_restart_cause_no_data_loss_or_duplicates(
    spark, odd_dir, crashes, name
):
    query = STREAM_QUERIES[name]
    assert_matches_sql(
        query(spark, odd_dir, n_batches=2), load_expected_sql(query), odd_dir
    )
    assert crashes


def test_late_billing_lines_are_quarantined(spark, odd_dir, tmp_path):
    job = DailySpend(spark, str(tmp_path))
    deliver_and_run(job, read_table(spark, odd_dir, "billing_lines"))
    sql = "FROM billing_lines WHERE exported_at::DATE - usage_date > 35"
    assert assert_matches_sql(job.late_lines(), sql, odd_dir) > 0


def test_daily_spend_uses_one_query_and_rewrites_only_affected_partitions(
    spark, sample_dir, tmp_path
):
    job = DailySpend(spark, str(tmp_path))
    lines_df = read_table(spark, sample_dir, "billing_lines")
    lines_df = lines_df.filter("usage_date >= '2025-04-01'")
    in_second_batch = "usage_date >= '2025-06-01' AND hash(amount) % 2 = 0"
    deliver_and_run(job, lines_df.filter(f"NOT ({in_second_batch})"))
    files_before = list_data_files(job.table_path)
    deliver_and_run(job, lines_df.filter(in_second_batch))

    assert len(job.watching(str(tmp_path / "inbox"))) == 1
    assert {
        path.parent.name for path in files_before ^ list_data_files(job.table_path)
    } == {"usage_month=2025-06-01"}
    assert (
        job.read().selectExpr("sum(n_lines + late_lines)").first()[0]
        == lines_df.count()
    )


def test_rejected_changes_are_quarantined(spark, odd_dir, tmp_path):
    job = NewestCorrections(spark, str(tmp_path))
    deliver_and_run(job, read_table(spark, odd_dir, "batting_changes"))
    sql = "FROM batting_changes WHERE playerid IS NULL OR yearid IS NULL OR teamid IS NULL"
    assert assert_matches_sql(job.rejected(), sql, odd_dir) > 0


def test_export_split_across_batches_is_evaluated_only_when_complete(spark, tmp_path):
    job = BudgetAlerts(spark, str(tmp_path))

    def run_and_get_alerts(*exports: tuple[int, str]) -> list[tuple]:
        rows = [
            ("web", "2025-01-01", datetime(2025, 1, day), amount)
            for day, amount in exports
        ]
        ddl = "app string, usage_date date, exported_at timestamp_ntz, amount decimal(18,2)"
        deliver_and_run(job, table(spark, ddl, rows))
        return rows_of(job.read())

    expected_alert = ("web", date(2025, 1, 1), datetime(2025, 1, 3), 401)
    assert run_and_get_alerts((2, "450")) == []
    assert run_and_get_alerts((2, "-50"), (3, "1"), (4, "-300")) == [expected_alert]
    assert run_and_get_alerts((5, "900"), (6, "1")) == [expected_alert]

    job.finish()
    with pytest.raises(StreamingQueryException, match="is finished"):
        run_and_get_alerts((7, "1"))


def test_late_request_merges_sessions_and_duplicate_is_counted_once(spark, tmp_path):
    job = AccessSessions(spark, str(tmp_path))

    def run_and_get_sessions(*requests: tuple[int, str, str]) -> list[tuple]:
        ddl = "request_id long, requested_at timestamp_ntz, logged_at timestamp_ntz, principal string"
        log_df = table(
            spark,
            f"{ddl}, http_status int, bytes_moved long",
            [(*row, "ann", 403, 5) for row in requests],
        )
        deliver_and_run(job, log_df)
        return rows_of(job.read())

    duplicate_request = (2, "2025-01-01 11:00", "2025-01-01 11:05")
    assert (
        run_and_get_sessions(
            (1, "2025-01-01 10:00", "2025-01-01 10:05"), duplicate_request
        )
        == []
    )
    closed_sessions = run_and_get_sessions(
        duplicate_request,
        (3, "2025-01-01 10:30", "2025-01-04 10:30"),
        (4, "2025-01-09", "2025-01-09"),
    )
    assert closed_sessions == [
        ("ann", datetime(2025, 1, 1, 10), datetime(2025, 1, 1, 11), 3, 3, 15)
    ]


@pytest.mark.parametrize("ahead", ["launches", "attempts"])
def test_unused_clusters_are_independent_of_stream_arrival_order(
    spark, tmp_path, ahead
):
    launches_df = table(
        spark,
        "cluster_id long, launched_at timestamp_ntz, cluster_type string, num_workers int, tag_app string",
        [(month, datetime(2025, month, 1), "job", 1, "web") for month in (1, 2, 6)],
    )
    attempt_rows = [
        (1, "2025-01-01 00:15:00"),
        (2, "2025-02-01 00:15:01"),
        (6, "2025-06-01"),
    ]
    attempts_df = table(
        spark, "cluster_id long, started_at timestamp_ntz", attempt_rows
    )
    batch_pairs = [
        (launches_df, attempts_df.limit(0)),
        (launches_df.limit(0), attempts_df),
    ]

    job = UnusedClusters(spark, str(tmp_path))
    for batch_pair in batch_pairs if ahead == "launches" else reversed(batch_pairs):
        deliver_and_run(job, *batch_pair)
    assert rows_of(job.read().select("cluster_id")) == [(2,)]


def test_backlog_is_processed_in_batches_without_rewriting_other_months(
    spark, tmp_path
):
    job = BudgetAlerts(spark, str(tmp_path), whole_exports=True, max_batch_bytes=1)
    january_df, february_df, march_df = (
        table(
            spark,
            job.INPUTS["billing_lines"],
            [("web", date(2025, month, 1), "500", datetime(2025, month, 2))],
        )
        for month in (1, 2, 3)
    )
    deliver_and_run(job, january_df)
    files_before = list_data_files(tmp_path / "balances")
    february_df.write.parquet(f"{job.folder}/inbox/billing_lines", mode="append")
    deliver_and_run(job, march_df)
    assert set() < files_before < list_data_files(tmp_path / "balances")
    alerts_df = spark.read.parquet(job.table_path).selectExpr(
        "batch", "month(usage_month)"
    )
    assert rows_of(alerts_df) == [(0, 1), (1, 2), (2, 3)]


def test_run_alerts_once_on_third_failure_across_batches(spark, tmp_path):
    job = FailureAlerts(spark, str(tmp_path))

    def run_and_get_alerts(*attempts: tuple[int, int, str]) -> list[tuple]:
        rows = [
            ("load", run, 10 * day + run, datetime(2025, 1, day), outcome, None)
            for run, day, outcome in attempts
        ]
        deliver_and_run(job, table(spark, job.INPUTS["job_runs"], rows))
        return rows_of(
            job.read().selectExpr("run_id", "day(alerted_at)", "day(last_success_at)")
        )

    failures = [(run, day, "failed") for run in (1, 2) for day in (2, 3)]
    assert run_and_get_alerts((1, 1, "success"), *failures, (3, 4, "success")) == []
    assert run_and_get_alerts((1, 4, "failed"), (2, 4, "timeout")) == [(2, 4, 1)]
    assert run_and_get_alerts((2, 5, "failed"), (2, 6, "success")) == [(2, 4, 1)]


def test_run_at_interval_raises_first_failure_and_stops_other_queries(spark):
    def fail_batch(_batch_df, _batch_id):
        raise InterruptedError("made-up crash")

    rate_df = spark.readStream.format("rate").load()
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_at_interval(
            [
                rate_df.writeStream.foreachBatch(fail_batch),
                rate_df.writeStream.format("noop"),
            ],
            "1 second",
        )
    assert not spark.streams.active
