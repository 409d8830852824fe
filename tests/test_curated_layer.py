"""Integration tests for jobs that share the curated layer, using synthetic input files."""

import re
from datetime import date
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from pennant.plans import gated, incremental, ingest, layers
from pennant.sources import partitioned
from pennant.sources.datasets import BASEBALL, BATTING, COLLEGE_PLAYING, SALARIES
from pennant.sources.folders import move_files
from pennant.sources.partitioned import append_idempotent
from pennant.sources.tables import TableFormatError, read_table, store
from pennant.streaming.landing import LandingIngest
from pennant.streaming.runner import run_available
from tests.helpers import (
    list_data_files,
    get_physical_plan,
    make_dataset_df,
    rows_of,
    table,
    write_lines,
)

COLUMNS = "playerid yearid stint teamid hr"


def write_landing_csv(root, dataset, filename: str, *lines: str) -> None:
    write_lines(
        root / f"{dataset.name}.csv" / filename, ",".join(dataset.headers), *lines
    )


def make_changes(spark, day: int, *rows: tuple):
    """Build a batch of batting changes, using each row's `hr` value as its `change_id`."""
    metadata_columns = {
        "change_id": F.col("hr").cast("long"),
        "batch_date": F.lit(date(2025, 6, day)),
    }
    return make_dataset_df(spark, BATTING, COLUMNS, rows).withColumns(metadata_columns)


def test_batch_load_stream_and_merge_share_table_layout(spark, tmp_path):
    curated = str(tmp_path / "curated")
    for root, player in ((tmp_path / "daily", "p1"), (tmp_path / "stream", "p2")):
        write_landing_csv(
            root, BATTING, "a.csv", f"{player},2001,1,AAA", f"{player},2002,1,AAA"
        )
        write_landing_csv(root, COLLEGE_PLAYING, "a.csv", f"{player},s1,1999")
    ingest.load_datasets(
        spark, str(tmp_path / "daily"), curated, ["Batting", "CollegePlaying"]
    )
    run_available(
        LandingIngest(spark, curated, [BATTING, COLLEGE_PLAYING]).watching(
            str(tmp_path / "stream")
        )
    )
    incremental.merge_corrections(
        make_changes(spark, 1, ("p2", 2002, 1, "B", 7)),
        f"{curated}/batting",
        f"{curated}/rejected",
    )

    assert rows_of(
        spark.read.parquet(f"{curated}/collegeplaying", mergeSchema=True)
    ) == [
        ("p1", "s1", 1999),
        ("p2", "s1", 1999),
    ]
    actual = rows_of(
        spark.read.parquet(f"{curated}/batting").select("playerid", "yearid", "hr")
    )
    assert actual == [
        ("p1", 2001, None),
        ("p1", 2002, None),
        ("p2", 2001, None),
        ("p2", 2002, 7),
    ]


def test_interrupted_append_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    df = table(spark, "hr int, yearid int", [(1, 2001), (2, 2002)])
    args = (df, str(tmp_path / "table"), ["yearid"], str(tmp_path / "stage"), 2)

    def fail_after_first_partition(session, staging_path, _pattern, target_path):
        move_files(session, staging_path, "yearid=2001/part-*.parquet", target_path)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(partitioned, "move_files", fail_after_first_partition)
        append_idempotent(*args)
    for _ in range(2):
        append_idempotent(*args)
    assert rows_of(spark.read.parquet(str(tmp_path / "table"))) == rows_of(df)


def test_out_of_order_merges_keep_latest_change_and_all_rejected_rows(spark, tmp_path):
    path = str(tmp_path / "batting")
    rejected_path = str(tmp_path / "rejected")
    change_ids = {
        f"p{player}": Random(player).sample(range(10 * player, 10 * player + 3), 3)
        for player in range(1, 9)
    }
    for day in (1, 2, 0, 2):
        rows = [
            (player, 2001, None, "A", ids[day]) for player, ids in change_ids.items()
        ] + [(None, 2001, 1, "A", day)]
        merged_df = incremental.merge_corrections(
            make_changes(spark, day + 1, *rows), path, rejected_path
        )
    assert rows_of(merged_df.select("playerid", "hr")) == [
        (player, max(ids)) for player, ids in change_ids.items()
    ]
    assert rows_of(spark.read.parquet(rejected_path).select("change_id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert len(spark.read.parquet(path).columns) == 22


def test_backfill_pushes_down_date_filter_and_avoids_rescanning_years(
    spark, tmp_path, monkeypatch
):
    for day in (1, 2):
        make_changes(spark, day, ("p1", 2000 + day, 1, "A", day)).write.parquet(
            f"{tmp_path}/changes", mode="append"
        )
    monkeypatch.setattr(
        incremental,
        "merge_corrections",
        merge_spy := Mock(wraps=incremental.merge_corrections),
    )
    monkeypatch.setattr(
        incremental, "touched_by", year_scan_spy := Mock(wraps=incremental.touched_by)
    )
    backlog_df = spark.read.parquet(f"{tmp_path}/changes")
    incremental.merge_daily_batches(
        backlog_df, f"{tmp_path}/batting", f"{tmp_path}/rejected"
    )

    plans = "".join(
        get_physical_plan(call.args[0]) for call in merge_spy.call_args_list
    )
    assert re.findall(r"PushedFilters: \[\w+\(batch_date,(.*?)\)", plans) == [
        "2025-06-01",
        "2025-06-02",
    ]
    assert not year_scan_spy.called


def test_backfill_handles_edge_case_dates_duplicates_and_empty_input(spark, tmp_path):
    path = str(tmp_path / "batting")
    rejected_path = str(tmp_path / "rejected")
    incremental.merge_corrections(
        make_changes(spark, 1, ("p0", 1999, 1, "A", 9)), path, rejected_path
    )
    partition_files_before = list_data_files(f"{path}/yearid=1999")
    backlog_df = make_changes(spark, 1)
    for day, rows in {
        None: [("p1", 2001, None, "A", 5)] * 2,
        "0205-06-01": [("p2", 2002, 1, "A", 6)],
        "2025-06-02": [
            ("p1", 2001, None, "B", 4),
            ("p2", 2002, 1, "B", 7),
            ("p0", 1999, 1, "B", 8),
        ],
        "2025-06-03": [("p3", None, 1, "A", 1), ("p0", 1999, 1, None, 10)],
    }.items():
        backlog_df = backlog_df.union(
            make_changes(spark, 1, *rows).withColumn(
                "batch_date", F.lit(day).cast("date")
            )
        )
    backlog_df = store(backlog_df, str(tmp_path / "changes"))

    for changes_df in (backlog_df, backlog_df.limit(0)):
        merged_df = incremental.merge_daily_batches(
            changes_df, path, rejected_path
        ).select(COLUMNS.split())
        assert rows_of(merged_df) == [
            ("p0", 1999, 1, "A", 9),
            ("p1", 2001, None, "A", 5),
            ("p2", 2002, 1, "B", 7),
        ]
    assert rows_of(spark.read.parquet(rejected_path).select("change_id")) == [
        (1,),
        (10,),
    ]
    assert list_data_files(f"{path}/yearid=1999") == partition_files_before


def test_incremental_jobs_reject_delta_table_without_modifying_it(spark, tmp_path):
    changes_df = make_changes(spark, 1, ("p1", 2001, 1, "A", 1))
    path = str(tmp_path / "batting")
    store(changes_df.select(BATTING.columns), path, ["yearid"])
    (tmp_path / "batting/_delta_log").mkdir()
    files_before = list_data_files(tmp_path)
    with pytest.raises(TableFormatError):
        incremental.merge_corrections(changes_df, path, str(tmp_path / "rejected"))
    with pytest.raises(TableFormatError):
        incremental.refresh_efficiency(
            changes_df.select(BATTING.columns),
            changes_df,
            make_dataset_df(spark, SALARIES, "", []),
            path,
        )
    assert list_data_files(tmp_path) == files_before


def test_validated_load_writes_only_valid_records_from_valid_files(spark, tmp_path):
    lines = ["p1,s1,2001", "", "p2,s1,soon", ",s1,2001", "p1,s1,2001", "p3,s1"]
    write_landing_csv(tmp_path, COLLEGE_PLAYING, "landed=1/first.csv", *lines)
    write_landing_csv(tmp_path, COLLEGE_PLAYING, "landed=2/again.csv", *reversed(lines))
    write_lines(
        tmp_path / "CollegePlaying.csv/drifted.csv",
        "schoolID,playerID,yearID",
        "s9,p9,2001",
    )
    curated = str(tmp_path / "curated")
    store(spark.range(1), f"{curated}/schools")

    results = rows_of(
        gated.load_validated(spark, str(tmp_path), curated).drop("dataset", "file_id")
    )
    assert results == [
        ("bad_header", 1, 0, 0, 0, None),
        ("loaded", 5, 2, 1, 2, 4),
        ("resent", 5, 0, 0, 0, None),
    ]
    assert (
        rows_of(read_table(spark, curated, "college_playing"))
        == [("p1", "s1", 2001)] * 2
    )
    assert rows_of(
        spark.read.parquet(f"{curated}/quarantine").select("line_no", "line")
    ) == [
        (4, "p2,s1,soon"),
        (7, "p3,s1"),
    ]
    assert read_table(spark, curated, "schools").isEmpty()


def test_rerun_overwrites_all_catalog_tables(spark, tmp_path):
    roots = str(tmp_path), str(tmp_path / "curated"), str(tmp_path / "analytics")
    for dataset in BASEBALL:
        write_landing_csv(tmp_path, dataset, "a.csv")
    for year in (2001, 2002):
        write_landing_csv(
            tmp_path, BATTING, "a.csv", f"p1,{year},1,AAA", "p2,n/a,1,AAA"
        )
        layers.publish_layers(spark, *roots)
    assert rows_of(spark.table("raw.batting").select("yearid")) == [("2002",), ("n/a",)]
    for name in ("curated.batting", "analytics.rosters"):
        assert rows_of(spark.table(name).select("playerid", "yearid")) == [("p1", 2002)]
    with pytest.raises(TableFormatError):
        layers.publish_layers(spark, *roots, table_format="delta")
