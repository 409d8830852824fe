"""Test that corrections rewrite only affected year partitions, are idempotent and recover from partial writes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from pennant.baseball import corrections
from pennant.plans import incremental
from pennant.sources import partitioned
from pennant.sources.datasets import BATTING, SALARIES
from pennant.sources.tables import read_tables, replace_partitions, store
from tests.helpers import list_data_files, make_dataset_df, rows_of

COLUMNS = "playerid yearid stint teamid hr"
EXPECTED_MERGED = [
    ("new", 2003, 1, "A", 4),
    ("p1", 2001, 1, "A", 1),
    ("p1", 2002, None, "A", 9),
    ("p2", 2002, 1, "A", 3),
    ("p2", 2002, 1, "A", 3),
]


@pytest.fixture(scope="module")
def batting(spark):
    duplicate_rows = [("p1", 2002, None, "B", 2), ("p2", 2002, 1, "A", 3)] * 2
    return make_dataset_df(
        spark, BATTING, COLUMNS, [("p1", 2001, 1, "A", 1), *duplicate_rows]
    )


@pytest.fixture(scope="module")
def changes(spark):
    rows = [
        ("p1", 2002, None, "A", 9),
        ("p1", 2002, None, "C", 8),
        ("new", 2003, 1, "A", 4),
        ("p1", 2001, 1, None, 5),
    ]
    metadata_columns = {
        "change_id": F.col("hr").cast("long"),
        "batch_date": F.lit(date(2025, 6, 23)),
    }
    return make_dataset_df(spark, BATTING, COLUMNS, rows * 2).withColumns(
        metadata_columns
    )


def get_unchanged_partitions(files_before: set, table_path: str) -> set[str]:
    return {path.parent.name for path in files_before & list_data_files(table_path)}


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    spark, batting, changes, tmp_path
):
    path = str(tmp_path / "batting")
    rejected_path = str(tmp_path / "rejected")
    store(batting, path, ["yearid"])
    files_before = list_data_files(path)
    for _ in range(2):
        assert (
            rows_of(
                incremental.merge_corrections(changes, path, rejected_path).select(
                    COLUMNS.split()
                )
            )
            == EXPECTED_MERGED
        )
    assert get_unchanged_partitions(files_before, path) == {"yearid=2001"}
    assert rows_of(spark.read.parquet(rejected_path).select("change_id")) == [
        (5,),
        (5,),
    ]


def test_merge_recovers_from_partial_partition_write(
    batting, changes, tmp_path, monkeypatch
):
    path = str(tmp_path / "batting")
    rejected_path = str(tmp_path / "rejected")
    store(batting, path, ["yearid"])

    def fail_after_partial_write(df, *args):
        replace_partitions(df.filter("playerid = 'p1'"), *args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(partitioned, "replace_partitions", fail_after_partial_write)
        incremental.merge_corrections(changes, path, rejected_path)
    assert (
        rows_of(
            incremental.merge_corrections(changes, path, rejected_path).select(
                COLUMNS.split()
            )
        )
        == EXPECTED_MERGED
    )

    # A completed recovery must not be replayed and overwrite later changes.
    incremental.merge_corrections(
        changes.withColumn("hr", F.lit(0)), path, rejected_path
    )
    assert (
        incremental.merge_corrections(changes.limit(0), path, rejected_path)
        .filter("hr = 0")
        .count()
        == 2
    )


def test_refresh_rewrites_only_affected_partitions_and_drops_empty_teams(
    spark, batting, changes, tmp_path
):
    salaries_df = make_dataset_df(
        spark, SALARIES, "playerid yearid teamid salary", [("p2", 2002, "A", 5e6)]
    )
    path = str(tmp_path / "efficiency")
    incremental.build_efficiency(batting, salaries_df, path)
    files_before = list_data_files(path)
    for _ in range(2):
        refreshed_df = incremental.refresh_efficiency(
            batting, changes, salaries_df, path
        )
        actual = rows_of(
            refreshed_df.select("teamid", "yearid", "hr", "hr_per_million", "refreshed")
        )
        assert actual == [
            ("A", 2001, 1, None, False),
            ("A", 2002, 15, 3.0, True),
            ("A", 2003, 4, None, True),
        ]
    assert get_unchanged_partitions(files_before, path) == {"yearid=2001"}


@pytest.mark.parametrize(
    "day", [date(2025, 6, 22), date(2025, 6, 25), date(2025, 6, 30)], ids=str
)
def test_as_of_snapshot_matches_corrections_applied_through_date(spark, odd_dir, day):
    batting, changes = read_tables(spark, odd_dir, "batting", "batting_changes")
    snapshot_df = corrections.as_of(
        corrections.build_version_history(batting, changes), day
    )
    assert rows_of(snapshot_df) == rows_of(
        corrections.apply_corrections(
            batting, changes.filter(F.col("batch_date") <= day)
        )
    )
