"""Tests for player-season metrics: hand-computed results, and shuffle volume on uniform and skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from pennant.baseball.players import compute_season_efficiency
from pennant.functions.batting import HITTING_COUNTS
from pennant.sources.datasets import BATTING, SALARIES
from tests.helpers import make_dataset_df, rows_of

STINTS = [
    ("p1", 2001, 1, "A", 10, 3, 1, 0, 1),
    ("p1", 2001, 2, "B", 10, 2, 0, 1, 0),
    ("p1", 2001, 3, "A", 20, 5, None, None, 1),
    ("p2", 2001, None, "A", 4, 1, 0, 0, 0),
    ("p2", 2001, -(2**31), "b", 4, 1, 0, 0, 0),
    ("p2", 2001, -(2**31), "C", 4, 1, 0, 0, 0),
    ("p2", 2001, -(2**31), "C", 4, 1, 0, 0, 0),
    ("", 2002, None, " ", None, None, None, None, None),
    (None, 2001, 1, "A", 9, 9, 0, 0, 9),
    ("p1", None, 1, "A", 9, 9, 0, 0, 9),
    ("p1", 2001, 4, None, 9, 9, 0, 0, 9),
]
EXPECTED = [
    (
        "",
        2002,
        1,
        " ",
        0,
        0,
        0,
        None,
        None,
        None,
        None,
    ),  # Blank strings are valid keys; null counts become 0
    (
        "p1",
        2001,
        2,
        "A",
        40,
        10,
        2,
        4e6,
        0.25,
        0.475,
        0.5,
    ),  # Distinct team count; no salary fan-out across stints
    (
        "p2",
        2001,
        3,
        "C",
        16,
        4,
        0,
        None,
        0.25,
        0.25,
        None,
    ),  # Duplicates are counted; ties go to the lowest teamid
]


def make_batting_df(spark, stints):
    return make_dataset_df(
        spark, BATTING, "playerid yearid stint teamid ab h doubles triples hr", stints
    )


def generate_stints(spark, n_rows: int, playerid_expr: str):
    """Generate stints for one year, cycling through seven teams, with every hitting count set to 1."""
    keys = (
        f"{playerid_expr} AS playerid",
        "2001 AS yearid",
        "int(nullif(id, 0)) AS stint",
        "string(id % 7) AS teamid",
    )
    return (
        spark.range(n_rows, numPartitions=4)
        .selectExpr(*keys)
        .withColumns(dict.fromkeys(HITTING_COUNTS, F.lit(1)))
    )


def count_shuffled_rows(executed_df, capsys) -> float:
    executed_df.explain("formatted")
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage.*rowCount=(.*?)\)", capsys.readouterr().out),
        )
    )


@pytest.fixture(scope="module")
def salaries(spark):
    rows = [
        ("p1", 2001, "A", 1e6),
        ("p1", 2001, "B", 1e6),
        ("p1", 2001, None, 9e6),
        ("p2", 2001, "A", None),
    ] * 2
    return make_dataset_df(
        spark,
        SALARIES,
        "playerid yearid teamid salary",
        [*rows, ("p9", 2001, "A", 1e6)],
    )


def test_season_metrics_with_null_keys_duplicates_and_empty_input(spark, salaries):
    assert (
        rows_of(compute_season_efficiency(make_batting_df(spark, STINTS), salaries))
        == EXPECTED
    )
    assert (
        rows_of(compute_season_efficiency(make_batting_df(spark, []), salaries)) == []
    )


def test_stints_are_shuffled_once(spark, salaries, capsys):
    seasons_df = compute_season_efficiency(
        generate_stints(spark, 900, "string(id DIV 2)"), salaries
    )
    assert len(seasons_df.collect()) == 450
    assert 0 < count_shuffled_rows(seasons_df, capsys) <= 900 + salaries.count()


def test_skewed_season_is_pre_aggregated_before_shuffle(spark, salaries, capsys):
    n = 30_000
    batting_df = make_batting_df(spark, STINTS).unionByName(
        generate_stints(spark, n, "'unknown'"), allowMissingColumns=True
    )
    seasons_df = compute_season_efficiency(batting_df, salaries)
    assert rows_of(seasons_df) == [
        *EXPECTED,
        ("unknown", 2001, 7, str((n - 1) % 7), n, n, n, None, 1.0, 7.0, None),
    ]
    assert 0 < count_shuffled_rows(seasons_df, capsys) < 100
