"""Test that sketches and iterative solvers match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from pennant.baseball import queries as baseball
from pennant.quality import queries as quality
from tests.helpers import fetch_sql_rows, connect_duckdb

NON_NULL_KEY_FILTER = (
    "playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL"
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_column_profile(spark, data_dir):
    conn = connect_duckdb(data_dir)
    profiles = quality.approx_column_profile(spark, data_dir).collect()
    assert (
        len({(row.table_name, row.column_name) for row in profiles})
        == len(profiles)
        == 68
    )
    for table_name, column, n_rows, n_null, n_blank, n_distinct in profiles:
        values = [
            value
            for (value,) in conn.sql(f'SELECT "{column}" FROM {table_name}').fetchall()
        ]
        blanks = [
            value for value in values if isinstance(value, str) and not value.strip()
        ]
        assert (n_rows, n_null, n_blank) == (
            len(values),
            values.count(None),
            len(blanks),
        )
        assert n_distinct == pytest.approx(len(set(values) - {None}), rel=0.04)


def test_distinct_players(spark, data_dir):
    sql = f"""
        SELECT ['team_decade', 'team', 'decade', 'all'][grouping(teamid, decade) + 1], teamid, decade,
               count(*), count(DISTINCT playerid)
        FROM (SELECT *, (floor(yearid / 10) * 10)::INTEGER AS decade FROM batting WHERE {NON_NULL_KEY_FILTER})
        GROUP BY CUBE (teamid, decade)
    """
    exact_counts = {row[:-1]: row[-1] for row in fetch_sql_rows(sql, data_dir)}
    approx_counts = {
        row[:-1]: row.players
        for row in baseball.approx_distinct_players(spark, data_dir).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.04)


def test_salary_quantiles(spark, data_dir):
    sql = f"SELECT yearid, lgid, list(salary) FROM salaries WHERE {NON_NULL_KEY_FILTER} AND isfinite(salary) GROUP BY ALL"
    groups = {
        (year, league): sorted(salaries)
        for year, league, salaries in fetch_sql_rows(sql, data_dir)
    }
    for year, league, n_rows, *estimates in baseball.approx_salary_quantiles(
        spark, data_dir
    ).collect():
        salaries = groups.pop((year, league))
        assert n_rows == len(salaries)
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75, 0.9, 0.99), estimates, strict=True
        ):
            assert estimate in salaries
            assert bisect_left(salaries, estimate) <= (quantile + 0.005) * n_rows + 1
            assert bisect_right(salaries, estimate) >= (quantile - 0.005) * n_rows - 1
    assert not groups


def test_pay_premium(spark, data_dir):
    sql = f"""
        SELECT playerid, teamid, ln(salary) - avg(ln(salary)) OVER (PARTITION BY yearid) AS y
        FROM salaries WHERE {NON_NULL_KEY_FILTER} AND salary > 0
    """
    observed = connect_duckdb(data_dir).sql(sql).df()
    (player, _), (team, team_ids), y = (
        observed.playerid.factorize(),
        observed.teamid.factorize(),
        observed.y.to_numpy(),
    )
    team_effects = np.zeros(len(team_ids))
    for _ in range(3000):
        player_effects = np.bincount(player, y - team_effects[team]) / (
            np.bincount(player) + 1
        )
        team_effects = np.bincount(team, y - player_effects[player]) / (
            np.bincount(team) + 1
        )

    actual = baseball.team_pay_premium(spark, data_dir).collect()
    expected_premiums = dict(zip(team_ids, np.exp(team_effects), strict=True))
    assert {row.teamid: row.premium for row in actual} == pytest.approx(
        expected_premiums, rel=0.002
    )
    expected_counts = {
        team_id: (len(group), group.playerid.nunique())
        for team_id, group in observed.groupby("teamid")
    }
    assert {
        row.teamid: (row.n_rows, row.n_players) for row in actual
    } == expected_counts


def test_move_rank(spark, data_dir):
    sql = f"SELECT DISTINCT playerid, yearid, stint, teamid FROM batting WHERE {NON_NULL_KEY_FILTER} AND stint IS NOT NULL"
    stints = [
        (player, team) for player, _, _, team in sorted(fetch_sql_rows(sql, data_dir))
    ]
    teams = sorted({team for _, team in stints})
    moves = Counter(
        (src, dst)
        for (player, src), (next_player, dst) in pairwise(stints)
        if player == next_player and src != dst
    )
    counts = np.array([[moves[src, dst] for dst in teams] for src in teams])
    transitions = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    transitions = transitions / transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(teams)) - 0.85 * transitions.T,
        np.full(len(teams), 0.15 / len(teams)),
    )

    actual = sorted(baseball.team_move_rank(spark, data_dir).collect())
    assert [row[:3] for row in actual] == list(
        zip(teams, counts.sum(axis=0), counts.sum(axis=1), strict=True)
    )
    assert [row.score for row in actual] == pytest.approx(scores, rel=0.001)
