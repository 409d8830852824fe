"""Tests that compare models with simple baselines on held-out data and check for data leakage."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.models import forecast, owners, seasons, styles
from pennant.sources.tables import read_table, read_tables
from tests.helpers import assert_same_rows, fetch_sql_rows, rows_of

NON_NULL_KEY_FILTER = (
    "playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL"
)
VALID_ROW_FILTER = f"{NON_NULL_KEY_FILTER} AND yearid BETWEEN 1850 AND 2030"
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    """Use the largest dataset, since accuracy metrics are unreliable below a few thousand examples."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def career_points(data_dir) -> dict[str, np.ndarray]:
    sql = f"""
        SELECT playerid, coalesce(sum(COLUMNS('^(h|hr|bb|so|sb)$')), 0) / sum(ab)
        FROM batting WHERE {NON_NULL_KEY_FILTER} GROUP BY playerid HAVING sum(ab) >= 500
    """
    careers = fetch_sql_rows(sql, data_dir)
    rates = np.array([career[1:] for career in careers])
    return dict(
        zip(
            [career[0] for career in careers],
            (rates - rates.mean(axis=0)) / rates.std(axis=0),
            strict=True,
        )
    )


@pytest.fixture(scope="module")
def tagged_lines(data_dir) -> list[tuple]:
    """(date, amount, service, app, env, owner) of the dated lines with an app; blank tags are None."""
    rows = fetch_sql_rows(
        "SELECT usage_date, ifnull(amount, 0), service, app, env, owner FROM billing_lines",
        data_dir,
    )
    lines = [
        (*row[:3], *[tag if tag and tag.strip() else None for tag in row[3:]])
        for row in rows
    ]
    return [line for line in lines if line[0] and line[3]]


def replace_values_where(
    df: DataFrame, column: str, value: object, condition: str
) -> DataFrame:
    return df.withColumn(
        column, F.when(F.expr(condition), value).otherwise(F.col(column))
    )


def test_salary_model_beats_mean_baseline(spark, data_dir):
    results = seasons.predict_salaries(
        *read_tables(spark, data_dir, "batting", "salaries")
    ).collect()
    sql = f"""
        SELECT playerid, yearid, ln(sum(salary))
        FROM salaries SEMI JOIN (FROM batting WHERE {VALID_ROW_FILTER}) USING (playerid, yearid)
        WHERE {VALID_ROW_FILTER} AND salary > 0 AND yearid >= 2020 GROUP BY ALL
    """
    assert_same_rows([row[:3] for row in results], fetch_sql_rows(sql, data_dir))
    actual, predicted = np.array([row[2:] for row in results]).T
    assert np.sqrt(np.mean((predicted - actual) ** 2)) < 0.75 * actual.std()


def test_holdout_salaries_do_not_leak_into_predictions(spark, sample_dir):
    batting_df, salaries_df = read_tables(spark, sample_dir, "batting", "salaries")
    variants = (
        salaries_df,
        replace_values_where(
            salaries_df, "salary", 1.0, "yearid >= 2020 AND salary > 0"
        ),
    )
    assert_same_rows(
        *[
            rows_of(seasons.predict_salaries(batting_df, df).drop("log_pay"))
            for df in variants
        ]
    )


def test_home_run_projection_beats_previous_season_baseline(spark, data_dir):
    results = seasons.project_home_runs(
        read_table(spark, data_dir, "batting")
    ).collect()
    sql = f"""
        WITH seasons AS (SELECT playerid, yearid, ifnull(sum(hr), 0) AS hr FROM batting WHERE {VALID_ROW_FILTER} GROUP BY ALL)
        SELECT this.playerid, this.yearid, previous.hr, this.hr
        FROM seasons this JOIN seasons previous USING (playerid)
        WHERE this.yearid >= 2020 AND previous.yearid = this.yearid - 1
    """
    assert_same_rows([row[:4] for row in results], fetch_sql_rows(sql, data_dir))
    baseline, actual, predicted = np.array([row[2:] for row in results]).T
    assert predicted.min() >= 0
    assert np.mean((predicted - actual) ** 2) < 0.9 * np.mean((baseline - actual) ** 2)


def test_target_season_stats_do_not_leak_into_projection(spark, sample_dir):
    batting_df = read_table(spark, sample_dir, "batting")
    variants = (
        batting_df,
        replace_values_where(
            replace_values_where(batting_df, "hr", 70, "yearid = 2022"),
            "ab",
            700,
            "yearid = 2022",
        ),
    )
    projections = [
        seasons.project_home_runs(df).filter("yearid <= 2022").drop("hr")
        for df in variants
    ]
    assert_same_rows(*map(rows_of, projections))


def test_similar_batters_are_exact_five_nearest_neighbours(
    spark, data_dir, career_points
):
    results = styles.find_similar_batters(
        read_table(spark, data_dir, "batting")
    ).collect()
    assert Counter(row.playerid for row in results) == dict.fromkeys(career_points, 5)
    points = np.array(list(career_points.values()))
    for player, rank, neighbour, distance in results[::50]:
        distances = np.sort(np.linalg.norm(points - career_points[player], axis=1))
        assert distance == pytest.approx(distances[rank])
        assert distance == pytest.approx(
            np.linalg.norm(career_points[player] - career_points[neighbour])
        )


def test_cluster_batters_returns_six_compact_clusters(spark, data_dir, career_points):
    results = styles.cluster_batters(read_table(spark, data_dir, "batting")).collect()
    assert sorted(row.playerid for row in results) == sorted(career_points)
    points = np.array([career_points[row.playerid] for row in results])
    labels = np.array([row.archetype for row in results])
    assert set(labels) == set(range(6))

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    centroid_distances = np.linalg.norm(points - centroids[labels], axis=1)
    assert [row.distance for row in results] == pytest.approx(centroid_distances)
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        )
        > 0.95
    )
    assert np.sum(centroid_distances**2) < 0.6 * np.sum(points**2)


def test_owner_model_matches_or_beats_most_frequent_baseline(
    spark, data_dir, tagged_lines
):
    results = owners.predict_owners(
        read_table(spark, data_dir, "billing_lines"), MAY
    ).collect()
    holdout = [
        ((app, env, service), owner)
        for day, _, service, app, env, owner in tagged_lines
        if day >= MAY
    ]
    assert {row[:3]: row.n_lines for row in results} == Counter(
        key for key, _ in holdout
    )
    assert Counter({row[:3]: row.untagged_lines for row in results}) == Counter(
        key for key, owner in holdout if not owner
    )
    assert all(0 <= row.confidence <= 1 for row in results)

    train_counts = Counter(
        line[3:] for line in tagged_lines if line[0] < MAY and line[5]
    )
    most_frequent_owner = {
        (app, env): owner
        for (app, env, owner), _ in reversed(train_counts.most_common())
    }
    predicted = {row[:3]: row.predicted_owner for row in results}
    n_baseline_correct = sum(
        most_frequent_owner.get(key[:2]) == owner for key, owner in holdout if owner
    )
    assert sum(predicted[key] == owner for key, owner in holdout) >= n_baseline_correct


def test_holdout_owners_do_not_leak_into_predictions(spark, sample_dir):
    billing_df = read_table(spark, sample_dir, "billing_lines")
    variants = (
        billing_df,
        replace_values_where(billing_df, "owner", "newcomer", f"usage_date >= '{MAY}'"),
    )
    assert_same_rows(
        *[
            rows_of(owners.predict_owners(df, MAY).drop("untagged_lines"))
            for df in variants
        ]
    )


def test_spend_forecast_beats_previous_month_mean(spark, data_dir, tagged_lines):
    results = forecast.forecast_month(
        read_table(spark, data_dir, "billing_lines"), JUNE
    ).collect()
    daily_spend, may_spend = Counter(), Counter()
    for day, amount, _, app, *_ in tagged_lines:
        daily_spend[app, day] += amount
        if MAY <= day < JUNE:
            may_spend[app] += amount
    days = [JUNE.replace(day=n) for n in range(1, 31)]
    assert_same_rows(
        [row[:3] for row in results],
        [(app, day, daily_spend[app, day]) for app in may_spend for day in days],
    )

    actual, predicted, baseline = np.array(
        [(*row[2:], may_spend[row.app] / 31) for row in results], dtype=float
    ).T
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).sum() < np.abs(baseline - actual).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_target_month_spend_does_not_leak_into_forecast(spark, sample_dir):
    billing_df = read_table(spark, sample_dir, "billing_lines")
    variants = (
        billing_df,
        replace_values_where(billing_df, "amount", 999, f"usage_date >= '{JUNE}'"),
    )
    assert_same_rows(
        *[rows_of(forecast.forecast_month(df, JUNE).drop("actual")) for df in variants]
    )


def test_forecast_uses_long_term_history(spark, sample_dir):
    billing_df = read_table(spark, sample_dir, "billing_lines")
    variants = (
        billing_df,
        replace_values_where(
            billing_df,
            "amount",
            999,
            "usage_date < '2024-07-01' AND weekday(usage_date) = 0",
        ),
    )
    original_df, perturbed_df = (
        forecast.forecast_month(df, JUNE)
        .filter("weekday(usage_date) = 0")
        .groupBy()
        .sum("forecast")
        for df in variants
    )
    assert perturbed_df.first()[0] > 1.2 * original_df.first()[0]
