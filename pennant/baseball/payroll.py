"""Payroll completeness and salary distribution metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.baseball.players import PLAYER_YEAR_KEYS
from pennant.baseball.teams import TEAM_YEAR_KEYS, aggregate_salaries
from pennant.operators.joins import union_by_name
from pennant.operators.running import with_running_aggregates
from pennant.quality.gate import drop_null_keys
from pennant.sources.datasets import SEASON_KEYS


def filter_finite_salaries(salaries: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and a finite salary."""
    return drop_null_keys(salaries).filter(F.abs("salary") < float("inf"))


def filter_positive_salaries(salaries: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and a finite, positive salary."""
    return filter_finite_salaries(salaries).filter(F.col("salary") > 0)


def reconcile_payroll(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Reconcile batting with salaries per team and year, reporting players and pay found in only one table."""
    batted = F.col("batted")
    on_payroll = F.col("on_payroll")
    status = (
        F.when(~F.bool_or(on_payroll), "batting_only")
        .when(~F.bool_or(batted), "salaries_only")
        .otherwise("both")
    )
    return (
        _outer_join_batting_and_pay(batting, salaries, SEASON_KEYS)
        .groupBy(*TEAM_YEAR_KEYS)
        .agg(
            status.alias("status"),
            F.count_if(batted & on_payroll).alias("matched_players"),
            F.count_if(~on_payroll).alias("unpaid_players"),
            F.count_if(~batted).alias("unplayed_players"),
            F.sum("pay").alias("total_payroll"),
            F.sum(F.when(~batted, F.col("pay"))).alias("unplayed_payroll"),
        )
    )


def forward_fill_pay(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return the seasons with missing pay, forward-filled from the player's last known pay."""
    running_window = (
        Window.partitionBy("playerid")
        .orderBy("yearid")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_cols = {
        "source_year": F.max(F.when(F.isnotnull("pay"), F.col("yearid"))).over(
            running_window
        ),
        "estimated_pay": F.last("pay", ignorenulls=True).over(running_window),
    }
    return (
        _outer_join_batting_and_pay(batting, salaries, PLAYER_YEAR_KEYS)
        .withColumns(fill_cols)
        .filter(F.col("batted") & F.isnull("pay"))
        .select(*PLAYER_YEAR_KEYS, *fill_cols)
    )


def _outer_join_batting_and_pay(
    batting: DataFrame, salaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in either table, with `batted` and `on_payroll` flags and total `pay`."""
    tagged_dfs = [
        drop_null_keys(batting).select(*keys, F.lit(True).alias("is_batting")),
        drop_null_keys(salaries).select(
            *keys, F.lit(False).alias("is_batting"), "salary"
        ),
    ]
    return (
        union_by_name(tagged_dfs)
        .groupBy(*keys)
        .agg(
            F.bool_or("is_batting").alias("batted"),
            F.bool_or(~F.col("is_batting")).alias("on_payroll"),
            F.sum("salary").alias("pay"),
        )
    )


def compute_pay_concentration(salaries: DataFrame) -> DataFrame:
    """Compute the exact median pay, top-five payroll share and Gini coefficient per team and year.

    All three are derived from the rank range of each distinct pay value, which avoids both
    a self-join on players and collecting an entire payroll in one task.
    """
    valid_salaries = filter_positive_salaries(salaries)
    pay_counts = (
        aggregate_salaries(valid_salaries, SEASON_KEYS, "pay")
        .groupBy(*TEAM_YEAR_KEYS, "pay")
        .count()
    )
    cumulative_counts = with_running_aggregates(
        pay_counts,
        TEAM_YEAR_KEYS,
        ["pay"],
        sized_by=valid_salaries,
        sums={"n_below": "count"},
        totals={"n_all": "count"},
    )
    return (
        cumulative_counts.withColumn("n_above", F.expr("n_all - n_below - count"))
        .groupBy(*TEAM_YEAR_KEYS)
        .agg(
            F.expr("sum(count) AS n_players"),
            F.expr("sum(pay * count) AS payroll"),
            F.expr(
                "avg(pay) FILTER (WHERE 2 * greatest(n_below, n_above) <= n_all) AS median_pay"
            ),
            F.expr(
                "sum(pay * least(count, greatest(5 - n_above, 0))) / sum(pay * count) AS top_five_share"
            ),
            F.expr(
                "sum(pay * count * (n_below - n_above)) / (sum(count) * sum(pay * count)) AS gini"
            ),
        )
    )


def estimate_salary_quantiles(
    salaries: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate pay percentiles per league and year as actual salaries, within `1 / accuracy` relative rank error."""
    estimates = F.percentile_approx("salary", [p / 100 for p in percentiles], accuracy)
    return (
        filter_finite_salaries(salaries)
        .groupBy("yearid", "lgid")
        .agg(
            F.count("*").alias("n_rows"),
            *[estimates[i].alias(f"p{p}") for i, p in enumerate(percentiles)],
        )
    )
