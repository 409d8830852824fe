"""Team efficiency metrics: batting performance relative to payroll, by year."""

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pennant.functions.batting import (
    HITTING_COUNTS,
    batting_average,
    hr_per_million,
    per_million,
    slugging,
    sum_counts,
)
from pennant.operators.joins import null_safe_join, union_by_name
from pennant.operators.running import with_running_aggregates
from pennant.quality.gate import drop_null_keys
from pennant.sources.datasets import BATTING, SALARIES
from pennant.sources.workspace import materialize

TEAM_YEAR_KEYS = ("teamid", "yearid")


def aggregate_batting(
    batting: DataFrame,
    keys: Sequence[str] = TEAM_YEAR_KEYS,
    count_cols: Sequence[str] = HITTING_COUNTS,
) -> DataFrame:
    """Sum batting counts per key over all rows. An all-null group sums to 0."""
    return batting.groupBy(*keys).agg(*sum_counts(*count_cols))


def aggregate_salaries(
    salaries: DataFrame,
    keys: Sequence[str] = TEAM_YEAR_KEYS,
    output_col: str = "total_payroll",
) -> DataFrame:
    """Sum salaries per key over all rows. An all-null group stays null, since unknown pay is not 0."""
    return salaries.groupBy(*keys).agg(
        F.sum(F.col("salary").cast("double")).alias(output_col)
    )


def aggregate_team_totals(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Return batting and payroll totals for each team-year in batting, without filtering the input rows."""
    return aggregate_batting(batting).join(
        aggregate_salaries(salaries), list(TEAM_YEAR_KEYS), "left"
    )


def compute_efficiency_metrics(
    totals: DataFrame, keys: Sequence[str] = TEAM_YEAR_KEYS
) -> DataFrame:
    """Compute the report columns from batting totals and `total_payroll` at any grain."""
    return totals.select(
        *keys,
        "total_payroll",
        "ab",
        "h",
        "hr",
        batting_average(),
        slugging(),
        hr_per_million("total_payroll"),
    )


def team_efficiency(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Compute batting average, slugging and home runs per $1M of payroll by team and year.

    Rows with null keys are kept: a null team or year forms its own group, which matches no payroll.
    Inputs may use either the stored column names or those of the source files.
    """
    return compute_efficiency_metrics(
        aggregate_team_totals(
            BATTING.with_stored_names(batting), SALARIES.with_stored_names(salaries)
        )
    )


def team_efficiency_from_sql(
    spark: SparkSession,
    batting_table: str = "batting",
    salaries_table: str = "salaries",
) -> DataFrame:
    """Compute the same result as `team_efficiency` with a single SQL statement over two named tables."""
    statement = (resources.files(__package__) / "team_efficiency.spark.sql").read_text(
        encoding="utf-8"
    )
    return spark.sql(
        statement, args={"batting": batting_table, "salaries": salaries_table}
    )


def sort_for_report(efficiency: DataFrame) -> DataFrame:
    """Sort by year, then team, with nulls first."""
    return efficiency.orderBy("yearid", "teamid")


def compute_efficiency_trend(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Compute each team's home runs per $1M, with yearly rank, year-over-year change and rolling five-year rate."""
    totals = aggregate_team_totals(drop_null_keys(batting), drop_null_keys(salaries))
    team_rates = materialize(
        totals.select(
            *TEAM_YEAR_KEYS, "hr", "total_payroll", hr_per_million("total_payroll")
        )
    )
    rate = F.col("hr_per_million")

    # The number of teams per year is unbounded, so derive ranks from a running count over distinct rates.
    rate_counts = (
        team_rates.filter(rate.isNotNull()).groupBy("yearid", "hr_per_million").count()
    )
    ranks = with_running_aggregates(
        rate_counts,
        ["yearid"],
        [rate.desc()],
        sized_by=team_rates,
        sums={"n_better": "count"},
    )
    ranks = ranks.select(
        "yearid", rate, (F.col("n_better") + 1).cast("int").alias("year_rank")
    )

    team_window = Window.partitionBy("teamid").orderBy(F.col("yearid").cast("long"))
    prior_year_window = team_window.rangeBetween(-1, -1)
    five_year_window = team_window.rangeBetween(-4, 0)
    rolling_hr, rolling_payroll = (
        F.sum(F.when(rate.isNotNull(), F.col(name))).over(five_year_window)
        for name in ("hr", "total_payroll")
    )
    return null_safe_join(
        team_rates, ranks, ["yearid", "hr_per_million"], "left"
    ).select(
        *TEAM_YEAR_KEYS,
        rate,
        "year_rank",
        (rate - F.max(rate).over(prior_year_window)).alias("year_change"),
        per_million(rolling_hr, rolling_payroll).alias("five_year"),
    )


def build_league_rollup(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Compute efficiency metrics by league and year, with subtotals and a grand total.

    Subtotals include payroll from league-years with no batting rows. The cube expands only the
    league-year aggregates, not the fact rows.
    """
    keys = ["lgid", "yearid"]
    league_years = union_by_name(
        [
            aggregate_batting(drop_null_keys(batting), keys),
            aggregate_salaries(drop_null_keys(salaries), keys),
        ]
    )
    grain = F.lit(["league_year", "league", "year", "all"])[F.grouping_id()]
    totals = league_years.cube(*keys).agg(
        grain.alias("grain"),
        *[F.sum(name).alias(name) for name in (*HITTING_COUNTS, "total_payroll")],
    )
    return compute_efficiency_metrics(
        totals.filter(F.isnotnull("ab")), ["grain", *keys]
    )
