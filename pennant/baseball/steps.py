"""Intermediate steps of the team efficiency calculation as named queries, for tracing a metric to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.baseball import teams
from pennant.baseball.teams import TEAM_YEAR_KEYS
from pennant.functions import batting as ratios
from pennant.operators.joins import null_safe_join
from pennant.quality.gate import drop_null_keys
from pennant.sources.tables import read_table, read_tables

STINT_KEYS = ("playerid", "yearid", "stint", "teamid")

# Efficiency table column names as they appear in box scores and the source files.
DISPLAY_NAMES = (
    "teamID",
    "yearID",
    "total_payroll",
    "AB",
    "H",
    "HR",
    "BA",
    "SLG",
    "HR_per_Million",
)


def null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stint's batting counts before aggregation, with nulls replaced by 0."""
    count_exprs = [
        f"{ratios.count_or_zero_sql(name)} AS {name}" for name in ratios.HITTING_COUNTS
    ]
    return read_table(spark, data_dir, "batting").selectExpr(*STINT_KEYS, *count_exprs)


def batting_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum batting counts per team and year across all players and stints."""
    return teams.aggregate_batting(read_table(spark, data_dir, "batting"))


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum salaries per team and year."""
    return teams.aggregate_salaries(read_table(spark, data_dir, "salaries"))


def left_equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each stint to its team-year payroll. Unmatched stints have a null payroll."""
    stints = read_table(spark, data_dir, "batting").select(*STINT_KEYS)
    return null_safe_join(
        stints,
        drop_null_keys(payroll_rollup(spark, data_dir), TEAM_YEAR_KEYS),
        TEAM_YEAR_KEYS,
        "left",
    )


def aggregate_then_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each team-year's batting totals to its payroll, before computing any ratios."""
    return teams.aggregate_team_totals(
        *read_tables(spark, data_dir, "batting", "salaries")
    )


def total_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total bases per team and year."""
    return batting_rollup(spark, data_dir).select(
        *TEAM_YEAR_KEYS, ratios.total_bases().alias("total_bases")
    )


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the numerators and denominators of the three ratios to double, the precision used for division."""
    operands = {
        "h": F.col("h"),
        "total_bases": ratios.total_bases(),
        "ab": F.col("ab"),
        "hr": F.col("hr"),
        "payroll_millions": F.col("total_payroll") / 1_000_000,
    }
    totals = aggregate_then_join(spark, data_dir)
    return totals.select(
        *TEAM_YEAR_KEYS,
        *[expr.cast("double").alias(name) for name, expr in operands.items()],
    )


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three unrounded ratios, returning null when the denominator is zero or null."""
    return aggregate_then_join(spark, data_dir).select(
        *TEAM_YEAR_KEYS,
        F.try_divide("h", "ab").alias("ba"),
        F.try_divide(ratios.total_bases(), "ab").alias("slg"),
        ratios.per_million("hr", "total_payroll").alias("hr_per_million"),
    )


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team-year's batting average before and after rounding for reporting."""
    unrounded = safe_divide(spark, data_dir)
    return unrounded.select(
        *TEAM_YEAR_KEYS,
        F.col("ba").alias("exact_ba"),
        ratios.round_ratio(F.col("ba")).alias("ba"),
    )


def batting_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batting average (hits per at-bat) for each team-year."""
    return batting_rollup(spark, data_dir).select(
        *TEAM_YEAR_KEYS, "ab", "h", ratios.batting_average()
    )


def slugging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute slugging percentage (total bases per at-bat) for each team-year."""
    return batting_rollup(spark, data_dir).select(
        *TEAM_YEAR_KEYS, "ab", ratios.slugging()
    )


def hr_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home runs per $1M of payroll for each team-year."""
    totals = aggregate_then_join(spark, data_dir)
    return totals.select(
        *TEAM_YEAR_KEYS, "hr", "total_payroll", ratios.hr_per_million("total_payroll")
    )


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the efficiency table with box score column names."""
    return teams.compute_efficiency_metrics(aggregate_then_join(spark, data_dir)).toDF(
        *DISPLAY_NAMES
    )


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the efficiency table sorted by year, then team."""
    return teams.sort_for_report(
        teams.team_efficiency(*read_tables(spark, data_dir, "batting", "salaries"))
    )


def preview_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the efficiency table without a full sort."""
    return sort_by_keys(spark, data_dir).limit(10)
