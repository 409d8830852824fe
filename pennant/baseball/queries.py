"""Baseball reports exposed as named queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from pennant.baseball import (
    corrections,
    market,
    payroll,
    people,
    players,
    rosters,
    teams,
)
from pennant.sources.tables import read_table, read_tables, store
from pennant.sources.workspace import new_work_dir


def team_efficiency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams yearly by home runs per $1M of payroll, with year-over-year change and a rolling five-year rate."""
    return teams.compute_efficiency_trend(
        *read_tables(spark, data_dir, "batting", "salaries")
    )


def league_efficiency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute efficiency metrics by league and year, with subtotals and a grand total."""
    return teams.build_league_rollup(
        *read_tables(spark, data_dir, "batting", "salaries")
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how batting corrections would change each affected team-year before merging them."""
    return corrections.compute_correction_impact(
        *read_tables(spark, data_dir, "batting", "batting_changes")
    )


def player_season_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute efficiency metrics per player and year, combining all stints."""
    return players.compute_season_efficiency(
        *read_tables(spark, data_dir, "batting", "salaries")
    )


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per player with career batting totals, earnings, birth country and school count."""
    careers = players.summarize_careers(
        *read_tables(
            spark, data_dir, "batting", "salaries", "people", "college_playing"
        )
    )
    return store(careers, new_work_dir(spark, "careers"))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten players by slugging per league and year, among those with at least 300 at-bats."""
    return players.season_leaders(read_table(spark, data_dir, "batting"))


def age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize batting, pay and home runs per $1M by player age."""
    return players.compute_age_curve(
        *read_tables(spark, data_dir, "batting", "salaries", "people")
    )


def team_tenure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's runs of consecutive years with one team."""
    return players.find_tenure_spells(
        *read_tables(spark, data_dir, "batting", "salaries")
    )


def school_alumni_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare schools by the career statistics of their alumni."""
    return players.summarize_school_alumni(
        *read_tables(
            spark, data_dir, "college_playing", "schools", "batting", "salaries"
        )
    )


def payroll_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile batting with salaries per team and year, reporting players and pay found in only one table."""
    return payroll.reconcile_payroll(
        *read_tables(spark, data_dir, "batting", "salaries")
    )


def payroll_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing season pay by forward-filling the player's last known pay."""
    return payroll.forward_fill_pay(
        *read_tables(spark, data_dir, "batting", "salaries")
    )


def payroll_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pay inequality within each team's payroll."""
    return payroll.compute_pay_concentration(read_table(spark, data_dir, "salaries"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pay percentiles per league and year."""
    return payroll.estimate_salary_quantiles(read_table(spark, data_dir, "salaries"))


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an HLL sketch per team and year, then merge them to estimate distinct players at coarser grains."""
    sketches = rosters.roster_sketches(read_table(spark, data_dir, "batting"))
    return rosters.estimate_distinct_players(
        store(sketches, new_work_dir(spark, "roster_sketches"))
    )


def people_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the people dimension with one row per player, parsed dates and a conflict flag."""
    dimension = people.people_dimension(read_table(spark, data_dir, "people"))
    return store(dimension, new_work_dir(spark, "people_dimension"))


def people_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of player ids with the same birth date and city and similar names."""
    return people.find_duplicate_candidates(read_table(spark, data_dir, "people"))


def people_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve player ids into identity groups linked, directly or transitively, by shared external ids."""
    return people.resolve_identities(read_table(spark, data_dir, "people"))


def team_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much more or less each team pays for the same players."""
    return market.estimate_pay_premium(read_table(spark, data_dir, "salaries"))


def team_move_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score teams by PageRank over the graph of player moves."""
    return market.compute_team_pagerank(read_table(spark, data_dir, "batting"))
