"""Player-level season, career and team tenure metrics.

Window partitions hold either one row per year for a player, or a single season's stints, with hot keys
pre-aggregated to one row per team. This keeps them small even when the data is skewed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pennant.baseball.teams import aggregate_batting, aggregate_salaries
from pennant.functions.batting import (
    HITTING_COUNTS,
    batting_average,
    hr_per_million,
    per_million,
    slugging,
    sum_counts,
)
from pennant.operators.skew import pre_aggregate_hot_keys
from pennant.quality.gate import drop_null_keys
from pennant.sources.datasets import SEASON_KEYS

PLAYER_YEAR_KEYS = ("playerid", "yearid")


def aggregate_season_pay(salaries: DataFrame) -> DataFrame:
    """Sum each player's `pay` per year across all teams; null if no salary is known."""
    return aggregate_salaries(drop_null_keys(salaries), PLAYER_YEAR_KEYS, "pay")


def aggregate_career_earnings(salaries: DataFrame) -> DataFrame:
    """Sum each player's `earnings` across all years; null if no salary is known."""
    return aggregate_salaries(drop_null_keys(salaries), ["playerid"], "earnings")


def compute_season_efficiency(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Compute ratios, pay and the last stint's team per player and year, combining all stints.

    A season has few rows, so aggregating before the shuffle would save little and require a second shuffle
    to count teams. Instead, stints are shuffled once by season, and only hot keys are pre-aggregated.
    """
    stints = drop_null_keys(batting).select(*SEASON_KEYS, "stint", *HITTING_COUNTS)
    # The maximum dense rank is the distinct team count, using half the aggregation steps of `count_distinct`.
    team_rank = F.dense_rank().over(
        Window.partitionBy(*PLAYER_YEAR_KEYS).orderBy("teamid")
    )
    latest_stint_key = F.struct(
        F.isnull("stint"), -F.col("stint").cast("long"), "teamid"
    )
    seasons = (
        pre_aggregate_hot_keys(stints, PLAYER_YEAR_KEYS, _aggregate_stints_by_team)
        .withColumn("team_number", team_rank)
        .groupBy(*PLAYER_YEAR_KEYS)
        .agg(
            F.max("team_number").cast("long").alias("n_teams"),
            F.min(latest_stint_key)["teamid"].alias("last_team"),
            *sum_counts(*HITTING_COUNTS),
        )
    )
    seasons_with_pay = seasons.join(
        aggregate_season_pay(salaries), list(PLAYER_YEAR_KEYS), "left"
    )
    return seasons_with_pay.select(
        "*", batting_average(), slugging(), hr_per_million("pay")
    ).drop("doubles", "triples")


def _aggregate_stints_by_team(stints: DataFrame) -> DataFrame:
    return stints.groupBy(*SEASON_KEYS).agg(
        F.max("stint").alias("stint"), *sum_counts(*HITTING_COUNTS)
    )


def summarize_careers(
    batting: DataFrame, salaries: DataFrame, people: DataFrame, college: DataFrame
) -> DataFrame:
    """Return one row per batter with career totals, best home run year, earnings, birth country and school count."""
    # Pick the year with the most home runs, earliest on ties. A numeric key, unlike a struct, avoids a sort.
    best_hr_year = F.expr(
        f"max_by(yearid, CAST(hr AS decimal(20, 0)) * {2**32} - yearid)"
    )
    careers = (
        aggregate_batting(drop_null_keys(batting), PLAYER_YEAR_KEYS)
        .groupBy("playerid")
        .agg(
            F.min("yearid").alias("first_year"),
            F.max("yearid").alias("last_year"),
            F.count("*").alias("seasons"),
            *sum_counts("ab", "h", "hr"),
            best_hr_year.alias("best_hr_year"),
        )
        .select(
            "playerid",
            "first_year",
            "last_year",
            "seasons",
            "ab",
            "h",
            "hr",
            batting_average(),
            "best_hr_year",
        )
    )
    birth_countries = people.groupBy("playerid").agg(
        F.min("birthcountry").alias("birthcountry")
    )
    school_counts = college.groupBy("playerid").agg(
        F.count_distinct("schoolid").alias("n_schools")
    )
    return (
        careers.join(aggregate_career_earnings(salaries), "playerid", "left")
        .join(birth_countries, "playerid", "left")
        .join(school_counts, "playerid", "left")
        .fillna({"n_schools": 0})
    )


def season_leaders(
    batting: DataFrame, min_at_bats: int = 300, top_n: int = 10
) -> DataFrame:
    """Return the top players by slugging per league and year. Tied players share a rank and are all included.

    Spark applies the rank limit in each task before the shuffle, so only the top candidates
    of a large league-year reach the window.
    """
    seasons = aggregate_batting(
        drop_null_keys(batting, [*SEASON_KEYS, "lgid"]), ["yearid", "lgid", "playerid"]
    )
    slugging_window = Window.partitionBy("yearid", "lgid").orderBy(F.desc("slg"))
    return (
        seasons.filter(F.col("ab") >= min_at_bats)
        .select("yearid", "lgid", "playerid", "ab", "hr", slugging())
        .withColumn("slg_rank", F.rank().over(slugging_window))
        .filter(F.col("slg_rank") <= top_n)
    )


def compute_age_curve(
    batting: DataFrame,
    salaries: DataFrame,
    people: DataFrame,
    min_age: int = 15,
    max_age: int = 60,
) -> DataFrame:
    """Aggregate batting and pay by age. Seasons with an unknown or out-of-range age are grouped under null."""
    birth_years = people.groupBy("playerid").agg(F.min("birthyear").alias("birthyear"))
    seasons = (
        aggregate_batting(drop_null_keys(batting), PLAYER_YEAR_KEYS)
        .join(aggregate_season_pay(salaries), list(PLAYER_YEAR_KEYS), "left")
        .join(birth_years, "playerid", "left")
    )
    age = F.try_subtract("yearid", "birthyear")
    hr_with_known_pay = F.sum(F.when(F.isnotnull("pay"), F.col("hr")))
    return seasons.groupBy(F.when(age.between(min_age, max_age), age).alias("age")).agg(
        F.count("*").alias("n_seasons"),
        *sum_counts("ab", "h", "hr"),
        F.try_divide(F.sum("h"), F.sum("ab")).alias("ba"),
        F.count("pay").alias("paid_seasons"),
        F.avg("pay").alias("mean_pay"),
        per_million(hr_with_known_pay, F.sum("pay")).alias("hr_per_million"),
    )


def find_tenure_spells(batting: DataFrame, salaries: DataFrame) -> DataFrame:
    """Find each run of consecutive years a player batted for one team, with its batting totals and pay."""
    seasons = aggregate_batting(drop_null_keys(batting), SEASON_KEYS).join(
        aggregate_salaries(salaries, SEASON_KEYS, "pay"), list(SEASON_KEYS), "left"
    )
    # Gaps and islands: year minus row number is constant across consecutive years.
    row_number = F.row_number().over(
        Window.partitionBy("playerid", "teamid").orderBy("yearid")
    )
    return (
        seasons.withColumn("spell", F.col("yearid").cast("long") - row_number)
        .groupBy("playerid", "teamid", "spell")
        .agg(
            F.min("yearid").alias("first_year"),
            F.max("yearid").alias("last_year"),
            *sum_counts("ab", "hr"),
            F.sum("pay").alias("pay"),
        )
        .drop("spell")
    )


def summarize_school_alumni(
    college: DataFrame, schools: DataFrame, batting: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Aggregate alumni career totals per school. A player counts in full for every school attended."""
    attendance_keys = ["playerid", "schoolid"]
    totals = (
        drop_null_keys(college, attendance_keys)
        .select(*attendance_keys)
        .distinct()
        .join(
            aggregate_batting(drop_null_keys(batting), ["playerid"]), "playerid", "left"
        )
        .join(aggregate_career_earnings(salaries), "playerid", "left")
        .groupBy("schoolid")
        .agg(
            F.count("*").alias("n_alumni"),
            F.count("ab").alias("n_batted"),
            *sum_counts("ab", "h", "hr"),
            F.sum("earnings").alias("earnings"),
        )
    )
    school_names = schools.groupBy("schoolid").agg(
        F.min("name_full").alias("school_name")
    )
    return school_names.join(totals, "schoolid", "right").select(
        "*", batting_average(), hr_per_million("earnings")
    )
