"""Team rosters, and approximate distinct player counts at any grain from compact HLL sketches stored per team-year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.functions.batting import sum_counts
from pennant.operators.joins import null_safe_join, union_by_name
from pennant.baseball.teams import TEAM_YEAR_KEYS
from pennant.functions.sketches import distinct_sketch_sql, sketch_key_sql
from pennant.quality.gate import drop_null_keys


def roster_sketches(batting: DataFrame) -> DataFrame:
    """Compute the exact row count and a mergeable HLL sketch of player ids per team and year."""
    sketch = F.expr(distinct_sketch_sql(sketch_key_sql("playerid")))
    return (
        drop_null_keys(batting)
        .groupBy(*TEAM_YEAR_KEYS)
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def estimate_distinct_players(sketches: DataFrame) -> DataFrame:
    """Estimate distinct player counts per team and decade, per team, per decade and overall."""
    decade = (F.floor(F.col("yearid") / 10) * 10).try_cast("int")
    grain = F.lit(["team_decade", "team", "decade", "all"])[F.grouping_id()]
    n_rows = F.sum("n_rows").alias("n_rows")
    merged_sketch = F.hll_union_agg("sketch")
    return (
        sketches.groupBy("teamid", decade.alias("decade"))
        .agg(n_rows, merged_sketch.alias("sketch"))
        .cube("teamid", "decade")
        .agg(
            grain.alias("grain"),
            n_rows,
            F.hll_sketch_estimate(merged_sketch).alias("players"),
        )
        .select("grain", "teamid", "decade", "n_rows", "players")
    )


def rosters(
    batting: DataFrame, salaries: DataFrame, people: DataFrame, college: DataFrame
) -> DataFrame:
    """Return one row per team, year and batter, with last name, most recent school, batting totals and pay.

    Both sides are aggregated to their keys before the join, so fan-out cannot inflate the totals.
    """
    season_keys = ["teamid", "yearid", "playerid"]
    count_cols = ["ab", "h", "hr"]
    facts = union_by_name(
        [
            batting.select(*season_keys, *count_cols, F.lit(True).alias("batted")),
            salaries.select(*season_keys, "salary"),
        ]
    )
    seasons = facts.groupBy(*season_keys).agg(
        *sum_counts(*count_cols),
        F.sum("salary").alias("pay"),
        F.max("batted").alias("batted")
    )
    latest_school_key = "struct(yearid IS NULL, -bigint(yearid), schoolid) AS school"
    player_attributes = union_by_name(
        [
            people.select("playerid", "namelast"),
            college.selectExpr("playerid", latest_school_key),
        ]
    )
    players = player_attributes.groupBy("playerid").agg(
        F.expr("min(namelast) AS namelast"), F.expr("min(school).schoolid AS schoolid")
    )
    return null_safe_join(
        seasons.filter("batted"), players, ["playerid"], "left"
    ).select(*season_keys, "namelast", "schoolid", *count_cols, "pay")
