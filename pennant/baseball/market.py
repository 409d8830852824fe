"""Player market analytics: team pay premiums and team rankings based on player moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.baseball.payroll import filter_positive_salaries
from pennant.operators.effects import fit_group_effects
from pennant.operators.joins import null_safe_join, union_by_name
from pennant.operators.pagerank import pagerank
from pennant.operators.running import with_running_aggregates
from pennant.quality.gate import drop_null_keys
from pennant.sources.workspace import materialize


def estimate_pay_premium(salaries: DataFrame) -> DataFrame:
    """Estimate each team's pay multiplier relative to what other teams would pay the same players.

    Log pay, centered on its yearly mean, is decomposed into player and team effects, both regularized
    towards zero. Employing expensive players does not by itself increase a team's premium.
    """
    log_salaries = filter_positive_salaries(salaries).withColumn(
        "log_pay", F.log("salary")
    )
    year_means = log_salaries.groupBy("yearid").agg(F.avg("log_pay").alias("year_mean"))
    player_team_stats = materialize(
        null_safe_join(log_salaries, year_means, ["yearid"])
        .groupBy("playerid", "teamid")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.col("log_pay") - F.col("year_mean")).alias("total"),
        )
    )
    team_counts = player_team_stats.groupBy("teamid").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_players")
    )
    premiums = fit_group_effects(player_team_stats).select(
        F.col("group").alias("teamid"), F.exp("effect").alias("premium")
    )
    return team_counts.join(premiums, "teamid")


def compute_team_pagerank(batting: DataFrame) -> DataFrame:
    """Compute each team's inbound and outbound move counts and its PageRank `score` in the player move graph."""
    career_order = ["yearid", "stint", "teamid"]
    valid_stints = drop_null_keys(batting, ["playerid", *career_order]).select(
        "playerid", *career_order
    )
    # A placeholder id can have stints with every team, so even a single player's partition is unbounded.
    previous_stint = {"previous": F.struct(*career_order)}
    stints = with_running_aggregates(
        valid_stints.distinct(),
        ["playerid"],
        career_order,
        sized_by=valid_stints,
        maxima=previous_stint,
    )

    # A stint with no team change has a null origin, but still adds its team as a graph node.
    origin = F.nullif("previous.teamid", "teamid").alias("origin")
    transition_counts = materialize(stints.groupBy(origin, "teamid").count())
    edges = transition_counts.filter(F.isnotnull("origin"))

    directional_counts = [
        transition_counts.select(
            "teamid", F.when(F.isnotnull("origin"), F.col("count")).alias("moves_in")
        ),
        edges.select(
            F.col("origin").alias("teamid"), F.col("count").alias("moves_out")
        ),
    ]
    team_moves = (
        union_by_name(directional_counts)
        .groupBy("teamid")
        .agg(*[F.zeroifnull(F.sum(c)).alias(c) for c in ("moves_in", "moves_out")])
    )
    scores = pagerank(transition_counts.select("teamid"), edges)
    return team_moves.join(scores.withColumnRenamed("node", "teamid"), "teamid")
