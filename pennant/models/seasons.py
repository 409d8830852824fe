"""Regression models that predict current-season pay and next-season home runs from batting history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.baseball.payroll import filter_positive_salaries
from pennant.baseball.players import PLAYER_YEAR_KEYS, aggregate_season_pay
from pennant.functions.batting import sum_counts
from pennant.models.linear import fit_linear
from pennant.operators.joins import null_safe_join
from pennant.quality.gate import drop_null_keys, year_in_range
from pennant.sources.workspace import checkpoint_reliably

FIRST_PREDICTED_YEAR = 2020

# Small samples are noisy, so career rates are smoothed with a prior of this many at-bats at typical rates.
_PRIOR_AT_BATS = 100
_PRIOR_RATES = {"h": 0.25, "hr": 0.02, "bb": 0.08}

# A team's pay effect is shrunk by half when it is estimated from this many player-seasons.
_TEAM_PRIOR_SEASONS = 20


def predict_salaries(
    batting: DataFrame, salaries: DataFrame, first_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Return actual and predicted log pay for each paid season from `first_year` on.

    The prediction is a regression on year, experience and batting up to that season, plus the shrunken
    mean residual of the player's main team. Both are fitted only on seasons before `first_year`.
    """
    features = {
        "year": F.col("yearid"),
        # Piecewise-linear terms: pay rises with experience in stages, then plateaus.
        **{
            f"experience_to_{years}": F.least("n_seasons", F.lit(years))
            for years in (3, 6, 10, 20)
        },
        **{
            f"log_{name}": _log_count(name)
            for name in ("g", "ab", "h", "hr", "career_ab", "career_hr")
        },
        **{f"{name}_rate": _career_rate(name) for name in _PRIOR_RATES},
        "at_bats": F.col("ab"),
        "usual_at_bats": F.col("career_ab") / F.col("n_seasons"),
    }
    examples = checkpoint_reliably(
        _season_and_career_totals(batting)
        .withColumns(features)
        .join(
            aggregate_season_pay(filter_positive_salaries(salaries)),
            list(PLAYER_YEAR_KEYS),
        )
        .select(
            *PLAYER_YEAR_KEYS, "main_team", *features, F.log("pay").alias("log_pay")
        )
    )
    is_training = F.col("yearid") < first_year
    base_log_pay = fit_linear(examples.filter(is_training), list(features), "log_pay")

    team_effect = F.sum(F.col("log_pay") - base_log_pay) / (
        F.count("*") + _TEAM_PRIOR_SEASONS
    )
    team_effects = (
        examples.filter(is_training)
        .groupBy("main_team")
        .agg(team_effect.alias("team_level"))
    )
    return null_safe_join(
        examples.filter(~is_training), team_effects, ["main_team"], "left"
    ).select(
        *PLAYER_YEAR_KEYS,
        "log_pay",
        (base_log_pay + F.zeroifnull("team_level")).alias("predicted_log_pay"),
    )


def project_home_runs(
    batting: DataFrame, first_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Return actual and projected home runs from `first_year` on, for players who played the previous season.

    The projection combines previous-season, three-season and career statistics, so an outlier year
    regresses towards the player's mean. It is fitted only on seasons before `first_year`.
    """
    career_window = Window.partitionBy("playerid").orderBy("yearid")
    recent_hr, recent_ab = (
        F.avg(name).over(career_window.rowsBetween(-2, 0)) for name in ("hr", "ab")
    )
    hr_rate = _career_rate("hr")
    features = {
        "previous_hr": F.col("hr"),
        "previous_ab": F.col("ab"),
        "recent_hr": recent_hr,
        "recent_ab": recent_ab,
        "usual_hr": F.col("career_hr") / F.col("n_seasons"),
        "hr_rate": hr_rate,
        "hr_at_previous_ab": hr_rate * F.col("ab"),
        "hr_at_recent_ab": hr_rate * recent_ab,
        "experience": F.col("n_seasons"),
        "ageing": F.col("n_seasons") * recent_hr,
    }
    # Pair each season's features with the next season's label to avoid target leakage.
    next_season = {
        "next_year": F.lead("yearid").over(career_window),
        "next_hr": F.lead("hr").over(career_window),
    }
    examples = checkpoint_reliably(
        _season_and_career_totals(batting)
        .withColumns(features | next_season)
        .filter(F.col("next_year") == F.col("yearid") + 1)
        .select(
            "playerid",
            F.col("next_year").alias("yearid"),
            *features,
            F.col("next_hr").alias("hr"),
        )
    )
    is_training = F.col("yearid") < first_year
    projection = fit_linear(examples.filter(is_training), list(features), "hr")
    return examples.filter(~is_training).select(
        *PLAYER_YEAR_KEYS,
        "previous_hr",
        "hr",
        F.greatest(projection, F.lit(0.0)).alias("predicted_hr"),
    )


def _season_and_career_totals(batting: DataFrame) -> DataFrame:
    """Return season totals and cumulative career totals, with one row per player and valid year."""
    seasons = (
        drop_null_keys(batting)
        .filter(year_in_range())
        .groupBy(*PLAYER_YEAR_KEYS)
        .agg(
            *sum_counts("g", "ab", *_PRIOR_RATES),
            F.max(F.struct("ab", "teamid"))["teamid"].alias("main_team"),
        )
    )
    cumulative_window = (
        Window.partitionBy("playerid")
        .orderBy("yearid")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    career_totals = {
        f"career_{name}": F.sum(name).over(cumulative_window)
        for name in ("ab", *_PRIOR_RATES)
    }
    return seasons.withColumns(
        {"n_seasons": F.count("*").over(cumulative_window), **career_totals}
    )


def _log_count(name: str) -> Column:
    return F.log1p(F.greatest(name, F.lit(0)))


def _career_rate(name: str) -> Column:
    count, at_bats = (
        F.greatest(f"career_{column}", F.lit(0)) for column in (name, "ab")
    )
    return (count + _PRIOR_RATES[name] * _PRIOR_AT_BATS) / (at_bats + _PRIOR_AT_BATS)
