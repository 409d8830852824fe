"""Monthly budget alerts per app for actual spend, forecast spend and late-arriving billing lines."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.costs.lines import (
    aggregate_daily_app_spend,
    filter_budget_lines,
    aggregate_spend,
    usage_month,
)
from pennant.functions.dates import date_of, start_of_month
from pennant.functions.fields import AMOUNT_TYPE
from pennant.functions.money import MONEY_TYPE, to_cents, spend
from pennant.operators.joins import union_by_name


@dataclass(frozen=True)
class Budget:
    """An app's monthly spend limit and the fraction of it above which actual spend triggers an alert."""

    limit: Decimal = Decimal(500)
    alert_share: Decimal = Decimal("0.8")

    def alerts_on(self, amount: Column) -> Column:
        """Return whether an amount is strictly above the alert threshold."""
        return amount > self.limit * self.alert_share


DEFAULT_BUDGET = Budget()


def compute_actual_alerts(
    lines: DataFrame, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Return each app's monthly spend, alert flag and first date that ended above the threshold.

    `first_date` stays set even if later credits bring the month's spend back under the threshold.
    """
    first_breach = F.min(
        F.when(budget.alerts_on(F.col("month_to_date")), F.col("usage_date"))
    )
    return (
        _compute_month_to_date_spend(lines)
        .groupBy("app", "usage_month")
        .agg(
            spend().alias("actual"),
            budget.alerts_on(spend()).alias("alert"),
            first_breach.alias("first_date"),
        )
    )


def compute_forecast_alerts(
    lines: DataFrame, budget: Budget = DEFAULT_BUDGET
) -> DataFrame:
    """Forecast month-end spend from the run rate per app and billed day, and flag forecasts above the limit."""
    scaled_cents = to_cents("month_to_date") * F.dayofmonth(F.last_day("usage_date"))
    days_elapsed = F.dayofmonth("usage_date")
    return _compute_month_to_date_spend(lines).select(
        "app",
        "usage_date",
        "month_to_date",
        (scaled_cents.cast("double") / (100 * days_elapsed)).alias("forecast"),
        (scaled_cents > days_elapsed * (100 * budget.limit)).alias("alert"),
    )


def _compute_month_to_date_spend(lines: DataFrame) -> DataFrame:
    month_window = Window.partitionBy("app", "usage_month").orderBy("usage_date")
    daily_spend = aggregate_daily_app_spend(lines).select("*", usage_month())
    return daily_spend.withColumn(
        "month_to_date", F.sum("amount").over(month_window).cast(MONEY_TYPE)
    )


def find_restatements(
    lines: DataFrame, budget: Budget = DEFAULT_BUDGET, closing_day: int = 4
) -> DataFrame:
    """Find app-months with lines that arrived after month close, and flag any change in alert status.

    A month closes at the start of `closing_day` in the following month.
    """
    close_date = F.date_add(
        F.add_months(start_of_month("usage_date"), 1), closing_day - 1
    )
    is_late = date_of("exported_at") >= close_date
    closed_amount = spend(where=~is_late)
    final_amount = spend()
    return (
        filter_budget_lines(lines)
        .groupBy("app", usage_month())
        .agg(
            closed_amount.alias("closed_amount"),
            F.count_if(is_late).alias("late_lines"),
            F.max("exported_at").alias("last_exported_at"),
            final_amount.alias("final_amount"),
            (budget.alerts_on(closed_amount) != budget.alerts_on(final_amount)).alias(
                "alert_changed"
            ),
        )
        .filter(F.col("late_lines") > 0)
    )


def backtest_alerts(
    lines: DataFrame,
    limits: Sequence[Decimal],
    actual_percent: Decimal = Decimal(80),
    forecast_percent: Decimal = Decimal(100),
) -> DataFrame:
    """Replay billing lines by export date and count app-month outcomes for each `budget` and `alert`.

    An overrun is `caught` if the alert fired within its month, and `missed` otherwise. Other app-months count
    as `false_alarms` or `quiet`. Between exports, known spend is constant and its forecast decreases, so only
    days with an export need to be evaluated.
    """
    if not limits or min(*limits, actual_percent, forecast_percent) < 0:
        raise ValueError(
            "There must be a limit, and limits and percents must not be negative."
        )
    n_days = F.dayofmonth(F.last_day("usage_month"))
    day = F.col("day")
    known_spend = F.col("known")
    # Clamp the arrival day: exports before the month map to day 1, and those after it are capped at day 32.
    arrival_day = F.least(
        F.greatest(F.datediff(date_of("exported_at"), usage_month()) + 1, F.lit(1)),
        F.lit(32),
    )
    running_total = (
        F.sum("amount")
        .over(Window.partitionBy("app", "usage_month").orderBy("day"))
        .cast(MONEY_TYPE)
    )
    daily_spend = aggregate_spend(
        filter_budget_lines(lines), "app", usage_month(), arrival_day.alias("day")
    ).withColumn("known", running_total)

    def evaluate_alert(limit: Decimal, alert_type: str, condition: Column) -> Column:
        days_left = F.max(F.when(condition & (day <= n_days), n_days - day)).alias(
            "days_left"
        )
        return F.struct(
            *build_key(limit, alert_type), (spend() > limit).alias("overran"), days_left
        )

    def build_key(limit: Decimal, alert_type: str) -> list[Column]:
        return [
            F.lit(limit).cast(AMOUNT_TYPE).alias("budget"),
            F.lit(alert_type).alias("alert"),
        ]

    conditions = {
        (limit, "actual"): known_spend > limit * actual_percent / 100
        for limit in limits
    }
    conditions |= {
        (limit, "forecast"): (known_spend * n_days).cast(MONEY_TYPE)
        > day * (limit * forecast_percent / 100)
        for limit in limits
    }
    outcomes = daily_spend.groupBy("app", "usage_month").agg(
        F.array(
            *[evaluate_alert(*key, condition) for key, condition in conditions.items()]
        ).alias("all")
    )
    alert_keys = lines.sparkSession.range(1).select(
        F.inline(F.array(*[F.struct(*build_key(*key)) for key in conditions]))
    )
    return (
        union_by_name([outcomes.select(F.inline("all")), alert_keys])
        .groupBy("budget", "alert")
        .agg(
            F.expr("count_if(overran AND days_left IS NOT NULL) AS caught"),
            F.expr("count_if(overran AND days_left IS NULL) AS missed"),
            F.expr("count_if(NOT overran AND days_left IS NOT NULL) AS false_alarms"),
            F.expr("count_if(NOT overran AND days_left IS NULL) AS quiet"),
            F.expr("avg(days_left) FILTER (WHERE overran) AS mean_days_left"),
        )
    )
