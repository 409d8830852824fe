"""Spend breakdowns, trends and anomaly detection."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.costs.categories import CostRule, match_first_rule
from pennant.costs.lines import (
    USAGE_KEYS,
    aggregate_daily_app_spend,
    filter_dated_lines,
    aggregate_spend,
    usage_month,
)
from pennant.functions.money import MONEY_TYPE, to_cents, percent, spend
from pennant.functions.text import blank_to_null
from pennant.operators.running import with_running_aggregates
from pennant.sources.workspace import checkpoint_reliably


def with_share(groups: DataFrame) -> DataFrame:
    """Add `pct`, each group's percentage of the total `amount` to one decimal place, or null if the total is 0."""
    with_total = groups.withColumn("total", groups.agg(spend()).scalar())
    return with_total.withColumn("pct", percent("amount", "total", 1)).drop("total")


def cost_drivers(lines: DataFrame) -> DataFrame:
    """Rank services and usage types by spend, with each one's share and the running total."""
    ranked = with_running_aggregates(
        aggregate_spend(lines, *USAGE_KEYS),
        keys=[],
        order=[F.desc("amount"), *USAGE_KEYS],
        sums={"n_above": F.lit(1), "amount_above": "amount"},
        totals={"total": "amount"},
    )
    return ranked.select(
        *USAGE_KEYS,
        "n_lines",
        "amount",
        percent("amount", "total", 1).alias("pct"),
        (F.col("n_above") + 1).alias("spend_rank"),
        (F.col("amount_above") + F.col("amount"))
        .cast(MONEY_TYPE)
        .alias("running_amount"),
    )


def aggregate_by_category(lines: DataFrame, rules: Sequence[CostRule]) -> DataFrame:
    """Compute spend and share of the total per cost category in a single pass over the billing lines."""
    category_spend = aggregate_spend(
        lines, match_first_rule(rules).category.alias("category")
    )
    # There is one row per category, so the collected list stays small.
    collected = category_spend.agg(
        F.collect_list(F.struct("*")).alias("sums"), spend().alias("total")
    )
    return (
        collected.select(F.inline("sums"), "total")
        .withColumn("pct", percent("amount", "total", 1))
        .drop("total")
    )


def compute_run_rate(lines: DataFrame) -> DataFrame:
    """Compute monthly and yearly run rates per service and usage type, averaged over all months in the data."""
    usage_spend = checkpoint_reliably(
        filter_dated_lines(lines)
        .groupBy(*USAGE_KEYS)
        .agg(spend().alias("amount"), F.collect_set(usage_month()).alias("months"))
    )
    n_months = (
        usage_spend.select(F.explode("months").alias("month"))
        .agg(F.count_distinct("month"))
        .scalar()
    )
    return (
        usage_spend.select(*USAGE_KEYS, "amount", n_months.alias("n_months"))
        .withColumn("monthly_rate", F.col("amount").cast("double") / F.col("n_months"))
        .withColumn("yearly_rate", 12 * F.col("monthly_rate"))
    )


def find_top_movers(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` app and service pairs by absolute month-over-month change in spend."""
    group_keys = ["app", "service"]
    monthly = aggregate_spend(
        filter_dated_lines(lines), usage_month(), blank_to_null("app"), "service"
    )

    # Duplicate each total into the following month so that pairs that start or stop are compared with 0.
    exploded = monthly.withColumn("months_later", F.explode(F.lit([0, 1])))
    compared = exploded.groupBy(
        F.add_months("usage_month", "months_later").alias("usage_month"), *group_keys
    ).agg(
        spend(where=F.col("months_later") == 1).alias("previous_amount"),
        spend(where=F.col("months_later") == 0).alias("amount"),
    )
    min_date, max_date = (
        lines.agg(agg_func("usage_date")).scalar() for agg_func in (F.min, F.max)
    )
    rank_window = Window.partitionBy("usage_month").orderBy(
        F.abs("difference").desc(), *group_keys
    )
    return (
        compared.filter(
            (F.col("usage_month") > min_date) & (F.col("usage_month") <= max_date)
        )
        .withColumn(
            "difference", (F.col("amount") - F.col("previous_amount")).cast(MONEY_TYPE)
        )
        .filter(F.col("difference") != 0)
        .withColumn("mover_rank", F.row_number().over(rank_window))
        # Spark applies this limit within each task before shuffling by month.
        .filter(F.col("mover_rank") <= top_n)
        .select(
            "usage_month",
            "mover_rank",
            *group_keys,
            "previous_amount",
            "amount",
            "difference",
        )
    )


def detect_anomalies(
    lines: DataFrame,
    window_days: int = 28,
    z_threshold: int = 3,
    min_excess: Decimal = Decimal(20),
) -> DataFrame:
    """Find days on which an app's spend was far above its mean over the preceding `window_days`.

    The excess must be above both `z_threshold` standard deviations and `min_excess`. Days without
    billing lines count as 0, and an app is evaluated only once it has `window_days` of history.
    """
    app_window = Window.partitionBy("app").orderBy("day")

    def trailing_sum(column: str) -> Column:
        # Subtracting two running sums is O(1) per row, whereas a sliding frame is O(window_days).
        before_today, before_window = (
            app_window.rangeBetween(Window.unboundedPreceding, -lag)
            for lag in (1, window_days + 1)
        )
        return F.zeroifnull(F.sum(column).over(before_today)) - F.zeroifnull(
            F.sum(column).over(before_window)
        )

    rolling_stats = (
        aggregate_daily_app_spend(lines)
        .withColumns({"day": F.unix_date("usage_date"), "today": to_cents("amount")})
        .withColumn("square", F.expr("today * today"))
        .withColumns(
            {
                "first_day": F.first("day").over(app_window),
                "total": trailing_sum("today"),
                "squares": trailing_sum("square"),
            }
        )
        .filter(f"day - first_day >= {window_days}")
    )
    # Values are in cents and scaled by `window_days`, so both threshold checks are exact integer comparisons.
    # Fall back to doubles for extreme amounts whose squares overflow 38 digits.
    excess = F.expr(f"today * {window_days} - total")
    variance = F.expr(
        f"try_multiply(squares, {window_days}) - try_multiply(total, total)"
    )
    stddev = F.sqrt(
        F.coalesce(
            variance,
            F.expr(f"greatest(double(squares) * {window_days} - pow(total, 2), 0)"),
        )
    )
    is_outlier = F.coalesce(
        F.try_multiply(excess, excess)
        > F.try_multiply(variance, F.lit(z_threshold**2)),
        excess > z_threshold * stddev,
    )
    return rolling_stats.filter(
        is_outlier & (excess > min_excess * 100 * window_days)
    ).select(
        "app",
        "usage_date",
        "amount",
        F.expr(f"double(total) / {100 * window_days} AS baseline"),
        (stddev / (100 * window_days)).alias("deviation"),
    )
