"""Daily spend forecasts per app, used to raise budget alerts before the spend occurs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.costs.lines import aggregate_daily_app_spend
from pennant.functions.money import MONEY_TYPE
from pennant.sources.workspace import checkpoint_reliably

# Fraction of an app's days to winsorise in each tail, limiting the effect of spend spikes and refunds.
_OUTLIER_SHARE = 0.05
# Outliers are detected within windows of this length, so steady growth is not treated as an outlier.
_WINDOW_DAYS = 56


def forecast_month(
    lines: DataFrame, month: date, half_life_days: float = 14
) -> DataFrame:
    """Return daily `forecast` and `actual` spend for a month, for each app billed in the previous month.

    The forecast is the app's level times a weekday factor shared by all apps. The level is an exponentially
    weighted mean of winsorised daily spend. The model uses all history before `month` and no later data.

    Args:
        month: The first day of the month to forecast.
        half_life_days: Half-life of the exponential weights, in days.
    """
    history = checkpoint_reliably(_daily_spend_history(lines, month))
    weekday_factor = _weekday_factor(history)
    weight = F.pow(0.5, F.datediff(F.lit(month), "usage_date") / half_life_days)
    level = F.try_divide(F.sum(weight * F.col("spend")), F.sum(weight * weekday_factor))

    first_day = F.lit(month)
    day_offsets = F.sequence(F.lit(0), F.datediff(F.last_day(first_day), first_day))
    actuals = aggregate_daily_app_spend(
        lines.filter(F.col("usage_date").between(first_day, F.last_day(first_day)))
    )
    return (
        history.groupBy("app")
        .agg(
            F.greatest(level, F.lit(0.0)).alias("level"),
            F.max("last_billed").alias("last_billed"),
        )
        .filter(F.col("last_billed") >= F.add_months(first_day, -1))
        .withColumn("day", F.explode(day_offsets))
        .withColumn("usage_date", F.date_add(first_day, "day"))
        .join(actuals, ["app", "usage_date"], "left")
        .select(
            "app",
            "usage_date",
            F.zeroifnull("amount").cast(MONEY_TYPE).alias("actual"),
            (F.col("level") * weekday_factor).alias("forecast"),
        )
    )


def _daily_spend_history(lines: DataFrame, month: date) -> DataFrame:
    """Return each app's daily `spend` from its first billing line until `month`, zero-filled and winsorised."""
    next_billed = F.lead("usage_date").over(
        Window.partitionBy("app").orderBy("usage_date")
    )
    billed_days = aggregate_daily_app_spend(lines.filter(F.col("usage_date") < month))
    # Fill date gaps by exploding each billed day over the unbilled days that follow it.
    daily_spend = (
        billed_days.withColumn(
            "n_days", F.datediff(F.coalesce(next_billed, F.lit(month)), "usage_date")
        )
        .selectExpr(
            "app",
            "usage_date AS last_billed",
            "amount",
            "explode(sequence(0, n_days - 1)) AS later",
        )
        .selectExpr(
            "app",
            "last_billed",
            "last_billed + later AS usage_date",
            "if(later = 0, double(amount), 0) AS amount",
        )
        .withColumn(
            "stretch",
            F.floor((F.datediff(F.lit(month), "usage_date") - 1) / _WINDOW_DAYS),
        )
    )
    windows = daily_spend.groupBy("app", "stretch").agg(
        F.sort_array(
            F.collect_list(F.struct("amount", "usage_date", "last_billed"))
        ).alias("days")
    )
    n_outliers = F.floor(F.size("days") * _OUTLIER_SHARE).cast("int")
    lower_bound, upper_bound = (
        F.element_at("days", index).amount
        for index in (n_outliers + 1, -n_outliers - 1)
    )
    with_bounds = windows.select(
        "app",
        lower_bound.alias("lowest"),
        upper_bound.alias("highest"),
        F.inline("days"),
    )
    return with_bounds.select(
        "app",
        "usage_date",
        "last_billed",
        F.least(F.greatest("amount", "lowest"), "highest").alias("spend"),
    )


def _weekday_factor(history: DataFrame) -> Column:
    """Return mean spend on `usage_date`'s weekday relative to an average day, or 1 if data is insufficient."""
    means = dict(history.groupBy(F.weekday("usage_date")).agg(F.avg("spend")).collect())
    if len(means) < 7 or min(means.values()) <= 0:
        return F.lit(1.0)
    return F.lit([7 * means[weekday] / sum(means.values()) for weekday in range(7)])[
        F.weekday("usage_date")
    ]
