"""Cost reports exposed as named queries over a directory containing the `billing_lines` table."""

from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.costs import budgets, chargeback, report, savings, spending, tags
from pennant.costs.budgets import DEFAULT_BUDGET, Budget
from pennant.costs.categories import DEFAULT_RULES_FILE, read_rules
from pennant.costs.lines import (
    USAGE_KEYS,
    build_usage_label,
    aggregate_spend,
    parse_usage_label,
)
from pennant.sources.tables import read_table

_LIMIT = DEFAULT_BUDGET.limit
_ALERT_SHARE = DEFAULT_BUDGET.alert_share


def _read_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "billing_lines")


def total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend across all billing lines."""
    return aggregate_spend(_read_billing_lines(spark, data_dir)).select(
        F.col("amount").alias("total")
    )


def spend_by_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend per service and usage type."""
    return aggregate_spend(_read_billing_lines(spark, data_dir), *USAGE_KEYS).drop(
        "n_lines"
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of total spend for each service and usage type."""
    return spending.with_share(spend_by_usage(spark, data_dir))


def sort_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort services and usage types by descending spend, breaking ties by name."""
    return spend_by_usage(spark, data_dir).orderBy(F.desc("amount"), *USAGE_KEYS)


def usage_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend per `service|usage type` label for single-axis charts, and parse each label back into columns."""
    return aggregate_spend(spend_by_usage(spark, data_dir), build_usage_label()).select(
        "label", *parse_usage_label("label"), "amount"
    )


def report_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the cost report for the billing table as lines of text."""
    return report.format_report(
        report.build_report_rows(_read_billing_lines(spark, data_dir))
    )


def cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank services and usage types by spend, with each one's share and the running total."""
    return spending.cost_drivers(_read_billing_lines(spark, data_dir))


def spend_by_category(
    spark: SparkSession, data_dir: str, rules: Path = DEFAULT_RULES_FILE
) -> DataFrame:
    """Aggregate spend by the cost categories in a rules file, with unmatched spend under 'other'."""
    return spending.aggregate_by_category(
        _read_billing_lines(spark, data_dir), read_rules(rules)
    )


def monthly_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average monthly and yearly spend for each service and usage type."""
    return spending.compute_run_rate(_read_billing_lines(spark, data_dir))


def spend_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's ten app and service pairs with the largest month-over-month change in spend."""
    return spending.find_top_movers(_read_billing_lines(spark, data_dir))


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an app's spend spiked above its trailing four-week baseline."""
    return spending.detect_anomalies(_read_billing_lines(spark, data_dir))


def tag_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and sum spend for each combination of populated tags."""
    return tags.aggregate_by_tag_presence(_read_billing_lines(spark, data_dir))


def tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of billing lines that have each cost tag."""
    return tags.compute_coverage(_read_billing_lines(spark, data_dir))


def tag_coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly coverage of each cost tag by line count and by spend."""
    return tags.compute_coverage_trend(_read_billing_lines(spark, data_dir))


def tag_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which services and environments lack each cost tag."""
    return tags.gaps(_read_billing_lines(spark, data_dir))


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants of tag values, and the spend that budgets and statements miss as a result."""
    return tags.find_spelling_variants(_read_billing_lines(spark, data_dir))


def owner_tag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for missing owner tags from the latest tagged lines with the same app and env."""
    return tags.backfill_owners(_read_billing_lines(spark, data_dir))


def budget_actual(
    spark: SparkSession,
    data_dir: str,
    limit: Decimal = _LIMIT,
    alert_share: Decimal = _ALERT_SHARE,
) -> DataFrame:
    """Flag app-months above the alert threshold (80% of budget by default), with the date it was first exceeded."""
    return budgets.compute_actual_alerts(
        _read_billing_lines(spark, data_dir), Budget(limit, alert_share)
    )


def budget_forecast(
    spark: SparkSession, data_dir: str, limit: Decimal = _LIMIT
) -> DataFrame:
    """Forecast each app's month-end spend as of every billed day, and flag forecasts above the budget."""
    return budgets.compute_forecast_alerts(
        _read_billing_lines(spark, data_dir), Budget(limit)
    )


def late_billing_restatements(
    spark: SparkSession,
    data_dir: str,
    limit: Decimal = _LIMIT,
    alert_share: Decimal = _ALERT_SHARE,
) -> DataFrame:
    """Show how lines that arrived after month close changed each app's spend and alert status."""
    return budgets.find_restatements(
        _read_billing_lines(spark, data_dir), Budget(limit, alert_share)
    )


def budget_alert_backtest(
    spark: SparkSession,
    data_dir: str,
    limits: tuple[Decimal, ...] = (_LIMIT / 2, _LIMIT, _LIMIT * 2),
    actual_percent: Decimal = Decimal(80),
    forecast_percent: Decimal = Decimal(100),
) -> DataFrame:
    """Backtest alerts against several budget limits, counting caught overruns, missed overruns and false alarms."""
    return budgets.backtest_alerts(
        _read_billing_lines(spark, data_dir), limits, actual_percent, forecast_percent
    )


def savings_estimate(
    spark: SparkSession, data_dir: str, rules: Path | None = None
) -> DataFrame:
    """Estimate savings from spot compute, lifecycle rules and terminating idle clusters, or from a rules file."""
    return savings.estimate_savings(
        _read_billing_lines(spark, data_dir),
        savings.build_levers(read_rules(rules)) if rules else savings.DEFAULT_LEVERS,
    )


def spot_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the move from on-demand to spot compute by month, environment and node type."""
    return savings.compute_spot_adoption(_read_billing_lines(spark, data_dir))


def savings_plan_commitment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily commitment that would have minimized production compute cost in each quarter."""
    return savings.find_optimal_commitment(_read_billing_lines(spark, data_dir))


def showback_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly showback statements by cost center, owner and app, with subtotals at every level."""
    return chargeback.build_showback(_read_billing_lines(spark, data_dir))


def untagged_spend_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate spend without a cost center to the cost centers that use the same service, exact to the cent."""
    return chargeback.allocate_untagged(_read_billing_lines(spark, data_dir))
