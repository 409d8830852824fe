"""Billing line filters and base aggregations shared by the cost reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions import ColumnOrName
from pennant.functions.dates import start_of_month
from pennant.functions.money import spend
from pennant.functions.text import has_text, null_to_empty

# Maps each cost allocation tag to its column name.
TAG_COLUMNS = {"App": "app", "Env": "env", "Owner": "owner", "CostCenter": "costcenter"}

# Grouping keys that identify the type of charge.
USAGE_KEYS = ("service", "usage_type")


def usage_month() -> Column:
    """Return `usage_date` truncated to the first day of the month, aliased as `usage_month`."""
    return start_of_month("usage_date").alias("usage_month")


def build_usage_label() -> Column:
    """Build `label` as `service|usage_type`, with nulls as empty and the service's pipes and backslashes escaped."""
    escaped_service = F.regexp_replace(null_to_empty("service"), r"[\\|]", r"\\$0")
    return F.concat(escaped_service, F.lit("|"), null_to_empty("usage_type")).alias(
        "label"
    )


def parse_usage_label(label: ColumnOrName) -> list[Column]:
    """Parse a usage label into `service` and `usage_type` columns."""
    service, usage_type = (
        F.regexp_extract(label, r"(?s)\A((?:[^\\|]++|\\.)*+)\|(.*)", group)
        for group in (1, 2)
    )
    return [
        F.regexp_replace(service, r"\\([\\|])", "$1").alias("service"),
        usage_type.alias("usage_type"),
    ]


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null usage date."""
    return lines.filter(F.isnotnull("usage_date"))


def filter_budget_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that count against an app's budget: those with a usage date and a non-blank app."""
    return filter_dated_lines(lines).filter(has_text("app"))


def aggregate_spend(lines: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return `n_lines` and the total `amount` per key. Null keys form their own group."""
    return lines.groupBy(*keys).agg(
        F.count("*").alias("n_lines"), spend().alias("amount")
    )


def aggregate_daily_app_spend(lines: DataFrame) -> DataFrame:
    """Sum `amount` per app and usage date. Days without billing lines are omitted."""
    return aggregate_spend(filter_budget_lines(lines), "app", "usage_date").drop(
        "n_lines"
    )
