"""Jobs for billing exports, where column names and order can vary by file."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.costs.categories import read_rules
from pennant.costs.report import build_report_rows, format_report
from pennant.costs.savings import cost_review
from pennant.sources.datasets import BILLING
from pennant.sources.folders import join_path
from pennant.sources.landing import read_by_header
from pennant.sources.tables import overwrite, store

_PROVENANCE_COLUMNS = ("file_id", "source_file", "line")


class InvalidAmountError(ValueError):
    """A billing record has a blank or malformed amount."""


def load_billing(
    spark: SparkSession, billing_folder: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite the typed billing table with the exported records, and return it.

    Records without a valid amount overwrite the table at `quarantine_path`, with their source file and raw line.
    """
    is_rejected = F.isnull("amount")
    records = read_by_header(spark, billing_folder, BILLING)
    # Re-reading the files for the few rejected lines is cheaper than caching all parsed records.
    overwrite(
        records.filter(is_rejected).select(*_PROVENANCE_COLUMNS).hint("rebalance"),
        quarantine_path,
    )
    return store(records.filter(~is_rejected).drop("source_file", "line"), table_path)


def write_cost_review(
    spark: SparkSession, billing_folder: str, rules_file: str | Path, review_root: str
) -> DataFrame:
    """Write and return a cost review of the exports, using the categories and savings rates in a rules file.

    Overwrites `<review_root>/review`. Records missing a valid amount or date overwrite `<review_root>/set_aside`.
    """
    rules = read_rules(rules_file)
    is_valid = F.isnotnull("amount") & F.isnotnull("usage_date")
    records = read_by_header(spark, billing_folder, BILLING)
    overwrite(
        records.filter(~is_valid).select(*_PROVENANCE_COLUMNS).hint("rebalance"),
        join_path(review_root, "set_aside"),
    )
    return store(
        cost_review(records.filter(is_valid), rules), join_path(review_root, "review")
    )


def write_cost_report(
    spark: SparkSession, billing_folder: str, report_path: str, *, strict: bool = False
) -> DataFrame:
    """Write the cost report for the exports as text files at `report_path`, and return its rows.

    Records without a valid amount are counted as rejected. With `strict`, they raise
    `InvalidAmountError` instead, before anything is written.
    """
    records = read_by_header(spark, billing_folder, BILLING)
    if strict and (
        invalid_row := records.filter(F.isnull("amount"))
        .select("source_file", "line")
        .first()
    ):
        raise InvalidAmountError(
            f"No readable amount in {invalid_row.source_file}: {invalid_row.line!r}"
        )
    report = build_report_rows(records)
    format_report(report).write.mode("overwrite").text(report_path)
    return report
