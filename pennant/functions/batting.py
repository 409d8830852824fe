"""Batting and payroll ratios. Each is a ratio of sums, and is null if the denominator is zero or null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant.functions import ColumnOrName, as_column, quoted

HITTING_COUNTS = ("ab", "h", "doubles", "triples", "hr")
RATIO_PLACES = 4


def count_or_zero_sql(column: str) -> str:
    """Return SQL that casts a count to bigint, treating null as 0."""
    return f"coalesce(bigint({quoted(column)}), 0)"


def sum_counts(*columns: str) -> list[Column]:
    """Build a sum aggregate for each count column, keeping its name and treating nulls as 0."""
    return [
        F.expr(f"sum({count_or_zero_sql(column)}) AS {quoted(column)}")
        for column in columns
    ]


def round_ratio(ratio: Column) -> Column:
    """Round a ratio to four decimal places for reporting, with ties rounded away from zero."""
    return F.round(ratio, RATIO_PLACES)


def total_bases() -> Column:
    """Compute total bases. `h` already counts every hit once, so extra-base hits add only their extra bases."""
    return F.expr("h + doubles + 2 * triples + 3 * hr")


def batting_average() -> Column:
    """Compute hits per at-bat, aliased as `ba`."""
    return round_ratio(F.try_divide("h", "ab")).alias("ba")


def slugging() -> Column:
    """Compute total bases per at-bat, aliased as `slg`."""
    return round_ratio(F.try_divide(total_bases(), "ab")).alias("slg")


def per_million(count: ColumnOrName, pay: ColumnOrName) -> Column:
    """Compute a count per million dollars of pay, without rounding."""
    return F.try_divide(count, as_column(pay) / 1_000_000)


def hr_per_million(pay: ColumnOrName) -> Column:
    """Compute home runs per million dollars of pay, aliased as `hr_per_million`."""
    return round_ratio(per_million("hr", pay)).alias("hr_per_million")
