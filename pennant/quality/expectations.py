"""Named data quality rules, with their results and failing rows reported as tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions import any_of
from pennant.functions.batting import HITTING_COUNTS
from pennant.operators.joins import union_by_name
from pennant.quality.gate import FIRST_YEAR, LAST_YEAR, all_not_null
from pennant.session import run_concurrently
from pennant.sources.datasets import SEASON_KEYS
from pennant.sources.folders import join_path
from pennant.sources.tables import overwrite, store


@dataclass(frozen=True)
class Expectation:
    """A row-level data quality rule on one or more columns.

    With a `condition` (a SQL predicate), it checks only the rows where all of its columns are non-null.
    Without one, it checks every row and requires those columns to be non-null.
    """

    name: str
    columns: tuple[str, ...]
    condition: str | None = None

    def applies(self) -> Column:
        """Return a predicate that is true for rows the rule applies to."""
        return all_not_null(self.columns) if self.condition else F.lit(True)

    def broken(self) -> Column:
        """Return a predicate that is true for applicable rows that violate the rule."""
        return (
            self.applies() & ~F.expr(self.condition)
            if self.condition
            else ~all_not_null(self.columns)
        )


_SEASON_RULES = (
    Expectation("keys_present", SEASON_KEYS),
    Expectation(
        "year_in_range", ("yearid",), f"yearid BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
    ),
)
SUITES = {
    "batting": (
        *_SEASON_RULES,
        Expectation("stint_present", ("stint",)),
        Expectation(
            "counts_not_negative",
            HITTING_COUNTS,
            "least(ab, h, doubles, triples, hr) >= 0",
        ),
        Expectation("hits_within_at_bats", ("h", "ab"), "h <= ab"),
        Expectation(
            "extra_bases_within_hits",
            ("doubles", "triples", "hr", "h"),
            "bigint(doubles) + triples + hr <= h",
        ),
    ),
    "salaries": (
        *_SEASON_RULES,
        Expectation("salary_present", ("salary",)),
        Expectation("salary_not_negative", ("salary",), "salary >= 0"),
    ),
}


def evaluate_expectations(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return one row per rule with its `checked` and `failed` row counts, computed in a single pass."""
    result_structs = [
        F.struct(
            F.lit(rule.name), F.count_if(rule.applies()), F.count_if(rule.broken())
        )
        for rule in rules
    ]
    counts_df = df.agg(F.array(*result_structs).alias("results")).selectExpr(
        "inline(results) AS (rule_name, checked, failed)"
    )
    return counts_df.withColumn("passed", F.col("failed") == 0)


def find_failing_rows(df: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Return the rows that violate any rule, with the violated rule names in `broken_rules`."""
    violations = {rule.name: rule.broken() for rule in rules}
    violated_rule_names = F.array_compact(
        F.array(
            *[F.when(is_violated, name) for name, is_violated in violations.items()]
        )
    )
    return df.filter(any_of(violations.values())).withColumn(
        "broken_rules", violated_rule_names
    )


def run_suites(
    tables: Mapping[str, DataFrame],
    report_root: str,
    suites: Mapping[str, Sequence[Expectation]] = SUITES,
) -> DataFrame:
    """Validate each table against the suite with the same name, and return the stored results.

    Results are written to `<report_root>/results` and failing rows to `<report_root>/failing_<table>`.
    """
    results = union_by_name(
        evaluate_expectations(df, suites[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )
    failing_row_writers = [
        partial(
            overwrite,
            find_failing_rows(df, suites[name]),
            join_path(report_root, f"failing_{name}"),
        )
        for name, df in tables.items()
    ]
    store_results = partial(store, results, join_path(report_root, "results"))
    return run_concurrently(
        results.sparkSession, [store_results, *failing_row_writers]
    )[0]
