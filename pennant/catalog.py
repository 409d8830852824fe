"""Catalog of named queries: functions that take a SparkSession and a source directory and return a DataFrame."""

import inspect
import re
import sys
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERY_MODULES = (
    "pennant.plans.queries",
    "pennant.sources.queries",
    "pennant.quality.queries",
    "pennant.baseball.queries",
    "pennant.baseball.steps",
    "pennant.costs.queries",
    "pennant.governance.queries",
    "pennant.streaming.queries",
    "pennant.models.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    return {
        name: function
        for module in map(import_module, QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql(query: Query) -> str | None:
    """Load a query's reference SQL, or return None if the query has no single exact result.

    Each package stores its reference SQL in its `sql` directory, in the DuckDB dialect. The statements
    favor clarity over performance, and the tests validate the Spark jobs against them. A
    `{{package/name}}` placeholder expands to another statement as a subquery.
    """
    return _load_sql_statement(
        sys.modules[query.__module__].__package__, query.__name__
    )


def _load_sql_statement(package: str, name: str) -> str | None:
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    template = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"{{(\w+)/(\w+)}}",
        lambda match: "(\n"
        + _load_sql_statement(f"pennant.{match[1]}", match[2])
        + ")",
        template,
    )
