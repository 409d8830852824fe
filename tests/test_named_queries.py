"""Tests that compare each named query with its reference SQL on sample, edge-case, extreme and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from pennant.catalog import load_expected_sql, discover_queries
from tests.helpers import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()


def check(spark: SparkSession, name: str, data_dir: str, *, has_rows: bool) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if sql := load_expected_sql(QUERIES[name]):
        n_rows = assert_matches_sql(result_df, sql, data_dir)
    else:
        # Approximate queries and models have separate accuracy tests.
        rows = result_df.collect()
        n_rows = len(rows)
        assert has_rows or all(row.n_rows == 0 for row in rows)
    assert n_rows > 0 or not has_rows
    plan = get_physical_plan(result_df)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module", params=["sample", "odd", "extreme", "empty"])
def checks(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[str, Future]]:
    """Submit the selected query checks for one dataset. They run concurrently because small jobs mostly wait."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        name: pool.submit(
            check, spark, name, data_dir, has_rows=request.param != "empty"
        )
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_result_and_plan(checks, name):
    checks[name].result()
