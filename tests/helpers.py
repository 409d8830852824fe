"""Helpers for building test DataFrames and comparing results against reference SQL."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pennant.sources.datasets import Dataset

_SQL_TYPES = {"string": "varchar", "int": "integer", "timestamp_ntz": "timestamp"}


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame. Dates, timestamps and decimals may be given as strings."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table(to_arrow_schema(schema), rows), schema
    )


def make_dataset_df(
    spark: SparkSession, dataset: Dataset, columns: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame with a dataset's full schema. Columns not listed in `columns` are null."""
    row_dicts = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return table(
        spark,
        dataset.ddl,
        [[row.get(column) for column in dataset.columns] for row in row_dicts],
    )


def write_lines(path: Path, *lines: str) -> None:
    """Write a text file, creating parent directories if needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def list_data_files(table_dir: Path | str) -> set[Path]:
    """Return the relative paths of a table's Parquet files. Every write generates new file names."""
    return {path.relative_to(table_dir) for path in Path(table_dir).rglob("*.parquet")}


def make_arrow_table(schema: pa.Schema, rows: Iterable[Sequence]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    arrays = [
        pa.array(values).cast(field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.table(arrays, schema=schema)


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    return in_order(tuple(row) for row in result.collect())


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, so rounding errors do not reorder rows."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return non_float_key, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def fetch_sql_rows(sql: str, data_dir: Path | str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    return connect_duckdb(data_dir).sql(sql).fetchall()


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> int:
    """Assert that a DataFrame matches the SQL query's columns, types and rows, and return the row count."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert [(name, _SQL_TYPES.get(dtype, dtype)) for name, dtype in result.dtypes] == [
        (name, str(dtype).lower())
        for name, dtype in zip(expected.columns, expected.types, strict=True)
    ]
    expected_rows = expected.fetchall()
    assert_same_rows(rows_of(result), expected_rows)
    return len(expected_rows)


def assert_same_rows(found: Iterable[tuple], wanted: Iterable[tuple]) -> None:
    """Assert that two results contain the same rows in any order, comparing floats to nine digits."""
    found, wanted = in_order(found), in_order(wanted)
    for actual_row, expected_row in zip(found, wanted, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(found) == len(wanted), f"found {len(found)} rows, wanted {len(wanted)}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def get_physical_plan(result: DataFrame) -> str:
    """Return a DataFrame's physical plan. After `collect()`, this is the final executed plan."""
    return result._jdf.queryExecution().executedPlan().toString()
