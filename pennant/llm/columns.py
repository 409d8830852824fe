"""Text column expressions, and helpers that stop the optimizer from duplicating expensive expressions."""

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions import quoted

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text."""
    return F.size(split_words(text)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    A plain column expression would be inlined into every lambda that uses it and evaluated per element.
    """
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def total(numbers: Column, zero: int | float = 0) -> Column:
    """Sum an array column. The type of `zero` determines the result type."""
    return F.aggregate(numbers, F.lit(zero), lambda acc, x: acc + x)


def doubles(values: Sequence) -> Column:
    """Build a constant flat or nested array of doubles. JSON encoding keeps it to one plan node at any size."""
    is_nested = any(isinstance(value, Sequence) for value in values)
    return F.from_json(
        F.lit(json.dumps(values)),
        "array<array<double>>" if is_nested else "array<double>",
    )


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def free_name(stem: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"{stem}_{uuid4().hex[:12]}"


def get_quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoting their names to handle special characters."""
    return [F.col(quoted(name)) for name in df.columns]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same name.

    The struct is wrapped in a generator so that multiple references and downstream filters do not re-evaluate it.
    """
    temp_name = free_name("fields")
    with_struct = df.withColumn(temp_name, F.explode_outer(F.array(struct_column)))
    columns = {
        field: F.col(temp_name)[field]
        for field in with_struct.schema[temp_name].dataType.names
    }
    return with_struct.withColumns(columns).drop(temp_name)


def with_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Update `text`, and `n_chars` if present, in rows where `new_text` is not null."""
    updates = {"text": new_text} | (
        {"n_chars": F.length(new_text)} if "n_chars" in docs.columns else {}
    )
    return docs.withColumns(
        {name: F.coalesce(value, name) for name, value in updates.items()}
    )


def wrap_rows_in_struct(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct of the full input row, which `select("row.*")` restores unchanged."""
    return df.select(*columns, F.struct(*get_quoted_columns(df)).alias("row"))
