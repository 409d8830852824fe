"""Single-pass column profiling."""

from pyspark.sql import DataFrame

from pennant.functions import quoted
from pennant.functions.sketches import distinct_sketch_sql, sketch_key_sql
from pennant.functions.text import has_text_sql


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row, null and blank-string counts and an approximate distinct count for each column.

    Tasks exchange one small sketch per column, so the values themselves are never shuffled.
    """
    # Spark evaluates sketch arguments in interpreted mode, so compute them in an earlier projection that uses codegen.
    input_exprs, profile_exprs = [], []
    for i, (name, data_type) in enumerate(df.dtypes):
        is_blank = (
            f"{quoted(name)} IS NOT NULL AND NOT {has_text_sql(name)}"
            if data_type == "string"
            else "false"
        )
        input_exprs += [
            f"{sketch_key_sql(name)} AS key_{i}",
            f"{is_blank} AS blank_{i}",
        ]
        profile_exprs.append(
            f"{_profile_sql(f'key_{i}', f'blank_{i}')} AS {quoted(name)}"
        )
    profiles = df.selectExpr(*input_exprs).selectExpr(*profile_exprs)
    return profiles.unpivot([], None, "column_name", "profile").select(
        "column_name", "profile.*"
    )


def _profile_sql(key: str, is_blank: str) -> str:
    return f"""struct(
        count(*) AS n_rows,
        count(*) - count({key}) AS n_null,
        count_if({is_blank}) AS n_blank,
        hll_sketch_estimate({distinct_sketch_sql(key)}) AS n_distinct
    )"""
