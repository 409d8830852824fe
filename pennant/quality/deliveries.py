"""Checks on the raw lines of a delivery, to detect errors that a permissive load would hide.

All checks take the archived lines: `file_id`, `dataset`, `line_no` (1 is the header) and `line`.
"""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.functions.fields import is_empty_line, parse_field_sql, split_fields
from pennant.functions.text import is_full_match
from pennant.operators.joins import null_safe_join
from pennant.sources.datasets import BASEBALL, BILLING, Dataset
from pennant.sources.workspace import materialize

FILE_KEYS = ("dataset", "file_id")

# From narrowest to widest: a value that fits one type fits all later ones.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# Patterns for unquoted fields that are guaranteed to parse, by type.
_SIMPLE_FIELD_PATTERNS = {
    "int": r"\d{0,9}",
    "double": r"(?:\d+(?:\.\d+)?)?",
    "string": r'[^",]*+',
}


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines, excluding headers and empty lines."""
    return lines.filter("line_no != 1").filter(~is_empty_line("line"))


def find_malformed_lines(
    lines: DataFrame, datasets: Sequence[Dataset] = BASEBALL
) -> DataFrame:
    """Return lines with the wrong field count or an unparseable number, along with the first invalid column."""
    # Fast path: a single regex match validates most lines, so only the rest are split into fields.
    matches_simple_pattern = _case_by_dataset(
        datasets,
        lambda dataset: is_full_match(
            "line",
            ",".join(_SIMPLE_FIELD_PATTERNS[f.data_type] for f in dataset.fields),
        ),
    )
    candidates_df = _dataset_records(lines, datasets).filter(~matches_simple_pattern)
    split_df = candidates_df.withColumns(
        {
            "fields": split_fields("line"),
            "declared": _case_by_dataset(datasets, _declared_columns),
        }
    )

    is_invalid_sql = f"value != '' AND {_type_rank_sql('value')} > spec.width"
    invalid_columns = F.expr(
        f"zip_with(fields, declared, (value, spec) -> if({is_invalid_sql}, spec.column_name, NULL))"
    )
    checked_df = split_df.withColumns(
        {
            "n_fields": F.size("fields"),
            "bad_column": F.get(F.array_compact(invalid_columns), 0),
        }
    )
    reason = F.expr("""
        CASE WHEN n_fields < size(declared) THEN 'too_few_fields'
             WHEN n_fields > size(declared) THEN 'too_many_fields'
             WHEN bad_column IS NOT NULL THEN 'bad_value' END
    """)
    report = checked_df.select(
        "file_id",
        "line_no",
        "dataset",
        "line",
        "n_fields",
        reason.alias("reason"),
        "bad_column",
    )
    return report.filter(F.isnotnull("reason"))


def detect_header_drift(
    lines: DataFrame, datasets: Sequence[Dataset] = (*BASEBALL, BILLING)
) -> DataFrame:
    """Report how each file's header differs from the declared header, along with the file's record count."""
    headers = _filter_datasets(lines, datasets).filter(F.col("line_no") == 1)
    declared_header = _case_by_dataset(
        datasets, lambda dataset: F.lit(",".join(dataset.headers))
    )
    headers = headers.withColumns(
        {"found": split_fields("line"), "declared": F.split(declared_header, ",")}
    )
    record_counts = (
        _dataset_records(lines, datasets).groupBy("file_id", "dataset").count()
    )

    actual = F.col("found")
    declared = F.col("declared")
    status = (
        F.when(actual == declared, "same")
        .when(
            F.transform(actual, _ascii_lower) == F.transform(declared, _ascii_lower),
            "case_only",
        )
        .when(F.sort_array(actual) == F.sort_array(declared), "reordered")
        .otherwise("changed")
    )
    extra_columns = F.filter(actual, lambda name: ~F.array_contains(declared, name))
    return headers.join(record_counts, ["file_id", "dataset"], "left").select(
        "file_id",
        "dataset",
        status.alias("status"),
        F.array_join(F.array_except(declared, actual), ",").alias("missing_columns"),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        F.zeroifnull("count").alias("n_records"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files whose records duplicate, line for line, an earlier file in the same dataset.

    A load would double-count these records. Files are compared by a 128-bit digest that is partially
    aggregated in each task, which avoids shuffling text or collecting whole files.
    """
    digest = F.expr(
        "struct(bit_xor(xxhash64(1, line_no, line)), bit_xor(xxhash64(2, line_no, line))) AS digest"
    )
    files = materialize(
        filter_data_lines(lines)
        .groupBy("file_id", "dataset")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count("*").alias("n_records"),
            digest,
        )
    )
    dedup_keys = ["dataset", "n_records", "digest"]
    earliest_files = files.groupBy(*dedup_keys).agg(
        F.expr("min(struct(landed_at, file_id)) AS first")
    )
    return (
        null_safe_join(files, earliest_files, dedup_keys)
        .filter("file_id != first.file_id")
        .withColumns(
            {
                "first_file_id": F.col("first.file_id"),
                "first_landed_at": F.col("first.landed_at"),
            }
        )
        .drop("digest", "first")
    )


def file_verdicts(
    lines: DataFrame, datasets: Sequence[Dataset] = BASEBALL
) -> DataFrame:
    """Return each file's `n_records` and `verdict`: 'bad_header', 'resent' or 'loaded'.

    A header must list the declared columns in order, ignoring case. A file is 'resent' if an earlier file with
    a valid header has the same records with the same counts, in any order. Files are compared by two sums of
    their line hashes, which avoids shuffling text or collecting whole files.
    """
    is_record = (F.col("line_no") != 1) & ~is_empty_line("line")
    declared = _case_by_dataset(
        datasets, lambda dataset: F.split(F.lit(",".join(dataset.headers).lower()), ",")
    )
    is_valid_header = (F.col("line_no") == 1) & (
        F.transform(split_fields("line"), _ascii_lower) == declared
    )
    hash_sums = [
        F.sum(F.when(is_record, F.xxhash64(F.lit(seed), "line").cast("decimal(28,0)")))
        for seed in (1, 2)
    ]
    files = (
        _filter_datasets(lines, datasets)
        .groupBy(*FILE_KEYS)
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count_if(is_record).alias("n_records"),
            F.bool_or(is_valid_header).alias("is_sound"),
            F.array(*hash_sums).alias("digest"),
        )
    )
    files = materialize(files)
    dedup_keys = ["dataset", "is_sound", "n_records", "digest"]
    earliest_files = files.groupBy(*dedup_keys).agg(
        F.expr("min(struct(landed_at, file_id)).file_id AS first_id")
    )
    verdict_sql = """
        CASE WHEN NOT is_sound THEN 'bad_header'
             WHEN n_records > 0 AND file_id != first_id THEN 'resent' ELSE 'loaded' END
    """
    return null_safe_join(files, earliest_files, dedup_keys).selectExpr(
        *FILE_KEYS, f"{verdict_sql} AS verdict", "n_records"
    )


def infer_column_types(
    lines: DataFrame, datasets: Sequence[Dataset] = BASEBALL
) -> DataFrame:
    """Infer the narrowest type for each declared column, and count the values that do not fit its declared type."""
    values = _dataset_records(lines, datasets).select(
        "dataset", F.posexplode(split_fields("line")).alias("position", "value")
    )
    type_rank = F.expr(_type_rank_sql("value")).alias("needed")
    type_counts = (
        values.filter("value != ''").groupBy("dataset", "position", type_rank).count()
    )

    datasets_df = lines.sparkSession.range(1).select(
        F.explode(F.lit([d.name for d in datasets])).alias("dataset")
    )
    columns_df = datasets_df.select(
        "dataset",
        F.posexplode(_case_by_dataset(datasets, _declared_columns)).alias(
            "position", "column"
        ),
    )
    return (
        columns_df.select("dataset", "position", "column.*")
        .join(type_counts, ["dataset", "position"], "left")
        .groupBy("dataset", "column_name", "declared_type")
        .agg(
            F.coalesce(
                F.get(F.lit(list(INFERRED_TYPES)), F.max("needed")), F.lit("string")
            ).alias("inferred_type"),
            F.zeroifnull(F.sum("count")).alias("n_values"),
            F.zeroifnull(
                F.sum(F.when(F.col("needed") > F.col("width"), F.col("count")))
            ).alias("n_unfit"),
        )
    )


def _filter_datasets(lines: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    return lines.filter(F.col("dataset").isin([dataset.name for dataset in datasets]))


def _dataset_records(lines: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    return filter_data_lines(_filter_datasets(lines, datasets))


def _case_by_dataset(
    datasets: Sequence[Dataset], build_expr: Callable[[Dataset], Column]
) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("dataset") == dataset.name, build_expr(dataset))
            for dataset in datasets
        ]
    )


def _declared_columns(dataset: Dataset) -> Column:
    """Return a dataset's columns as an array of (column_name, declared_type, width) structs."""
    structs_sql = ", ".join(
        f"named_struct('column_name', '{header}', 'declared_type', '{data_type}', 'width', {INFERRED_TYPES.index(data_type)})"
        for header, _, data_type in dataset.fields
    )
    return F.expr(f"array({structs_sql})")


def _type_rank_sql(value: str) -> str:
    """Build SQL for the index in `INFERRED_TYPES` of the narrowest type that a non-empty value fits."""
    when_clauses = [
        f"WHEN {parse_field_sql(value, data_type)} IS NOT NULL THEN {rank}"
        for rank, data_type in enumerate(INFERRED_TYPES)
    ]
    # Strings that sort after all digits cannot be numeric, so most text skips the regex checks.
    return f"CASE WHEN {value} >= ':' THEN {INFERRED_TYPES.index('string')} {' '.join(when_clauses)} END"


def _ascii_lower(name: Column) -> Column:
    return F.translate(name, ascii_uppercase, ascii_lowercase)
