"""Readers for the CSV files under a landing root.

A dataset is located at `<root>/<Name>.csv`, which is a single file or a directory of files, or at
`<root>/dataset=<Name>/file_id=<id>/...`, the partitioned layout written by `pennant.sources.delivery`.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from pennant.functions import ColumnOrName, quoted
from pennant.functions.dates import as_utc
from pennant.functions.fields import (
    parse_csv_line,
    is_empty_line,
    parse_field_sql,
    split_fields,
)
from pennant.operators.joins import union_by_name
from pennant.sources.datasets import Dataset
from pennant.sources.folders import (
    join_path,
    exists,
    read_first_lines,
    make_folder,
    list_folder,
    escape_glob,
)
from pennant.sources.tables import MAX_BATCH_BYTES
from pennant.sources.workspace import materialize, materialize_with_metrics

# The partition column that exports use to separate multiline records from the rest.
HAS_LINE_BREAK = "has_line_break"

# The metadata for each file split takes about 300 bytes.
_MAX_BROADCAST_SPLITS = 200_000


class HeaderMismatchError(ValueError):
    """Raised when a delivered file's header does not match its dataset's declared columns."""


def delivery_folder(landing_root: str, dataset: Dataset) -> str:
    """Return the dataset's partition directory under the landing root."""
    return join_path(landing_root, f"dataset={dataset.name}")


def dataset_path(spark: SparkSession, landing_root: str, dataset: Dataset) -> str:
    """Return the dataset's partition directory if it exists, otherwise its `<Name>.csv` path."""
    partition_dir = delivery_folder(landing_root, dataset)
    return (
        partition_dir
        if exists(spark, partition_dir)
        else join_path(landing_root, f"{dataset.name}.csv")
    )


def parse_file_id(source_file: ColumnOrName) -> Column:
    """Extract the `file_id` from a file path, or null if the path has none."""
    return F.regexp_extract(source_file, r".*/file_id=(-?\d+)/", 1).try_cast("long")


def read_with_schema(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read files with the dataset's declared schema without dropping any records.

    Fields are mapped by position, regardless of the header. Extra fields are ignored; missing, empty and
    unparseable fields become null.
    """
    return with_declared_columns(read_lines(spark, path), dataset).select(
        *dataset.columns
    )


def stream_with_schema(
    spark: SparkSession,
    directory: str,
    dataset: Dataset,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream records from new files, parsed as in `read_with_schema`, with a `source_file` column."""
    make_folder(spark, directory)
    raw = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes).text(
        directory, recursiveFileLookup=True
    )
    return with_declared_columns(_drop_headers_and_empty_lines(raw), dataset).select(
        *dataset.columns, "source_file"
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each raw `line` with its `source_file`, skipping headers and blank lines (only spaces and tabs)."""
    return _drop_headers_and_empty_lines(
        spark.read.text(paths, recursiveFileLookup=True)
    )


def with_declared_columns(
    lines: DataFrame, dataset: Dataset, positions: Iterable[int] | None = None
) -> DataFrame:
    """Split each `line` into `fields` and add the dataset's typed columns, mapped in order by default."""
    mapping = zip(positions or range(len(dataset.fields)), dataset.fields, strict=True)
    exprs = [
        f"{parse_field_sql(f'get(fields, {i})', field.data_type)} AS {field.column}"
        for i, field in mapping
    ]
    return lines.withColumn("fields", split_fields("line")).selectExpr("*", *exprs)


def is_malformed(dataset: Dataset) -> Column:
    """Return whether a record has the wrong number of `fields` or an unparseable value."""
    conditions = [f"size(fields) != {len(dataset.fields)}"]
    for i, field in enumerate(dataset.fields):
        if field.data_type != "string":
            conditions.append(
                f"fields[{i}] != '' AND {parse_field_sql(f'fields[{i}]', field.data_type)} IS NULL"
            )
    # Bind `fields` once: in a filter, each reference to the column would split the line again.
    return F.expr(f"exists(array(fields), fields -> {' OR '.join(conditions)})")


def read_with_corrupt_lines(
    spark: SparkSession, path: str, dataset: Dataset
) -> DataFrame:
    """Read records as in `read_with_schema`, adding the raw text of malformed ones as `corrupt_line`."""
    corrupt_line = F.when(is_malformed(dataset), F.col("line")).alias("corrupt_line")
    return with_declared_columns(read_lines(spark, path), dataset).select(
        *dataset.columns, corrupt_line
    )


def read_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Return each file's header names. Like file listing, this takes one small request per file and no scan."""
    files = list(
        map(unquote, spark.read.text(path, recursiveFileLookup=True).inputFiles())
    )
    return {
        file: parse_csv_line(header)
        for file, header in zip(files, read_first_lines(spark, files))
    }


def validate_headers(spark: SparkSession, path: str, dataset: Dataset) -> None:
    """Raise `HeaderMismatchError` unless every header lists the declared columns in order (case-insensitive)."""
    for file, names in read_headers(spark, path).items():
        if list(map(str.lower, names)) != list(map(str.lower, dataset.headers)):
            raise HeaderMismatchError(
                f"{file} has the columns {names}, not {dataset.headers}."
            )


def read_by_header(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read files with columns in any order, mapping fields by each file's own header.

    Names must match exactly; for duplicate names, the last is used. Missing columns are null. Besides
    the typed columns, each record includes its `source_file`, `file_id` and raw `line`. Files with the
    same layout are read together with fixed positions, so each is scanned once and no join is needed.
    """
    layouts = defaultdict(list)
    for file, names in read_headers(spark, path).items():
        positions = {name: i for i, name in enumerate(names)}
        layouts[tuple(positions.get(header, -1) for header in dataset.headers)].append(
            escape_glob(file)
        )
    scans = layouts.items() if len(layouts) > 1 else [(next(iter(layouts), None), path)]
    records = union_by_name(
        with_declared_columns(read_lines(spark, paths), dataset, layout)
        for layout, paths in scans
    )
    return records.select(
        "source_file",
        parse_file_id("source_file").alias("file_id"),
        "line",
        *dataset.columns,
    )


def read_numbered_lines(
    spark: SparkSession, landing_root: str, datasets: Sequence[Dataset]
) -> DataFrame:
    """Read every line of the datasets' files into the `landing_lines` schema, plus `source_file`.

    Part files in a `file_id=<id>` directory form one logical file, and each repeats the header. Other files use
    a hash of their path as the id. `landed_at` is the file's modification time, unless the file is under a
    `landed=<epoch microseconds>` directory. A dataset with no files produces no rows.
    """
    paths = {
        dataset.name: dataset_path(spark, landing_root, dataset) for dataset in datasets
    }
    lines = union_by_name(
        spark.read.text(
            [path] if exists(spark, path) else [], recursiveFileLookup=True
        ).selectExpr(
            f"'{name}' AS dataset",
            "_metadata.file_path AS source_file",
            "_metadata.file_block_start AS split",
            "_metadata.file_modification_time AS changed_at",
            "monotonically_increasing_id() AS row",
            "value AS line",
        )
        for name, path in paths.items()
    )
    # Row ids are consecutive within a file split; materialize to keep them stable.
    lines = materialize(lines)
    splits, (n_splits,) = materialize_with_metrics(
        _compute_split_offsets(lines), "count(*)"
    )
    joined = lines.join(
        F.broadcast(splits) if n_splits <= _MAX_BROADCAST_SPLITS else splits,
        ["source_file", "split"],
    )
    line_no = "row - first_row + lines_before + 1 AS line_no"
    return joined.filter("row >= first_row").selectExpr(
        "file_id", "dataset", "landed_at", line_no, "line", "source_file"
    )


def read_inferred(
    spark: SparkSession, path: str, dataset: Dataset, *, multiline: bool = False
) -> DataFrame:
    """Read files that share a header, inferring the schema from all their values.

    Columns are renamed to their stored names. Declared strings stay strings, so the ids '007' and '7' remain
    distinct, and a declared numeric column inferred as a string keeps its parseable values.
    A file with a different header fails the read. `multiline` allows line breaks inside quotes, but
    limits parallelism to one task per file; for exports, it is derived from the partition directory.
    """
    if partitions := list_folder(spark, path, f"{HAS_LINE_BREAK}=*"):
        return union_by_name(
            read_inferred(
                spark, join_path(path, name), dataset, multiline=name.endswith("true")
            )
            for name in partitions
        )

    # Use a null sentinel that no file contains, so an empty field is null and "" is an empty string.
    options = {
        "header": True,
        "escape": '"',
        "recursiveFileLookup": True,
        "nullValue": "\x00null\x00",
    }
    reader = spark.read.options(**options, multiLine=multiline)
    declared_fields = {field.header.lower(): field for field in dataset.fields}
    schema, columns = StructType(), []
    for inferred_field in reader.csv(path, inferSchema=True).schema:
        field = declared_fields.get(inferred_field.name.lower())
        is_string = field is not None and field.data_type == "string"
        schema.add(
            inferred_field.name, StringType() if is_string else inferred_field.dataType
        )
        expr = quoted(inferred_field.name)
        if (
            field is not None
            and not is_string
            and inferred_field.dataType == StringType()
        ):
            expr = parse_field_sql(expr, field.data_type)
        columns.append(expr if field is None else f"{expr} AS {field.column}")
    return reader.csv(path, schema=schema, enforceSchema=False).selectExpr(*columns)


def _drop_headers_and_empty_lines(raw: DataFrame) -> DataFrame:
    """Drop empty lines and the first line of each text file.

    Spark's CSV reader skips headers, but also drops lines with only control characters. The text reader keeps every
    line but has no line numbers, so an Arrow UDF flags headers. It receives one integer per line, never the text.
    """

    def flag_headers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = 0
        for batch in batches:
            file_hashes = np.concatenate([[previous_hash], batch.fill_null(0)])
            previous_hash = file_hashes[-1]
            yield pa.array(
                (file_hashes[1:] != file_hashes[:-1]) & (file_hashes[1:] != 0)
            )

    # A single task reads a file's first split in order, so a change in the file hash marks a header.
    first_split = "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, NULL) AS first_split"
    lines = raw.selectExpr(
        "value AS line", "_metadata.file_path AS source_file", first_split
    )
    flagged = lines.withColumn(
        "is_header",
        F.arrow_udf(flag_headers, "boolean").asNondeterministic()("first_split"),
    )
    return flagged.filter(~F.col("is_header") & ~is_empty_line("line")).select(
        "line", "source_file"
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return each split's logical file, its `first_row` after any repeated header, and its `lines_before` offset."""
    file_id = F.coalesce(
        parse_file_id("source_file"), F.shiftrightunsigned(F.xxhash64("source_file"), 1)
    )
    path_timestamp = F.timestamp_micros(
        F.regexp_extract("source_file", r".*/landed=(-?\d+)/", 1).try_cast("long")
    )
    splits = lines.groupBy("dataset", "source_file", "split", "changed_at").agg(
        F.min("row").alias("row"), F.count("*").alias("n")
    )
    splits = splits.withColumns(
        {
            "file_id": file_id,
            "landed_at": as_utc(F.coalesce(path_timestamp, "changed_at")),
        }
    )

    window = Window.partitionBy("dataset", "file_id").orderBy(
        F.length("source_file"), "source_file", "split"
    )
    splits = splits.withColumn(
        "n_skipped",
        ((F.col("split") == 0) & (F.row_number().over(window) > 1)).cast("int"),
    )
    lines_before = F.sum(F.col("n") - F.col("n_skipped")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_row = (F.col("row") + F.col("n_skipped")).alias("first_row")
    return splits.select(
        "source_file",
        "split",
        "file_id",
        "landed_at",
        first_row,
        F.zeroifnull(lines_before).alias("lines_before"),
    )
