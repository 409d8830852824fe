"""Writers that export archived lines and stored tables as CSV files under a landing root."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pennant.functions import any_of
from pennant.functions.dates import to_epoch_micros
from pennant.operators.joins import broadcast_if_small, union_by_name
from pennant.session import shuffle_tasks
from pennant.sources.datasets import Dataset
from pennant.sources.folders import join_path, make_folder
from pennant.sources.landing import HAS_LINE_BREAK, delivery_folder
from pennant.sources.tables import read_table
from pennant.sources.workspace import materialize_with_metrics, new_work_dir

PART_BYTES = 256 * 1024**2


def write_landing_files(
    lines: DataFrame,
    landing_root: str,
    datasets: Sequence[Dataset],
    *,
    group_by: Sequence[str] = (),
    part_bytes: int = PART_BYTES,
) -> None:
    """Append the files archived in `lines` (dataset, file_id, line_no, line) to a landing root.

    Line content and order are preserved. A large file is split into part files of about `part_bytes`, which
    share a directory, are ordered by name and each start with the header. Within a dataset's directory,
    files are further partitioned by the `group_by` columns.
    """
    file_keys = ["dataset", *group_by, "file_id"]
    dataset_names = [dataset.name for dataset in datasets]
    selected = lines.filter(F.col("dataset").isin(dataset_names)).select(
        *file_keys, "line_no", "line"
    )
    files = selected.groupBy(*file_keys).agg(
        # Use an empty line for a missing header; otherwise readers would treat the first record as the header.
        F.expr(
            "coalesce(get(collect_list(line) FILTER (WHERE line_no = 1), 0), '') AS header"
        ),
        F.expr(f"sum(octet_length(line) + 1) / {part_bytes} AS size"),
        F.expr("greatest(double(max(line_no)), 1) AS last_line"),
    )
    metrics = (
        "zeroifnull(ceil(sum(size)))",
        "coalesce(max(n_parts), 1)",
        "count_if(n_parts > 1)",
    )
    files, (n_full_parts, max_parts, n_large_files) = materialize_with_metrics(
        files.withColumn("n_parts", F.ceil("size")), *metrics
    )
    large_files = broadcast_if_small(
        files.filter("n_parts > 1").drop("header"), n_large_files
    )
    part = "zeroifnull(least(floor(greatest(line_no, 0) / last_line * n_parts), n_parts - 1)) AS part"
    records = (
        selected.filter("line_no != 1")
        .join(large_files, file_keys, "left")
        .selectExpr(*file_keys, part, "line_no", "line")
    )
    headers = files.selectExpr(
        *file_keys, "explode(sequence(0, n_parts - 1)) AS part", "header AS line"
    )

    # Assign a file's parts to consecutive partitions, since output file names include the partition id.
    n_buckets = max(n_full_parts, shuffle_tasks(lines.sparkSession))
    partition_id = F.pmod(F.xxhash64(*file_keys), F.lit(n_buckets)) + F.col("part")
    (
        union_by_name([headers, records])
        .repartitionById(n_buckets + max_parts - 1, partition_id.cast("int"))
        .sortWithinPartitions(*file_keys, F.asc_nulls_first("line_no"))
        .select(*file_keys, "line")
        .write.mode("append")
        .partitionBy(*file_keys)
        .text(landing_root)
    )
    prepare_landing(lines.sparkSession, landing_root, datasets)


def prepare_landing(
    spark: SparkSession, landing_root: str, datasets: Sequence[Dataset]
) -> None:
    """Create each dataset's directory, so a dataset with no files reads as empty rather than missing."""
    for dataset in datasets:
        make_folder(spark, delivery_folder(landing_root, dataset))


def restore_delivery(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[Dataset],
    *,
    timed: bool = False,
) -> str:
    """Restore the given datasets from the `landing_lines` table to a new landing root and return its path.

    If `timed` is set, files are also partitioned by their original arrival time.
    """
    lines = read_table(spark, data_dir, "landing_lines")
    landing_root = new_work_dir(spark, "landing")
    if timed:
        arrival_times = lines.groupBy("dataset", "file_id").agg(
            to_epoch_micros(F.min("landed_at")).alias("landed")
        )
        arrival_times, (n_files,) = materialize_with_metrics(arrival_times, "count(*)")
        lines = lines.join(
            broadcast_if_small(arrival_times, n_files), ["dataset", "file_id"]
        )
    write_landing_files(
        lines, landing_root, datasets, group_by=["landed"] if timed else []
    )
    return landing_root


def export_csv(rows: DataFrame, landing_root: str, dataset: Dataset) -> None:
    """Write a table as CSV files with headers to the new directory `<landing_root>/<Name>.csv`.

    Values are preserved: whitespace is not trimmed, null is an empty field and an empty string is `""`. There
    is no shuffle, so `spark.sql.files.maxPartitionBytes` controls the output file size. Multiline
    records are written to separate files so that the other files remain splittable.
    """
    string_columns = [
        F.col(field.header) for field in dataset.fields if field.data_type == "string"
    ]
    has_line_break = any_of(
        column.contains(char) for column in string_columns for char in "\r\n"
    ).eqNullSafe(True)
    records = rows.selectExpr(*dataset.columns).toDF(*dataset.headers)

    def write_partition(df: DataFrame, value: str) -> None:
        writer = df.write.options(
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        writer.csv(
            join_path(landing_root, f"{dataset.name}.csv", f"{HAS_LINE_BREAK}={value}"),
            header=True,
            escape='"',
        )

    # Most tables have no multiline records and need only one pass.
    observation = Observation()
    write_partition(
        records.observe(observation, F.count_if(has_line_break).alias("n")).filter(
            ~has_line_break
        ),
        "false",
    )
    if observation.get["n"]:
        write_partition(records.filter(has_line_break), "true")
