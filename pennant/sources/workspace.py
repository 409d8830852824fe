"""Persist intermediate results to the cluster's shared directory so that they survive executor loss."""

import atexit
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, lru_cache
from tempfile import TemporaryDirectory
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pennant.sources.folders import (
    OwnedFolder,
    join_path,
    exists,
    write_marker,
    list_folder,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_COMPLETE = "_COMPLETE"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on one machine may go without it, and then gets a temporary folder. On a
    cluster such a folder would be a different one on every machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_temp_dir()


@cache
def _get_temp_dir() -> str:
    temp_dir = TemporaryDirectory(prefix="pennant-", ignore_cleanup_errors=True)
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_work_dir(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared directory."""
    return join_path(get_shared_dir(spark), f"{label}-{uuid4().hex}")


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet in the shared directory, retained until the application exits.

    A checkpoint inherits the optimizer's size estimate, whereas a table reports its actual size. This lets
    Spark broadcast small results and prevents estimation errors from compounding across iterations.
    """
    spark = rows.sparkSession
    path = join_path(_get_staging_root(spark, get_shared_dir(spark)), uuid4().hex)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@lru_cache(maxsize=1)
def _get_staging_root(spark: SparkSession, shared: str) -> str:
    staging_dir = OwnedFolder(spark, shared)
    staging_dir.remove_at_exit()
    return staging_dir.path


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, list]:
    """Materialize the DataFrame and return it with the values of SQL aggregates observed in the same pass."""
    metric_exprs = {f"measure_{index}": sql for index, sql in enumerate(aggregates)}
    observation = Observation()
    table = materialize(
        rows.observe(
            observation,
            *[F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()],
        )
    )
    metrics = observation.get
    return table, [metrics[name] for name in metric_exprs]


def load_or_compute(
    spark: SparkSession, result_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a previously completed result from `result_dir`, or compute it and save it there permanently.

    Each attempt writes to its own subdirectory, so incomplete attempts are skipped and nothing is deleted.
    """
    attempt_dirs = [
        join_path(result_dir, name)
        for name in list_folder(spark, result_dir, "attempt-[0-9][0-9][0-9][0-9]")
    ]
    if not attempt_dirs or not exists(spark, join_path(attempt_dirs[-1], _COMPLETE)):
        next_attempt = (
            int(attempt_dirs[-1].rpartition("-")[2]) + 1 if attempt_dirs else 1
        )
        attempt_dirs.append(join_path(result_dir, f"attempt-{next_attempt:04}"))
        compute().write.parquet(attempt_dirs[-1])
        write_marker(spark, join_path(attempt_dirs[-1], _COMPLETE))
    return spark.read.parquet(attempt_dirs[-1])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within a `with` block. Lineage is preserved so that lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
