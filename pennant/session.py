"""Spark session configuration and helpers for running steps concurrently in one session."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Per-session reference counts: the number of active `preferring` contexts using each setting.
_open_blocks: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()
_settings_lock = Lock()


def build_session(
    app_name: str = "pennant", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master comes from `spark-submit` or `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def create_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings={**local_settings, **(settings or {})})


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings, skipping any that are explicitly set on the session.

    Contexts may overlap across threads; the last one to exit unsets the setting. Other threads
    can see the change at any time, so use this only for performance tuning settings.
    """
    with _settings_lock:
        ref_counts = _open_blocks.setdefault(spark, Counter())
        applied_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        ref_counts.update(applied_keys)
        for key in applied_keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            ref_counts.subtract(applied_keys)
            for key in applied_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so one can use the executors while another plans or commits.

    Results are returned in input order. On failure, the first error in that order is raised after all steps finish.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
