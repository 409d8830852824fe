"""Run streaming queries from their checkpoints, once or at a fixed interval."""

from collections.abc import Iterable

from pyspark.sql.streaming import DataStreamWriter


def run_available(writers: Iterable[DataStreamWriter]) -> None:
    """Resume queries from their checkpoints, process all available data, and stop."""
    _run_until_terminated(writer.trigger(availableNow=True) for writer in writers)


def run_at_interval(writers: Iterable[DataStreamWriter], interval: str) -> None:
    """Resume queries from their checkpoints and poll for new files every `interval` until a query fails."""
    _run_until_terminated(writer.trigger(processingTime=interval) for writer in writers)


def _run_until_terminated(writers: Iterable[DataStreamWriter]) -> None:
    """Start all queries and await termination. Fail fast: if one fails, stop the others and raise its error."""
    active_queries = []
    try:
        for writer in writers:
            active_queries.append(writer.start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=5)
            ]
    finally:
        for query in active_queries:
            query.stop()
