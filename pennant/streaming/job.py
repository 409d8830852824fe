"""Base classes for streaming jobs, with upsert and append output strategies."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pennant.operators.merge import upsert
from pennant.sources.folders import (
    join_path,
    exists,
    write_marker,
    make_folder,
    list_folder,
)
from pennant.sources.partitioned import PartitionedTable
from pennant.sources.tables import (
    MAX_BATCH_BYTES,
    overwrite,
    read_output_table,
    store,
    read_parquet_stream,
)
from pennant.sources.workspace import cached

_SLOTS = ("a", "b")
_BATCH_MARKER = "_AFTER_BATCH_"


@dataclass(frozen=True)
class StreamJob:
    """A job that stores its tables and checkpoints under `folder`, which must be accessible to all executors.

    A backlog is processed in micro-batches of about `max_batch_bytes` of input files.
    """

    spark: SparkSession
    folder: str
    max_batch_bytes: int = field(default=MAX_BATCH_BYTES, kw_only=True)

    def _writer(self, stream: DataFrame, name: str) -> DataStreamWriter:
        return stream.writeStream.option(
            "checkpointLocation", join_path(self.folder, "progress", name)
        )

    def _stored(self, path: str, schema: StructType | str) -> DataFrame:
        """Read one of this job's tables, returning an empty DataFrame if nothing has been written yet."""
        make_folder(self.spark, path)
        return read_output_table(
            self.spark,
            path,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        )


class TableJob(StreamJob, ABC):
    """A job that streams from source tables and maintains one output table."""

    # Maps each source table name to the DDL schema of the columns the job reads.
    INPUTS: ClassVar[dict[str, str]]

    @property
    def table_path(self) -> str:
        """Path of the output table."""
        return join_path(self.folder, "table")

    @abstractmethod
    def writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Build the job's stream writers from one stream per input, regardless of source type."""

    def watching(self, *input_dirs: str) -> list[DataStreamWriter]:
        """Build the job's stream writers over Parquet files arriving in one directory per input."""
        inputs = zip(input_dirs, self.INPUTS.values(), strict=True)
        return self.writers(
            *[
                read_parquet_stream(self.spark, path, ddl, self.max_batch_bytes)
                for path, ddl in inputs
            ]
        )


class UpsertJob(TableJob):
    """A job that upserts into its output table. Each batch rewrites only the affected partitions."""

    SCHEMA: ClassVar[str]
    KEYS: ClassVar[tuple[str, ...]]
    PARTITION_COLUMN: ClassVar[str]

    def read(self) -> DataFrame:
        """Read the output table as of the latest batch."""
        return self._stored(self.table_path, self.SCHEMA)

    def _table(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            self.table_path,
            StructType.fromDDL(self.SCHEMA),
            self.PARTITION_COLUMN,
        )

    def _upserting(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Build a writer that keeps the output table in sync with a streaming aggregation.

        Spark's state store holds the totals and emits the full new value of each updated group, so
        batch writes are idempotent.
        """

        def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
            with cached(updates_df):
                self._table().merge(updates_df, partial(upsert, keys=self.KEYS))

        return (
            self._writer(aggregated_df, "table")
            .outputMode("update")
            .foreachBatch(upsert_batch)
        )


class AppendJob(TableJob):
    """A job that appends each result once, as soon as future input can no longer change it."""

    def finish(self) -> None:
        """Flush pending results and permanently close the job. Call this after its queries have stopped."""
        overwrite(self._held_back(), self._batch_path("last"))

    @abstractmethod
    def _held_back(self) -> DataFrame:
        """Return the pending results that become final once the input has ended."""

    def _require_open(self) -> None:
        if exists(self.spark, self._batch_path("last")):
            raise RuntimeError(
                f"The job in {self.folder} is finished, and takes no more rows."
            )

    def _batch_path(self, batch_id: int | str) -> str:
        return join_path(self.table_path, f"batch={batch_id}")


class BufferedAppendJob(AppendJob):
    """An append job that buffers pending items spanning a short time window.

    The stream is converted to items. Each batch processes its items together with those buffered
    by earlier batches: final items are appended, and the rest stay in the buffer.

    Spark's keyed state would send all rows of a hot key to one task, drop rows behind the watermark,
    and never emit the last results. The buffer is a table instead, so `settle` is ordinary
    DataFrame code that can pre-aggregate, and `finish` can flush whatever is still pending.
    """

    ITEM_SCHEMA: ClassVar[str]

    def condense(self, items: DataFrame) -> DataFrame:
        """Pre-aggregate items into a smaller, equivalent set. This is the only pass over a batch's input rows."""
        return items

    @abstractmethod
    def settle(self, items: DataFrame, ended: bool) -> DataFrame:
        """Return replacements for the pre-aggregated items, flagged with `is_final`. `ended` marks end of input."""

    @abstractmethod
    def publish(self, items: DataFrame) -> DataFrame:
        """Convert final items to output rows."""

    def read(self) -> DataFrame:
        """Read all results appended so far."""
        return self._stored(self.table_path, self.publish(self._held(_SLOTS[0])).schema)

    def _held_back(self) -> DataFrame:
        state_df = self.settle(self._held(self._slots_by_age()[-1]), ended=True)
        return self.publish(state_df.filter("is_final").drop("is_final"))

    def _settling(self, items: DataFrame) -> DataStreamWriter:
        return self._writer(items, "table").foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._require_open()
        # State is double-buffered, so a retried batch starts from the same items as its first attempt.
        write_slot, read_slot = self._slots_by_age(before=batch_id)
        with cached(
            self.condense(self._held(read_slot).unionByName(batch_df))
        ) as items:
            # Materialize the cache first so the branches of `settle` don't each recompute the batch.
            items.count()
            state_df = store(
                self.settle(items, ended=False), self._slot_path(write_slot)
            )
        write_marker(
            self.spark,
            join_path(self._slot_path(write_slot), f"{_BATCH_MARKER}{batch_id}"),
        )
        overwrite(
            self.publish(state_df.filter("is_final").drop("is_final")),
            self._batch_path(batch_id),
        )

    def _slots_by_age(self, before: float = float("inf")) -> list[str]:
        """Return the state slots, oldest first, ordered by their last completed batch ID below `before`."""

        def get_last_batch_id(slot: str) -> int:
            markers = list_folder(
                self.spark, self._slot_path(slot), f"{_BATCH_MARKER}*"
            )
            batch_ids = [int(marker.removeprefix(_BATCH_MARKER)) for marker in markers]
            return max(
                (batch_id for batch_id in batch_ids if batch_id < before), default=-1
            )

        return sorted(_SLOTS, key=get_last_batch_id)

    def _held(self, slot: str) -> DataFrame:
        state_df = self._stored(
            self._slot_path(slot), f"{self.ITEM_SCHEMA}, is_final boolean"
        )
        return state_df.filter("NOT is_final").drop("is_final")

    def _slot_path(self, slot: str) -> str:
        return join_path(self.folder, "held", slot)
