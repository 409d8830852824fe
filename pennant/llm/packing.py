"""Packing documents into training sequences by multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pennant.llm.batches import BroadcastModel, iter_text_slices
from pennant.llm.columns import text_or_empty
from pennant.llm.tokens import Encoder, read_tokenizer

CONTEXT_LENGTH = 2048
ID_BYTES = 4

_PACKED_CHUNK_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")),
        ("token_ids", pa.binary()),
        *((name, pa.int64()) for name in ("sequence_id", "offset")),
    ]
)
_TEXT_BYTES_PER_BATCH = 6 << 20
_SEQUENCES_PER_BATCH = 512
# The partition id is shifted left by this many bits to form the high bits of a sequence id.
_TASK_SHIFT = 33


class _Chunk(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    window: int = CONTEXT_LENGTH,
    end_id: int = 1,
    pool_windows: int = 192,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `window` tokens.

    Documents are split only at full-window boundaries. Each remainder is added to a pool, and each
    pool is bin-packed into windows of near-equal length. Every task packs its own partition, so there
    is no shuffle and no skew from a large source or duplicate group.

    Null or empty text produces only the end token. Duplicate rows are each packed, and a null `doc_id`
    stays null. Chunks of equal length are processed in id order. Other columns are ignored.

    Args:
        tokenizer_path: Path to a `tokenizers` JSON file. Only needed on the submitting machine.
        end_id: EOS token id appended to each document.
        pool_windows: Size of each packing pool, in windows' worth of tokens. Bounds per-task memory.

    Returns:
        One row per chunk: `doc_id`, its `start` in the document, `length`, the document's `doc_tokens`,
        `token_ids` (little-endian unsigned 32-bit), `sequence_id` (unique, not consecutive) and its
        `offset` in that sequence. Empty input returns no rows.
    """
    if window < 1 or pool_windows < 1:
        raise ValueError("window and pool_windows must be positive.")
    encoder = BroadcastModel(docs.sparkSession, Encoder(read_tokenizer(tokenizer_path)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _tokenise_into_chunks(batches, encoder.value, window, end_id)
        sequences = zip(
            count(TaskContext.get().partitionId() << _TASK_SHIFT),
            _pack_sequences(chunks, window, pool_windows),
        )
        while sequence_batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
            yield _to_record_batch(sequence_batch)

    # Sort so that a retried task produces the same sequences, even when its input comes from a shuffle.
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PACKED_CHUNK_SCHEMA))


def assemble(
    pieces: DataFrame, *, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per `sequence_id`, with `token_ids` and the chunk `lengths` for masking.

    Each sequence is padded to `window`, unless its length is a power of two and so fills a smaller window.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_bytes = ID_BYTES * F.when(
        F.bit_count("n_tokens") == 1, F.col("n_tokens")
    ).otherwise(window).cast("int")
    padded = F.call_function(
        "rpad", token_ids, n_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id", padded.alias("token_ids"), F.col("parts.length").alias("lengths")
    )


def pack_into_windows(sizes: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Group item indices into windows of near-equal load, adding windows until none exceeds `capacity`."""
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError("Every size must lie between 1 and the capacity.")
    for n_windows in count(-(-sum(sizes) // capacity)):
        windows = difference(sizes, n_windows)
        if all(load <= capacity for load, _ in windows):
            return [indices for _, indices in windows]


def difference(
    sizes: Sequence[int], n_windows: int
) -> list[tuple[int, tuple[int, ...]]]:
    """Return (load, item indices) for each non-empty window, fullest first, using the largest differencing method.

    Each item starts as its own partial partition. The two partitions with the largest spread between
    maximum and minimum load are merged, pairing fullest windows with emptiest so that the imbalances cancel.
    """
    partitions = [(-size, idx, [(size, (idx,))]) for idx, size in enumerate(sizes)]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, first_idx, left), (_, _, right) = heapq.heappop(partitions), heapq.heappop(
            partitions
        )
        # Empty windows are implicit. Each side's fullest windows pair with the other's empty ones and stay unchanged.
        n_paired = max(0, len(left) + len(right) - n_windows)
        left_split, right_split = len(left) - n_paired, len(right) - n_paired
        paired = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(left[left_split:], reversed(right[right_split:]))
        ]
        merged = left[:left_split] + right[:right_split] + paired
        # Most merges only put a smaller item into an empty window, which preserves the sort order.
        if paired or left[-1][0] < right[0][0]:
            merged.sort(key=itemgetter(0), reverse=True)
        spread = merged[0][0] - (merged[-1][0] if len(merged) == n_windows else 0)
        heapq.heappush(partitions, (-spread, first_idx, merged))
    return partitions[0][2] if partitions else []


def _tokenise_into_chunks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, window: int, end_id: int
) -> Iterator[_Chunk]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder.encode(batch["text"][row_slice])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = (offsets + np.arange(len(offsets))).tolist()
            for doc_id, doc_start, doc_end in zip(
                batch["doc_id"][row_slice].to_pylist(), offsets, offsets[1:]
            ):
                for start in range(doc_start, doc_end, window):
                    token_ids = ids[start : min(start + window, doc_end)]
                    yield _Chunk(
                        doc_id,
                        start - doc_start,
                        len(token_ids),
                        doc_end - doc_start,
                        token_ids.tobytes(),
                    )


def _pack_sequences(
    pieces: Iterable[_Chunk], window: int, pool_windows: int
) -> Iterator[list[_Chunk]]:
    pool, pooled_tokens = [], 0
    for chunk in pieces:
        if chunk.length == window:
            yield [chunk]
            continue
        if pooled_tokens + chunk.length > pool_windows * window:
            yield from _pack_pool(pool, window)
            pool, pooled_tokens = [], 0
        pool.append(chunk)
        pooled_tokens += chunk.length
    yield from _pack_pool(pool, window)


def _pack_pool(pool: list[_Chunk], window: int) -> list[list[_Chunk]]:
    return [
        [pool[idx] for idx in sorted(indices)]
        for indices in pack_into_windows([chunk.length for chunk in pool], window)
    ]


def _to_record_batch(sequences: Iterable[tuple[int, list[_Chunk]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, chunks in sequences:
        offset = 0
        for chunk in chunks:
            rows.append((*chunk, sequence_id, offset))
            offset += chunk.length
    return pa.record_batch(list(map(list, zip(*rows))), schema=_PACKED_CHUNK_SCHEMA)
