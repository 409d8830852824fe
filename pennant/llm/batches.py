"""Helpers for processing Arrow string arrays within a task, without creating a Python object per word."""

import pickle
from collections.abc import Iterator
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import SparkSession


class BroadcastModel:
    """A fixed-size model loaded once per worker. Unlike a plain broadcast, it includes its class definitions."""

    def __init__(self, spark: SparkSession, model: Any) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            _PickledPayload(cloudpickle.dumps(model))
        )

    @property
    def value(self) -> Any:
        """The deserialized model, for use within a task."""
        return self._broadcast.value


class _PickledPayload(NamedTuple):
    """A wrapper around pickled bytes that deserializes directly to the original object."""

    content: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.content,)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text `i` are `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of about `target_bytes` each to limit task memory. Texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // target_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous UTF-8 bytes of the texts and their offsets. Texts must be non-null."""
    binary_texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_texts.offset : binary_texts.offset + len(binary_texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words, lowercasing ASCII letters only."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    words = token_lists.flatten()
    # Leading or trailing whitespace produces empty tokens.
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
