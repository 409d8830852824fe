"""Encoding of texts as token ids, using a published vocabulary for the `tokenizers` library."""

import json
import os
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pennant.llm.batches import lengths_to_offsets, concat_ranges, get_utf8_buffer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 256
# The word cache is cleared once it exceeds this many ids, about 50 MB in total.
_MAX_CACHED_IDS = 4_000_000


class _WordCache(NamedTuple):
    """Cache of encoded words, with each word's start and length in `ids`."""

    words: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


_EMPTY_WORD_CACHE = _WordCache(
    pa.array([], pa.large_string()),
    np.empty(0, "<u4"),
    np.empty(0, np.int64),
    np.empty(0, np.int64),
)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition. Defaults to the byte-level tokenizer in `$TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A byte-level tokenizer splits at the space before each word, so each distinct word is encoded
    only once, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _encodes_words_independently(config)
        if self._by_word:
            self._known = _EMPTY_WORD_CACHE
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._opens_word = np.arange(256) > ord(" ")
            self._opens_word[
                [
                    *_UNICODE_SPACE_LEAD_BYTES,
                    *(ord(t["content"][0]) for t in config["added_tokens"]),
                ]
            ] = False

    def __reduce__(self) -> tuple:
        return Encoder, (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and each text's offsets into them."""
        if not self._by_word:
            ids, lengths = self._encode_each(texts.to_pylist())
            return ids, lengths_to_offsets(lengths)

        content, text_offsets = get_utf8_buffer(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = (content[:-1] == ord(" ")) & self._opens_word[content[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        )
        encoded = words.dictionary_encode()
        ids, starts, lengths = self._look_up(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        starts = starts.take(codes)
        lengths = lengths.take(codes)
        return (
            ids.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like `_encode_words`, but cache results across batches and encode only the cache misses."""
        cache = (
            self._known
            if len(self._known.ids) <= _MAX_CACHED_IDS
            else _EMPTY_WORD_CACHE
        )
        cache_indices = pc.index_in(words, cache.words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache.words) + np.arange(len(new_words))
        ids, starts, lengths = self._encode_words(new_words)
        arrays = map(
            np.concatenate, zip(cache[1:], (ids, starts + len(cache.ids), lengths))
        )
        self._known = cache = _WordCache(
            pa.concat_arrays([cache.words, new_words]), *arrays
        )
        return cache.ids, cache.starts[cache_indices], cache.lengths[cache_indices]

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct words, returning the token ids and each word's start and length in them."""
        content, offsets = get_utf8_buffer(words)
        padded = np.append(content, 0)
        word_starts = offsets[:-1]
        # Words with a leading space still encode independently when concatenated, so they can be batched in one call.
        is_batchable = (
            (np.diff(offsets) > 1)
            & (padded[word_starts] == ord(" "))
            & self._opens_word[padded[word_starts + 1]]
        )
        content, offsets = get_utf8_buffer(words.filter(is_batchable))
        batch_ranges = pairwise([*offsets[:-1:_WORDS_PER_CALL], offsets[-1]])
        batched_ids, _ = self._encode_each(
            [content[start:end].tobytes().decode() for start, end in batch_ranges]
        )
        batched_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[batched_ids]), offsets
        )
        unbatched_ids, unbatched_lengths = self._encode_each(
            pc.filter(words, ~is_batchable).to_pylist()
        )

        starts, lengths = np.empty((2, len(words)), np.int64)
        starts[is_batchable], lengths[is_batchable] = batched_offsets[:-1], np.diff(
            batched_offsets
        )
        starts[~is_batchable], lengths[~is_batchable] = (
            len(batched_ids) + lengths_to_offsets(unbatched_lengths)[:-1],
            unbatched_lengths,
        )
        return np.concatenate([batched_ids, unbatched_ids]), starts, lengths

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
            map(len, encoded), np.int64
        )


def _encodes_words_independently(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_simple = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    return (
        added_tokens_are_simple
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
    )
