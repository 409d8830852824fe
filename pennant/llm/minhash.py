"""Shingling, b-bit MinHash signatures and multi-index hashing over those signatures.

The signatures follow Li and König (2010), and the index follows Norouzi, Punjani and Fleet (2012).
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import combinations, pairwise
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from pennant.llm.batches import lengths_to_offsets, tokenize_lowercase, concat_ranges

_SHINGLES_PER_BATCH = 512


class HammingIndex(NamedTuple):
    """Multi-index over signatures of `n_chunks * chunk_length` symbols, each `bits` bits of a MinHash value.

    If two signatures differ in at most `max_distance` symbols, then by the pigeonhole principle some chunk
    differs in at most `chunk_errors`. Each chunk gets one key for every way to omit that many symbols, so
    the two signatures are guaranteed to share a key.
    """

    n_chunks: int = 20
    chunk_length: int = 5
    chunk_errors: int = 1
    bits: int = 16

    @property
    def length(self) -> int:
        """Number of symbols in a signature."""
        return self.n_chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance at which a pair is guaranteed to be found."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that sets with this Jaccard similarity have signatures over `max_distance` apart."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        n = self.length
        return sum(
            comb(n, d) * p_mismatch**d * (1 - p_mismatch) ** (n - d)
            for d in range(self.max_distance + 1, n + 1)
        )

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, one row per set of shingle hashes."""
        multipliers = _splitmix64_finalize(
            np.arange(1, self.length + 1, dtype=np.uint64)
        ) | np.uint64(1)
        min_hashes = np.full((len(shingle_sets), self.length), np.iinfo(np.uint64).max)
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = (
                    multipliers[:, None] * shingles[start : start + _SHINGLES_PER_BATCH]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        return (_splitmix64_finalize(min_hashes) >> np.uint64(64 - self.bits)).astype(
            "<u2"
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute index keys, one row per signature."""
        chunks = np.arange(self.length).reshape(self.n_chunks, -1)
        key_positions = np.array(
            [
                subset
                for chunk in chunks
                for subset in combinations(chunk, self.chunk_length - self.chunk_errors)
            ]
        )
        keys = np.arange(1, len(key_positions) + 1, dtype=np.uint64)
        for positions in key_positions.T:
            keys = _splitmix64_finalize(keys) + signatures[:, positions]
        return keys.astype(np.int64)

    def matcher(
        self, payloads: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a function that tests which candidate signatures are within `max_distance` of a query signature."""
        signatures = decode_signatures(payloads)
        return (
            lambda query, candidates: (signatures[candidates] != signatures[query]).sum(
                axis=1
            )
            <= self.max_distance
        )


def decode_signatures(payloads: Sequence[bytes]) -> np.ndarray:
    """Deserialize signatures into a matrix with one row per signature."""
    return np.frombuffer(b"".join(payloads), "<u2").reshape(len(payloads), -1)


def iter_shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than `shingle_size` words has a single shingle, and a text with no words has none.
    """
    words = tokenize_lowercase(texts)
    word_bytes = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.codes]
    # Entry n holds the hashes of all (n + 1)-grams.
    ngram_hashes = [hashes]
    for shift in range(1, shingle_size):
        ngram_hashes.append(
            _splitmix64_finalize(ngram_hashes[-1][:-1]) + hashes[shift:]
        )
    for start, end in pairwise(words.bounds.tolist()):
        n_words = max(1, min(shingle_size, end - start))
        shingles = np.sort(ngram_hashes[n_words - 1][start : end - n_words + 1])
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def jaccard_matcher(
    threshold: Fraction, payloads: Sequence[bytes]
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Return a function that tests which candidate sets have Jaccard similarity >= `threshold` with a query set.

    Uses exact integer arithmetic. The shingle sets must be non-empty.
    """
    sizes = np.array([len(payload) // 8 for payload in payloads])
    offsets = lengths_to_offsets(sizes)
    distinct, codes = np.unique(
        np.frombuffer(b"".join(payloads), np.uint64), return_inverse=True
    )
    in_query = np.zeros(len(distinct), bool)

    def matches(query: int, candidates: np.ndarray) -> np.ndarray:
        query_codes = codes[offsets[query] : offsets[query + 1]]
        lengths = sizes[candidates]
        in_query[query_codes] = True
        intersection_sizes = np.add.reduceat(
            in_query[codes[concat_ranges(offsets[candidates], lengths)]],
            lengths_to_offsets(lengths)[:-1],
            dtype=np.int64,
        )
        in_query[query_codes] = False
        return (
            intersection_sizes * threshold.denominator
            >= (len(query_codes) + lengths - intersection_sizes) * threshold.numerator
        )

    return matches


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
