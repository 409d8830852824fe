"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit is predicted by a logistic classifier on byte n-grams. A text is
assigned the language with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2008),
which tolerates a few misclassified bits.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pennant.llm.batches import BroadcastModel
from pennant.llm.columns import with_struct_fields
from pennant.llm.sampling import balanced_sample

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_BUCKET_BITS = 16
_HASH_FACTOR = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    byte if byte >= 128 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_BYTES_PER_BATCH = 1 << 18
_PACKED_NGRAMS_TYPE = pa.struct([("buckets", pa.binary()), ("values", pa.binary())])
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]
)


class NgramVector(NamedTuple):
    """Sparse unit-length vector holding the square roots of a text's hashed n-gram relative frequencies."""

    buckets: np.ndarray
    values: np.ndarray


class LanguageIdentifier(NamedTuple):
    """Fitted language identification model.

    Attributes:
        languages: Sorted language labels seen in training.
        codewords: One codeword per language, with bits encoded as -1 and 1.
        weights: Classifier weights, indexed by (hash bucket, bit).
        trust: Decoding weights, indexed by (language, bit). Bits with higher training accuracy weigh more.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def fit_language_identifier(
    docs: DataFrame, *, max_training_rows: int = 4000, epochs: int = 5
) -> LanguageIdentifier:
    """Fit a model on the `text` and `lang` columns, skipping documents with a null `lang` or no letters.

    Args:
        max_training_rows: Maximum sample size, split evenly across languages. Sampled texts are vectorized
            in full on the executors; only their n-gram vectors are collected to the driver.
    """
    labelled = docs.select("doc_id", "lang", "text").where(
        F.col("text").rlike(r"\p{L}")
    )
    examples = balanced_sample(
        labelled, "lang", max_training_rows, _vectorize_documents
    ).collect()
    languages, labels = np.unique(
        [example.lang for example in examples], return_inverse=True
    )
    vectors = [
        NgramVector(
            np.frombuffer(row.buckets, np.uint16),
            np.frombuffer(row["values"], np.float32),
        )
        for row in examples
    ]
    codewords = generate_codewords(len(languages))
    weights = _fit_bit_classifiers(vectors, codewords[labels], epochs)

    correct_counts = np.ones(codewords.shape)
    for vector, label in zip(vectors, labels):
        correct_counts[label] += (
            codewords[label] * (vector.values @ weights[vector.buckets]) > 0
        )
    return LanguageIdentifier(
        languages.tolist(),
        codewords,
        weights,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def identify_language(
    docs: DataFrame, model: LanguageIdentifier, *, min_odds: float = 3.0
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous` columns. Reads only `text`, without truncation.

    A null text, a text without letters, or a model without languages yields `und` with a score of 0, flagged
    as ambiguous. Ties resolve to the first language in order. Returns one row per input row, including
    duplicates, so empty input produces empty output. Does not trigger a shuffle.

    Args:
        min_odds: Minimum likelihood ratio between the top two languages for a prediction to be unambiguous.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _predict_language(broadcast_model.value, text.as_py(), min_odds)
                for text in texts
            ],
            _PREDICTION_TYPE,
        )

    return with_struct_fields(docs, predict_batch("text"))


def generate_codewords(n_languages: int) -> np.ndarray:
    """Generate codewords of about 10 log2(n) bits: exhaustive for few languages, otherwise random and well separated."""
    if n_languages < 2:
        return np.ones((n_languages, 1))
    n_bits = int(np.ceil(10 * np.log2(n_languages)))
    if 2 ** (n_languages - 1) - 1 <= n_bits:
        return (
            2.0
            * (
                np.arange(1, 2 ** (n_languages - 1)) >> np.arange(n_languages)[:, None]
                & 1
            )
            - 1
        )
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(np.arange(n_languages)[:, None] % 2 * 2.0 - 1, n_bits)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda codewords: (codewords @ codewords.T)[
            np.triu_indices(n_languages, 1)
        ].max(),
    )


def decode(model: LanguageIdentifier, margins: np.ndarray) -> np.ndarray:
    """Compute each language's probability from the weighted logistic loss of `margins` against its codeword."""
    losses = (model.trust * np.logaddexp(0, -model.codewords * margins)).sum(axis=1)
    # Two codewords differ in about half their bits, so twice the loss difference is the mean log-odds of those bits.
    odds = np.exp(-2 * (losses - losses.min()))
    return odds / odds.sum()


def extract_ngrams(text: str) -> NgramVector:
    """Extract hashed byte n-grams from the lowercased text, treating non-letter ASCII characters as spaces."""
    text_bytes = np.frombuffer(
        f" {text.lower()}{' ' * MAX_NGRAM_LENGTH}".encode().translate(_LETTERS_ONLY),
        np.uint8,
    )
    counts = 0
    for start in range(0, len(text_bytes) - MAX_NGRAM_LENGTH, _BYTES_PER_BATCH):
        chunk = text_bytes[start : start + _BYTES_PER_BATCH + MAX_NGRAM_LENGTH].astype(
            np.uint32
        )
        ngrams = [chunk[:-MAX_NGRAM_LENGTH]]
        for shift in range(1, MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1] << 8 | chunk[shift : shift - MAX_NGRAM_LENGTH])
        buckets = np.concatenate(ngrams) * _HASH_FACTOR >> 32 - _BUCKET_BITS
        chunk_counts = np.bincount(buckets, minlength=1 << _BUCKET_BITS)
        counts = counts + chunk_counts if start else chunk_counts
    buckets = np.flatnonzero(counts > 0)
    counts = counts[buckets]
    return NgramVector(
        buckets.astype(np.uint16), np.sqrt(counts / counts.sum(), dtype=np.float32)
    )


def _vectorize_documents(docs: DataFrame) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_PACKED_NGRAMS_TYPE))
    def vectorize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                tuple(field.tobytes() for field in extract_ngrams(text.as_py()))
                for text in texts
            ],
            _PACKED_NGRAMS_TYPE,
        )

    return with_struct_fields(docs, vectorize_batch("text")).drop("text")


def _fit_bit_classifiers(
    vectors: Sequence[NgramVector], target_bits: np.ndarray, epochs: int
) -> np.ndarray:
    """Fit logistic regression for all bits at once, using SGD with a linearly decaying learning rate."""
    weights = np.zeros((1 << _BUCKET_BITS, target_bits.shape[1]), np.float32)
    n_steps = max(epochs * len(vectors), 2000) if vectors else 0
    for step, example_idx in enumerate(
        np.resize(np.random.default_rng(0).permutation(len(vectors)), n_steps)
    ):
        buckets, values = vectors[example_idx]
        active_weights = weights.take(buckets, axis=0)
        errors = (
            (target_bits[example_idx] - np.tanh(values @ active_weights / 2))
            * 2
            * (1 - step / n_steps)
        )
        weights[buckets] = active_weights + np.outer(values, errors.astype(np.float32))
    return weights


def _predict_language(
    model: LanguageIdentifier, text: str | None, min_odds: float
) -> tuple[str, float, bool]:
    if not model.languages or not any(map(str.isalpha, text or "")):
        return UNDETERMINED, 0.0, True
    buckets, values = extract_ngrams(text)
    probs = decode(model, values @ model.weights.take(buckets, axis=0))
    best_idx = probs.argmax()
    is_ambiguous = (np.delete(probs, best_idx) * min_odds > probs[best_idx]).any()
    return model.languages[best_idx], float(probs[best_idx]), bool(is_ambiguous)
