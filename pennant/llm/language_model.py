"""Document scoring with a GRU language model trained on the cluster.

Each text is tokenized into words (ASCII-lowercased) followed by an end token. The network predicts
vocabulary units: the end token and each frequent word have their own unit, while all other words are
hashed into suffix buckets. Words within a bucket are weighted by their exact corpus counts, so no word
collapses to a generic "unknown" token.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.batches import (
    BroadcastModel,
    TokenizedTexts,
    lengths_to_offsets,
    tokenize_lowercase,
    iter_text_slices,
)
from pennant.llm.columns import text_or_empty
from pennant.llm.gru import END, Weights, init_weights, log_likelihoods, train
from pennant.sources.workspace import materialize, materialize_with_metrics

# Additive smoothing constant. Also serves as the count of an unseen word.
SMOOTHING = 0.5

_SUFFIX_LENGTH = 3
_TEXT_BYTES_PER_BATCH = 4 << 20
_UNITS_PER_BATCH = 2 << 20
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, rare_words array<string>, "
    "log_unit_counts double, log_units double"
)


@dataclass(frozen=True)
class ModelConfig:
    """Model size and training hyperparameters.

    Attributes:
        n_word_units: Number of most frequent words that get their own unit.
        n_ending_units: Number of suffix buckets shared by the remaining words.
        class_size: Units per class of the output softmax.
        hidden: Dimension of the embeddings and the hidden state.
        window: Number of steps for truncated backpropagation through time.
        n_averagings: Number of weight-averaging rounds per epoch. In each round, every task trains on
            its documents from one shard, and the weights are then averaged across tasks.
        n_shipped_counts: Number of most frequent words whose counts are broadcast. The remaining counts
            are joined, so this does not affect results; it keeps hot keys out of that join.
    """

    n_word_units: int = 2047
    n_ending_units: int = 1024
    class_size: int = 64
    hidden: int = 16
    window: int = 16
    epochs: int = 1
    n_averagings: int = 3
    step_size: float = 0.02
    n_shipped_counts: int = 200_000


class Vocabulary(NamedTuple):
    """The most frequent `words` and their `counts`. The first `n_word_units` words have their own units."""

    words: pa.Array
    counts: np.ndarray
    n_ends: int
    n_word_units: int
    n_ending_units: int


class LanguageModel(NamedTuple):
    """Trained network weights and training corpus statistics.

    Attributes:
        word_counts: One row per `word` with its count `n`.
        unit_counts: Sum of the smoothed word counts for each unit.
        n_tokens: Total number of training tokens, including end tokens.
        n_distinct: Number of distinct training tokens.
    """

    weights: Weights
    vocabulary: Vocabulary
    word_counts: DataFrame
    unit_counts: np.ndarray
    n_tokens: int
    n_distinct: int


class _EncodedBatch(NamedTuple):
    """Concatenated unit ids for a batch of documents, plus one row per document with at least `n_tokens`."""

    units: np.ndarray
    rows: pa.RecordBatch


def fit_language_model(
    docs: DataFrame, config: ModelConfig = ModelConfig()
) -> LanguageModel:
    """Count words and train on all tokens in `docs`. Duplicate rows each count, and empty input is allowed."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, n long"
    )
    total_counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    word_counts, (n_words, n_distinct_words) = materialize_with_metrics(
        total_counts, "coalesce(sum(n), 0)", "count(*)"
    )
    n_ends = texts.count()

    top_words = _get_most_frequent_words(
        word_counts, max(config.n_shipped_counts, config.n_word_units)
    )
    n_word_units = min(config.n_word_units, len(top_words))
    words = top_words["word"].combine_chunks()
    counts = top_words["n"].to_numpy()
    vocabulary = Vocabulary(words, counts, n_ends, n_word_units, config.n_ending_units)
    unit_counts = _compute_unit_counts(word_counts, vocabulary)

    weights = init_weights(unit_counts, config.hidden, config.class_size)
    broadcast_vocab = BroadcastModel(
        docs.sparkSession,
        vocabulary._replace(words=words.take(np.arange(n_word_units))),
    )
    n_rounds = config.epochs * config.n_averagings
    for round_idx in range(n_rounds):
        epoch, shard_id = divmod(round_idx, config.n_averagings)
        shard = texts.filter(
            F.pmod(F.xxhash64(F.lit(epoch), "doc_id"), F.lit(config.n_averagings))
            == shard_id
        )
        weights = _train_and_average(
            shard,
            broadcast_vocab,
            weights,
            config.window,
            config.step_size * (1 - round_idx / n_rounds),
        )
    return LanguageModel(
        weights,
        vocabulary,
        word_counts,
        unit_counts,
        n_words + n_ends,
        n_distinct_words + (n_ends > 0),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of `docs`, including rows with duplicate or null ids. Only `doc_id` and `text` are read.

    Null or empty text is scored as a single end token. The hidden state is carried through the entire text,
    and identical texts get the same score up to single-precision rounding. Empty input returns no rows.

    Returns:
        `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` (the smoothed unigram
        log10 probability) and `score` (the model's log10 probability).
    """
    broadcast_model = BroadcastModel(
        docs.sparkSession,
        (model.weights, model.vocabulary, np.log10(model.unit_counts)),
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, vocabulary, log_unit_counts = broadcast_model.value
        for units, rows in _coalesce_batches(
            _encode_with_counts(batch, vocabulary) for batch in _split_batches(batches)
        ):
            offsets = lengths_to_offsets(rows["n_tokens"].to_numpy())
            rows = rows.append_column(
                "log_unit_counts",
                pa.array(np.add.reduceat(log_unit_counts[units], offsets[:-1])),
            )
            yield rows.append_column(
                "log_units",
                pa.array(log_likelihoods(weights, units, offsets) / np.log(10)),
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    scored = materialize(
        texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_counts = scored.select("row", F.explode("rare_words").alias("word")).join(
        model.word_counts, "word", "left"
    )
    rare_counts = rare_counts.groupBy("row").agg(
        F.count("n").alias("n_rare_known"),
        F.sum(F.log10(F.zeroifnull("n") + SMOOTHING)).alias("log_rare_counts"),
    )
    log_counts = F.col("log_counts") + F.zeroifnull("log_rare_counts")
    log_total_count = float(
        np.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    )
    return scored.join(rare_counts, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_rare_known")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total_count).alias("base_score"),
        (F.col("log_units") + log_counts - F.col("log_unit_counts")).alias("score"),
    )


def _get_most_frequent_words(word_counts: DataFrame, max_words: int) -> pa.Table:
    """Return the `max_words` most frequent words, breaking ties lexicographically.

    A plain top-k would send `max_words` rows from every task to a single task. To avoid this, first find
    the cutoff count from a histogram of the counts: N tokens produce at most sqrt(2N) distinct counts.
    """
    histogram = (
        word_counts.groupBy("n").count().orderBy(F.desc("n")).limit(max_words).toArrow()
    )
    min_count = (
        histogram["n"]
        .to_numpy()[np.cumsum(histogram["count"].to_numpy()) >= max_words]
        .max(initial=0)
    )
    return (
        word_counts.filter(F.col("n") >= int(min_count))
        .orderBy(F.desc("n"), "word")
        .limit(max_words)
        .toArrow()
    )


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        words = tokenize_lowercase(batch["text"])
        yield pa.record_batch({"word": words.distinct, "n": np.bincount(words.codes)})


def _encode_suffixes(words: pa.Array, n_buckets: int) -> np.ndarray:
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
    buckets = [
        zlib.crc32(suffix.encode()) % n_buckets
        for suffix in suffixes.dictionary.to_pylist()
    ]
    return np.array(buckets, np.int32)[suffixes.indices.to_numpy()]


def _compute_unit_counts(word_counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return smoothed counts for the end token, word units and suffix buckets (each bucket includes one unseen word)."""
    word_unit_counts = vocabulary.counts[: vocabulary.n_word_units] + SMOOTHING
    suffix_counts = np.full(vocabulary.n_ending_units, SMOOTHING)
    suffix_bucket = (
        F.crc32(F.right("word", F.lit(_SUFFIX_LENGTH)).cast("binary"))
        % vocabulary.n_ending_units
    )
    for bucket, count in (
        word_counts.groupBy(suffix_bucket).agg(F.sum(F.col("n") + SMOOTHING)).collect()
    ):
        suffix_counts[bucket] += count
    np.subtract.at(
        suffix_counts,
        _encode_suffixes(vocabulary.words[: len(word_unit_counts)], len(suffix_counts)),
        word_unit_counts,
    )
    return np.concatenate(
        [[vocabulary.n_ends + SMOOTHING], word_unit_counts, suffix_counts]
    )


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[_EncodedBatch, TokenizedTexts, np.ndarray]:
    """Return the encoded batch, the tokenized texts and each distinct word's vocabulary index (-1 if absent)."""
    words = tokenize_lowercase(texts)
    ranks = pc.index_in(words.distinct, vocabulary.words).fill_null(-1).to_numpy()
    suffix_units = vocabulary.n_word_units + _encode_suffixes(
        words.distinct, vocabulary.n_ending_units
    )
    units = (
        END
        + 1
        + np.where(
            (ranks >= 0) & (ranks < vocabulary.n_word_units), ranks, suffix_units
        )
    )
    rows = pa.record_batch({"n_tokens": np.diff(words.bounds) + 1})
    return (
        _EncodedBatch(np.insert(units[words.codes], words.bounds[1:], END), rows),
        words,
        ranks,
    )


def _encode_with_counts(batch: pa.RecordBatch, vocabulary: Vocabulary) -> _EncodedBatch:
    """Encode documents, summing log counts for words in the broadcast vocabulary and listing the rest in `rare_words`."""
    (units, rows), words, ranks = _encode_texts(batch["text"], vocabulary)
    log_counts = np.zeros(len(ranks))
    log_counts[ranks >= 0] = np.log10(vocabulary.counts[ranks[ranks >= 0]] + SMOOTHING)
    log_counts = np.insert(
        log_counts[words.codes],
        words.bounds[1:],
        np.log10(vocabulary.n_ends + SMOOTHING),
    )
    rare_indices = np.flatnonzero(ranks[words.codes] < 0)
    rare_offsets = np.searchsorted(rare_indices, words.bounds)
    n_tokens = rows["n_tokens"].to_numpy()
    columns = {
        "doc_id": batch["doc_id"],
        "n_tokens": n_tokens,
        "n_known": n_tokens - np.diff(rare_offsets) - (vocabulary.n_ends == 0),
        "log_counts": np.add.reduceat(log_counts, lengths_to_offsets(n_tokens)[:-1]),
        "rare_words": pa.ListArray.from_arrays(
            rare_offsets, words.distinct.take(words.codes[rare_indices])
        ),
    }
    return _EncodedBatch(units, pa.record_batch(columns))


def _coalesce_batches(
    encoded_batches: Iterable[_EncodedBatch],
) -> Iterator[_EncodedBatch]:
    """Merge small batches: unit ids are compact, and the network is more efficient with many parallel sequences."""

    def concat_encoded(buffer: list[_EncodedBatch]) -> _EncodedBatch:
        return _EncodedBatch(
            np.concatenate([batch.units for batch in buffer]),
            pa.concat_batches([batch.rows for batch in buffer]),
        )

    buffer, n_units = [], 0
    for batch in encoded_batches:
        buffer.append(batch)
        n_units += len(batch.units)
        if n_units >= _UNITS_PER_BATCH:
            yield concat_encoded(buffer)
            buffer, n_units = [], 0
    if buffer:
        yield concat_encoded(buffer)


def _train_and_average(
    texts: DataFrame,
    broadcast_vocab: BroadcastModel,
    weights: Weights,
    window: int,
    learning_rate: float,
) -> Weights:
    """Train on each partition from the same initial weights, then average the results weighted by token count."""
    broadcast_weights = BroadcastModel(texts.sparkSession, weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = broadcast_weights.value
        n_tokens = 0
        for units, _ in _coalesce_batches(
            _encode_texts(batch["text"], broadcast_vocab.value)[0]
            for batch in _split_batches(batches)
        ):
            local_weights = train(local_weights, units, window, learning_rate)
            n_tokens = n_tokens + len(units)
        if n_tokens:
            # Index 0 accumulates the token count, the denominator of the weighted average.
            weighted = n_tokens * np.concatenate([[1.0], *map(np.ravel, local_weights)])
            yield pa.record_batch(
                {"place": np.arange(len(weighted)), "weighted": weighted}
            )

    # Aggregate by parameter index so that no single task receives every other task's full weights.
    weighted_params = texts.select("text").mapInArrow(
        train_partition, "place long, weighted double"
    )
    sums = (
        weighted_params.groupBy("place")
        .agg(F.sum("weighted").alias("sum"))
        .toArrow()
        .sort_by("place")["sum"]
        .to_numpy()
    )
    if not len(sums):
        return weights
    averages = np.split(
        sums[1:] / sums[0], np.cumsum([param.size for param in weights[:-1]])
    )
    return Weights(
        *[
            average.reshape(param.shape).astype(param.dtype)
            for average, param in zip(averages, weights)
        ]
    )
