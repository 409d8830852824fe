"""Test the GRU against a reference implementation, and the language model against exact counts and held-out text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from pennant.llm.batches import lengths_to_offsets
from pennant.llm.gru import (
    END,
    Weights,
    init_weights,
    log_likelihoods,
    compute_loss_and_gradients,
)
from pennant.llm.language_model import ModelConfig, fit_language_model, score_documents
from pennant.llm.queries import language_model_scores
from tests.helpers import assert_same_rows, in_order, rows_of, connect_duckdb
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    load_sql,
    with_clashing_columns,
    split_words,
)

# The first word of each sentence determines the last, creating a long-range dependency.
SENTENCES = ["red is the colour of roses", "blue is the colour of water"]


@pytest.fixture
def weights() -> Weights:
    rng = np.random.default_rng(0)
    return Weights(
        *[
            param + rng.normal(0, 0.5, param.shape)
            for param in init_weights(np.arange(1, 8), 3, class_size=3)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    config = ModelConfig(
        n_word_units=6,
        n_ending_units=5,
        class_size=4,
        n_averagings=2,
        n_shipped_counts=7,
    )
    return fit_language_model(
        documents(spark, [(doc_id, SENTENCES[doc_id % 2]) for doc_id in range(3000)]),
        config,
    )


def reference_score(weights: Weights, units: np.ndarray) -> float:
    state, log_likelihood = np.zeros(3), 0.0
    for unit, target in zip([END, *units], units):
        input_proj = np.split(
            weights.from_input @ weights.embeddings[unit] + weights.gate_bias[:, 0], 3
        )
        state_proj = np.split(weights.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - state_proj[gate])) for gate in range(2)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id, member_id = divmod(target, 3)
        class_exp = np.exp(weights.to_class @ state + weights.class_bias[:, 0])
        member_exp = np.exp(
            weights.to_member[class_id] @ state + weights.member_bias[class_id, :, 0]
        )
        log_likelihood += np.log(
            class_exp[class_id]
            / class_exp.sum()
            * member_exp[member_id]
            / member_exp.sum()
        )
    return log_likelihood


def test_hidden_state_persists_across_windows_and_resets_between_documents(weights):
    rng = np.random.default_rng(1)
    docs = [
        np.append(rng.integers(1, 7, length), END)
        for length in (0, 40, 3, 17, 0, 25, 9)
    ]
    actual = log_likelihoods(
        weights,
        np.concatenate(docs),
        lengths_to_offsets(list(map(len, docs))),
        window_units=8,
    )
    assert actual == pytest.approx([reference_score(weights, units) for units in docs])


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(2)
    window = (
        rng.integers(0, 7, (5, 4)),
        rng.integers(0, 7, (5, 4)),
        rng.normal(size=(3, 4)),
    )
    loss, grads, _ = compute_loss_and_gradients(weights, *window)
    for param, grad in zip(weights, grads):
        for idx in np.ndindex(param.shape):
            param[idx] += 1e-6
            assert (
                compute_loss_and_gradients(weights, *window)[0] - loss
            ) / 1e-6 == pytest.approx(grad[idx], abs=1e-4)
            param[idx] -= 1e-6


def test_learns_word_order_and_long_range_context(spark, model):
    texts = [
        "RED is the colour of roses",
        "red is the colour of water",
        "roses of colour the is red",
    ]
    correct, mismatched, reversed_ = rows_of(
        score_documents(documents(spark, enumerate(texts)), model)
    )
    assert correct[3] == pytest.approx(mismatched[3]) == pytest.approx(reversed_[3])
    assert correct[4] > -0.7 and correct[4] - 1 > mismatched[4] > reversed_[4] + 3


def test_unit_counts_sum_to_smoothed_total(model):
    assert (model.n_tokens, model.n_distinct) == (21_000, 9)
    assert (
        model.unit_counts.sum() == 21_000 + 0.5 * (9 + 5)
        and model.unit_counts.min() == 0.5
    )


def test_scores_edge_case_rows(spark, model):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows()), "score", "word", "n"
    )
    actual = score_documents(docs, model).collect()
    assert in_order(row[:2] for row in actual) == in_order(
        (row[0], len(split_words(row[1])) + 1) for row in make_edge_case_rows()
    )
    assert all(-np.inf < row.score < 0 for row in actual)


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    empty_model = fit_language_model(documents(spark, []), ModelConfig(n_averagings=1))
    assert score_documents(documents(spark, [(1, "two words")]), empty_model).first()[
        :4
    ] == (1, 3, 0, pytest.approx(0))
    assert score_documents(documents(spark, []), empty_model).isEmpty()


def test_sample_counts_match_sql_and_gru_beats_unigram_baseline(spark, sample_dir):
    actual = language_model_scores(spark, sample_dir).collect()
    conn = connect_duckdb(sample_dir)
    ids = [doc_id for (doc_id,) in conn.sql("SELECT doc_id FROM documents").fetchall()]
    conn.register(
        "folds",
        pa.table(
            {
                "doc_id": ids,
                "held_out": [zlib.crc32(b"%d" % key) % 5 == 1 for key in ids],
            }
        ),
    )
    assert_same_rows(
        [row[:-1] for row in actual], conn.sql(load_sql("unigram_scores")).fetchall()
    )
    assert (
        np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.95
    )
