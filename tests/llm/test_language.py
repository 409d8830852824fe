"""Tests for language identification: held-out accuracy, error correction and ambiguity."""

import zlib

import numpy as np
import pytest

from pennant.llm.language import (
    LanguageIdentifier,
    generate_codewords,
    decode,
    fit_language_identifier,
    identify_language,
)
from pennant.llm.queries import language_predictions
from pennant.llm.sampling import balanced_sample
from tests.helpers import fetch_sql_rows, rows_of
from tests.llm.corpus import (
    LANGUAGES,
    make_edge_case_rows,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def code(spark):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for lang in LANGUAGES
        for seed in range(20)
    ]
    return fit_language_identifier(
        documents(
            spark, [*rows, (1, "123", "digits"), (2, None, "none"), (3, "word", None)]
        )
    )


@pytest.mark.parametrize("n_languages", [4, 6, 40])
def test_decode_corrects_any_single_bit_error(n_languages):
    codewords = generate_codewords(n_languages)
    n_bits = codewords.shape[1]
    uniform_model = LanguageIdentifier(
        [], codewords, None, np.full(codewords.shape, 1 / n_bits)
    )
    for language, codeword in enumerate(codewords):
        assert all(
            decode(uniform_model, codeword * flips).argmax() == language
            for flips in 1 - 2 * np.eye(n_bits)
        )


def test_decode_applies_bit_weights():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([2, -3])
    predictions = [
        decode(
            LanguageIdentifier([], codewords, None, np.array([bit_weights] * 2)),
            margins,
        ).argmax()
        for bit_weights in ([0.5, 0.5], [0.9, 0.1])
    ]
    assert predictions == [1, 0]


def test_predicts_from_full_text_and_flags_mixed_languages(spark, code):
    texts = [
        generate_text(50, 40, "de"),
        generate_text(51, 300, "en") + " " + generate_text(52, 60_000, "fr"),
        generate_text(53, 210) + " " + generate_text(54, 200, "fr"),
    ]
    predictions = rows_of(
        identify_language(documents(spark, enumerate(texts)), code).select(
            "doc_id", "lang_pred", "ambiguous"
        )
    )
    assert code.languages == ["de", "en", "fr"]
    assert predictions[:2] == [(0, "de", False), (1, "fr", False)] and predictions[2][2]


def test_handles_edge_case_rows(spark, code):
    docs = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (899, "12 ² + _")]),
        "score",
        "lang_pred",
    )
    predictions = identify_language(docs, code).collect()
    assert len(predictions) == 10 and all(0 <= row.score <= 1 for row in predictions)
    assert sorted(row.doc_id for row in predictions if row.lang_pred == "und") == [
        899,
        900,
        901,
        902,
    ]
    assert identify_language(documents(spark, []), code).isEmpty()


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], ("und", 0, True)), ([(1, "word", "la")], ("la", 1, False))],
)
def test_handles_zero_or_one_training_language(spark, rows, verdict):
    docs = documents(spark, [(2, "other")])
    assert (
        identify_language(
            docs, fit_language_identifier(documents(spark, rows))
        ).first()[-3:]
        == verdict
    )


def test_balanced_sample_limits_size_and_keeps_rare_language(spark):
    docs = documents(
        spark,
        [(doc_id, "word", "en" if doc_id > 4 else "fr") for doc_id in range(2000)],
    )
    sampled_langs = [row.lang for row in balanced_sample(docs, "lang", 40).collect()]
    assert sampled_langs.count("fr") == 5 and 10 < len(sampled_langs) <= 40


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(fetch_sql_rows("SELECT doc_id, lang FROM documents", sample_dir))
    predictions = language_predictions(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
