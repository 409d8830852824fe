"""Test secret scanning: the CRF against brute force, base spans against reference regexes, and held-out accuracy.

All credentials in this module are synthetic test data.
"""

import re
from hashlib import sha256
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pennant.llm.crf import (
    INSIDE,
    OUTSIDE,
    TAGS,
    decode_sequences,
    compute_likelihood_gradients,
)
from pennant.llm.queries import secret_spans
from pennant.llm.secret_examples import random_look_alike, random_secret
from pennant.llm.secret_scan import (
    find_secrets,
    fit_secret_tagger,
    redact_secrets,
    scan_texts,
)
from tests.helpers import get_physical_plan, fetch_sql_rows, rows_of
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_clashing_columns,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def score_all_tag_sequences(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        tags: emissions[range(len(tags)), tags].sum()
        + sum(transitions[tag_pair] for tag_pair in pairwise([OUTSIDE, *tags, OUTSIDE]))
        for tags in product(TAGS, repeat=len(emissions))
    }


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_secret_tagger(
        documents(
            spark,
            [(seed, generate_text(seed, 200)) for seed in range(40)]
            + make_edge_case_rows(),
        )
    )


def test_decoding_finds_highest_scoring_tag_sequence():
    rng = np.random.default_rng(0)
    for _ in range(60):
        emissions, transitions = rng.normal([3, 0, 0], 3, (9, 3)), rng.normal(
            size=(3, 3)
        )
        transitions[OUTSIDE, INSIDE] = -1000
        sequence_scores = [
            score_all_tag_sequences(seq, transitions)
            for seq in (emissions[:5], emissions[5:])
        ]
        expected = [
            tag for scores in sequence_scores for tag in max(scores, key=scores.get)
        ]
        assert (
            decode_sequences(emissions, transitions, np.array([0, 5, 5, 9])).tolist()
            == expected
        )


def test_gradients_equal_observed_minus_expected_counts():
    rng = np.random.default_rng(1)
    observed = (0, 1, 2, 0)
    emissions = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    scores = score_all_tag_sequences(emissions, transitions)
    emission_grads = np.zeros((4, 3))
    transition_grads = np.zeros((3, 3))
    for tags, score in scores.items():
        residual = (tags == observed) - np.exp(
            score - np.logaddexp.reduce(list(scores.values()))
        )
        emission_grads[range(4), tags] += residual
        np.add.at(transition_grads, ((OUTSIDE, *tags), (*tags, OUTSIDE)), residual)
    actual = compute_likelihood_gradients(
        emissions[None], transitions, np.array([observed])
    )
    assert actual[0][0] == pytest.approx(emission_grads) and actual[1] == pytest.approx(
        transition_grads
    )


def test_detects_held_out_secrets_and_ignores_hard_negatives(tagger):
    rng, is_correct = Random("held out"), []
    examples = [
        factory(rng)
        for factory in (random_secret, random_look_alike)
        for _ in range(300)
    ]
    texts = [
        f"é😀 {generate_text(100 + seed, 30)} {''.join(example)} {generate_text(seed, 9)}"
        for seed, example in enumerate(examples)
    ]
    for text, example, spans in zip(
        texts, examples, scan_texts(pa.array(texts), tagger)
    ):
        values = [text[span.value_start : span.end] for span in spans]
        is_correct.append(
            example.secret in values
            if example.secret
            else all(span.is_base for span in spans)
        )
    assert np.mean(is_correct[:300]) > 0.93 and np.mean(is_correct[300:]) > 0.97


def test_base_spans_match_reference_regexes_on_random_and_edge_case_rows(spark, tagger):
    rng = Random(0)
    fragments = [
        *"=: \"'😀\n",
        "ToKen",
        "api_key",
        "APIKEY",
        "paſſword",
        "toKen",
        "secret=",
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
    ]
    rows = [
        (seed, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for seed in range(400)
    ] + make_edge_case_rows()
    results = find_secrets(
        with_clashing_columns(documents(spark, rows), "secrets"), tagger
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert [
            (span.kind, span.start, span.end) for span in row.secrets if span.is_base
        ] == find_reference_spans(row.text)


def test_redaction_changes_only_credentials(spark, tagger):
    template = 'é token = "{}" and then Authorization: Bearer {} is the end'
    clean_df = with_clashing_columns(documents(spark, make_edge_case_rows()), "secrets")
    secrets_df = documents(
        spark, [(1, template.format("0a" * 20, "x7Kq2Lm9Zr4Tv8Bn3Wc6Yd1Hf5Js0Pg"))]
    )
    redacted_df = redact_secrets(secrets_df, tagger)
    expected = template.format("[SECRET]", "[SECRET]")
    assert rows_of(redacted_df) == [(1, expected, "en", "web", len(expected))]
    assert get_physical_plan(redacted_df).count("if_changed(") == 1
    assert rows_of(redact_secrets(clean_df, tagger)) == rows_of(clean_df)


def test_empty_input(spark, tagger):
    assert find_secrets(documents(spark, []), tagger).isEmpty()


def test_sample_spans_match_reference_exactly(spark, sample_dir):
    expected = []
    for doc_id, text in fetch_sql_rows(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir
    ):
        spans = ",".join(
            "{}:{}:{}".format(*span) for span in find_reference_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(spans.count, REFERENCE_RULES),
                sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert rows_of(secret_spans(spark, sample_dir)) == expected
