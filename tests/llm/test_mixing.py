"""Test domain mixing: soft domain assignments, sampling rates that meet token targets, and resampling."""

from collections import Counter

import numpy as np
import pytest

from pennant.llm.mixing import fit_mixture, resample_documents, with_rates
from pennant.llm.queries import mixture_rates
from tests.helpers import fetch_sql_rows, rows_of, table
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_edge_case_rows,
    documents,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, domain string"
# The third text is ambiguous: its labels are split evenly between the two domains.
TEXTS = [
    "goal match team win",
    "goal match team win",
    "big day today here",
    "stock bond bank rate",
]


def tokens_by_domain(rows: list, weight_col: str) -> dict[str, float]:
    return {
        name: sum(row[weight_col] * row.n_tokens * row.posteriors[name] for row in rows)
        for name in rows[0].posteriors
    }


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(doc_id, TEXTS[doc_id % 4]) for doc_id in range(4000)])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (doc_id, "money" if doc_id % 8 in (2, 3, 7) else "sport")
        for doc_id in range(800)
    ]
    return table(
        spark,
        LABEL_SCHEMA,
        [
            *rows,
            rows[0],
            (None, "sport"),
            (900, None),
            (901, "unwanted"),
            (-1, "absent"),
        ],
    )


@pytest.fixture(scope="module")
def mixture(docs, labelled):
    return fit_mixture(
        docs, labelled, {"sport": 1, "money": 3, "absent": 5}, token_budget=16_000
    )


def test_rates_meet_token_targets_with_soft_assignments(docs, mixture):
    rates_df = with_rates(docs, mixture)
    rows = sorted(rates_df.collect(), key=lambda row: row.doc_id)
    assert [row.posteriors["money"] for row in rows[-3:]] == pytest.approx(
        [0, 0.5, 1], abs=0.02
    )
    assert 0 <= rows[-3].rate < 1 < rows[-1].rate <= 4
    assert tokens_by_domain(rows, "rate") == pytest.approx(
        {"sport": 4000, "money": 12_000}, rel=0.002
    )
    assert tokens_by_domain(rows, "n_copies") == pytest.approx(
        mixture.expected, rel=0.05
    )
    assert Counter(
        row.doc_id for row in resample_documents(docs, mixture).collect()
    ) == Counter({row.doc_id: row.n_copies for row in rows})
    assert_no_python_udfs(rates_df)


def test_infeasible_targets_use_least_squares_solution(docs, labelled):
    capped = fit_mixture(docs, labelled, {"sport": 0, "money": 1}, max_rate=1)
    # The ambiguous texts trade off a 2,000-token deficit in money (of 6,000) and an equal excess in sport (of 10,000).
    rates = [
        rate
        for _, rate in rows_of(
            with_rates(docs.filter("doc_id IN (1, 2, 3)"), capped).select(
                "doc_id", "rate"
            )
        )
    ]
    assert rates == pytest.approx([0, 10_000 / 16_000, 1], abs=0.02)


def test_edge_case_rows_preserve_input_columns(spark, mixture):
    input_df = with_clashing_columns(
        documents(spark, make_edge_case_rows()),
        "rate",
        "n_copies",
        "posteriors",
        "n_tokens",
    )
    rate_rows = with_rates(input_df, mixture).collect()
    assert len(rate_rows) == 9 and all(0 <= row.rate <= 4 for row in rate_rows)
    resampled = rows_of(resample_documents(input_df, mixture))
    assert len(resampled) == sum(row.n_copies for row in rate_rows) and set(
        resampled
    ) <= set(rows_of(input_df))
    assert resample_documents(documents(spark, []), mixture).isEmpty()


def test_keeps_all_rows_without_labels(spark):
    input_df = documents(spark, make_edge_case_rows())
    assert rows_of(
        resample_documents(
            input_df,
            fit_mixture(input_df, table(spark, LABEL_SCHEMA, []), {"sport": 1}),
        )
    ) == rows_of(input_df)


def test_sample_matches_target_domain_weights(spark, sample_dir):
    rows = mixture_rates(spark, sample_dir).collect()
    tokens = tokens_by_domain(rows, "rate")
    shares = {domain: count / sum(tokens.values()) for domain, count in tokens.items()}
    assert shares == pytest.approx(
        {"clean": 0.96, "toxic": 0.02, "low_quality": 0.02}, abs=0.002
    )
    toxic_labels = dict(fetch_sql_rows("SELECT doc_id, toxic FROM labels", sample_dir))
    assert np.mean([row.rate for row in rows if toxic_labels.get(row.doc_id)]) < 0.3
