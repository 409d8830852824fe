"""Test quality rules: exact counts, Jensen-Shannon distance and document filtering."""

import math

import pytest
from pyspark.sql import functions as F

from pennant.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_reference_profiles,
    jensen_shannon_distance,
)
from pennant.llm.queries import quality_verdicts
from pennant.sources.workspace import materialize
from tests.helpers import assert_matches_sql, fetch_sql_rows, rows_of, table
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_edge_case_rows,
    documents,
    generate_text,
    load_sql,
    with_clashing_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_reference_profiles(
        documents(
            spark,
            [
                (seed, generate_text(seed, 300, lang), lang)
                for lang in ("en", "fr")
                for seed in range(9)
            ],
        )
    )


def test_jensen_shannon_distance(spark):
    cases = [
        ([1, 1], [5, 5]),
        ([1, 0], [0, 1]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        (None, [1, 1]),
    ]
    pairs_df = table(spark, "p array<int>, q array<int>", cases)
    actual = [
        row[0]
        for row in pairs_df.select(
            jensen_shannon_distance(F.col("p"), F.col("q"))
        ).collect()
    ]
    assert actual == [
        0,
        1,
        pytest.approx(math.sqrt(1.5 - 0.75 * math.log2(3))),
        None,
        None,
    ]


def test_counts_match_sql_on_boundary_cases(spark, references, tmp_path):
    repeated_ngram = "a b c d e " * 2
    texts = [
        "a " * 5,
        "a " * 6,
        repeated_ngram + generate_text(1, 40),
        repeated_ngram + generate_text(1, 39),
        "x\n\n \nx\n \nx \nx\r\nx",
        "<a|b>#*$%&",
        generate_text(2, 9),
    ]
    texts += [
        generate_text(2, 10),
        "ab c d e f a bc d e f",
        *{row[1] for row in make_edge_case_rows()},
    ]
    docs = documents(spark, enumerate(texts))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_matches_sql(
        assess_quality(docs, references).select(BASE_COLUMNS),
        load_sql("base_quality_counts"),
        tmp_path,
    )


def test_rejects_divergent_documents_but_keeps_short_ones(spark, references):
    # The low-quality text is synthetic test data.
    rows = [
        (1, generate_text(1, 400), "en"),
        (2, generate_text(2, 400).upper(), "en"),
        (3, generate_text(3, 400).replace(" ", "$$$ "), None),
        (4, " ".join(map(str, range(1000, 1400))), "unheard of"),
        (5, generate_text(5, 400, "fr"), "en"),
        (6, generate_text(6, 30, "fr"), "en"),
        (7, generate_text(7, 400, "de"), "de"),
        (8, generate_text(8, 15) + " 0000 1111 2222 3333 4444", "en"),
    ]
    quality_df = assess_quality(documents(spark, rows), references)
    results = quality_df.collect()
    assert not any(row.base_failed for row in results)
    assert sorted(row.doc_id for row in results if row.kept) == [1, 6, 7, 8]
    assert_no_python_udfs(quality_df)


def test_edge_case_rows_preserve_input_columns(spark, references):
    docs = with_clashing_columns(
        documents(spark, make_edge_case_rows()), "kept", "n_words", "reference"
    )
    assert rows_of(drop_low_quality(docs, references)) == rows_of(
        docs.filter("doc_id IS NULL OR doc_id > 903")
    )
    missing_text_df = assess_quality(docs, references).filter("doc_id = 900")
    assert missing_text_df.select("n_words", "word_distance", "kept").first() == (
        0,
        None,
        False,
    )


def test_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_sample_counts_match_sql_and_filter_agrees_with_labels(spark, sample_dir):
    quality_df = materialize(quality_verdicts(spark, sample_dir))
    assert_matches_sql(
        quality_df.select(BASE_COLUMNS), load_sql("base_quality_counts"), sample_dir
    )
    quality_labels = dict(
        fetch_sql_rows("SELECT doc_id, quality FROM labels", sample_dir)
    )
    base_passed_rows = quality_df.filter("NOT base_failed").collect()
    low_quality_kept = [
        row.kept for row in base_passed_rows if quality_labels.get(row.doc_id) == 0
    ]
    assert all(
        row.kept for row in base_passed_rows if quality_labels.get(row.doc_id) == 1
    )
    assert sum(low_quality_kept) < 0.25 * len(low_quality_kept)
