"""Test PII detection: base spans against reference regexes, and additional spans from the trained model.

All names, addresses and numbers in this module are synthetic test data.
"""

import re
from hashlib import sha256
from random import Random

import pytest

from pennant.llm.pii import find_personal_data, fit_span_model, redact_personal_data
from pennant.llm.queries import personal_data_spans
from tests.helpers import fetch_sql_rows, rows_of
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_edge_case_rows,
    documents,
    generate_text,
    with_clashing_columns,
)

PII_EXAMPLES = [
    ("name", "Dear ", "Maria Schmidt"),
    ("name", "signed by Mr ", "Quillon Varnhagen"),
    ("phone", "call ", "(202) 555-0143"),
    ("email", "write to ", "someone [at] example [dot] org"),
    ("ip", "login from ", "2001:db8::8a2e:370:7334"),
    ("ssn", "SSN: ", "078-05-1120"),
    ("iban", "account ", "GB82 WEST 1234 5698 7654 32"),
    ("birthdate", "born on ", "1980-02-29"),
    ("address", "lives at ", "12 Example Street"),
]
NON_PII_EXAMPLES = [
    "the General Public License",
    "order 000-12-3456",
    "released 2020-01-31",
    "at 12:30:45",
    "GB00 WEST 1234 5698 7654 32",
    "visa 4111111111111112",
    "version 300.1.2.3",
    "Very Very Good",
]


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    luhn_checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def embed_in_text(seed: int, phrase: str) -> str:
    return f"{generate_text(seed, 20)[:-1]} {phrase} and {generate_text(seed + 1, 20).lower()}"


@pytest.fixture(scope="module")
def model(spark):
    phrases = (
        [prefix + value for _, prefix, value in PII_EXAMPLES]
        + NON_PII_EXAMPLES
        + ["order from a@gmail.example"] * 3
    )
    return fit_span_model(
        documents(
            spark,
            [
                (seed, embed_in_text(seed, phrase))
                for seed, phrase in enumerate(phrases * 10)
            ],
        )
    )


def test_base_spans_match_reference_regexes_on_random_and_edge_case_rows(spark, model):
    rng = Random(0)
    fragments = [
        *"@@..  -+()a1😀\n",
        "25",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (202) 555-0143",
        "0" * 6,
    ]
    rows = [
        (seed, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for seed in range(400)
    ] + make_edge_case_rows()
    result_df = find_personal_data(
        with_clashing_columns(documents(spark, rows), "personal_data", "span"), model
    )
    results = result_df.collect()
    assert len(results) == len(rows)
    for row in results:
        base_spans = [
            (span.kind, span.start, span.end)
            for span in row.personal_data
            if span.is_base
        ]
        assert base_spans == find_reference_spans(row.text)
    assert_no_python_udfs(result_df)


def test_long_repetitive_text_avoids_overflow_and_quadratic_time(spark, model):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000,
        "a@b" + ".c" * 100_000,
        "Ab " * 10_000,
        "é a@b.c " * 10_000,
    ]
    result_df = find_personal_data(
        documents(spark, enumerate(texts)), model
    ).selectExpr("doc_id", "size(personal_data)")
    assert rows_of(result_df) == list(enumerate([0, 0, 0, 1, 0, 10_000]))


def test_labeler_votes_detect_pii_without_false_positives(spark, model):
    phrases = [prefix + value for _, prefix, value in PII_EXAMPLES] + NON_PII_EXAMPLES
    docs = documents(
        spark,
        [
            (doc_id, embed_in_text(1000 + doc_id, phrase))
            for doc_id, phrase in enumerate(phrases)
        ],
    )
    rows = sorted(find_personal_data(docs, model).collect())
    actual = [
        (span.kind, row.text[span.start : span.end])
        for row in rows
        for span in row.personal_data
    ]
    assert actual == [(kind, value) for kind, _, value in PII_EXAMPLES]


def test_conflicting_labeler_gets_lower_reliability(model):
    email_kind = 0
    assert (
        model.reliability(email_kind, "context")
        < 0.75
        < 0.9
        < model.reliability(email_kind, "gazetteer")
    )


def test_redaction_changes_only_personal_data(spark, model):
    pii_df = documents(
        spark, [(1, "a@b.example é😀 4111111111111111@c.example, 10.0.0.1")]
    )
    expected = "[EMAIL] é😀 [EMAIL], [IP]"
    assert rows_of(redact_personal_data(pii_df, model)) == [
        (1, expected, "en", "web", len(expected))
    ]
    clean_df = with_clashing_columns(
        documents(spark, make_edge_case_rows()), "personal_data"
    )
    assert rows_of(redact_personal_data(clean_df, model)) == rows_of(clean_df)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert find_personal_data(docs, fit_span_model(docs, iterations=1)).isEmpty()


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
    assert rows_of(personal_data_spans(spark, sample_dir)) == expected
