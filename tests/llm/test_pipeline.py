"""Test the corpus pipeline end to end, checking that each stage's output feeds the next."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pennant.llm.tokens import read_tokenizer
from pennant.sources.workspace import materialize
from tests.helpers import table
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_each_stage_produces_expected_output(spark, tmp_path):
    # The low-quality text, password and toxic-content placeholder are synthetic test data.
    clean = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(100)]
    toxic = [
        (doc_id, generate_text(doc_id, 120) + " grr blargh")
        for doc_id in range(100, 160)
    ]
    dirty = [
        (200, generate_text(200, 120).upper()),
        (201, generate_text(1, 120) + " more"),
        (202, generate_text(202, 120) + " password=abc123xyz"),
    ]
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(0, 160, 2)] + [
        (1, None, None)
    ]
    table(spark, LABEL_SCHEMA, labels).write.parquet(str(tmp_path / "labels.parquet"))
    docs = with_clashing_columns(
        documents(spark, clean + toxic + dirty + make_edge_case_rows()),
        "kept",
        "rate",
        "secrets",
        "start",
    )

    input_columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    filtered, deduped, redacted, mixed, packed = (
        [row.doc_id for row in rows] for rows in results
    )

    assert set(filtered) == {*range(160), 201, 202, 904, 905, 907, None}
    assert set(deduped) == set(filtered) - {201} and len(deduped) == len(
        set(deduped)
    ) == len(redacted)
    assert (
        set(mixed) >= {*range(100), 202}
        and 0 < len(set(mixed) & set(range(100, 160))) < 25
    )
    assert set(packed) == set(mixed) and len(mixed) == len(set(mixed))
    ids = np.frombuffer(
        next(piece.token_ids for piece in results[-1] if piece.doc_id == 202), "<u4"
    )
    assert (
        Tokenizer.from_str(read_tokenizer()).decode(ids[:-1].tolist())
        == generate_text(202, 120) + " password=[SECRET]"
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, LABEL_SCHEMA, []).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_build_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def filter_even_ids(spark, docs, sf_dir):
        return docs.filter("doc_id % 2 = 0")

    def crash(spark, docs, sf_dir):
        raise InterruptedError("made-up crash")

    def build(filter_stage, pack_stage):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("filtering", filter_stage), ("packing", pack_stage)],
        )
        return corpus_pipeline.build_corpus(
            spark, str(tmp_path), str(tmp_path / "corpus")
        )

    documents(
        spark, [(seed, generate_text(seed, 20)) for seed in range(6)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(InterruptedError):
        build(filter_even_ids, crash)
    results = build(crash, corpus_pipeline.pack_sequences)

    pieces = results["packing"].collect()
    assert sorted(piece.doc_id for piece in pieces) == [0, 2, 4]
    assert {row.sequence_id for row in results["sequences"].collect()} == {
        piece.sequence_id for piece in pieces
    }
