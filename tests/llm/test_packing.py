"""Test that sequence packing preserves tokens exactly and produces full, balanced windows."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pennant.llm.packing import assemble, difference, pack_into_windows, pack_documents
from pennant.llm.queries import packed_pieces
from pennant.llm.tokens import Encoder, read_tokenizer
from tests.helpers import get_physical_plan, fetch_sql_rows, rows_of, table
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85  　",
    "  ",
    "a",
    "the",
    "'s",
    "'",
    "é",
    "1",
    "20",
    ".",
    "😀",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(read_tokenizer())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(pieces: list, window: int) -> list[int]:
    """Return sequence lengths, asserting that each sequence is contiguous from offset 0 and fits the window."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= window
    return list(lengths.values())


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_distinct_word_encoding_matches_tokenizer_ids(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    assert Encoder(tokenizer_json).encode(pa.array([generate_text(1, 50)]))[
        0
    ].tolist() == encode_text(Tokenizer.from_str(tokenizer_json), generate_text(1, 50))


def test_differencing_matches_known_partitions():
    assert [load for load, _ in difference([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [load for load, _ in difference([8, 7, 6, 5, 4], 3)] == [11, 11, 8]


def test_adds_window_when_capacity_is_exceeded():
    assert [
        len(pack_into_windows([8, 7, 6, 5, 4], capacity)) for capacity in (30, 16, 15)
    ] == [1, 2, 3]


@given(st.lists(st.integers(1, 20), max_size=60))
def test_packs_each_item_exactly_once_within_capacity(sizes):
    windows = pack_into_windows(sizes, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(sum(sizes[item] for item in window) <= 20 for window in windows)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)
    ]
    packed_df = pack_documents(
        with_clashing_columns(documents(spark, rows), "start", "offset", "sequence_id"),
        window=64,
        pool_windows=8,
    )
    pieces = packed_df.collect()
    assert "Exchange" not in get_physical_plan(packed_df)
    assert sum(sequence_lengths(pieces, 64)) == sum(
        len(encode_text(tokenizer, row[1])) + 1 for row in rows
    )

    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble(packed_df, window=64).collect()
    }
    assert max(map(len, sequences.values())) == 64
    pieces_by_doc = defaultdict(dict)
    for piece in pieces:
        pieces_by_doc[piece.doc_id][piece.start] = sequences[piece.sequence_id][
            piece.offset :
        ][: piece.length]
    for doc_id, text, *_ in rows:
        reconstructed = np.concatenate(
            [ids for _, ids in sorted(pieces_by_doc[doc_id].items())]
        )
        assert reconstructed.tolist() == [*encode_text(tokenizer, text), 1]


def test_pads_sequence_unless_length_is_power_of_two(spark):
    rows = [(length, 0, length, bytes(4 * length)) for length in (3, 4)]
    pieces_df = table(
        spark, "sequence_id long, offset long, length long, token_ids binary", rows
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for _, ids, _ in rows_of(assemble(pieces_df, window=8, pad_id=9))
    ]
    assert actual == [[0, 0, 0, 9, 9, 9, 9, 9], [0, 0, 0, 0]]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_sample_packing_is_lossless_with_little_padding(spark, sample_dir, tokenizer):
    texts = fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir)
    expected_ids = {
        doc_id: np.array([*encode_text(tokenizer, text), 1], "<u4")
        for doc_id, text in texts
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens == len(expected_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            expected_ids[piece.doc_id][piece.start :][: piece.length]
        )
    lengths = sequence_lengths(pieces, 2048)
    assert sum(lengths) == sum(map(len, expected_ids.values()))
    assert np.mean(lengths) > 0.97 * 2048
