"""Tests for near-duplicate detection against a brute-force reference, and for the Hamming index's recall guarantee."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pennant.llm import linking
from pennant.llm.dedup import drop_near_duplicates, find_near_duplicates
from pennant.llm.linking import find_connected_components, find_matching_components
from pennant.llm.minhash import HammingIndex
from pennant.llm.queries import duplicate_groups
from pennant.operators import joins
from tests.helpers import in_order, fetch_sql_rows, rows_of, table
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    split_lowercase_words,
    generate_text,
    with_clashing_columns,
)


def brute_force_dedup(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_lowercase_words(text)
        starts = range(max(len(words) - shingle_size, 0) + 1)
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        } - {""}
    labels = {doc_id: doc_id for doc_id in shingles}
    for (id_a, set_a), (id_b, set_b) in combinations(shingles.items(), 2):
        if (
            set_a
            and 0.8 <= len(set_b) / len(set_a) <= 1.25
            and 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
        ):
            min_label, max_label = sorted([labels[id_a], labels[id_b]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    )


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = str(rng.random())
    return " ".join(words)


def group_by_component(components) -> list[list[int]]:
    members = defaultdict(list)
    for node, component in rows_of(components):
        members[component].append(node)
    return sorted(members.values())


@settings(deadline=None)
@given(
    index=st.sampled_from(
        [HammingIndex(), HammingIndex(4, 8, 2, bits=1), HammingIndex(5, 3, 0)]
    ),
    random=st.randoms(),
)
def test_signatures_within_max_distance_share_a_key(index, random):
    signatures = np.array(
        [[random.getrandbits(index.bits) for _ in range(index.length)]] * 2, np.uint16
    )
    signatures[1, random.sample(range(index.length), index.max_distance)] ^= 1
    assert np.equal(*index.keys(signatures)).any()


def test_signatures_with_too_many_mismatches_in_every_chunk_share_no_keys():
    index = HammingIndex()
    signatures = np.zeros((2, 100), np.uint16)
    signatures[1, ::5] = signatures[1, 1::5] = 1
    assert not np.intersect1d(*index.keys(signatures)).size


def test_signature_distances_are_binomial():
    shingles = np.random.default_rng(0).integers(0, 2**64, (2000, 50), np.uint64)
    distances = (
        HammingIndex().signatures(shingles)
        != HammingIndex().signatures(shingles[:, :40])
    ).sum(axis=1)
    assert (distances.mean(), distances.std()) == (
        pytest.approx(20, abs=0.3),
        pytest.approx(4, abs=0.2),
    )


def test_rejects_threshold_too_low_for_index(spark):
    with pytest.raises(ValueError, match="would miss"):
        find_near_duplicates(documents(spark, []), threshold=0.5)


def test_links_transitive_matches_across_blocks(spark):
    def make_adjacency_matcher(payloads):
        positions = np.frombuffer(b"".join(payloads), np.uint8).astype(int)
        return lambda i, candidates: abs(positions[candidates] - positions[i]) == 1

    nodes = [node for node in range(100) if node != 60]
    df = table(
        spark,
        "group long, node long, load double, payload binary",
        [(7, n, 0.1, bytes([n])) for n in nodes],
    )
    components = find_matching_components(
        df.drop("payload"), df.select("node", "payload"), make_adjacency_matcher
    )
    assert group_by_component(components) == [nodes[:60], nodes[60:]]


def test_finds_connected_components_above_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr(linking, "ONE_TASK_LINKS", 2)
    edges = table(spark, "a long, b long", [(1, 2), (3, 2), (5, 6), (6, 6)])
    assert group_by_component(find_connected_components(edges)) == [[1, 2, 3], [5, 6]]


def test_skewed_and_borderline_groups_match_brute_force_without_broadcasts(
    spark, monkeypatch
):
    rng = Random(0)
    edit_chain = [generate_text(2, 150)]
    for _ in range(20):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    numeric_texts = [" ".join(map(str, range(length))) for length in (14, 12, 10)]
    texts = (
        [
            apply_random_edits(generate_text(1, 150), rng.randrange(6), rng)
            for _ in range(120)
        ]
        + edit_chain
        + numeric_texts
    )
    texts += [
        "A b",
        "a\tB ",
        "b a",
        "É",
        "é",
        "",
        None,
        "a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    rng.shuffle(texts)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", -1)
    result_df = find_near_duplicates(documents(spark, enumerate(texts)), block_rows=8)
    assert rows_of(result_df.drop("text_hash", "group")) == brute_force_dedup(
        list(enumerate(texts)), 5
    )


def test_keeps_one_row_per_group_for_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (None, generate_text(1, 50)),
    ]
    docs = with_clashing_columns(documents(spark, rows), "kept", "text_hash", "node")
    deduped_df = drop_near_duplicates(docs)
    expected = {row[:2] for row in rows} - {
        (2, generate_text(1, 50)),
        (None, generate_text(1, 50)),
    }
    assert deduped_df.columns == docs.columns and rows_of(
        deduped_df.select("doc_id", "text")
    ) == in_order(expected)


def test_drops_near_duplicates_with_same_or_null_id(spark):
    base_docs = [
        (1, generate_text(1, 80)),
        (1, generate_text(2, 80)),
        (None, generate_text(3, 80)),
    ]
    rows = [
        (doc_id, text + suffix)
        for doc_id, text in base_docs
        for suffix in ("", "", " ", " more")
    ]
    deduped_rows = rows_of(
        drop_near_duplicates(documents(spark, [*rows, (1, ""), (1, " ")])).select(
            "doc_id", "text"
        )
    )
    expected = in_order(
        (doc_id, text[:100]) for doc_id, text in [*base_docs, (1, ""), (1, " ")]
    )
    assert in_order((doc_id, text[:100]) for doc_id, text in deduped_rows) == expected


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir), 4
    )
    assert rows_of(duplicate_groups(spark, sample_dir)) == expected and not all(
        row[3] for row in expected
    )
