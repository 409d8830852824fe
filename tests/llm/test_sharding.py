"""Test that shards are balanced, never split a group, and number their rows contiguously."""

import zlib
from collections import defaultdict

import numpy as np

from pennant.llm.queries import shard_manifest
from pennant.llm.sharding import pack_by_dot_product, assign_shards, write_shards
from tests.helpers import in_order, fetch_sql_rows, rows_of, table
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_clashing_columns,
)


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_packs_complementary_demands_into_same_bin():
    demands = np.array([[0.9, 0.1], [0.9, 0.1], [0.1, 0.9], [0.1, 0.9]])
    assert pack_by_dot_product(
        demands, np.ones((2, 2)), weights=(1, 1), passes=1
    ).tolist() == [0, 1, 0, 1]


def test_balances_all_dimensions_with_multiple_lanes_and_skewed_groups(spark):
    loads = np.random.default_rng(0).lognormal(5, 1, (3000, 3)).astype(int) + 1
    loads[:3] += np.diag(loads.sum(axis=0) // 6)
    rows = [(group, *load) for group, load in enumerate(loads.tolist())]
    groups_df = table(
        spark, "group long, n_bytes long, n_tokens long, n_rows long", rows
    )
    shards = np.array(
        [shard for _, shard in rows_of(assign_shards(groups_df, 4, lane_groups=200))]
    )
    totals = np.array([loads[shards == shard].sum(axis=0) for shard in range(4)])
    assert np.abs(totals / totals.mean(axis=0) - 1).max() < 0.02


def test_preserves_edge_case_rows_and_colocates_duplicate_texts(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 30)) for doc_id in range(90)
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "shard", "slot", "group", "_metadata"
    )
    written_rows = write_shards(docs, str(tmp_path / "shards"), 4).collect()
    assert in_order(tuple(row[:-2]) for row in written_rows) == rows_of(
        docs.drop("shard", "slot")
    )
    assert len({(row.text, row.shard) for row in written_rows}) == len(
        {row.text for row in written_rows}
    )
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        f"shard={shard}" for shard in range(4)
    ]
    assert_contiguous_slots(written_rows)


def test_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()


def test_sample_manifest(spark, sample_dir):
    manifest = shard_manifest(spark, sample_dir).collect()
    texts = fetch_sql_rows(
        "SELECT doc_id, encode(coalesce(text, '')) FROM documents", sample_dir
    )
    assert sorted(row[:3] for row in manifest) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    shard_sizes = np.bincount(
        [row.shard for row in manifest], [row.size for row in manifest]
    )
    assert len(shard_sizes) == 16 and shard_sizes.max() < 1.03 * shard_sizes.min()
    assert_contiguous_slots(manifest)
