"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
2. Group nodes with similar signatures into candidate components using the Hamming join.
3. Verify the matches within each candidate component against the full shingle sets.

Full shingle sets are shuffled only for nodes that have a candidate match.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pennant.llm.batches import iter_text_slices
from pennant.llm.columns import text_or_empty, wrap_rows_in_struct
from pennant.llm.linking import find_matching_components
from pennant.llm.minhash import (
    HammingIndex,
    decode_signatures,
    jaccard_matcher,
    iter_shingle_sets,
)
from pennant.operators.joins import broadcast_if_small, null_safe_join
from pennant.session import shuffle_tasks
from pennant.sources.workspace import materialize, materialize_with_metrics

# Reject an index whose false negative rate exceeds this for pairs exactly at the similarity threshold.
MAX_MISS_PROBABILITY = 1e-4

_BLOCK_SHINGLES = 500_000
_TEXT_BYTES_PER_BATCH = 2 << 20
_ROW_KEY = ("doc_id", "text_hash")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: HammingIndex = HammingIndex(),
    block_rows: int = 512,
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least `threshold`.

    Similarity is computed on sets of word shingles, with ASCII letters lowercased. There are no false positives.
    With the default index and a threshold of 0.8, the false negative rate is 4e-6 for a pair exactly at the
    threshold and about 1e-9 for a pair at 0.85.

    Null texts and texts without words never match. Duplicate input rows produce duplicate output rows. A
    component's id is null only if all its document ids are null. Long texts are not truncated. Columns other
    than `doc_id` and `text` are ignored, and empty input produces empty output.

    Args:
        block_rows: Approximate number of documents per block. Each task compares two blocks at a time.

    Returns:
        One row per input row, with `doc_id`, `n_shingles`, `component_id` (the component's minimum id), `kept`
        (whether `doc_id` equals it), `text_hash` (distinguishes rows sharing an id) and `group` (distinguishes
        components sharing an id). `group` is only valid within one result and is null for texts without words.
    """
    if (
        shingle_words < 1
        or not 1 <= index.bits <= 16
        or not 0 <= index.chunk_errors < index.chunk_length
    ):
        raise ValueError(
            "Shingles need a word, symbols 1 to 16 bits, and chunks more symbols than errors."
        )
    if index.miss_probability(threshold) > MAX_MISS_PROBABILITY:
        raise ValueError(
            f"{index} would miss pairs at a threshold of {threshold}; allow more errors per chunk."
        )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        text_or_empty().alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, shingle_words, index))
    distinct_sets = sketches.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "payload"
    )
    nodes = materialize(
        distinct_sets.agg(F.min("doc_id").alias("doc_id")).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    signatures = nodes.select("node", "payload")
    buckets = _find_shared_buckets(signatures, index).withColumn(
        "load", F.lit(1 / block_rows)
    )
    candidates = nodes.drop("payload").join(
        find_matching_components(buckets, signatures, index.matcher), "node"
    )
    candidates, (n_candidates,) = materialize_with_metrics(candidates, "count(*)")

    candidate_texts = null_safe_join(
        texts,
        broadcast_if_small(candidates.select("doc_id"), n_candidates),
        ["doc_id"],
        "left_semi",
    )
    node_lookup = broadcast_if_small(candidates.select("digest", "node"), n_candidates)
    shingle_sets = materialize(
        _compute_sketches(candidate_texts, shingle_words)
        .join(node_lookup, "digest")
        .select("node", "payload")
        .distinct()
    )
    load = F.least(
        F.greatest(F.lit(1 / block_rows), F.col("n_shingles") / _BLOCK_SHINGLES),
        F.lit(1.0),
    )
    members = candidates.select(
        F.col("component").alias("group"), "node", load.alias("load")
    )
    verified_components = find_matching_components(
        members,
        shingle_sets,
        partial(jaccard_matcher, Fraction(threshold).limit_denominator()),
    )

    matched_nodes = candidates.select("node", "doc_id").join(
        verified_components, "node"
    )
    min_ids = null_safe_join(
        verified_components,
        matched_nodes.groupBy("component").agg(F.min("doc_id").alias("least_id")),
        ["component"],
    )
    component_lookup = nodes.join(min_ids, "node", "left").select(
        "digest",
        F.coalesce("least_id", "doc_id").alias("least_id"),
        F.coalesce("component", "node").alias("group"),
    )
    component_id = F.coalesce("least_id", "doc_id")
    return sketches.join(component_lookup, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        "text_hash",
        "group",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per group found by `find_near_duplicates`, preserving the input columns.

    Keeps the minimum id, breaking ties by text hash. Rows with the same id and text are also deduplicated.
    """
    flagged = materialize(
        find_near_duplicates(docs, **options)
        .groupBy(*_ROW_KEY, "group", "kept")
        .count()
    )
    duplicates = _break_ties(flagged).filter("NOT kept OR count > 1")
    duplicates, (n_duplicates, n_repeated) = materialize_with_metrics(
        duplicates, "count(*)", "count_if(kept)"
    )
    rows = wrap_rows_in_struct(docs, "doc_id", "text").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "row"
    )
    deduped = null_safe_join(
        rows,
        broadcast_if_small(duplicates.select(*_ROW_KEY), n_duplicates),
        _ROW_KEY,
        "left_anti",
    )
    if n_repeated:
        repeated_keys = broadcast_if_small(
            duplicates.filter("kept").select(*_ROW_KEY), n_repeated
        )
        deduped = deduped.unionByName(
            null_safe_join(rows, repeated_keys, _ROW_KEY, "left_semi").dropDuplicates(
                list(_ROW_KEY)
            )
        )
    return deduped.select("row.*")


def _break_ties(flagged: DataFrame) -> DataFrame:
    """When several texts share their group's minimum id, leave `kept` true only for the lowest text hash."""
    kept_by_group = flagged.filter(F.col("kept") & F.isnotnull("group")).groupBy(
        "group"
    )
    tied_groups = kept_by_group.agg(
        F.min("text_hash").alias("winner"), F.count("*").alias("n_texts")
    ).filter("n_texts > 1")
    wins_tiebreak = F.isnull("winner") | (F.col("text_hash") == F.col("winner"))
    return null_safe_join(flagged, tied_groups, ["group"], "left").select(
        *_ROW_KEY, (F.col("kept") & wins_tiebreak).alias("kept"), "count"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, index: HammingIndex | None = None
) -> DataFrame:
    """Compute `n_shingles`, the shingle set's `digest`, and `payload` (the signature, or the full set if no index)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
                shingle_sets = list(
                    iter_shingle_sets(batch["text"][row_slice], shingle_words)
                )
                columns = {
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": list(map(xxh3_128_digest, shingle_sets)),
                    "payload": [
                        payload.tobytes()
                        for payload in (
                            index.signatures(shingle_sets) if index else shingle_sets
                        )
                    ],
                }
                yield pa.record_batch(
                    {name: batch[name][row_slice] for name in _ROW_KEY} | columns
                )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, text_hash long, n_shingles long, digest binary, payload binary",
    )


def _find_shared_buckets(signatures: DataFrame, index: HammingIndex) -> DataFrame:
    """Return (`group`, `node`) rows for buckets in which two or more nodes share an index key."""

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = index.keys(decode_signatures(batch["payload"].to_pylist()))
            yield pa.record_batch(
                {
                    "group": keys.ravel(),
                    "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                }
            )

    repartitioned = signatures.repartition(
        shuffle_tasks(signatures.sparkSession), "node"
    )
    keys = repartitioned.mapInArrow(explode_keys, "group long, node long")
    buckets = keys.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    # Near-duplicates share dozens of keys, so deduplicate buckets that have identical members.
    shared_buckets = (
        buckets.filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    shared_buckets, (n_shared,) = materialize_with_metrics(shared_buckets, "count(*)")
    return keys.join(broadcast_if_small(shared_buckets, n_shared), "group", "left_semi")
