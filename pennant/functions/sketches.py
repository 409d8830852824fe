"""Mergeable, bounded-size sketches for approximate distinct counts."""

from pennant.functions import quoted

# 2^14 registers: at most 16 KB per sketch, with a standard error of about 0.8%.
SKETCH_BITS = 14


def sketch_key_sql(column: str) -> str:
    """Return SQL that hashes a column, preserving nulls. Sketches support few types and would skip empty strings."""
    return f"CASE WHEN {quoted(column)} IS NOT NULL THEN xxhash64({quoted(column)}) END"


def distinct_sketch_sql(key_sql: str) -> str:
    """Return SQL that aggregates the distinct non-null values of `key_sql` into a HyperLogLog sketch."""
    return f"hll_sketch_agg({key_sql}, {SKETCH_BITS})"
