"""An exact edit-distance self-join that avoids all-pairs comparison within large blocks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.operators.joins import union_by_name
from pennant.sources.workspace import materialize

# The number of deletion variants grows polynomially with length, so longer strings are matched by segments.
LONG_TEXT_THRESHOLD = 32

# Up to this block size, comparing all pairs is cheaper than shuffling a hundred signatures per string.
SMALL_BLOCK_TEXTS = 500


def find_similar_pairs(
    df: DataFrame, block_col: str, text_col: str, max_edits: int
) -> DataFrame:
    """Find pairs of strings in the same block with a Levenshtein distance of at most `max_edits`.

    Small blocks are shuffled once and compared pairwise. In large blocks, strings are compared
    only if they share a signature, which matching strings always do and unrelated ones rarely do.
    The cost therefore scales with the number of strings and matches, not quadratically with block
    size, and the work is partitioned across the cluster by signature.

    Args:
        df: Distinct rows of `block_col` and `text_col`. Read multiple times.

    Returns:
        `<block_col>`, `<text_col>_a`, `<text_col>_b` and `distance`. Each pair appears once, with the
        lexicographically smaller string first. Every string is also paired with itself.
    """
    col_a, col_b = f"{text_col}_a", f"{text_col}_b"
    block_sizes = df.groupBy(block_col).agg(F.count("*").alias("n_texts"))
    large_blocks = materialize(
        block_sizes.filter(F.col("n_texts") > SMALL_BLOCK_TEXTS).select(block_col)
    )
    small, large = (
        df.select(block_col, text_col).join(large_blocks, block_col, how)
        for how in ("left_anti", "left_semi")
    )

    # The length ranges overlap so that pairs straddling the threshold are not missed.
    variants = _deletion_variants(
        large.filter(F.length(text_col) < LONG_TEXT_THRESHOLD + max_edits),
        text_col,
        max_edits,
    )
    segments = _segment_signatures(
        large.filter(F.length(text_col) >= LONG_TEXT_THRESHOLD), text_col, max_edits
    )
    signatures = union_by_name([variants, segments]).select(
        F.xxhash64(block_col, "signature").alias("signature"), block_col, text_col
    )
    signature_pairs = (
        _candidate_pairs(signatures, ["signature", block_col], text_col)
        .drop("signature")
        .distinct()
    )

    candidates = union_by_name(
        [_candidate_pairs(small, [block_col], text_col), signature_pairs]
    )
    matches = candidates.withColumn(
        "distance", F.levenshtein(col_a, col_b, max_edits)
    ).filter(F.col("distance") >= 0)
    self_pairs = df.select(
        block_col,
        F.col(text_col).alias(col_a),
        F.col(text_col).alias(col_b),
        F.lit(0).alias("distance"),
    )
    return union_by_name([matches, self_pairs])


def _candidate_pairs(df: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """Self-join on `keys` and return the pairs where `<text_col>_a` sorts before `<text_col>_b`."""
    col_a, col_b = f"{text_col}_a", f"{text_col}_b"
    return (
        df.withColumnRenamed(text_col, col_a)
        # Force a sort-merge join: Spark estimates size from the pre-explode rows and would broadcast too much.
        .hint("merge")
        .join(df.withColumnRenamed(text_col, col_b), keys)
        .filter(F.col(col_a) < F.col(col_b))
    )


def _deletion_variants(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Generate one `signature` for each way to delete up to `max_edits` characters.

    Two matching strings always share a variant, obtained by deleting the characters in which they differ.
    """
    variant = F.col("signature")
    position = F.col("position")
    variants = df.withColumns({"signature": F.col(text_col), "position": F.lit(1)})
    for _ in range(max_edits):
        # Delete from left to right. The position just past the end is a no-op.
        variants = variants.withColumn(
            "position", F.explode(F.sequence(position, F.length(variant) + 1))
        )
        variants = variants.withColumn(
            "signature", F.overlay(variant, F.lit(""), position, 1)
        )
    return variants.drop("position")


def _segment_signatures(df: DataFrame, text_col: str, max_edits: int) -> DataFrame:
    """Generate one `signature` per segment and shift, for potential matches of equal or shorter length.

    At least one of `max_edits + 1` segments is unedited, and it shifts by at most `max_edits` positions.
    """
    n_segments = max_edits + 1
    length = F.col("other_length")
    segment = F.col("segment")

    def get_offset(index: Column) -> Column:
        return F.floor(length * index / n_segments).cast("int")

    alignments = (
        df.withColumn(
            "other_length",
            F.explode(F.sequence(F.length(text_col) - max_edits, F.length(text_col))),
        )
        .withColumn("segment", F.explode(F.lit(list(range(n_segments)))))
        .withColumn("shift", F.explode(F.lit(list(range(-max_edits, max_edits + 1)))))
    )
    start = get_offset(segment) + F.col("shift")
    substring = F.substring(
        text_col, start + 1, get_offset(segment + 1) - get_offset(segment)
    )
    return alignments.filter(start >= 0).select(
        *df.columns, F.concat_ws(":", length, segment, substring).alias("signature")
    )
