"""Deterministic, size-bounded sampling for classifier training."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pennant.llm.columns import deterministic_uniform

MAX_CLASSES = 1000

# Map-side transform from sampled rows to examples of bounded size. Must preserve `doc_id` and any label column.
Sampler = Callable[[DataFrame], DataFrame]

_SEED = 20_110


def bounded_sample(
    rows: DataFrame, max_rows: int, condense: Sampler = lambda df: df
) -> DataFrame:
    """Sample at most `max_rows` rows deterministically by `doc_id`. Rows are filtered map-side, before any shuffle."""
    sample_key = deterministic_uniform(_SEED, "doc_id")
    return (
        condense(rows.filter(sample_key < max_rows / max(rows.count(), 1)))
        .orderBy(sample_key)
        .limit(max_rows)
    )


def class_sizes(rows: DataFrame, label: str) -> dict[str, int]:
    """Return the row count for each label, sorted by label."""
    label_counts = rows.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(label_counts) > MAX_CLASSES:
        raise ValueError(
            f"Column {label} has more than {MAX_CLASSES} values, so it does not name classes."
        )
    return dict(sorted(map(tuple, label_counts)))


def balanced_sample(
    rows: DataFrame, label: str, max_rows: int, condense: Sampler = lambda df: df
) -> DataFrame:
    """Sample at most `max_rows` rows, roughly balanced across non-null labels. Rare labels keep all their rows."""
    rows = rows.filter(F.col(label).isNotNull())
    sizes = class_sizes(rows, label)
    if not sizes:
        return condense(rows)
    sampling_rates = F.create_map(
        *[
            F.lit(part)
            for name, size in sizes.items()
            for part in (name, max_rows / len(sizes) / size)
        ]
    )
    sample_key = deterministic_uniform(_SEED, "doc_id") / sampling_rates[F.col(label)]
    return condense(rows.filter(sample_key < 1)).orderBy(sample_key).limit(max_rows)
