"""Column expressions for locating regex matches and for redacting and formatting text spans.

Positions are zero-based code point offsets, and a span's end is exclusive.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant.llm.columns import bind_once

CONTEXT_CHARACTERS = 32


def split_on_matches(text: Column, pattern: str) -> Column:
    """Split text into leftmost non-overlapping matches (`values`) and surrounding `gaps`. Matches must be non-empty."""

    def with_gaps(values: Column) -> Column:
        return F.struct(
            values.alias("values"),
            F.when(F.size(values) > 0, F.split(text, pattern)).alias("gaps"),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def locate_matches(split_result: Column) -> Column:
    """Return each match from `split_on_matches` with its `start`, `end`, `value`, and context `before` and `after`.

    Offsets are prefix sums of lengths, which avoids rescanning the text for each match.
    """
    values = split_result["values"]
    gaps = split_result["gaps"]

    def build_match(end: Column, i: Column) -> Column:
        return F.struct(
            (end - F.length(values[i])).alias("start"),
            end.alias("end"),
            values[i].alias("value"),
            F.substring(gaps[i], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias(
                "before"
            ),
            F.substring(gaps[i + 1], 1, CONTEXT_CHARACTERS).alias("after"),
        )

    segment_lengths = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    return F.transform(running(segment_lengths, add), build_match)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles in each pass; appending would take quadratic time."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(x, acc[i - stride])).otherwise(x),
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return bind_once(numbers, scan)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with `[KIND]`. Requires at least one span, sorted by start. Overlapping spans share a marker."""

    def build_redacted_text(characters: Column, max_ends: Column) -> Column:
        def concat_gap_and_marker(span: Column, i: Column) -> Column:
            gap_start = F.zeroifnull(F.get(max_ends, i - 1))
            gap = F.array_join(
                F.slice(characters, gap_start + 1, span.start - gap_start), ""
            )
            return F.when(
                span.start >= gap_start,
                F.concat(gap, F.lit("["), F.upper(span.kind), F.lit("]")),
            )

        return F.concat(
            F.array_join(F.transform(spans, concat_gap_and_marker), ""),
            F.substr(text, F.array_max(max_ends) + 1),
        )

    # Slice a character array, because a substring would rescan the text from the start for every span.
    def redact_characters(characters: Column) -> Column:
        return bind_once(
            running(spans.end, F.greatest),
            lambda max_ends: build_redacted_text(characters, max_ends),
        )

    return bind_once(F.split(text, ""), redact_characters)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
