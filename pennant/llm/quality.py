"""Quality filters based on counts and on character and word distribution distances from a per-language reference.

Uses only built-in Spark functions. Documents are scored map-side; only
word counts and per-language summaries are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.llm.columns import (
    WHITE_SPACE,
    WORD,
    doubles,
    free_name,
    bind_once,
    total,
    text_or_empty,
    with_struct_fields,
    split_words,
    wrap_rows_in_struct,
)
from pennant.sources.workspace import materialize, materialize_with_metrics

# Each character is assigned to the first matching class, or else to a final catch-all class of symbols.
CHARACTER_CLASSES = {
    "lower case or caseless letter": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "white space": WHITE_SPACE + r"\p{Z}",
    "capital letter": r"\p{Lu}\p{Lt}",
    "sentence punctuation": r".,;:?'\x22()\p{Pd}\p{Pi}\p{Pf}、。",
    "digit": r"\p{N}",
}
SYMBOL = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Each language's reference profile is about 1 KB.
_MAX_BROADCAST_LANGUAGES = 20_000


@dataclass(frozen=True)
class DistanceThreshold:
    """Maximum allowed distance between a histogram and its reference.

    Attributes:
        distance: Maximum Jensen-Shannon distance (base 2, so 0 to 1) for a long document.
        min_length: Minimum number of characters or words for the check to apply.
        allowance: Extra bits of divergence allowed per document, divided by its length. Prevents sampling noise
            or a single address from causing a short text to fail.
    """

    distance: float
    min_length: int
    allowance: float

    def exceeded(self, distance: Column, length: Column) -> Column:
        """Return whether `distance` exceeds the length-adjusted threshold; false if it is null."""
        exceeds_limit = distance * distance > self.distance**2 + F.try_divide(
            F.lit(self.allowance), length
        )
        return F.coalesce((length >= self.min_length) & exceeds_limit, F.lit(False))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DistanceThreshold = DistanceThreshold(
        distance=0.15, min_length=50, allowance=25.0
    )
    words: DistanceThreshold = DistanceThreshold(
        distance=0.22, min_length=50, allowance=4.5
    )


class ReferenceProfiles(NamedTuple):
    """Reference character and word distributions for typical text.

    Attributes:
        languages: Per `lang`, a `reference` struct of `characters` (class shares), common `words` and their `shares`.
        n_languages: The row count of `languages`.
        characters: Class shares pooled over all languages, used as a fallback for languages without a reference.
    """

    languages: DataFrame
    n_languages: int
    characters: list[float] | None


def fit_reference_profiles(
    docs: DataFrame, *, n_common_words: int = 16, min_reference_words: int = 1000
) -> ReferenceProfiles:
    """Fit reference histograms for each `lang` from all its documents.

    Character shares are medians over documents, and only alphabetic words qualify as common, so references are
    robust to noise in the corpus. Languages with fewer than `min_reference_words` words get no reference.
    """
    char_shares = materialize(_median_character_shares(docs))
    common_words = _common_words(docs, n_common_words).filter(
        F.col("n_words") >= min_reference_words
    )
    joined = common_words.join(char_shares.filter(~F.col("is_pooled")), "lang")
    profiles = joined.select(
        "lang", F.struct("characters", "words", "shares").alias("reference")
    )
    languages, (n_languages,) = materialize_with_metrics(profiles, "count(*)")
    pooled = char_shares.filter("is_pooled").first()
    return ReferenceProfiles(languages, n_languages, pooled and pooled.characters)


def assess_quality(
    docs: DataFrame,
    references: ReferenceProfiles | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add counts, distances and pass/fail flags to each document. By default the references are fitted on `docs`.

    Counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines that contain a word and duplicate an earlier
    line) and `n_repeat_words` (words in five-word windows that occur twice or more). `base_failed` is
    true for too few words or too many repeated ones. `character_distance` and `word_distance` are
    Jensen-Shannon distances to the reference of the document's `lang`. `kept` is true if all checks pass.

    Null or empty text has zero counts and null distances, and fails. For a null or unknown `lang`,
    characters are compared with the pooled reference and the word distance check is skipped. A value equal to its
    threshold passes. Returns one row per input row, including duplicates, so empty input gives empty output.
    Runtime is O(n log n) in text length.
    """
    references = references or fit_reference_profiles(docs)
    lang_col = free_name("lang")
    reference_col = free_name("reference")
    profiles = references.languages.toDF(lang_col, reference_col)
    if references.n_languages <= _MAX_BROADCAST_LANGUAGES:
        profiles = F.broadcast(profiles)
    joined = docs.join(profiles, F.col("lang") == F.col(lang_col), "left")

    profile = F.col(reference_col)
    pooled = doubles(references.characters) if references.characters else F.lit(None)
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        counts = [
            count.cast("long").alias(name)
            for name, count in _base_counts(text, words).items()
        ]
        char_counts = bind_once(_with_spaces_last(text, words), _character_counts)
        char_distance = jensen_shannon_distance(
            char_counts, F.coalesce(profile.characters, pooled)
        )
        word_distance = jensen_shannon_distance(
            _common_word_counts(words, profile.words), profile.shares
        )
        return F.struct(
            *counts,
            char_distance.alias("character_distance"),
            word_distance.alias("word_distance"),
        )

    scored = with_struct_fields(
        joined, bind_once(split_words(text), compute_metrics)
    ).drop(lang_col, reference_col)
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    chars_failed = rules.characters.exceeded(
        F.col("character_distance"), F.col("word_chars") + n_words
    )
    words_failed = rules.words.exceeded(F.col("word_distance"), n_words)
    return scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | chars_failed | words_failed),
        }
    )


def drop_low_quality(
    docs: DataFrame,
    references: ReferenceProfiles | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with their original columns unchanged."""
    return (
        assess_quality(wrap_rows_in_struct(docs, "text", "lang"), references, rules)
        .filter("kept")
        .select("row.*")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between two histograms over the same bins; null if either is null or all zero."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(p)

    terms = F.zip_with(
        _normalise_histogram(left),
        _normalise_histogram(right),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(total(terms, 0.0) / 2))


def _normalise_histogram(histogram: Column) -> Column:
    def normalise(counts: Column) -> Column:
        return bind_once(
            total(counts, 0.0),
            lambda norm: F.transform(counts, lambda count: F.try_divide(count, norm)),
        )

    return bind_once(histogram, normalise)


def _base_counts(text: Column, words: Column) -> dict[str, Column]:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": bind_once(lines, _count_duplicates),
        "n_repeat_words": F.when(
            F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
        ).otherwise(0),
    }


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Only n-grams with matching hashes are built and compared as strings."""

    def build_ngram(start: Column) -> Column:
        phrase = F.concat_ws(
            " ", *[words[start + offset] for offset in range(REPEAT_WINDOW)]
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered(hashes: Column) -> Column:
        # Longs sort faster than structs, so pack the hash into the high 32 bits and the start index into the low 32.
        packed = F.transform(
            hashes,
            lambda value, start: F.shiftleft(value, 32).bitwiseOR(start.cast("long")),
        )
        candidates = _filter_duplicates_by_key(
            packed, lambda value: F.shiftright(value, 32)
        )
        ngrams = F.transform(
            candidates, lambda value: build_ngram(value.bitwiseAND(0xFFFFFFFF))
        )
        starts = _filter_duplicates_by_key(ngrams, lambda ngram: ngram.phrase).start
        covered = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
            )
        )
        # Most texts have no repeated n-grams and can skip the sort.
        return F.when(
            _count_duplicates(hashes) > 0, F.size(F.array_distinct(covered))
        ).otherwise(0)

    return bind_once(
        bind_once(F.transform(words, lambda word: F.xxhash64(word)), _window_hashes),
        count_covered,
    )


def _window_hashes(word_hashes: Column) -> Column:
    def hash_window(start: Column) -> Column:
        return reduce(
            lambda a, b: a.bitwiseXOR(b),
            (F.shiftright(word_hashes[start + n], n) for n in range(REPEAT_WINDOW)),
        )

    return F.transform(
        F.sequence(F.lit(0), F.size(word_hashes) - REPEAT_WINDOW), hash_window
    )


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, i: Column) -> Column:
            return (key(item) == key(F.get(sorted_items, i - 1))) | (
                key(item) == key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return bind_once(F.sort_array(items), filter_adjacent_duplicates)


def _with_spaces_last(text: Column, words: Column) -> Column:
    """Move whitespace to the end. Class counts are preserved, and the longer runs need fewer regex matches."""
    return F.rpad(F.concat_ws("", words), F.length(text), F.lit(" "))


def _character_counts(
    text: Column, classes: tuple[str, ...] = tuple(CHARACTER_CLASSES.values())
) -> Column:
    """Count characters per class, removing each class in turn so that only the first pattern scans the full text."""
    if not classes:
        return F.array(F.length(text))

    def count_classes(remaining: Column) -> Column:
        return F.concat(
            F.array(F.length(text) - F.length(remaining)),
            _character_counts(remaining, classes[1:]),
        )

    return bind_once(F.regexp_replace(text, f"[{classes[0]}]++", ""), count_classes)


def _common_word_counts(words: Column, common_words: Column) -> Column:
    """Return each common word's count, followed by the count of all other words; null if `common_words` is null."""

    def count_occurrences(matches: Column) -> Column:
        word_counts = F.transform(
            common_words,
            lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
        )
        return F.concat(word_counts, F.array(F.size(words) - F.size(matches)))

    def filter_common_words(common_words_csv: Column) -> Column:
        return F.filter(words, lambda word: F.find_in_set(word, common_words_csv) > 0)

    return bind_once(
        bind_once(F.array_join(common_words, ","), filter_common_words),
        count_occurrences,
    )


def _median_character_shares(docs: DataFrame) -> DataFrame:
    """Compute the median share of each character class per `lang`, plus an overall row flagged `is_pooled`."""
    shares = _normalise_histogram(_character_counts(F.col("text"))).alias("shares")
    doc_shares = with_struct_fields(
        docs.select("lang", "text").filter(F.col("text") != ""), F.struct(shares)
    )
    # Rounding limits shares to 1,001 distinct values, which bounds the aggregation state of an exact median.
    medians = [
        F.median(F.round(F.col("shares")[i], 3))
        for i in range(len(CHARACTER_CLASSES) + 1)
    ]
    return doc_shares.rollup("lang").agg(
        (F.grouping("lang") == 1).alias("is_pooled"),
        F.array(*medians).alias("characters"),
    )


def _common_words(docs: DataFrame, n_common_words: int) -> DataFrame:
    """Return `n_words`, the most frequent `words` and their `shares` per `lang`, with a final share for other words."""
    occurrences = docs.filter(F.col("lang").isNotNull()).select(
        "lang", F.explode(split_words(text_or_empty())).alias("word")
    )
    counts = occurrences.groupBy("lang", "word").count()
    eligible = counts.select(
        "lang",
        "word",
        (F.col("count") * F.col("word").rlike(r"^\p{L}+\z").cast("int")).alias("n"),
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top_words = eligible.withColumn("rank", rank).filter(
        (F.col("rank") <= n_common_words) & (F.col("n") > 0)
    )
    by_lang = top_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("common")
    )
    with_totals = by_lang.join(
        counts.groupBy("lang").agg(F.sum("count").alias("n_words")), "lang"
    )
    shares = _normalise_histogram(
        F.concat("common.n", F.array(F.col("n_words") - total(F.col("common.n"), 0.0)))
    )
    return with_totals.select(
        "lang", "n_words", F.col("common.word").alias("words"), shares.alias("shares")
    )
