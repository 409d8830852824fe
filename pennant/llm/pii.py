"""Weakly supervised PII detection using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. There are no ground-truth
labels. Expectation-maximisation (Raykar et al., "Learning from Crowds", 2010) estimates how reliable
each labeler is for each rule, and trains a logistic classifier on a span's shape and neighbouring words.
"""

from functools import partial
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.columns import (
    doubles,
    free_name,
    bind_once,
    total,
    text_or_empty,
    with_struct_fields,
    with_text,
    wrap_rows_in_struct,
)
from pennant.llm.pii_rules import RULES, PiiRule, any_word_pattern
from pennant.llm.spans import split_on_matches, locate_matches, running, redact_spans
from pennant.sources.workspace import materialize

# The last labeler votes against any span that no other labeler votes for.
LABELERS = ("regex", "gazetteer", "context", "silence")

_N_BUCKETS = 2048
_N_FEATURES = 5
# Prior on each labeler's reliability, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
# Labelers are assumed better than chance, which also determines which of the two latent classes is PII.
_RELIABILITY_RANGE = (0.7, 0.99)
# Clip the classifier's log-odds so that a large number of similar spans cannot outweigh all labelers combined.
_MAX_CLASSIFIER_LOG_ODDS = 1.5


class SpanModel(NamedTuple):
    """Labeler reliabilities, flattened in (rule, labeler) order, and one classifier weight per hashed feature."""

    reliabilities: list[float]
    weights: list[float]

    def reliability(self, rule_number: int, labeler: str) -> float:
        """Return a labeler's estimated accuracy on the given rule's spans."""
        return self.reliabilities[rule_number * len(LABELERS) + LABELERS.index(labeler)]

    def classifier_log_odds(self, span: Column) -> Column:
        """Return the log-odds that a span is PII, based on its features alone."""
        weights = doubles(self.weights)
        return total(F.transform(span.features, lambda feature: weights[feature]), 0.0)

    def probability(self, span: Column) -> Column:
        """Return the probability that a span is PII, combining the classifier and the labeler votes."""
        vote_weights = doubles(
            [log(reliability / (1 - reliability)) for reliability in self.reliabilities]
        )
        votes = F.transform(
            span.votes,
            lambda vote, labeler: vote
            * vote_weights[span.rule * len(LABELERS) + labeler],
        )
        bound = F.lit(_MAX_CLASSIFIER_LOG_ODDS)
        return _sigmoid(
            F.greatest(-bound, F.least(bound, self.classifier_log_odds(span)))
            + total(votes, 0.0)
        )


def fit_span_model(docs: DataFrame, *, iterations: int = 8) -> SpanModel:
    """Fit the model on all candidate spans, aggregating those with identical votes and features into counts."""
    candidates = docs.select(F.explode(_candidate_spans(text_or_empty())).alias("span"))
    span_counts = materialize(
        candidates.groupBy("span.rule", "span.votes", "span.features").count()
    )
    examples = span_counts.select(
        F.struct("rule", "votes", "features").alias("span"), "count"
    )
    model = SpanModel(
        [_PRIOR_RELIABILITY] * (len(RULES) * len(LABELERS)), [0.0] * _N_BUCKETS
    )
    for _ in range(iterations):
        model = _run_em_step(model, examples)
    return model


def find_personal_data(
    docs: DataFrame, model: SpanModel | None = None, *, threshold: float = 0.5
) -> DataFrame:
    """Add `personal_data`: spans with `start`, `end`, `kind`, `is_base` and `probability`, sorted by start, then rule.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are base
    spans, and always reported. Any other span is reported if its probability is above the threshold and it
    does not start within an earlier span. By default the model is fitted on `docs`.

    Null or empty text has no spans. Runtime is O(n log n) in text length. Returns one row per input row,
    including duplicates, so empty input gives empty output. Applying the model requires no shuffle.
    """
    model = model or fit_span_model(docs)

    def score_span(span: Column) -> Column:
        fields = [
            span[name].alias(name)
            for name in ("start", "rule", "end", "kind", "is_base")
        ]
        return F.struct(*fields, model.probability(span).alias("probability"))

    def drop_overlaps(spans: Column) -> Column:
        def make_overlap_filter(max_ends: Column):
            return lambda span, i: span.is_base | (
                span.start >= F.zeroifnull(F.get(max_ends, i - 1))
            )

        return bind_once(
            running(spans.end, F.greatest),
            lambda ends: F.filter(spans, make_overlap_filter(ends)),
        )

    eligible = F.filter(
        _candidate_spans(text_or_empty()),
        lambda span: ~span.is_base | (span.votes[LABELERS.index("regex")] > 0),
    )
    accepted = F.filter(
        F.transform(eligible, score_span),
        lambda span: span.is_base | (span.probability > threshold),
    )
    spans = F.transform(
        bind_once(F.sort_array(accepted), drop_overlaps),
        lambda span: span.dropFields("rule"),
    )
    return with_struct_fields(docs, F.struct(spans.alias("personal_data")))


def redact_personal_data(
    docs: DataFrame, model: SpanModel | None = None, *, threshold: float = 0.5
) -> DataFrame:
    """Replace each span reported by `find_personal_data` with a placeholder such as `[EMAIL]`."""
    detections = find_personal_data(
        wrap_rows_in_struct(docs, "text"), model, threshold=threshold
    )
    spans = F.col("personal_data")
    redacted_col = free_name("changed")
    redacted = detections.withColumn(
        redacted_col, F.when(F.size(spans) > 0, redact_spans(F.col("text"), spans))
    )
    return with_text(redacted.select("row.*", redacted_col), F.col(redacted_col)).drop(
        redacted_col
    )


def _candidate_spans(text: Column) -> Column:
    """Return the matches of every rule, with their `votes` and hashed `features`."""

    def build_span(rule_number: Column, match: Column) -> Column:
        votes = F.coalesce(
            *[
                F.when(rule_number == i, _labeler_votes(rule, match))
                for i, rule in enumerate(RULES)
            ]
        )
        return F.struct(
            match.start.alias("start"),
            match.end.alias("end"),
            rule_number.alias("rule"),
            F.lit([rule.kind for rule in RULES])[rule_number].alias("kind"),
            F.lit([rule.is_base for rule in RULES])[rule_number].alias("is_base"),
            bind_once(votes, _append_silence_vote).alias("votes"),
            _hashed_features(rule_number, match).alias("features"),
        )

    def split_per_rule(text_with_digits: Column) -> Column:
        return F.array(
            *[
                split_on_matches(
                    text_with_digits if rule.needs_digit else text, rule.pattern
                )
                for rule in RULES
            ]
        )

    by_rule = bind_once(F.when(text.rlike("[0-9]"), text).otherwise(""), split_per_rule)
    return F.flatten(
        F.transform(
            by_rule,
            lambda parts, i: F.transform(locate_matches(parts), partial(build_span, i)),
        )
    )


def _labeler_votes(rule: PiiRule, match: Column) -> Column:
    """Return the regex, gazetteer and context votes: 1 for, -1 against, 0 to abstain."""

    def matches_pattern(pattern: str | None) -> Column:
        return match.value.rlike(pattern) if pattern else F.lit(False)

    def follows_cue(cues: str) -> Column:
        return match.before.rlike(
            rf"(?iU)\b{any_word_pattern(cues)}\b(?:\W++\w++){{0,2}}\W*+\z"
        )

    def encode_vote(is_positive: Column, is_negative: Column) -> Column:
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)

    regex_vote = F.zeroifnull(2 * rule.well_formed(match.value).cast("int") - 1)
    gazetteer_vote = encode_vote(
        matches_pattern(rule.listed), matches_pattern(rule.delisted)
    )
    context_vote = encode_vote(follows_cue(rule.cues), follows_cue(rule.counter_cues))
    return F.array(regex_vote, gazetteer_vote, context_vote)


def _append_silence_vote(votes: Column) -> Column:
    return F.concat(votes, F.array(F.when(F.array_max(votes) > 0, 0).otherwise(-1)))


def _hashed_features(rule_number: Column, match: Column) -> Column:
    shape = match.value
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]", "9")):
        shape = F.regexp_replace(shape, pattern, replacement)
    last_word = r"(?<!\p{L})(\p{L}++)\P{L}*+\z"
    first_word = r"(\p{L}+)"
    specs = (
        (match.before, last_word),
        (match.value, first_word),
        (match.value, last_word),
        (match.after, first_word),
    )
    features = [
        shape,
        *(
            F.lower(F.regexp_extract(text, word_pattern, 1))
            for text, word_pattern in specs
        ),
    ]
    hashes = [
        F.hash(rule_number * _N_FEATURES + i, feature)
        for i, feature in enumerate(features)
    ]
    return F.array(*[F.pmod(hashed, F.lit(_N_BUCKETS)) for hashed in hashes])


def _run_em_step(model: SpanModel, examples: DataFrame) -> SpanModel:
    """Run one EM iteration as a single aggregation with one output row per parameter.

    Given each span's posterior, each reliability is updated to the expected fraction of correct votes. The weights
    take a gradient step towards the posteriors, scaled by a bound on the curvature to prevent overshooting.
    """
    span, posterior = F.col("span"), F.col("belief")
    prediction = _sigmoid(model.classifier_log_odds(span))
    scored = with_struct_fields(
        examples,
        F.struct(model.probability(span).alias("belief"), prediction.alias("guess")),
    )

    def build_term(
        is_vote: bool, param_index: Column, gain: Column, weight: Column | float
    ) -> Column:
        fields = {
            "is_vote": is_vote,
            "number": param_index,
            "gain": gain,
            "weight": F.lit(weight).cast("double"),
        }
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    def build_vote_term(vote: Column, labeler: Column) -> Column:
        expected_correct = F.abs(vote) * F.when(vote > 0, posterior).otherwise(
            1 - posterior
        )
        return build_term(
            True, span.rule * len(LABELERS) + labeler, expected_correct, F.abs(vote)
        )

    feature_terms = F.transform(
        span.features,
        lambda bucket: build_term(
            False, bucket, posterior - F.col("guess"), _N_FEATURES / 4
        ),
    )
    terms = scored.select(
        "count",
        F.inline(F.concat(F.transform(span.votes, build_vote_term), feature_terms)),
    )
    sums = terms.groupBy("is_vote", "number").agg(
        *[F.sum(F.col("count") * F.col(name)) for name in ("gain", "weight")]
    )

    reliabilities = list(model.reliabilities)
    weights = list(model.weights)
    for is_vote, param_index, gain, weight in sums.collect():
        if is_vote:
            accuracy = (gain + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
                weight + _PRIOR_VOTES
            )
            reliabilities[param_index] = min(
                max(accuracy, _RELIABILITY_RANGE[0]), _RELIABILITY_RANGE[1]
            )
        else:
            # Each weight has a standard normal prior.
            weights[param_index] += (gain - weights[param_index]) / (weight + 1)
    return SpanModel(reliabilities, weights)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
