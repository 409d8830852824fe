"""Corpus resampling to target domain weights, using soft domain assignments.

A document with `t` tokens, posteriors `p` and sampling rate `r` is expected to contribute `r * t * p[d]` tokens
to domain `d`. Projected gradient descent finds rates between zero and a cap that bring the per-domain totals
closest to the targets. Everything runs in built-in Spark functions, and no text is shuffled.
"""

from collections.abc import Mapping
from math import dist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.columns import (
    doubles,
    bind_once,
    total,
    deterministic_uniform,
    text_or_empty,
    with_struct_fields,
    split_words,
    wrap_rows_in_struct,
)
from pennant.llm.domains import DomainClassifier, fit_domain_classifier
from pennant.sources.workspace import materialize


class Mixture(NamedTuple):
    """A fitted model of per-document sampling rates.

    A document's gradient depends only on its posteriors and each domain's shortfall, so only the gradient
    steps need to be stored. Replaying them gives any document's rate without joining to a table of rates.

    Attributes:
        steps: For each step, the momentum followed by each domain's shortfall as a fraction of its available tokens.
        targets: Target token count per domain.
        expected: Expected token count per domain under the fitted rates.
    """

    classifier: DomainClassifier
    max_rate: float
    steps: list[list[float]]
    targets: dict[str, float]
    expected: dict[str, float]

    def rate(self, posteriors: Column) -> Column:
        """Return the sampling rate (expected number of copies) for a document with these posteriors."""
        initial_rate = F.lit(min(1.0, self.max_rate))

        def apply_step(rates: Column, step: Column) -> Column:
            neg_gradient = total(
                F.transform(posteriors, lambda posterior, i: posterior * step[i + 1]),
                0.0,
            )
            unclipped_rate = rates[0] + step[0] * (rates[0] - rates[1]) + neg_gradient
            return F.array(
                F.greatest(F.lit(0.0), F.least(unclipped_rate, F.lit(self.max_rate))),
                rates[0],
            )

        return (
            F.aggregate(
                doubles(self.steps), F.array(initial_rate, initial_rate), apply_step
            )[0]
            if self.steps
            else initial_rate
        )


def fit_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    *,
    token_budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    max_training_rows: int = 10_000,
) -> Mixture:
    """Fit sampling rates over all documents, starting from 1. Each word counts as one token.

    The loss is the sum of per-domain squared errors, each divided by the domain's available tokens. This
    scaling makes a step size of 1 always stable. Infeasible targets get the least-squares solution;
    compare `expected` with `targets`. Domains without labelled documents are dropped and the remaining
    weights are renormalized. If no domain remains, all rates keep their initial value.

    Args:
        labelled: `doc_id` and `domain` for a subset of the documents. Domains without a weight are ignored.
        token_budget: Total tokens in the mixture. By default, the highest-weighted domain is used exactly once.
        tolerance: Stop when the errors, or their changes, fall below this fraction of the budget.
        max_training_rows: Maximum number of labelled rows used to train the classifier.
    """
    if (
        min(weights.values(), default=-1) < 0
        or max_rate <= 0
        or (token_budget or 0) < 0
    ):
        raise ValueError(
            "There must be weights; they and the budget must not be negative, and max_rate must be positive."
        )
    training_labels = labelled.filter(F.col("domain").isin(list(weights)))
    classifier = fit_domain_classifier(
        docs, training_labels, max_training_rows=max_training_rows
    )
    domains = classifier.domains
    mixture = Mixture(classifier, float(max_rate), [], {}, {})
    if not any(weights[domain] for domain in domains):
        return mixture
    tokens_by_posteriors = materialize(
        _classify_documents(docs.select("text"), classifier)
        .groupBy("posteriors")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )

    def sum_tokens_by_domain(rate: Column) -> list[float]:
        weighted = with_struct_fields(
            tokens_by_posteriors, F.struct((rate * F.col("n_tokens")).alias("used"))
        )
        sums = weighted.agg(
            *[
                F.sum(F.col("used") * F.col("posteriors")[i])
                for i in range(len(domains))
            ]
        )
        return [tokens or 0.0 for tokens in sums.first()]

    available_tokens = sum_tokens_by_domain(F.lit(1.0))
    proportions = [
        weights[domain] / sum(map(weights.get, domains)) for domain in domains
    ]
    budget = (
        max(zip(proportions, available_tokens))[1] / max(proportions)
        if token_budget is None
        else token_budget
    )
    targets = [proportion * budget for proportion in proportions]

    current = previous = [
        min(1.0, max_rate) * available for available in available_tokens
    ]
    for step in range(max_steps):
        # The totals are linear in the rates, so Nesterov's look-ahead totals follow from the last two iterates.
        momentum = step / (step + 3)
        lookahead = [
            tokens + momentum * (tokens - prev_tokens)
            for tokens, prev_tokens in zip(current, previous)
        ]
        shortfalls = [
            (target - tokens) / (available or 1)
            for target, tokens, available in zip(targets, lookahead, available_tokens)
        ]
        mixture.steps.append([momentum, *shortfalls])
        previous, current = current, sum_tokens_by_domain(
            mixture.rate(F.col("posteriors"))
        )
        if (
            min(
                dist(current, targets),
                dist(current, previous) + dist(current, lookahead),
            )
            <= tolerance * budget
        ):
            break
    return mixture._replace(
        targets=dict(zip(domains, targets)), expected=dict(zip(domains, current))
    )


def with_rates(docs: DataFrame, mixture: Mixture, *, seed: int = 0) -> DataFrame:
    """Add `n_tokens`, `posteriors` (keyed by domain), `rate` and `n_copies` (the stochastically rounded rate).

    The random draw depends only on the seed, `doc_id` and `text`, so duplicate rows and task retries get the
    same result. Null or empty text has no tokens and gets the rate of a text with no informative words.
    Long texts are not truncated. Equal posteriors give equal rates, and empty input returns no rows.
    """
    rated = _classify_documents(docs, mixture.classifier)
    rated = with_struct_fields(
        rated, F.struct(mixture.rate(F.col("posteriors")).alias("rate"))
    )
    posteriors_by_domain = F.map_from_arrays(
        F.lit(mixture.classifier.domains).cast("array<string>"), "posteriors"
    )
    n_copies = F.floor(
        F.col("rate") + deterministic_uniform(seed, "doc_id", "text")
    ).cast("int")
    return rated.withColumns({"posteriors": posteriors_by_domain, "n_copies": n_copies})


def resample_documents(
    docs: DataFrame, mixture: Mixture, *, seed: int = 0
) -> DataFrame:
    """Emit each row `n_copies` times, as computed by `with_rates`, with its columns unchanged."""
    rated = with_rates(wrap_rows_in_struct(docs, "doc_id", "text"), mixture, seed=seed)
    return rated.select("row", F.explode(F.array_repeat(F.lit(0), "n_copies"))).select(
        "row.*"
    )


def _classify_documents(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    def count_and_classify(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_tokens"),
            classifier.posteriors(words).alias("posteriors"),
        )

    return with_struct_fields(
        docs, bind_once(split_words(text_or_empty()), count_and_classify)
    )
