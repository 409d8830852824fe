"""Supervised classifier that estimates the probability of a text belonging to each domain.

Uses multinomial logistic regression with chi-squared feature selection. Inference runs as a column expression.
"""

from math import log
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pennant.llm.columns import doubles, bind_once, total, text_or_empty, split_words
from pennant.llm.sampling import bounded_sample, class_sizes
from pennant.operators.joins import broadcast_if_small
from pennant.sources.workspace import materialize

# Posteriors are rounded to this many decimals so that documents with equal posteriors can be aggregated.
DECIMALS = 3

# Feature selection threshold: a term's chi-squared statistic per degree of freedom must exceed this.
_MIN_CHI_SQUARED = 10
_PENALTY = 0.1


class DomainClassifier(NamedTuple):
    """Fitted model: `domains`, selected `terms`, `weights` indexed by (term, domain), and a `bias` per domain."""

    domains: list[str]
    terms: list[str]
    weights: list[list[float]]
    bias: list[float]

    def posteriors(self, words: Column) -> Column:
        """Return the posterior probability of each domain given a text's words."""
        scores = doubles(self.bias)
        if self.terms:
            terms = F.split(F.lit("\n".join(self.terms)), "\n")
            weights = doubles(self.weights)

            def add_term_weights(acc: Column, term: Column) -> Column:
                return F.zip_with(
                    acc,
                    weights[F.array_position(terms, term) - 1],
                    lambda score, weight: score + weight,
                )

            scores = F.aggregate(
                F.filter(_extract_terms(words), lambda term: term.isin(self.terms)),
                scores,
                add_term_weights,
            )

        def normalize(exp_scores: Column) -> Column:
            return F.transform(
                exp_scores, lambda x: F.round(x / total(exp_scores, 0.0), DECIMALS)
            )

        return bind_once(
            bind_once(
                scores,
                lambda logits: F.transform(
                    logits, lambda x: F.exp(x - F.array_max(logits))
                ),
            ),
            normalize,
        )


def derive_content_domains(labels: DataFrame) -> DataFrame:
    """Map each document's `toxic` and `quality` flags to a `domain`: toxic, low_quality, clean or null."""
    quality_domain = F.when(F.col("quality") == 0, "low_quality").when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), "clean"
    )
    return labels.select(
        "doc_id",
        F.when(F.col("toxic") == 1, "toxic").otherwise(quality_domain).alias("domain"),
    )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 10_000,
    max_terms: int = 512,
) -> DomainClassifier:
    """Fit a classifier on the labelled documents. The model has no domains if no label matches a document.

    Args:
        labels: Rows of `doc_id` and `domain`. Rows containing nulls are dropped and the rest are deduplicated.
        max_training_rows: Maximum number of labelled rows to sample.
        max_terms: Maximum vocabulary size. The most discriminative terms are kept.
    """
    sample = bounded_sample(
        labels.select("doc_id", "domain").dropna().distinct(), max_training_rows
    )
    joined = docs.select("doc_id", "text").join(
        broadcast_if_small(sample, max_training_rows), "doc_id"
    )
    texts = joined.groupBy("doc_id", "domain").agg(F.min("text").alias("text"))
    examples = materialize(
        texts.select(
            "domain",
            bind_once(split_words(text_or_empty()), _extract_terms).alias("terms"),
        )
    )
    domain_sizes = class_sizes(examples, "domain")
    terms = (
        _select_discriminative_terms(examples, domain_sizes, max_terms)
        if len(domain_sizes) > 1
        else []
    )
    if not terms:
        return DomainClassifier(
            list(domain_sizes), [], [], [log(size) for size in domain_sizes.values()]
        )

    vectorizer = CountVectorizerModel.from_vocabulary(
        terms, inputCol="terms", outputCol="features", binary=True
    )
    label = (F.array_position(F.lit(list(domain_sizes)), F.col("domain")) - 1).alias(
        "label"
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=_PENALTY / sum(domain_sizes.values()),
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    # The vectorized sample is small, so use few partitions to limit task overhead on each iteration.
    model = estimator.fit(
        vectorizer.transform(examples).select(label, "features").repartition(2)
    )
    return DomainClassifier(
        list(domain_sizes),
        terms,
        model.coefficientMatrix.toArray().T.tolist(),
        list(model.interceptVector),
    )


def _extract_terms(words: Column) -> Column:
    """Return the distinct words plus a term for the bucketed type-token ratio, which cannot collide with a word."""

    def append_diversity_term(distinct_words: Column) -> Column:
        diversity_bucket = F.floor(
            F.try_divide(8 * F.size(distinct_words), F.size(words))
        )
        return F.concat(
            distinct_words,
            F.array(F.concat_ws(" ", F.lit("variety of"), diversity_bucket)),
        )

    return bind_once(F.array_distinct(words), append_diversity_term)


def _select_discriminative_terms(
    examples: DataFrame, domain_sizes: dict[str, int], max_terms: int
) -> list[str]:
    """Select the top terms by chi-squared statistic, ordered most frequent first so that lookups exit early."""
    n_examples = sum(domain_sizes.values())
    doc_freq = F.count("*") / n_examples
    deviations = [
        (F.count_if(F.col("domain") == domain) - size * doc_freq) ** 2 / size
        for domain, size in domain_sizes.items()
    ]
    chi_squared = F.try_divide(
        total(F.array(*deviations), 0.0), doc_freq * (1 - doc_freq)
    )
    by_term = examples.select("domain", F.explode("terms").alias("term")).groupBy(
        "term"
    )
    term_stats = by_term.agg(doc_freq.alias("share"), chi_squared.alias("chi_squared"))
    significant_terms = term_stats.filter(
        F.col("chi_squared") > _MIN_CHI_SQUARED * (len(domain_sizes) - 1)
    )
    top_terms = significant_terms.orderBy(F.desc("chi_squared"), "term").take(max_terms)
    return [row.term for row in sorted(top_terms, key=lambda row: -row.share)]
