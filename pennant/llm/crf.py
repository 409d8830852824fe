"""Linear-chain conditional random field (CRF) for BIO sequence tagging.

The score of a tag sequence is the sum of its emission and transition scores. Every sequence is
implicitly padded with an OUTSIDE tag at both ends.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Score of the invalid OUTSIDE -> INSIDE transition.
_FORBIDDEN_SCORE = -1000.0


class CRFTagger(NamedTuple):
    """CRF parameters: `weights` indexed by (feature, tag) and `transitions` indexed by (from_tag, to_tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per token and tag. The first axis of `features` indexes the feature templates."""
        scores = self.weights.take(features[0], axis=0)
        for template in features[1:]:
            scores += self.weights.take(template, axis=0)
        return scores


def fit_tagger(
    features: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    epochs: int = 6,
    batch_size: int = 64,
) -> CRFTagger:
    """Fit a CRF by maximum likelihood using AdaGrad. `tags` has shape (n_sequences, n_tokens)."""
    tagger = CRFTagger(
        np.zeros((n_features, len(TAGS)), np.float32), np.zeros((len(TAGS), len(TAGS)))
    )
    tagger.transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
    # Initialise to one so that updates to rare features (e.g. a random token's letters) scale with their gradients.
    accumulators = CRFTagger(*map(np.ones_like, tagger))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(tags)), -(-len(tags) // batch_size)
        ):
            batch_features = features[:, batch]
            emission_grads, transition_grads = compute_likelihood_gradients(
                tagger.emissions(batch_features), tagger.transitions, tags[batch]
            )
            active_features, inverse = np.unique(batch_features, return_inverse=True)
            occurrence_grads = np.broadcast_to(
                emission_grads, (*batch_features.shape, len(TAGS))
            ).reshape(-1, len(TAGS))
            weight_grads = np.column_stack(
                [np.bincount(inverse.ravel(), occurrence_grads[:, tag]) for tag in TAGS]
            )
            for param, accumulator, rows, grad in zip(
                tagger,
                accumulators,
                (active_features, TAGS),
                (weight_grads, transition_grads),
            ):
                accumulator[rows] += grad**2
                param[rows] += 0.5 * grad / np.sqrt(accumulator[rows])
    return tagger


def compute_likelihood_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute emission and transition gradients (observed minus expected counts) using forward-backward."""
    n_sequences, length = tags.shape
    boundary_scores = np.broadcast_to(
        np.where(np.equal(TAGS, OUTSIDE), 0, _FORBIDDEN_SCORE),
        (n_sequences, 1, len(TAGS)),
    )
    scores = np.concatenate([boundary_scores, emissions, boundary_scores], axis=1)
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for t in range(1, length + 2):
        forward[:, t] += np.logaddexp.reduce(
            forward[:, t - 1, :, None] + transitions, axis=1
        )
        backward[:, -t - 1] = np.logaddexp.reduce(
            transitions + (scores[:, -t] + backward[:, -t])[:, None], axis=2
        )
    forward -= forward[:, -1:, OUTSIDE, None]

    observed = np.eye(len(TAGS))[
        np.pad(tags, ((0, 0), (1, 1)), constant_values=OUTSIDE)
    ]
    expected_pairs = np.exp(
        forward[:, :-1, :, None] + transitions + (scores + backward)[:, 1:, None]
    )
    observed_pairs = observed[:, :-1, :, None] * observed[:, 1:, None]
    return (observed - np.exp(forward + backward))[:, 1:-1], (
        observed_pairs - expected_pairs
    ).sum(axis=(0, 1))


def decode_sequences(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tags for concatenated sequences delimited by `offsets`.

    A span on the optimal path scores at least as much as tagging its tokens OUTSIDE. Viterbi therefore only
    runs on tokens in a range whose upper-bound gains sum to zero or more; all others are tagged OUTSIDE.
    """
    outside_score = transitions[OUTSIDE, OUTSIDE]
    max_transition_gains = (
        transitions.max(axis=0)
        - outside_score
        + np.maximum(transitions[:, OUTSIDE] - outside_score, 0)
    )
    gains = (
        np.maximum(
            *[emissions[:, tag] + max_transition_gains[tag] for tag in (BEGIN, INSIDE)]
        )
        - emissions[:, OUTSIDE]
    )
    prefix_sums = np.concatenate([[0], np.cumsum(gains)])
    is_candidate = np.maximum.accumulate(prefix_sums[::-1])[
        -2::-1
    ] >= np.minimum.accumulate(prefix_sums[:-1])

    tags = np.full(len(emissions), OUTSIDE, np.int8)
    for start, end in pairwise(
        np.union1d(
            np.flatnonzero(is_candidate[1:] != is_candidate[:-1]) + 1, offsets
        ).tolist()
    ):
        if is_candidate[start]:
            tags[start:end] = viterbi(emissions[start:end], transitions)
    return tags


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tags for one non-empty sequence. Ties resolve to OUTSIDE."""
    best_scores = transitions[OUTSIDE] + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int8)
    for t in range(1, len(emissions)):
        path_scores = best_scores[:, None] + transitions
        backpointers[t], best_scores = (
            path_scores.argmax(axis=0),
            path_scores.max(axis=0) + emissions[t],
        )
    tags = np.full(
        len(emissions), (best_scores + transitions[:, OUTSIDE]).argmax(), np.int8
    )
    for t in range(len(emissions) - 1, 0, -1):
        tags[t - 1] = backpointers[t, tags[t]]
    return tags
