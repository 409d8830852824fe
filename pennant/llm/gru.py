"""Gated recurrent unit (GRU) language model with a class-factored softmax, trained or run within a single task.

Token streams are processed as a batch, one window of time steps at a time. The hidden state carries over
between windows and is reset at document boundaries; gradients are truncated at window boundaries. Streams
are stored on the last axis so that each gate is contiguous in memory.
"""

import heapq
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pennant.llm.batches import lengths_to_offsets, concat_ranges

# End-of-document token. As an input, it also marks the start of the next document.
END = 0


class Weights(NamedTuple):
    """Model parameters. Token `t` is member `t % class_size` of class `t // class_size`."""

    embeddings: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_member: np.ndarray
    member_bias: np.ndarray


class _StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


def init_weights(
    token_counts: np.ndarray, hidden_size: int, class_size: int, seed: int = 0
) -> Weights:
    """Initialise the weights to approximate the unigram distribution of `token_counts`, which must be positive."""
    n_classes = -(-len(token_counts) // class_size)
    counts = np.full(n_classes * class_size, 1e-12)
    counts[: len(token_counts)] = token_counts
    counts = counts.reshape(n_classes, class_size, 1)
    rng = np.random.default_rng(seed)
    weights = Weights(
        embeddings=rng.normal(0, 0.3, (len(token_counts), hidden_size)),
        from_input=rng.normal(0, hidden_size**-0.5, (3 * hidden_size, hidden_size)),
        from_state=rng.normal(0, hidden_size**-0.5, (3 * hidden_size, hidden_size)),
        # Bias the update gate so that it initially retains most of the hidden state.
        gate_bias=np.repeat([[1.0], [0.0], [0.0]], hidden_size, axis=0),
        to_class=rng.normal(0, 0.05, (n_classes, hidden_size)),
        class_bias=np.log(counts.sum(axis=1) / counts.sum()),
        to_member=rng.normal(0, 0.05, (n_classes, class_size, hidden_size)),
        member_bias=np.log(counts / counts.sum(axis=1, keepdims=True)),
    )
    return Weights(*[param.astype(np.float32) for param in weights])


def log_likelihoods(
    weights: Weights,
    tokens: np.ndarray,
    offsets: np.ndarray,
    window_units: int = 1 << 14,
) -> np.ndarray:
    """Return each document's log-likelihood (natural log). Document `i` is `tokens[offsets[i]:offsets[i + 1]]`."""
    lengths = np.diff(offsets)
    n_streams = int(np.clip(len(tokens) // lengths.max(), 1, 512))
    # Greedy packing: assign whole documents, longest first, to the currently shortest stream.
    stream_heap, (doc_streams, doc_starts) = [
        (0, stream) for stream in range(n_streams)
    ], np.empty((2, len(lengths)), np.int64)
    for doc_idx in np.argsort(-lengths):
        doc_starts[doc_idx], doc_streams[doc_idx] = stream_heap[0]
        heapq.heapreplace(
            stream_heap, (doc_starts[doc_idx] + lengths[doc_idx], doc_streams[doc_idx])
        )
    n_steps = max(stream_heap)[0]
    packed_tokens = np.full((n_streams, n_steps + 1), END, tokens.dtype)
    packed_tokens.ravel()[
        concat_ranges(doc_streams * (n_steps + 1) + doc_starts + 1, lengths)
    ] = tokens

    log_probs = np.empty((n_streams, n_steps), weights.embeddings.dtype)
    state = _init_hidden_state(weights, n_streams)
    window_size = max(1, window_units // n_streams)
    for window_start in range(0, n_steps, window_size):
        batch = packed_tokens[:, window_start : window_start + window_size + 1].T
        states, state = _forward_pass(weights, batch[:-1], state)
        log_probs[:, window_start : window_start + window_size] = (
            _predict(weights, states, batch[1:].ravel())[0].reshape(-1, n_streams).T
        )
    return np.array(
        [
            log_probs[stream, start : start + n].sum(dtype=float)
            for stream, start, n in zip(doc_streams, doc_starts, lengths)
        ]
    )


def train(
    weights: Weights,
    tokens: np.ndarray,
    window_size: int,
    learning_rate: float,
    min_updates: int = 128,
) -> Weights:
    """Run one epoch of truncated backpropagation with Adam over concatenated documents and return the new weights."""
    n_streams = int(np.clip(len(tokens) // (window_size * min_updates), 1, 512))
    # Pad the last stream by wrapping around to the start, so that no tokens are dropped.
    targets = np.resize(tokens, (n_streams, -(-len(tokens) // n_streams))).T
    inputs = np.resize(np.roll(tokens, 1), targets.T.shape).T
    weights, state = Weights(*map(np.copy, weights)), _init_hidden_state(
        weights, n_streams
    )
    first_moments, second_moments = (
        Weights(*map(np.zeros_like, weights)) for _ in range(2)
    )
    for update, window_start in enumerate(range(0, len(targets), window_size), start=1):
        steps = slice(window_start, window_start + window_size)
        _, grads, state = compute_loss_and_gradients(
            weights, inputs[steps], targets[steps], state
        )
        step_size = (
            learning_rate
            * (1 - window_start / len(targets) / 2)
            * (1 - 0.99**update) ** 0.5
            / (1 - 0.9**update)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-2)
    return weights


def compute_loss_and_gradients(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[float, Weights, np.ndarray]:
    """Return the negative log-likelihood, gradients and final state for a window of shape (n_steps, n_streams)."""
    grads = Weights(*map(np.zeros_like, weights))
    cache = []
    hidden_size = len(state)
    states, state = _forward_pass(weights, inputs, state, cache)
    log_probs, output_grads = _predict(weights, states, targets.ravel(), grads)
    output_grads = output_grads.reshape(*inputs.shape, hidden_size).transpose(0, 2, 1)

    carry_mask = (inputs != END).astype(state.dtype)
    input_proj_grads = np.empty(
        (len(inputs), 3 * hidden_size, inputs.shape[1]), state.dtype
    )
    state_grad = np.zeros_like(state)
    for step in reversed(range(len(inputs))):
        prev_state, gates, candidate_hidden_proj, candidate = cache[step]
        state_grad += output_grads[step]
        direct_grad = state_grad * gates[:hidden_size]
        gate_grads = input_proj_grads[step]
        gate_grads[2 * hidden_size :] = (state_grad - direct_grad) * (
            1 - candidate * candidate
        )
        gate_grads[:hidden_size] = state_grad * (prev_state - candidate)
        gate_grads[hidden_size : 2 * hidden_size] = (
            gate_grads[2 * hidden_size :] * candidate_hidden_proj
        )
        gate_grads[: 2 * hidden_size] *= gates * (1 - gates)
        hidden_proj_grads = gate_grads.copy()
        hidden_proj_grads[2 * hidden_size :] *= gates[hidden_size:]
        grads.from_state[:] += hidden_proj_grads @ prev_state.T
        state_grad = (
            direct_grad + weights.from_state.T @ hidden_proj_grads
        ) * carry_mask[step]

    grads.gate_bias[:, 0] = input_proj_grads.sum(axis=0).sum(axis=1)
    grads.from_input[:] = (
        input_proj_grads @ weights.embeddings.take(inputs, axis=0)
    ).sum(axis=0)
    input_ids = inputs.ravel().astype(np.intp)
    for dim, grad in enumerate(
        (weights.from_input.T @ input_proj_grads).transpose(1, 0, 2)
    ):
        grads.embeddings[:, dim] = np.bincount(
            input_ids, grad.ravel(), len(grads.embeddings)
        )
    return -float(log_probs.sum()), grads, state


def _init_hidden_state(weights: Weights, n_streams: int) -> np.ndarray:
    return np.zeros((weights.embeddings.shape[1], n_streams), weights.embeddings.dtype)


def _forward_pass(
    weights: Weights,
    inputs: np.ndarray,
    state: np.ndarray,
    cache: list[_StepCache] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the GRU and return all hidden states (one row per step and stream) along with the final state."""
    hidden_size = len(state)
    input_proj = weights.from_input @ weights.embeddings.take(inputs, axis=0).transpose(
        0, 2, 1
    )
    input_proj += weights.gate_bias
    carry_mask = (inputs != END).astype(state.dtype)
    states = np.empty((*inputs.shape, hidden_size), state.dtype)
    for step in range(len(inputs)):
        prev_state = state * carry_mask[step]
        hidden_proj = weights.from_state @ prev_state
        gates = (
            0.5
            * np.tanh(
                0.5
                * (input_proj[step, : 2 * hidden_size] + hidden_proj[: 2 * hidden_size])
            )
            + 0.5
        )
        candidate = np.tanh(
            input_proj[step, 2 * hidden_size :]
            + gates[hidden_size:] * hidden_proj[2 * hidden_size :]
        )
        state = candidate + gates[:hidden_size] * (prev_state - candidate)
        states[step] = state.T
        if cache is not None:
            cache.append(
                _StepCache(prev_state, gates, hidden_proj[2 * hidden_size :], candidate)
            )
    return states.reshape(-1, hidden_size), state


def _predict(
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    grads: Weights | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Compute each target's log-probability as log P(class) + log P(member | class).

    If `grads` is given, write the output layer gradients to it in place and also return the hidden state gradients.
    """
    classes, members = np.divmod(targets, weights.to_member.shape[1])
    class_order = np.argsort(classes.astype(np.uint16), kind="stable")
    sorted_states = states.take(class_order, axis=0)
    members = members[class_order]
    log_probs, logit_grads = _softmax(
        weights.to_class,
        weights.class_bias,
        sorted_states,
        classes[class_order],
        grads is not None,
    )
    if grads is not None:
        grads.to_class[:], grads.class_bias[:, 0] = (
            logit_grads @ sorted_states,
            logit_grads.sum(axis=1),
        )
        state_grads = logit_grads.T @ weights.to_class

    for class_id, (start, end) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(classes)).tolist())
    ):
        if start == end:
            continue
        layer = weights.to_member[class_id]
        class_states = sorted_states[start:end]
        member_log_probs, logit_grads = _softmax(
            layer,
            weights.member_bias[class_id],
            class_states,
            members[start:end],
            grads is not None,
        )
        log_probs[start:end] += member_log_probs
        if grads is not None:
            grads.to_member[class_id], grads.member_bias[class_id, :, 0] = (
                logit_grads @ class_states,
                logit_grads.sum(axis=1),
            )
            state_grads[start:end] += logit_grads.T @ layer

    inverse_order = np.empty_like(class_order)
    inverse_order[class_order] = np.arange(len(class_order))
    return log_probs[inverse_order], (
        None if grads is None else state_grads.take(inverse_order, axis=0)
    )


def _softmax(
    layer: np.ndarray,
    bias: np.ndarray,
    states: np.ndarray,
    targets: np.ndarray,
    return_grads: bool,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log-probability and, optionally, the gradient of the loss with respect to the logits."""
    logits = layer @ states.T
    logits += bias
    logits -= logits.max(axis=0)
    target_indices = targets * len(targets) + np.arange(len(targets))
    target_logits = logits.take(target_indices)
    logit_grads = np.exp(logits, out=logits)
    sum_exp = logit_grads.sum(axis=0)
    if not return_grads:
        return target_logits - np.log(sum_exp), None
    logit_grads *= 1 / sum_exp
    logit_grads.ravel()[target_indices] -= 1
    return target_logits - np.log(sum_exp), logit_grads
