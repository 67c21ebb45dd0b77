"""Batched inference for a linear-chain conditional random field (Lafferty et al., 2001).

Emission scores have one row per token and one column per label. Label 0 is the background label: every sequence
is scored as if it were padded with a background token at both ends.
"""

import numpy as np

from remitlens.llm.batches import lengths_to_offsets


class PackedBatch:
    """Sequences delimited by ``offsets``, packed in time-major order, longest first, to avoid padding.

    ``tokens[steps[t]]`` holds the index of the ``t``-th token of every sequence that has one.
    """

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        bounds = lengths_to_offsets(batch_sizes)
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.tokens = (
            offsets[np.argsort(-lengths, kind="stable")][
                np.arange(bounds[-1]) - bounds[step]
            ]
            + step
        )
        self.steps = list(map(slice, bounds[:-1].tolist(), bounds[1:].tolist()))

    def restore(self, values: np.ndarray) -> np.ndarray:
        """Reorder ``values`` from packed order back to the original token order."""
        restored = np.empty_like(values)
        restored[self.tokens] = values
        return restored


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, batch: PackedBatch
) -> np.ndarray:
    """Return each token's label on the highest-scoring path through its sequence."""
    scores = np.ascontiguousarray(emissions.take(batch.tokens, axis=0).T)
    previous = None
    for step in batch.steps:
        current = scores[:, step]
        if previous is None:
            current += transitions[0, :, None]
        else:
            current += (
                previous[:, None, : current.shape[1]] + transitions[:, :, None]
            ).max(axis=0)
        previous = current

    # Backtracking recomputes the one backpointer it needs per token, which is cheaper than storing them all.
    labels = np.zeros(len(emissions), np.intp)
    next_step = slice(0, 0)
    for step in reversed(batch.steps):
        next_labels = labels[step]
        next_labels[: next_step.stop - next_step.start] = labels[next_step]
        labels[step], next_step = (
            scores[:, step] + transitions.take(next_labels, axis=1)
        ).argmax(axis=0), step
    return batch.restore(labels)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, batch: PackedBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))[batch.tokens]
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(potentials)
    prev_forward = np.eye(len(exp_transitions))[:1]
    for step in batch.steps:
        unnormalized = potentials[step] * (
            prev_forward[: step.stop - step.start] @ exp_transitions
        )
        forward[step] = prev_forward = unnormalized / unnormalized.sum(
            axis=1, keepdims=True
        )

    marginals = np.empty_like(forward)
    counts = np.zeros_like(exp_transitions)
    next_marginals = forward[:0]
    for step in reversed(batch.steps):
        next_probs = np.zeros_like(forward[step])
        next_probs[: len(next_marginals)], next_probs[len(next_marginals) :, 0] = (
            next_marginals,
            1,
        )
        ratio = next_probs / (forward[step] @ exp_transitions)
        counts += exp_transitions * (forward[step].T @ ratio)
        marginals[step] = next_marginals = forward[step] * (ratio @ exp_transitions.T)
    counts[0] += next_marginals.sum(axis=0)
    return batch.restore(marginals), counts


def transition_counts(
    labels: np.ndarray, offsets: np.ndarray, num_labels: int
) -> np.ndarray:
    """Count the observed label transitions in sequences with known ``labels``."""
    padded = np.insert(labels, np.unique(offsets), 0)
    return np.bincount(
        padded[:-1] * num_labels + padded[1:], minlength=num_labels**2
    ).reshape(num_labels, num_labels)
