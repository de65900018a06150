"""Batched forward-backward algorithm for linear chains."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from wordprior.llm.batches import expand_indices, sizes_to_offsets


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-item label marginals and expected transition counts summed over all chains.

    ``scores`` has one row of log potentials per item, for concatenated chains of the given
    ``lengths``. ``transitions`` has one row per previous label. Items are packed in time-major
    order, longest chain first, so that one matrix product advances all chains by a step.
    """
    chain_ids, positions = expand_indices(lengths)
    offsets = sizes_to_offsets(np.bincount(positions))
    packed_idx = (
        offsets[positions] + np.argsort(np.argsort(-lengths, kind="stable"))[chain_ids]
    )
    source_idx = np.empty_like(packed_idx)
    source_idx[packed_idx] = np.arange(len(packed_idx))
    emissions = scores.take(source_idx, axis=0)
    emissions -= np.maximum.reduce(list(emissions.T))[:, None]
    np.exp(emissions, out=emissions)
    exp_transitions = np.exp(transitions).astype(emissions.dtype)
    ones = np.ones((len(exp_transitions), 1), emissions.dtype)
    # For each step after the first: slices of the items with a successor, and of those successors.
    step_slices = [
        (slice(a, a + c - b), slice(b, c))
        for (a, b), (_, c) in pairwise(pairwise(offsets.tolist()))
    ]

    forward = emissions.copy()
    for prev, curr in step_slices:
        alpha = forward[curr]
        alpha *= forward[prev] @ exp_transitions
        alpha /= alpha @ ones
    backward = np.ones_like(emissions)
    for prev, curr in reversed(step_slices):
        weighted_beta = emissions[curr]
        weighted_beta *= backward[curr]
        weighted_beta /= weighted_beta @ ones
        np.matmul(weighted_beta, exp_transitions.T, out=backward[prev])

    successors = np.flatnonzero(positions)
    left = forward.take(packed_idx[successors - 1], axis=0)
    right = emissions.take(packed_idx[successors], axis=0)
    left /= (left @ exp_transitions * right) @ ones
    forward *= backward
    forward /= forward @ ones
    return forward.take(packed_idx, axis=0), exp_transitions * (left.T @ right)
