"""Forward-backward inference in a linear-chain conditional random field (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np

from riskloom.llm.tasks import lengths_to_offsets, positions_in_runs


@dataclass(frozen=True)
class Posterior:
    """Per-position label marginals and expected transition counts summed over all sequences."""

    marginals: np.ndarray
    transitions: np.ndarray


def forward_backward(
    potentials: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
) -> Posterior:
    """Run exact inference on a batch of variable-length sequences.

    Sequence ``i`` spans positions ``offsets[i]`` to ``offsets[i + 1]``. Position ``p`` has the unary potentials
    ``potentials[codes[p]]``, and ``transitions[a, b]`` is the transition potential from label ``a`` to ``b``. Positions
    are packed in time-major order, longest sequence first, so one matrix product advances all active sequences.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[positions_in_runs(lengths)] + np.repeat(rank, lengths)
    packed_codes = np.empty_like(codes)
    packed_codes[packed_indices] = codes
    unary = potentials.take(packed_codes, axis=0)
    steps = np.column_stack([step_offsets[:-2], step_offsets[1:-1], batch_sizes[1:]])
    ones = np.ones_like(transitions)

    forward = unary.copy()
    for prev_start, start, count in steps:
        current = forward[start : start + count]
        current *= forward[prev_start : prev_start + count].dot(transitions)
        current /= current.dot(ones)

    backward = np.ones_like(unary)
    for prev_start, start, count in steps[::-1]:
        current = (unary[start : start + count] * backward[start : start + count]).dot(
            transitions.T
        )
        backward[prev_start : prev_start + count] = current / current.dot(ones)

    next_indices = np.arange(batch_sizes[:1].sum(), len(codes))
    prev_scores = forward.take(
        next_indices - np.repeat(batch_sizes[:-1], batch_sizes[1:]), axis=0
    )
    next_scores = (unary * backward)[len(codes) - len(next_indices) :]
    next_scores /= (prev_scores.dot(transitions) * next_scores).dot(ones)
    forward *= backward
    forward /= forward.dot(ones)
    return Posterior(
        forward.take(packed_indices, axis=0),
        transitions * prev_scores.T.dot(next_scores),
    )
