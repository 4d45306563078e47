"""Generate the pairwise matches within heats as bounded batches of index arrays.

A heat is a contiguous range of players in finishing order. It is either a round robin, or pairs
an upper block with a lower block. See `operators.heats` for how events are split into heats.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MATCHES_AT_ONCE = 2**18


class Matches(NamedTuple):
    """Player indices for both sides of each match.

    `step_ends` holds the end offset of each step. No player appears twice within a step.
    """

    ahead: np.ndarray
    behind: np.ndarray
    step_ends: np.ndarray


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def matches(size: np.ndarray, n_upper: np.ndarray) -> Iterator[Matches]:
    """Yield all matches of consecutive heats, in an order equivalent to sequential play.

    Players i and j of a heat are paired in step i + j. Each player therefore faces opponents in
    finishing order, and matches within a step share no players, so they can be vectorised.

    Args:
        size: Number of players in each heat.
        n_upper: Number of players in each heat's upper block, or 0 for a round robin.
    """
    offsets = size.cumsum() - size
    step, last_step = 1, 2 * size.max() - 3
    while step <= last_step:
        is_active = 2 * size - 3 >= step
        offsets = offsets[is_active]
        size = size[is_active]
        n_upper = n_upper[is_active]
        stride = max(1, _MATCHES_AT_ONCE // size.sum())
        steps = np.arange(step, min(step + stride, last_step + 1))[:, None]
        min_idx = np.maximum(steps - size + 1, 0)
        max_idx = np.where(
            n_upper > 0, np.minimum(n_upper - 1, steps - n_upper), (steps - 1) // 2
        )
        counts = np.maximum(max_idx - min_idx + 1, 0)
        ahead = concat_ranges((offsets + min_idx).ravel(), counts.ravel())
        behind = np.repeat((2 * offsets + steps).ravel(), counts.ravel()) - ahead
        yield Matches(ahead, behind, counts.sum(axis=1).cumsum())
        step += stride
