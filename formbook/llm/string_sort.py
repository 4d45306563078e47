"""Multikey quicksort (Bentley and Sedgewick, 1997) for byte strings within a single task."""

import numpy as np

from formbook.kernels.heats import concat_ranges
from formbook.llm.arrays import find_runs


def sort_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `strings` and the longest common prefix (LCP) array, in bytes."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    width = (int(lengths.max(initial=0)) // 8 + 1) * 8
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
    # Pack eight bytes per sort key. Length is the last key, to distinguish zero bytes from padding.
    order = multikey_quicksort(
        np.column_stack([padded.view(">u8"), lengths.astype(np.uint64)])
    )
    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum.reduce([mismatches.argmax(axis=1), lengths[1:], lengths[:-1]])
    return order, lcp


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort a matrix's rows in lexicographic order.

    Each range is partitioned three ways around a pivot key at the range's depth, and only the equal
    partition advances to the next key. All unsorted ranges are partitioned in one vectorized step.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, sizes)
        rows = order[positions]
        values = keys[rows, np.repeat(depths, sizes)]
        pivots = np.repeat(keys[order[starts + rng.integers(sizes)], depths], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(starts)), sizes)
            + (values >= pivots)
            + (values > pivots)
        )
        permutation = partition_ids.argsort(kind="stable")
        order[positions], partition_ids = rows[permutation], partition_ids[permutation]
        run_starts, sizes = find_runs(partition_ids)
        parent_ranges, pivot_sides = np.divmod(partition_ids[run_starts], 3)
        starts = positions[run_starts]
        depths = depths[parent_ranges] + (pivot_sides == 1)
    return order
