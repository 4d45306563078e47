"""Count concordant pairs by sorting instead of enumerating them."""

import numpy as np


def count_concordant_pairs(
    sizes: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray
) -> np.ndarray:
    """Count the pairs in each contiguous group where one point is strictly lower in both x and y.

    Each pair contributes the product of its weights. Points are ranked by x and sorted by y, with
    ties reversed to exclude them. Any two ranks have exactly one highest differing bit, so each
    bit needs only a prefix sum over the points where that bit is unset.
    """
    group = np.repeat(np.arange(len(sizes)), sizes)
    starts = sizes.cumsum() - sizes
    x_rank = np.lexsort((-y, x, group)).argsort() - starts[group]
    y_order = np.lexsort((-x_rank, y, group))
    x_rank, weight = x_rank[y_order], weight[y_order]
    counts = np.zeros(len(sizes), np.int64)
    for bit in reversed(range(int(sizes.max() - 1).bit_length())):
        is_set = x_rank >> bit & 1
        unset_prefix_sum = np.append(0, (weight * (1 - is_set)).cumsum())
        run_start = starts[group] + (x_rank >> bit + 1 << bit + 1)
        counts += np.add.reduceat(
            is_set * weight * (unset_prefix_sum[:-1] - unset_prefix_sum[run_start]),
            starts,
        )
        partition_order = (2 * run_start + is_set).argsort(kind="stable")
        x_rank = x_rank[partition_order]
        weight = weight[partition_order]
    return counts
