"""NumPy helpers for runs and spans. Spans are half-open intervals: [start, end)."""

from collections.abc import Iterator

import numpy as np


def flag_changes(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row. The first row is always flagged."""
    is_changed = np.arange(len(columns[0])) == 0
    for column in columns:
        is_changed[1:] |= column[1:] != column[:-1]
    return is_changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(flag_changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def flag_duplicates(*columns: np.ndarray) -> np.ndarray:
    """Flag all duplicate rows, including the first occurrence."""
    order = np.lexsort(columns) if len(columns) > 1 else columns[0].argsort()
    _, run_lengths = find_runs(*(column[order] for column in columns))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = np.repeat(run_lengths > 1, run_lengths)
    return is_duplicate


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_array`, or -1 if it is not found."""
    if len(sorted_array) == 0:
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def find_segment_indices(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the segment index of each position, with segments delimited by `bounds`."""
    return np.searchsorted(bounds, positions, "right") - 1


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros(len(non_empty), np.int64)
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=np.int64
    )
    return sums


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    if len(starts) == 0:
        return starts, ends
    order = starts.argsort()
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any span."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is below `limit`."""
    for start, count in zip(*find_runs((sizes.cumsum() - sizes) // limit)):
        yield slice(int(start), int(start + count))
