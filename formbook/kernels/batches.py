"""Helpers for processing Arrow groups and list columns with NumPy."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flag_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Flag the first row of each run of equal `keys`. Key columns must not contain nulls."""
    is_start = np.arange(len(table)) == 0
    for name in keys:
        is_start[1:] |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_bytes: int = 2**24
) -> Iterator[pa.Table]:
    """Combine sorted batches into tables, splitting at a group boundary after `min_bytes`.

    Processing many small groups at once amortises the cost of each array operation.
    """
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        if n_bytes >= min_bytes:
            is_start = flag_group_starts(
                pa.Table.from_batches([buffer[-1][-1:], batch]), keys
            )[1:]
            if is_start.any():
                split_idx = is_start.argmax()
                yield pa.Table.from_batches([*buffer, batch[:split_idx]])
                buffer, n_bytes, batch = [], 0, batch[split_idx:]
        buffer.append(batch)
        n_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list in a list column."""
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into one array. Numeric nulls become NaN."""
    return pc.list_flatten(lists).to_numpy()


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()).astype(np.int32), values
    )
