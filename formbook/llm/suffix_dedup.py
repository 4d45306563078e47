"""Exact substring deduplication using a distributed sparse suffix array.

The array holds the suffixes that start at duplicate anchors (see `shards`). Each suffix stores only
the bytes its windows cover on either side of the anchor, so one record represents all its windows.

1. Range-partition the suffixes by prefix (the first `lead` bytes) using sampled split points. Equal
   prefixes may cross a split point, which spreads a hot prefix over many partitions.
2. Sort each partition with multikey quicksort, and find duplicate windows from the longest common
   prefix (LCP) of adjacent suffixes.
3. Only a partition's first and last prefix can also occur in another partition. Compare their
   windows across partition boundaries as 128-bit digests.

Positions are packed with the shard id in the upper 32 bits and the byte offset in the lower 32.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import substring
from pyspark.sql.pandas.types import from_arrow_schema

from formbook.kernels.batches import flatten_lists, to_list_array
from formbook.kernels.heats import concat_ranges
from formbook.llm.arrays import (
    flag_changes,
    spans_to_mask,
    merge_spans,
    slice_by_size,
    flag_duplicates,
)
from formbook.llm.shards import (
    SHARD_BYTES,
    Anchors,
    Shards,
    pack_messages,
    apply_per_group,
    select_duplicate_anchors,
    find_duplicate_anchors,
    winnow,
)
from formbook.llm.string_sort import sort_strings
from formbook.llm.tokens import concat_utf8, remove_masked_bytes

_DIGESTS_PER_BATCH = 1 << 19
_OFFSET_MASK = (1 << 32) - 1

# Partition output: confirmed duplicate spans (with `ends`) or boundary windows (with digests).
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"desk": pa.int64()}
    | dict.fromkeys(["starts", "ends", "high", "low"], pa.list_(pa.int64()))
)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every sequence of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first and overlapping ones. Adds `removed_spans`, the
    maximal zero-based, end-exclusive byte ranges, and `kept`, the remaining bytes, which may split
    a multi-byte character. Existing columns with those names are overwritten; others pass through.

    Every row is returned, and empty input gives empty output. Null text is treated as empty, and
    long texts are not truncated. Ids may be null or non-unique; duplicate rows match each other.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    shards = Shards(docs, shard_bytes)
    prefix_length = (min_bytes + 3) // 4
    duplicate_anchors = find_duplicate_anchors(
        shards,
        lambda shard: _select_anchors(
            *concat_utf8(shard["text"]), min_bytes, prefix_length
        ),
    )
    suffixes = shards.meet(
        duplicate_anchors,
        partial(_extract_suffixes, min_bytes, prefix_length),
        "suffix binary, before binary, start long, end long",
    )
    search_results = suffixes.repartitionByRange(
        shards.count,
        substring("suffix", 1, prefix_length),
        F.hash("suffix", "before"),
        "start",
    ).mapInArrow(
        partial(_search_bucket, min_bytes, prefix_length, shards.count),
        from_arrow_schema(_SEARCH_RESULT_SCHEMA),
    )
    spans = apply_per_group(
        search_results,
        "desk",
        partial(_compare_boundaries, min_bytes),
        "shard int, starts array<long>, ends array<long>",
    )
    return shards.rewrite(
        spans,
        _remove_spans,
        "removed_spans array<struct<start long, end long>>, kept binary",
    )


def _select_anchors(data: bytes, bounds: np.ndarray, window: int, lead: int) -> Anchors:
    return winnow(np.frombuffer(data, np.uint8), bounds, window, lead)


def _extract_suffixes(window: int, lead: int, shard: pa.Table, marks: pa.Table) -> dict:
    """Return the shard's distinct suffixes, with their preceding bytes reversed in `before`.

    Duplicates, as in periodic text, are emitted once. Their spans are appended with a null suffix.
    """
    data, bounds = concat_utf8(shard["text"])
    anchors = select_duplicate_anchors(
        _select_anchors(data, bounds, window, lead), marks
    )
    starts = anchors.first
    ends = anchors.first + anchors.count + window - 1
    excerpt_to_id: dict[bytes, int] = {}
    excerpts = (data[start:end] for start, end in zip(starts, ends))
    excerpt_ids = np.fromiter(
        (excerpt_to_id.setdefault(e, len(excerpt_to_id)) for e in excerpts),
        np.int64,
        len(starts),
    )
    _, first_indices, counts = np.unique(
        excerpt_ids, return_index=True, return_counts=True
    )
    anchor_offsets = (anchors.position - starts)[first_indices].tolist()
    is_duplicate = counts[excerpt_ids] > 1
    duplicate_starts, duplicate_ends = merge_spans(
        starts[is_duplicate], ends[is_duplicate]
    )
    shard_base = shard["shard"][0].as_py() << 32
    nulls = [None] * len(duplicate_starts)
    return {
        "suffix": [excerpt[i:] for excerpt, i in zip(excerpt_to_id, anchor_offsets)]
        + nulls,
        "before": [
            excerpt[:i][::-1] for excerpt, i in zip(excerpt_to_id, anchor_offsets)
        ]
        + nulls,
        "start": shard_base + np.append(starts[first_indices], duplicate_starts),
        "end": shard_base + np.append(ends[first_indices], duplicate_ends),
    }


def _search_bucket(
    window: int, lead: int, desks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort one suffix array partition and yield its duplicate spans and boundary windows."""
    batches = list(batches)
    if not batches:
        return
    bucket = pa.Table.from_batches(batches)
    duplicate_spans = bucket.filter(bucket["suffix"].is_null())
    bucket = bucket.drop_null()
    yield _build_span_batch(
        duplicate_spans["start"].to_numpy(), duplicate_spans["end"].to_numpy()
    )
    if len(bucket) == 0:
        return
    order, lcp = sort_strings(bucket["suffix"].to_numpy().tolist())
    bucket = bucket.take(order)
    starts, ends, is_first = _find_repeated_spans(bucket, lcp, window, lead)
    yield _build_span_batch(starts, ends)

    prefix_ids = (lcp < lead).cumsum()
    yield from _hash_windows(
        bucket.filter(is_first & np.isin(prefix_ids, prefix_ids[[0, -1]])),
        window,
        desks,
    )


def _find_repeated_spans(
    bucket: pa.Table, lcp: np.ndarray, window: int, lead: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sorted partition's duplicate spans and a mask of each suffix's first occurrence.

    Windows starting `lookback` bytes before two suffixes are equal if the suffixes share
    `window - lookback` bytes and their left contexts share `lookback` bytes. Each condition holds
    over a contiguous range of the corresponding sort order.
    """
    starts = bucket["start"].to_numpy()
    ends = bucket["end"].to_numpy()
    anchors = starts + pc.binary_length(bucket["before"]).to_numpy()
    left_order, left_lcp = sort_strings(bucket["before"].to_numpy().tolist())
    left_rank = left_order.argsort()

    def get_group_ids(
        rows: np.ndarray, right_len: np.ndarray | int, left_len: np.ndarray | int
    ) -> np.ndarray:
        return (lcp < right_len).cumsum()[rows] << 32 | (left_lcp < left_len).cumsum()[
            left_rank[rows]
        ]

    all_rows = np.arange(len(bucket))
    group_ids = get_group_ids(all_rows, ends - anchors, (anchors - starts)[left_order])
    is_first = np.isin(all_rows, np.unique(group_ids, return_index=True)[1])
    is_duplicate = flag_duplicates(group_ids)
    span_starts = np.where(is_duplicate, starts, anchors)
    span_ends = np.where(is_duplicate, ends, anchors)

    candidates = all_rows[is_first][flag_duplicates((lcp < lead).cumsum()[is_first])]
    min_lookback = window - (ends - anchors)[candidates]
    max_lookback = (anchors - starts)[candidates]
    for lookback in range(max_lookback.max(initial=-1) + 1):
        rows = candidates[(min_lookback <= lookback) & (lookback <= max_lookback)]
        rows = rows[flag_duplicates(get_group_ids(rows, window - lookback, lookback))]
        span_starts[rows] = np.minimum(span_starts[rows], anchors[rows] - lookback)
        span_ends[rows] = np.maximum(span_ends[rows], anchors[rows] - lookback + window)
    return (
        span_starts[span_ends > span_starts],
        span_ends[span_ends > span_starts],
        is_first,
    )


def _build_span_batch(starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    return _build_result_batch(desk=starts >> 32, starts=starts, ends=ends)


def _hash_windows(
    suffixes: pa.Table, window: int, desks: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes' distinct windows, keyed by digest so duplicates shuffle to one group."""
    starts = suffixes["start"].to_numpy()
    counts = suffixes["end"].to_numpy() - starts - window + 1
    for chunk in slice_by_size(counts, _DIGESTS_PER_BATCH):
        digests = bytearray()
        context_columns = (
            suffixes[name][chunk].to_numpy() for name in ("before", "suffix")
        )
        for before, suffix in zip(*context_columns):
            excerpt = before[::-1] + suffix
            for offset in range(len(excerpt) - window + 1):
                digests += xxhash.xxh3_128_digest(excerpt[offset : offset + window])
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        order = high.argsort()
        unique_rows = order[flag_changes(high[order], low[order])]
        positions = concat_ranges(starts[chunk], counts[chunk])[unique_rows]
        yield _build_result_batch(
            desk=low[unique_rows] % desks,
            starts=positions,
            high=high[unique_rows],
            low=low[unique_rows],
        )


def _build_result_batch(**columns: np.ndarray) -> pa.RecordBatch:
    packed = pack_messages("desk", **columns)
    nulls = pa.nulls(len(packed["desk"]), pa.list_(pa.int64()))
    return pa.record_batch(
        [packed.get(name, nulls) for name in _SEARCH_RESULT_SCHEMA.names],
        schema=_SEARCH_RESULT_SCHEMA,
    )


def _compare_boundaries(window: int, desk: pa.Table) -> dict:
    """Merge confirmed spans with duplicate boundary windows and group the result by shard."""
    confirmed_spans = desk.filter(desk["ends"].is_valid())
    windows = desk.filter(desk["ends"].is_null())
    duplicate_starts = flatten_lists(windows["starts"])[
        flag_duplicates(flatten_lists(windows["high"]), flatten_lists(windows["low"]))
    ]
    starts, ends = merge_spans(
        np.append(flatten_lists(confirmed_spans["starts"]), duplicate_starts),
        np.append(flatten_lists(confirmed_spans["ends"]), duplicate_starts + window),
    )
    return pack_messages(
        "shard",
        shard=starts >> 32,
        starts=starts & _OFFSET_MASK,
        ends=ends & _OFFSET_MASK,
    )


def _remove_spans(shard: pa.Table, spans: pa.Table) -> dict:
    data, bounds = concat_utf8(shard["text"])
    starts, ends = merge_spans(
        flatten_lists(spans["starts"]), flatten_lists(spans["ends"])
    )
    remove_mask = spans_to_mask(starts, ends, len(data))
    # Merging can combine spans from adjacent documents, so split them again at document boundaries.
    edges = np.unique(np.concatenate([starts, ends, bounds]))
    starts = edges[:-1][remove_mask[edges[:-1]]]
    ends = edges[1:][remove_mask[edges[:-1]]]
    counts = np.diff(np.searchsorted(starts, bounds))
    doc_starts = np.repeat(bounds[:-1], counts)
    doc_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return {
        "removed_spans": to_list_array(doc_spans, counts),
        "kept": remove_masked_bytes(data, bounds, remove_mask),
    }
