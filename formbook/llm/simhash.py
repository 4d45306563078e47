"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, 2012).

Fingerprints within Hamming distance d differ by at most d // m bits in one of m segments. Every
distinct fingerprint is indexed in one table per segment, and probes each table with the small
Hamming ball around its own segment. Candidate matches are verified on all 64 bits.

Skewed buckets are recursively re-indexed on the bits that are not yet part of their key. Tasks emit
a spanning forest of the verified edges, so a group of near duplicates is never expanded into all
its pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from formbook.kernels.batches import rebatch_by_group
from formbook.kernels.heats import concat_ranges
from formbook.llm.arrays import slice_by_size, find_runs
from formbook.llm.frames import (
    DOCUMENT_COLUMN_TYPES,
    ColumnPassthrough,
    doc_key,
    deduplicate_by_key,
    select_and_cast,
    with_text_columns,
)
from formbook.operators.components import find_component_roots
from formbook.operators.skew import prepare_lookup_table, split_skewed_groups
from formbook.session import materialize

MAX_BUCKET_ROWS = 4096

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_BATCH_SIZE = 1 << 18

# A bucket holds the fingerprints that match, or probe for, `key` in the bits selected by `mask`.
_BUCKET_KEY = ["mask", "key"]
_PROBE_SCHEMA = "fingerprint long, mask long, key long"


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash `fingerprint`: the bitwise majority of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, only A to Z are lowercased, and duplicate shingles count.
    A text with fewer than `shingle_words` words is one shingle; null or blank text hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        encoded_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return {
            "fingerprint": [
                _compute_simhash(text, shingle_words) for text in encoded_texts
            ]
        }

    return with_text_columns(docs, compute_fingerprints, "fingerprint long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return `doc_id`, `doc_key`, `fingerprint`, `component_id` and `is_first` for each input row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and each
    connected component is identified by its smallest id. Other input columns are ignored.

    Null and blank texts form one group, and long ones are not truncated. Duplicate rows get the
    same result. Rows with a null id are matched as usual but sort last, so `component_id` is null
    only if every id in the component is null. Empty input returns no rows.
    """
    keyed_docs = select_and_cast(docs, **DOCUMENT_COLUMN_TYPES).withColumn(
        "doc_key", doc_key()
    )
    hashed_docs = materialize(with_fingerprints(keyed_docs, shingle_words).drop("text"))
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_key")
    distinct_fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(
        find_hamming_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    members = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    first_by_root = prepare_lookup_table(
        members.groupBy("root").agg(F.min("first").alias("first"))
    )
    first_by_fingerprint = prepare_lookup_table(
        members.drop("first").join(first_by_root, "root").drop("root")
    )
    return hashed_docs.join(first_by_fingerprint, "fingerprint").select(
        "doc_id",
        "doc_key",
        "fingerprint",
        col("first.doc_key.doc_id").alias("component_id"),
        (col("first.doc_key") == col("doc_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep only the first row of each group from `group_near_duplicates`, with all its columns."""
    passthrough = ColumnPassthrough(docs, **DOCUMENT_COLUMN_TYPES)
    first_docs = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    distinct_docs = deduplicate_by_key(
        passthrough.rows.withColumn("doc_key", doc_key()), "doc_key"
    )
    return passthrough.restore(
        distinct_docs.join(first_docs.select("doc_key").distinct(), "doc_key")
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = 3,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges yield the same connected components as all pairs within `max_distance`. Uses the
    fewest segments that limit the probe radius to one bit: two for a distance of 3.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must lie between 0 and {_FINGERPRINT_BITS - 1}")
    segments = max_distance // 2 + 1
    free_bits = _FINGERPRINT_BITS
    candidate_dfs = []
    pending = distinct_fingerprints.select(
        "fingerprint", *(lit(0).cast("long").alias(c) for c in _BUCKET_KEY)
    )
    while pending is not None:
        probes = pending.mapInArrow(
            partial(_generate_probes, segments, max_distance), _PROBE_SCHEMA
        )
        entries = pending.mapInArrow(
            partial(_generate_probes, segments, 0), _PROBE_SCHEMA
        )
        matches = materialize(
            probes.join(
                entries.select(*_BUCKET_KEY).distinct(), _BUCKET_KEY, "left_semi"
            )
        )
        free_bits -= max(free_bits // segments, 1)
        if free_bits > segments:
            matches, pending = split_skewed_groups(
                matches, _BUCKET_KEY, max_bucket_rows
            )
        else:
            pending = None
        candidate_dfs.append(matches)
    buckets = reduce(DataFrame.unionByName, candidate_dfs).repartition(*_BUCKET_KEY)
    verify = partial(_verify_candidates, max_distance)
    return buckets.sortWithinPartitions(*_BUCKET_KEY).mapInArrow(
        verify, "a long, b long"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hash_bytes), _BATCH_SIZE):
        bit_counts += np.unpackbits(
            hash_bytes[offset : offset + _BATCH_SIZE], axis=1
        ).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hash_bytes)).view("<i8")[0])


def _to_uint64_arrays(table: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    return (
        table[name].to_numpy().view(np.uint64) for name in ("fingerprint", *_BUCKET_KEY)
    )


def _generate_probes(
    segments: int, max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend each row's key with each segment of its free bits, over that segment's Hamming ball.

    Bits already flipped in the key reduce the radius. For each pair of fingerprints, only the one
    with the larger segment probes for the other, which halves the row count.
    """
    for batch in batches:
        fingerprints, masks, keys = _to_uint64_arrays(batch)
        n_flipped = np.bitwise_count(fingerprints & masks ^ keys).astype(np.int64)
        radius = (max_distance - n_flipped) // segments
        for mask in np.unique(masks).tolist():
            free_bits = [
                1 << bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1
            ]
            for segment_bits in np.array_split(
                np.array(free_bits, np.uint64), segments
            ):
                segment_mask = segment_bits.sum(dtype=np.uint64)
                base_keys = keys | fingerprints & segment_mask
                for flip_mask in _enumerate_hamming_ball(
                    segment_bits.tolist(), max_distance // segments
                ):
                    probe_keys = base_keys ^ np.uint64(flip_mask)
                    should_emit = (
                        (masks == mask)
                        & (flip_mask.bit_count() <= radius)
                        & ((n_flipped > 0) | (probe_keys <= base_keys))
                    )
                    columns = (
                        fingerprints[should_emit],
                        masks[should_emit] | segment_mask,
                        probe_keys[should_emit],
                    )
                    yield pa.record_batch(
                        [c.view(np.int64) for c in columns],
                        ["fingerprint", *_BUCKET_KEY],
                    )


def _enumerate_hamming_ball(bits: list[int], radius: int) -> Iterator[int]:
    return (
        sum(flipped)
        for distance in range(radius + 1)
        for flipped in combinations(bits, distance)
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's index entries with all its rows; yield a spanning forest of matches."""
    for table in rebatch_by_group(batches, _BUCKET_KEY, min_bytes=1 << 22):
        fingerprints, masks, keys = _to_uint64_arrays(table)
        nodes, node_indices = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        starts, sizes = find_runs(masks, keys)
        entries = np.flatnonzero(fingerprints & masks == keys)
        starts = np.repeat(starts, sizes)[entries]
        sizes = np.repeat(sizes, sizes)[entries]
        roots = np.arange(len(nodes))
        for chunk in slice_by_size(sizes, _BATCH_SIZE):
            left = np.repeat(entries[chunk], sizes[chunk])
            right = concat_ranges(starts[chunk], sizes[chunk])
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            roots = _merge_components(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union the edges (`src`, `dst`) and return each node's root, the lowest in its component."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
