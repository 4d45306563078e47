"""Partition a corpus into shards of a few megabytes and find candidate duplicates with anchors.

Exact substring search must co-locate equal token windows without shuffling every window. Each
window is represented by its anchor: the short n-gram inside it that has the lowest hash
(Schleimer et al., "Winnowing", 2003). Equal windows have equal anchors, so a window with a unique
anchor cannot be a duplicate. Adjacent windows usually share an anchor, so there are few anchors.

Tasks exchange packed messages: one row per destination, with the payload in list columns.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.kernels.batches import flatten_lists, list_lengths, to_list_array
from formbook.kernels.heats import concat_ranges
from formbook.llm.arrays import (
    flag_changes,
    find_sorted_indices,
    flag_duplicates,
    find_runs,
    find_segment_indices,
)
from formbook.llm.frames import DOCUMENT_COLUMN_TYPES, ColumnPassthrough, doc_key
from formbook.llm.tokens import hash_ngrams
from formbook.operators.ranking import with_row_index
from formbook.operators.skew import prepare_lookup_table
from formbook.session import materialize

SHARD_BYTES = 4 << 20
REGION_SHARDS = 16_384

_SHARDS_PER_BUCKET = 8
_NO_SHARD = -1
_WINDOWS_PER_STEP = 1 << 14
_POSITION_MASK = np.uint64((1 << 24) - 1)


class KeyPartitioner(NamedTuple):
    """Assigns 64-bit keys to buckets. Each region of `region_shards` shards has its own `buckets`."""

    region_shards: int
    buckets: int

    def entries(self, shard: pa.Table, keys: np.ndarray, **payload: np.ndarray) -> dict:
        """Pack a shard's keys and payload into per-bucket messages for `Shards.match_up`."""
        sender = shard["shard"][0].as_py()
        bucket = sender // self.region_shards * self.buckets + keys % self.buckets
        return pack_messages(
            "bucket", bucket=bucket, shard=sender, keys=keys, **payload
        )


class Shards:
    """Documents hash-partitioned by id into shards of about `shard_bytes` of text.

    Duplicates and sources are spread evenly. All passes of a query reuse a single shuffle of the
    texts, and each sees a shard sorted by id and text, so positions within a shard are stable
    across passes and task retries.

    If the rows sharing one id would exceed the shard size, the documents are renumbered in id order
    and duplicates are capped at two copies. In either case, a document's original id is smaller
    than another's if and only if its `doc_id` is less than the other's `first_peer`.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES):
        self._carrier = ColumnPassthrough(docs, **DOCUMENT_COLUMN_TYPES)
        df = self._carrier.rows
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_bytes, max_group_bytes = _measure_size_and_skew(df)
        self._is_renumbered = max_group_bytes > shard_bytes
        if self._is_renumbered:
            df = _renumber_documents(df)
        else:
            df = df.withColumn("first_peer", col("doc_id"))
        self.count = max(math.ceil(n_bytes / shard_bytes), parallelism)
        region_shards = min(self.count, REGION_SHARDS)
        self.post = KeyPartitioner(
            region_shards, max(region_shards // _SHARDS_PER_BUCKET, parallelism)
        )
        self._rows = df.withColumn("shard", self.of(_shard_key()))

    def of(self, doc_id: Column | str) -> Column:
        """Return the shard id for a document id."""
        return pmod(xxhash64(doc_id), lit(self.count)).cast("int")

    def scan(self, func: Callable[[pa.Table], dict], ddl: str) -> DataFrame:
        """Apply `func` to each shard and return the columns it produces."""
        return apply_per_group(
            self._rows, "shard", lambda shard: func(_sort_shard(shard)), ddl
        )

    def meet(
        self, messages: DataFrame, func: Callable[[pa.Table, pa.Table], dict], ddl: str
    ) -> DataFrame:
        """Cogroup the documents with `messages` by shard and apply `func` to each pair."""
        return self._meet(messages, func, StructType.fromDDL(ddl))

    def rewrite(self, messages: DataFrame, func: Callable, ddl: str) -> DataFrame:
        """Like `meet`, but add the columns from `func`, one value per document, to the documents."""
        added_schema = StructType.fromDDL(ddl)
        passthrough_fields = self._rows.drop(
            "shard", "first_peer", *added_schema.names
        ).schema.fields
        passthrough_cols = [field.name for field in passthrough_fields]

        def rewrite_shard(shard: pa.Table, received: pa.Table) -> dict:
            return {name: shard[name] for name in passthrough_cols} | func(
                shard, received
            )

        result = self._meet(
            messages,
            rewrite_shard,
            StructType(passthrough_fields + added_schema.fields).toNullable(),
        )
        if self._is_renumbered:
            distinct_results = materialize(
                result.where(col("copy") == 1).select("doc_key", *added_schema.names)
            )
            keyed_docs = self._carrier.rows.withColumn("doc_key", doc_key())
            result = keyed_docs.drop(*added_schema.names).join(
                distinct_results.hint("merge"), "doc_key"
            )
        return self._carrier.restore(
            result,
            *(name for name in added_schema.names if name not in DOCUMENT_COLUMN_TYPES),
        )

    def match_up(
        self, entries: DataFrame, choose: Callable[..., np.ndarray]
    ) -> DataFrame:
        """Match the `KeyPartitioner.entries` of all shards by key and return per-shard responses.

        `choose` receives the columns of a bucket's entries and returns the index of each entry's
        match, or -1. It must depend only on a key's two lowest entries, because only those are
        forwarded when the corpus spans several regions. This keeps even a hot key that occurs in
        every shard from overloading a task.
        """
        respond = partial(_build_responses, choose)
        response_schema = entries.drop("bucket").schema
        n_buckets = math.ceil(self.count / self.post.region_shards) * self.post.buckets
        if n_buckets == self.post.buckets:
            return apply_per_group(entries, "bucket", respond, response_schema.toDDL())
        lowest_entries = apply_per_group(
            entries,
            "bucket",
            partial(_forward_lowest_entries, n_buckets),
            entries.schema.toDDL(),
        )
        global_matches = apply_per_group(
            lowest_entries, "bucket", respond, response_schema.toDDL()
        )
        global_matches = global_matches.withColumns(
            {"bucket": col("shard"), "shard": lit(_NO_SHARD)}
        )
        return _apply_per_cogroup(
            entries, global_matches, "bucket", respond, response_schema
        )

    def _meet(
        self, messages: DataFrame, func: Callable, schema: StructType
    ) -> DataFrame:
        def apply_to_sorted_shard(shard: pa.Table, received: pa.Table) -> dict:
            return func(_sort_shard(shard), received)

        return _apply_per_cogroup(
            self._rows, messages, "shard", apply_to_sorted_shard, schema
        )


def _shard_key() -> Column:
    return coalesce("doc_id", xxhash64("text"))


def _measure_size_and_skew(df: DataFrame) -> tuple[int, int]:
    """Estimate the total bytes and the bytes of the largest multi-row group sharing a shard key."""
    row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + 64
    group_sizes = df.groupBy(_shard_key()).agg(
        F.sum(row_bytes).alias("load"), F.count("*").alias("n")
    )
    total_bytes, max_group_bytes = group_sizes.agg(
        F.sum("load"), F.max(when(col("n") > 1, col("load")))
    ).first()
    return total_bytes or 0, max_group_bytes or 0


def _renumber_documents(df: DataFrame) -> DataFrame:
    """Renumber distinct documents by id, nulls last. Duplicates get a second row with `copy` 2."""
    distinct_docs = df.groupBy(doc_key().alias("doc_key"), "text").count()
    order = [asc_nulls_last("doc_key.doc_id"), col("doc_key.text_hash")]
    numbered_docs = with_row_index(distinct_docs, "doc_id", order).withColumn(
        "old", struct("doc_key.doc_id")
    )
    first_peers = prepare_lookup_table(
        numbered_docs.groupBy("old").agg(F.min("doc_id").alias("first_peer"))
    )
    copy_number = explode(sequence(lit(1), least("count", lit(2)))).alias("copy")
    return materialize(
        numbered_docs.join(first_peers, "old").select(
            "doc_id", "text", "first_peer", "doc_key", copy_number
        )
    )


def _concat_list_columns(*tables: pa.Table) -> dict:
    list_cols = [
        name for name in tables[0].column_names if name not in ("bucket", "shard")
    ]
    return {
        name: np.concatenate([flatten_lists(table[name]) for table in tables])
        for name in list_cols
    }


def _build_responses(choose: Callable[..., np.ndarray], *received: pa.Table) -> dict:
    entries = _concat_list_columns(*received)
    senders = np.concatenate(
        [repeat_per_item(table, "shard", "keys") for table in received]
    )
    match_indices = choose(*entries.values())
    should_respond = (match_indices >= 0) & (senders != _NO_SHARD)
    responses = {
        name: values[match_indices[should_respond]] for name, values in entries.items()
    }
    return pack_messages("shard", shard=senders[should_respond], **responses)


def _forward_lowest_entries(n_buckets: int, bucket: pa.Table) -> dict:
    """Forward each key's two lowest entries, with the regional bucket id as the sending `shard`."""
    entries = _concat_list_columns(bucket)
    order = np.lexsort(list(entries.values())[::-1])
    run_starts, run_lengths = find_runs(entries["keys"][order])
    lowest_entries = {
        name: values[order[concat_ranges(run_starts, run_lengths.clip(max=2))]]
        for name, values in entries.items()
    }
    sender = bucket["bucket"][0].as_py()
    return pack_messages(
        "bucket",
        bucket=lowest_entries["keys"] % n_buckets,
        shard=sender,
        **lowest_entries,
    )


def _apply_per_cogroup(
    left: DataFrame, right: DataFrame, key: str, func: Callable, schema: StructType
) -> DataFrame:
    """Cogrouped `apply_per_group`. Re-aliases `left`'s columns, since `right` is derived from it."""
    arrow_schema = to_arrow_schema(schema)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(func(left_group, right_group), arrow_schema)

    cogrouped = left.toDF(*left.columns).groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(process_cogroup, schema)


def _sort_shard(shard: pa.Table) -> pa.Table:
    return shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def apply_per_group(
    df: DataFrame, key: str, func: Callable[[pa.Table], dict], ddl: str
) -> DataFrame:
    """Apply `func` to each group as a single Arrow table. The caller must keep groups small."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, ddl)


def pack_messages(destination_col: str, **columns: np.ndarray | int) -> dict:
    """Build one row per value of `destination_col`. Other arrays become lists; scalars repeat."""
    order = columns[destination_col].argsort(kind="stable")
    destinations = columns.pop(destination_col)[order]
    run_starts, run_lengths = find_runs(destinations)
    return {destination_col: destinations[run_starts]} | {
        name: (
            to_list_array(values[order], run_lengths)
            if np.ndim(values)
            else np.full(len(run_starts), values)
        )
        for name, values in columns.items()
    }


def repeat_per_item(received: pa.Table, scalar_col: str, list_col: str) -> np.ndarray:
    """Repeat each message's `scalar_col` value once per element of its `list_col`."""
    return np.repeat(received[scalar_col].to_numpy(), list_lengths(received[list_col]))


class Anchors(NamedTuple):
    """Each anchor's hash and position, and the `count` windows starting at `first` that share it."""

    hash: np.ndarray
    position: np.ndarray
    first: np.ndarray
    count: np.ndarray

    def take(self, indexer: np.ndarray) -> "Anchors":
        """Select anchors by boolean mask or index array."""
        return Anchors(*(column[indexer] for column in self))


def winnow(tokens: np.ndarray, bounds: np.ndarray, window: int, lead: int) -> Anchors:
    """Return the `lead`-token anchors of all windows that lie between two consecutive `bounds`."""
    n_windows = len(tokens) - window + 1
    chunks = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
    offsets = np.arange(_WINDOWS_PER_STEP + window, dtype=np.uint64)
    for start in range(0, n_windows, _WINDOWS_PER_STEP):
        hashes = hash_ngrams(
            tokens[start : start + _WINDOWS_PER_STEP + window - 1], lead
        )
        minima = _sliding_min(
            hashes & ~_POSITION_MASK | offsets[: len(hashes)], window - lead + 1
        )
        run_starts = np.flatnonzero(flag_changes(minima))
        anchor_offsets = (minima[run_starts] & _POSITION_MASK).astype(np.int64)
        chunks.append(
            (hashes[anchor_offsets], start + anchor_offsets, start + run_starts)
        )
    hashes, positions, run_starts = map(np.concatenate, zip(*chunks))
    is_new = flag_changes(positions)
    hashes = hashes[is_new]
    positions = positions[is_new]
    run_starts = run_starts[is_new]
    doc_indices = find_segment_indices(bounds, positions)
    run_ends = np.minimum(
        run_starts + np.diff(run_starts, append=n_windows),
        bounds[doc_indices + 1] - window + 1,
    )
    run_starts = np.maximum(run_starts, bounds[doc_indices])
    return Anchors(hashes, positions, run_starts, run_ends - run_starts).take(
        run_ends > run_starts
    )


def _sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def find_duplicate_anchors(
    shards: Shards, compute_anchors: Callable[[pa.Table], Anchors]
) -> DataFrame:
    """Return per-shard messages listing the anchors that occur more than once in the corpus.

    A shard emits each anchor hash at most twice, however frequent it is. Hash collisions only cause
    an extra comparison later. See `select_duplicate_anchors`.
    """
    partitioner = shards.post

    def emit_anchor_hashes(shard: pa.Table) -> dict:
        keys, counts = np.unique(
            compute_anchors(shard).hash.view(np.int64), return_counts=True
        )
        return partitioner.entries(shard, np.repeat(keys, counts.clip(max=2)))

    anchor_hashes = shards.scan(
        emit_anchor_hashes, "bucket int, shard int, keys array<long>"
    )
    return shards.match_up(
        anchor_hashes,
        lambda keys: np.where(flag_duplicates(keys), np.arange(len(keys)), -1),
    )


def select_duplicate_anchors(anchors: Anchors, messages: pa.Table) -> Anchors:
    """Filter a shard's anchors to those listed in its messages from `find_duplicate_anchors`."""
    return anchors.take(
        find_sorted_indices(
            np.sort(flatten_lists(messages["keys"])), anchors.hash.view(np.int64)
        )
        >= 0
    )
