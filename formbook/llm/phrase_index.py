"""A persistent positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each segment, one row of a Parquet table, holds the postings
for a few megabytes of text, so posting lists stay short even for frequent terms, and neither
indexing nor searching shuffles the corpus. Words are runs of ASCII letters, digits and non-ASCII
characters, with A to Z lower-cased.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat_ws,
    expr,
    inline,
    octet_length,
    xxhash64,
)

from formbook.kernels.batches import to_list_array
from formbook.kernels.heats import concat_ranges
from formbook.llm.arrays import slice_by_size, find_segment_indices
from formbook.llm.frames import DOCUMENT_COLUMN_TYPES, doc_key, select_and_cast
from formbook.llm.tokens import (
    PUNCTUATION_SPLIT_TABLE,
    CHUNK_BYTES,
    Words,
    iter_chunk_slices,
    vocabulary_array,
)
from formbook.operators.ranking import with_preceding_sum
from formbook.session import materialize, new_scratch_path

BLOCK_BYTES = 8 << 20

_DOC_KEY_TYPE = "struct<doc_id long, text_hash long>"
_SEGMENT_SCHEMA = (
    f"doc_keys array<{_DOC_KEY_TYPE}>, doc_sizes array<long>, "
    "terms binary, term_counts binary, position_gaps binary"
)
_MATCH_SCHEMA = (
    f"doc_key {_DOC_KEY_TYPE}, item_id string, item_start long, start long, end long"
)
_CANDIDATES_PER_BATCH = 1 << 20
_POSITION_MASK = (1 << 32) - 1


class PhraseIndex:
    """A positional inverted index stored at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = CHUNK_BYTES
    ) -> "PhraseIndex":
        """Index every word of `docs` into a new directory, by default in shared scratch space."""
        path = path or new_scratch_path(docs.sparkSession, "phrase-index")
        keyed_df = select_and_cast(docs, **DOCUMENT_COLUMN_TYPES).select(
            doc_key().cast(_DOC_KEY_TYPE).alias("doc_key"), "text"
        )
        segments = keyed_df.mapInArrow(
            partial(_build_inverted_index, segment_bytes), _SEGMENT_SCHEMA
        )
        # Rows are large, so Parquet must check its buffers after each and keep row groups small.
        parquet_options = {
            "parquet.block.size": 16 << 20,
            "parquet.page.size.row.check.min": 1,
        }
        segments.write.options(compression="zstd", **parquet_options).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `doc_key` and `n_words` of every indexed row."""
        exploded_docs = inline(arrays_zip("doc_keys", "doc_sizes"))
        return self._segments.select(exploded_docs).toDF("doc_key", "n_words")

    def search(
        self,
        items: DataFrame,
        window: int,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find every occurrence of `window` consecutive words of an item (all words, if shorter).

        The words must occur in order, with at most `slop` other words among them. Returns
        `doc_key`, `item_id` as a string, `item_start`, and the word range `start` to `end` of the
        shortest match from that start. Items without words match nothing, and items are
        deduplicated.

        Items are broadcast in blocks of about `block_bytes`, with one index scan per block.
        """
        distinct_items = (
            select_and_cast(items, item_id="string", text="string")
            .dropna(subset="text")
            .distinct()
        )
        item_bytes = octet_length(concat_ws(" ", "item_id", "text")).cast("long")
        item_offsets = with_preceding_sum(
            distinct_items, "offset", item_bytes, ["item_id", xxhash64("text")]
        )
        blocks = materialize(
            item_offsets.withColumn("block", expr(f"offset div {block_bytes}"))
        )
        matches_path = new_scratch_path(self._spark, "phrase-matches")
        for block_index in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
            block = blocks.filter(col("block") == block_index).toArrow()
            phrases = self._spark.sparkContext.broadcast(
                _extract_phrases(block, window)
            )
            matches = self._segments.mapInArrow(
                partial(_search_segments, phrases, slop), _MATCH_SCHEMA
            )
            matches.write.mode("append").parquet(matches_path)
            phrases.destroy()
        return self._spark.read.schema(_MATCH_SCHEMA).parquet(matches_path)


def _build_inverted_index(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield index segments with positions grouped by term and delta-encoded."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], segment_bytes):
            words = Words(batch["text"][chunk], PUNCTUATION_SPLIT_TABLE)
            terms, vocabulary = words.encode()
            positions = (
                np.sort(terms.astype(np.int64) << 32 | np.arange(len(terms)))
                & _POSITION_MASK
            )
            n_docs = np.array([len(words.counts)])
            yield pa.record_batch(
                {
                    "doc_keys": to_list_array(batch["doc_key"][chunk], n_docs),
                    "doc_sizes": to_list_array(words.counts, n_docs),
                    "terms": [vocabulary],
                    "term_counts": [_pack_int32(np.bincount(terms))],
                    "position_gaps": [_pack_int32(np.diff(positions, prepend=0))],
                }
            )


def _pack_int32(values: np.ndarray) -> bytes:
    """Pack 32-bit integers with byte stream split encoding, which compresses well."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack_int32(packed: pa.BinaryScalar) -> np.ndarray:
    byte_streams = np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1)
    return np.column_stack(byte_streams).view("<i4").ravel().astype(np.int64)


def _extract_phrases(block: pa.Table, window: int) -> dict:
    """Extract the sliding windows of a block of items as rows of term ids, padded with -1."""
    words = Words(block["text"], PUNCTUATION_SPLIT_TABLE)
    terms, vocabulary = words.encode()
    window_counts = np.where(
        words.counts > window, words.counts - window + 1, words.counts > 0
    )
    item_indices = np.repeat(np.arange(len(block)), window_counts)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    phrase_terms = np.full((len(starts), window), -1, np.int32)
    for offset in range(window):
        in_bounds = offset < words.counts[item_indices]
        phrase_terms[in_bounds, offset] = terms[starts[in_bounds] + offset]
    return {
        "vocabulary": vocabulary_array(vocabulary),
        "terms": phrase_terms,
        "item_ids": block["item_id"].combine_chunks(),
        "items": item_indices,
        "item_starts": starts - words.bounds[item_indices],
    }


class _Postings(NamedTuple):
    """All of a segment's postings as one sorted array of `term << 32 | position`."""

    keys: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def read(cls, segment: pa.StructScalar) -> "_Postings":
        counts = _unpack_int32(segment["term_counts"])
        positions = _unpack_int32(segment["position_gaps"]).cumsum()
        keys = np.repeat(np.arange(len(counts)) << 32, counts) | positions
        return cls(np.append(keys, len(counts) << 32), counts.cumsum() - counts, counts)

    def seek(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, else `_POSITION_MASK`."""
        indices = np.searchsorted(self.keys, terms << 32 | positions)
        return np.minimum(self.keys[indices] - (terms << 32), _POSITION_MASK)


def _search_segments(
    block: Broadcast, slop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    phrases = block.value
    for segment in (row for batch in batches for row in batch.to_struct_array()):
        query_term_ids = pc.index_in(
            vocabulary_array(segment["terms"].as_py()), phrases["vocabulary"]
        )
        missing_id = -2
        segment_term_ids = np.append(
            np.full(len(phrases["vocabulary"]), missing_id), -1
        )
        segment_term_ids[query_term_ids.drop_null().to_numpy()] = np.flatnonzero(
            query_term_ids.is_valid()
        )
        candidate_rows = np.flatnonzero(
            (segment_term_ids != missing_id)[phrases["terms"]].all(axis=1)
        )
        postings = _Postings.read(segment)
        doc_offsets = np.append(0, segment["doc_sizes"].values.to_numpy().cumsum())
        for rows, starts, ends in _intersect_postings(
            postings, segment_term_ids[phrases["terms"][candidate_rows]], slop
        ):
            doc_indices = find_segment_indices(doc_offsets, starts)
            within_doc = ends <= doc_offsets[doc_indices + 1]
            rows = candidate_rows[rows[within_doc]]
            doc_indices = doc_indices[within_doc]
            yield pa.record_batch(
                {
                    "doc_key": segment["doc_keys"].values.take(doc_indices),
                    "item_id": phrases["item_ids"].take(phrases["items"][rows]),
                    "item_start": phrases["item_starts"][rows],
                    "start": starts[within_doc] - doc_offsets[doc_indices],
                    "end": ends[within_doc] - doc_offsets[doc_indices],
                }
            )


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row, start and end of each match, where each row of `terms` is a phrase.

    Candidate starts come from the rarest term's posting list, minus its offset in the phrase.
    They are then filtered against the other terms' posting lists, rarest first.
    """
    counts = np.append(postings.counts, _POSITION_MASK)[terms]
    offsets_by_frequency = counts.argsort(axis=1)
    min_counts = counts.min(axis=1)
    for chunk in slice_by_size(min_counts * (slop + 1), _CANDIDATES_PER_BATCH):
        rows = np.arange(chunk.start, chunk.stop)
        offsets = offsets_by_frequency[chunk, 0]
        posting_counts = min_counts[chunk]
        positions = (
            postings.keys[
                concat_ranges(postings.firsts[terms[rows, offsets]], posting_counts)
            ]
            & _POSITION_MASK
        )
        starts = (positions - np.repeat(offsets, posting_counts))[:, None] - np.arange(
            slop + 1
        )
        candidates = np.unique(
            (np.repeat(rows, posting_counts)[:, None] << 32 | starts)[starts >= 0]
        )
        rows = candidates >> 32
        starts = candidates & _POSITION_MASK
        for rank in range(terms.shape[1]):
            offsets = offsets_by_frequency[rows, rank]
            term_ids = terms[rows, offsets]
            within_slop = (term_ids < 0) | (
                postings.seek(term_ids, starts + offsets) <= starts + offsets + slop
            )
            rows = rows[within_slop]
            starts = starts[within_slop]
        yield _match_terms_in_order(postings, terms, rows, starts, slop)


def _match_terms_in_order(
    postings: _Postings,
    terms: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedily match the terms in order from each start, and keep the matches within `slop`."""
    ends, max_ends = starts, starts + slop
    for term_ids in terms[rows].T:
        ends = np.where(
            term_ids < 0,
            ends,
            postings.seek(term_ids, ends.clip(max=_POSITION_MASK)) + 1,
        )
        max_ends = max_ends + (term_ids >= 0)
    is_match = (ends <= max_ends) & (postings.seek(terms[rows, 0], starts) == starts)
    return rows[is_match], starts[is_match], ends[is_match]
