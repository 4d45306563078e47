"""Remove passages that occur in an earlier document, using sharded Aho-Corasick automata.

1. Generate candidates. Fingerprint the windows that have a duplicate anchor, and find each
   fingerprint's origin: the first document that contains it. Windows that are consecutive both in
   the document and in the origin are merged into a passage.
2. Verify. Extract the passage from its origin and check it against the later document's digest.
3. Match. Each shard compiles its verified passages into automata of bounded size, and streams all
   its documents through them.

Fingerprints only select the passages and their shards, so the work is linear in the corpus size. A
word is removed only where an automaton matches the actual words of the earlier document.
"""

from array import array
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring, xxhash64

from formbook.kernels.batches import flatten_lists
from formbook.kernels.heats import concat_ranges
from formbook.llm.arrays import (
    spans_to_mask,
    slice_by_size,
    find_runs,
    find_segment_indices,
    segment_sums,
)
from formbook.llm.shards import (
    SHARD_BYTES,
    Anchors,
    KeyPartitioner,
    Shards,
    apply_per_group,
    select_duplicate_anchors,
    find_duplicate_anchors,
    winnow,
)
from formbook.llm.tokens import Words, hash_ngrams, remove_masked_bytes

# A trie uses about 80 bytes of memory per byte of passage text.
AUTOMATON_BYTES = 1 << 20

# Longer passages are split into overlapping chunks, because a trie is as deep as its longest entry.
_PASSAGE_BYTES = 2048

_MAX_DOC_ID = np.iinfo(np.int64).max
_SPARK_HASH_SEED = 42
_OCCURRENCE_SCHEMA = (
    "bucket int, shard int, keys array<long>, doc_ids array<long>, starts array<int>"
)


def remove_repeated_phrases(
    docs: DataFrame,
    window: int = 13,
    shard_bytes: int = SHARD_BYTES,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove from `text` each `window`-word n-gram found in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. N-grams are matched against the
    original input, and a word is removed together with its trailing whitespace. Adds or replaces
    `n_words` and `n_removed`; other columns pass through. `shard_bytes` and `automaton_bytes`
    affect only the execution plan, not the result.

    Every row is returned, and an empty table stays empty. Null, empty and short texts are returned
    unchanged, and long ones are not truncated. Rows with the same id, including duplicate rows, are
    not deduplicated against each other. Null ids sort last.
    """
    if window < 2:
        raise ValueError("a phrase needs a window of at least 2 words")
    shards = Shards(docs, shard_bytes)
    remove_passages = partial(_remove_passages, automaton_bytes)
    passages = _find_repeated_passages(
        shards, _find_window_origins(shards, window), window
    )
    return shards.rewrite(
        passages, remove_passages, "text string, n_words long, n_removed long"
    )


def _find_window_origins(shards: Shards, window: int) -> DataFrame:
    """Return per-shard messages with the first occurrence of each repeated window's fingerprint."""

    def compute_anchors(shard: pa.Table) -> Anchors:
        words = _words(shard)
        return _select_anchors(words, words.hashes(), window)

    duplicate_anchors = find_duplicate_anchors(shards, compute_anchors)
    occurrences = shards.meet(
        duplicate_anchors, partial(_claim, window, shards.post), _OCCURRENCE_SCHEMA
    )
    return shards.match_up(occurrences, _find_earliest_occurrences)


def _find_repeated_passages(
    shards: Shards, answers: DataFrame, window: int
) -> DataFrame:
    """Return each shard's verified repeated passages, fetching each origin's text only once."""
    ddl = "shard int, origin_id long, start int, size int, digest long"
    candidates = shards.meet(
        answers, partial(_merge_windows_into_passages, window), ddl
    )
    origin_ids = apply_per_group(
        answers, "shard", _collect_origin_ids, "origin_id long"
    ).distinct()
    origin_ids = origin_ids.withColumn("shard", shards.of("origin_id"))
    origins = shards.meet(
        origin_ids, _fetch_origin_texts, "origin_id long, spaced binary"
    )
    passage = substring("spaced", col("start") + 1, col("size")).alias("passage")
    passages = candidates.join(origins, "origin_id").select(
        "shard", "origin_id", "digest", passage
    )
    return passages.filter(xxhash64("passage") == col("digest")).drop("digest")


def _words(docs: pa.Table) -> Words:
    return Words(docs["text"]).abbreviated()


def _select_anchors(words: Words, hashes: np.ndarray, window: int) -> Anchors:
    return winnow(hashes, words.bounds, window, lead=(window + 1) // 2)


def _ids(shard: pa.Table, id_col: str = "doc_id") -> np.ndarray:
    return shard[id_col].fill_null(_MAX_DOC_ID).to_numpy()


def _iter_space_padded_texts(words: Words) -> Iterator[tuple[int, bytes]]:
    """Yield each text's offset in `words.spaced` and its bytes, with a space around every word."""
    buffer = words.spaced.tobytes()
    text_offsets = words.offsets[words.bounds].tolist()
    return (
        (start - 1, buffer[start - 1 : end])
        for start, end in zip(text_offsets, text_offsets[1:])
    )


def _claim(window: int, post: KeyPartitioner, shard: pa.Table, marks: pa.Table) -> dict:
    """Emit the shard's first and last occurrence of each window that has a duplicate anchor."""
    words = _words(shard)
    hashes = words.hashes()
    anchors = select_duplicate_anchors(_select_anchors(words, hashes, window), marks)
    windows = concat_ranges(anchors.first, anchors.count)
    fingerprints = hash_ngrams(hashes, window).view(np.int64)
    windows = windows[fingerprints[windows].argsort()]
    run_starts, _ = find_runs(fingerprints[windows])
    is_selected = np.zeros(len(fingerprints), bool)
    is_selected[np.minimum.reduceat(windows, run_starts)] = True
    is_selected[np.maximum.reduceat(windows, run_starts)] = True
    windows = np.flatnonzero(is_selected)
    doc_indices = find_segment_indices(words.bounds, windows)
    doc_ids = _ids(shard)[doc_indices]
    starts = words.offsets[windows] - words.offsets[words.bounds[doc_indices]]
    return post.entries(
        shard, fingerprints[windows], doc_ids=doc_ids, starts=starts.astype(np.int32)
    )


def _find_earliest_occurrences(
    prints: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Map each occurrence to the index of its fingerprint's earliest one, or -1 if their ids tie."""
    order = np.lexsort((starts, doc_ids, prints))
    run_starts, run_lengths = find_runs(prints[order])
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(order[run_starts], run_lengths)
    return np.where(doc_ids[earliest] < doc_ids, earliest, -1)


def _merge_windows_into_passages(
    window: int, shard: pa.Table, answers: pa.Table
) -> dict:
    """Merge the shard's repeated windows into passages that are also contiguous in their origin."""
    words = _words(shard)
    fingerprints = hash_ngrams(words.hashes(), window).view(np.int64)
    match_indices = (
        pc.index_in(fingerprints, pc.list_flatten(answers["keys"]))
        .fill_null(-1)
        .to_numpy()
    )
    windows = np.flatnonzero(match_indices >= 0)
    doc_indices = find_segment_indices(words.bounds, windows)
    origin_ids = flatten_lists(answers["doc_ids"])[match_indices[windows]]
    is_repeat = origin_ids < _ids(shard, "first_peer")[doc_indices]
    is_repeat &= windows + window <= words.bounds[doc_indices + 1]
    windows = windows[is_repeat]
    origin_ids = origin_ids[is_repeat]
    origin_starts = flatten_lists(answers["starts"])[match_indices[windows]]

    offset_deltas = origin_starts - words.offsets[windows]
    chunk_ids = origin_starts // _PASSAGE_BYTES
    run_starts, run_lengths = find_runs(
        windows - np.arange(len(windows)), origin_ids, offset_deltas, chunk_ids
    )
    starts = words.offsets[windows[run_starts]] - 1
    ends = words.offsets[windows[run_starts] + run_lengths + window - 1]
    buffer = memoryview(words.spaced)
    passage_texts = (
        buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    digests = np.fromiter(
        (xxhash.xxh64_intdigest(text, _SPARK_HASH_SEED) for text in passage_texts),
        np.uint64,
    )
    passages = [
        origin_ids[run_starts],
        origin_starts[run_starts],
        ends - starts,
        digests.view(np.int64),
    ]
    passages = np.unique(np.stack(passages), axis=1)
    columns = dict(zip(("origin_id", "start", "size", "digest"), passages))
    return {"shard": np.full(passages.shape[1], shard["shard"][0].as_py()), **columns}


def _collect_origin_ids(answers: pa.Table) -> dict:
    return {"origin_id": np.unique(flatten_lists(answers["doc_ids"]))}


def _fetch_origin_texts(shard: pa.Table, cited: pa.Table) -> dict:
    origins = shard.filter(pc.is_in(shard["doc_id"], cited["origin_id"]))
    padded_texts = (text for _, text in _iter_space_padded_texts(_words(origins)))
    distinct_origins = dict.fromkeys(zip(origins["doc_id"].to_pylist(), padded_texts))
    return {
        "origin_id": [key[0] for key in distinct_origins],
        "spaced": [key[1] for key in distinct_origins],
    }


def _build_automata(
    passages: pa.Table, max_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield automata that map each passage, decoded as Latin-1, to its size and earliest origin."""
    earliest = passages.group_by("passage", use_threads=False).aggregate(
        [("origin_id", "min")]
    )
    texts = earliest["passage"].to_pylist()
    origin_ids = earliest["origin_id_min"].to_pylist()
    for chunk in slice_by_size(np.fromiter(map(len, texts), np.int64), max_bytes):
        automaton = ahocorasick.Automaton()
        for text, origin_id in zip(texts[chunk], origin_ids[chunk]):
            automaton.add_word(text.decode("latin-1"), (len(text), origin_id))
        automaton.make_automaton()
        yield automaton


def _remove_passages(automaton_bytes: int, shard: pa.Table, passages: pa.Table) -> dict:
    """Scan the shard with its automata and remove matches that originate in an earlier document."""
    words = _words(shard)
    first_peers = _ids(shard, "first_peer").tolist()
    is_removed = np.zeros(words.bounds[-1], bool)
    for automaton in _build_automata(passages, automaton_bytes):
        match_offsets = array("q")
        for first_peer, (text_offset, text) in zip(
            first_peers, _iter_space_padded_texts(words)
        ):
            for end_index, (size, origin_id) in automaton.iter(text.decode("latin-1")):
                if origin_id < first_peer:
                    match_offsets.extend(
                        (text_offset + end_index + 1 - size, text_offset + end_index)
                    )
        span_bounds = np.searchsorted(words.offsets, np.asarray(match_offsets))
        is_removed |= spans_to_mask(
            span_bounds[::2], span_bounds[1::2], len(is_removed)
        )

    text_ends = words.raw_bounds[1:]
    next_starts = np.append(words.raw_starts, len(words.raw))[1:]
    ends = np.minimum(next_starts, np.repeat(text_ends, words.counts))
    drop_mask = spans_to_mask(
        words.raw_starts[is_removed], ends[is_removed], len(words.raw)
    )
    drop_mask[text_ends - 1] = True
    cleaned_texts = remove_masked_bytes(words.raw, words.raw_bounds, drop_mask).view(
        pa.string()
    )
    return {
        "text": pc.if_else(shard["text"].is_valid(), cleaned_texts, None),
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.bounds),
    }
