"""Test suffix-array deduplication against a brute-force count of sliding windows."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formbook.kernels.heats import concat_ranges
from formbook.llm import queries
from formbook.llm.shards import winnow
from formbook.llm.string_sort import sort_strings
from formbook.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_same_rows
from tests.llm import corpora


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each document's id, text, removed spans and retained bytes."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        data[offset : offset + length]
        for data in texts
        for offset in range(len(data) - length + 1)
    )
    results = []
    for row, data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if window_counts[data[offset : offset + length]] > 1:
                removal_mask[offset : offset + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                *row,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


@pytest.mark.parametrize(
    ("length", "shard_bytes"),
    [(200, 1 << 22), (200, 6000), (40, 9000), (9, 9000), (1, 1 << 22)],
)
def test_dedup_matches_brute_force_at_any_shard_size(spark, length, shard_bytes):
    rows = corpora.make_corpus_with_duplicates(seed=length + shard_bytes)
    result = remove_repeated_bytes(corpora.documents(spark, rows), length, shard_bytes)
    assert_same_rows(result, brute_force_dedup(rows, length))


def test_skewed_prefix_is_compared_across_bucket_boundaries(spark):
    rng = random.Random(5)
    shared_text = corpora.generate_text(rng, 40)[:30]

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=20))

    rows = [
        (doc_id, generate_noise() + shared_text + generate_noise())
        for doc_id in range(400)
    ]
    expected = brute_force_dedup(rows, 48)
    assert 20 < sum(bool(spans) for _, _, spans, _ in expected) < 380
    assert_same_rows(
        remove_repeated_bytes(corpora.documents(spark, rows), 48, 2000), expected
    )


def test_handles_skewed_and_null_ids_and_preserves_columns(spark):
    rows = [
        (None if i % 7 == 0 else i, text)
        for i, text in corpora.make_skewed_corpus(seed=3)
    ]
    docs = corpora.with_colliding_columns(corpora.documents(spark, rows))
    result = remove_repeated_bytes(docs, shard_bytes=8000)
    corpora.assert_colliding_columns_preserved(result)
    actual = result.select("doc_id", "text", "removed_spans", "kept")
    assert_same_rows(actual, brute_force_dedup(rows, 200))


def test_report_counts_and_hashes_match_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, text, spans, retained_bytes in brute_force_dedup(
            corpora.read_rows(sample_dir, "documents", "doc_id", "text"), 200
        )
    ]
    assert_same_rows(queries.repeated_bytes_report(spark, sample_dir), expected)


def test_matches_respect_document_boundaries_with_duplicate_and_null_ids(spark):
    rows = [
        (1, "abc"),
        (1, "def"),
        (1, "zabcdef"),
        (None, "12345"),
        (None, "12345"),
        (2, "aaaaa"),
    ]
    assert_same_rows(
        remove_repeated_bytes(corpora.documents(spark, rows), 4),
        brute_force_dedup(rows, 4),
    )


def test_extra_columns_and_empty_tables_pass_through(spark):
    docs = corpora.with_colliding_columns(
        corpora.documents(spark, [(1, "abc"), (2, "abd")]), "kept"
    )
    result = remove_repeated_bytes(docs, 2)
    corpora.assert_colliding_columns_preserved(result)
    assert_same_rows(result.select("doc_id", "kept"), [(1, b"c"), (2, b"d")])
    assert remove_repeated_bytes(docs.limit(0)).collect() == []


@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=20).map(bytes), min_size=1)
)
def test_multikey_quicksort_sorts_strings_and_returns_common_prefix_lengths(strings):
    order, lcp = sort_strings(strings)
    sorted_strings = [strings[idx] for idx in order]
    assert sorted_strings == sorted(strings)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_strings, sorted_strings[1:])
    ]


def test_every_window_has_one_content_defined_anchor():
    tokens = np.tile(np.random.default_rng(1).integers(3, size=20_000), 2)
    anchors = winnow(tokens, np.array([0, 20_000, 20_000, 40_000]), window=30, lead=8)
    window_starts = concat_ranges(anchors.first, anchors.count)
    assert window_starts.tolist() == [*range(19_971), *range(20_000, 39_971)]
    first_offsets, second_offsets = np.split(
        np.repeat(anchors.position, anchors.count) - window_starts, 2
    )
    assert (
        np.array_equal(first_offsets, second_offsets)
        and 0 <= first_offsets.min()
        and first_offsets.max() <= 22
    )
