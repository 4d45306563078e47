"""Test source mix targets against iterative rebalancing, and check that sources interleave evenly."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from formbook.llm import queries
from formbook.llm.mixing import MixSettings, plan_mix, schedule_blocks, training_stream
from formbook.session import create_small_df
from tests.compare import as_rows, assert_same_rows
from tests.llm import corpora

SOURCE_COLUMN_DDL = ", source string"


def compute_rebalanced_targets(sizes: dict) -> dict:
    """Allocate 150% of the total word count by weights 3, 1, 2, capped at two epochs per source."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([3, 1, 2]))
    )
    capped, budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: (budget - sum(capped.values())) * w / sum(uncapped.values())
            for name, w in uncapped.items()
        }
        newly_capped = {
            name: 2.0 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_usage_meets_targets(usage, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    source_sizes, sampled_words = Counter(), Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets, usage = compute_rebalanced_targets(source_sizes), as_rows(usage)
    assert_same_rows(
        [row[:4] for row in usage],
        [(i, size, source_sizes[s], targets[s]) for i, size, s in doc_sizes],
    )
    for _, size, source_size, target, n_words, source in usage:
        epochs = target / max(source_size, 1)
        assert int(epochs) * size <= n_words <= np.ceil(epochs) * size
        sampled_words[source] += n_words
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = ["hot"] * 6 + ["B", "a", "é", "", "\uffff", "😀", None]
    return [
        (*row, rng.choice(sources)) for row in corpora.make_corpus_with_duplicates(6)
    ] + [(None, None, "blank")]


def test_report_meets_every_target(spark, sample_dir):
    rows = corpora.read_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_usage_meets_targets(queries.source_mix_report(spark, sample_dir), rows)


def test_redistributes_excess_from_capped_sources_deterministically(spark, rows):
    docs = corpora.documents(spark, rows + rows[:9], SOURCE_COLUMN_DDL)
    usage = as_rows(plan_mix(docs, queries.MIX_SETTINGS).usage)
    assert_usage_meets_targets(usage, rows)
    assert_same_rows(
        plan_mix(
            corpora.with_colliding_columns(docs, "size").repartition(5),
            queries.MIX_SETTINGS,
        ).usage,
        usage,
    )


def test_every_schedule_prefix_approximates_target_mix(spark):
    target_slots = {"a": 700, "b": 230, "c": 69, "d": 1, "e": 0}
    schedule = (
        schedule_blocks(
            create_small_df(spark, target_slots.items(), "origin string, n_slots long")
        )
        .orderBy("slot")
        .toPandas()
    )
    for source, n_slots in target_slots.items():
        source_mask = (schedule.origin == source).to_numpy()
        assert schedule.block[source_mask].tolist() == list(range(n_slots))
        assert (
            np.abs(source_mask.cumsum() - np.arange(1, 1001) * n_slots / 1000).max() < 4
        )


def test_stream_packs_fixed_size_blocks_and_preserves_text_per_epoch(spark, rows):
    settings = MixSettings({"hot": 1, None: 1}, budget=9, max_epochs=2, block_words=64)
    docs = corpora.with_colliding_columns(
        corpora.documents(spark, rows + rows[:30], SOURCE_COLUMN_DDL), "slot"
    )
    stream = training_stream(docs, settings)
    corpora.assert_colliding_columns_preserved(stream)
    chunks = stream.orderBy("slot", "position").toPandas()
    assert chunks.position.equals(
        chunks.groupby("slot").n_words.cumsum() - chunks.n_words
    )
    assert (chunks.groupby("slot").n_words.sum() != 64).sum() <= 2
    reassembled = chunks.groupby(["doc_id", "epoch"]).text.sum().to_dict()
    texts = {
        i: (text or "").lstrip(" \t\n\v\f\r")
        for i, text, source in rows
        if source in ("hot", None)
    }
    assert reassembled == {
        (i, epoch): text for i, text in texts.items() if text for epoch in (0, 1)
    }
    first_epoch_ids, second_epoch_ids = (
        chunks[(chunks.source == "hot") & (chunks.epoch == e)].doc_id.unique()
        for e in (0, 1)
    )
    assert first_epoch_ids.tolist() not in (
        second_epoch_ids.tolist(),
        sorted(first_epoch_ids),
    )


def test_deduplicates_skewed_document_deterministically(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(1, "a b c", "web", f"copy {n:03}") for n in reversed(range(300))]
    stream = training_stream(
        corpora.documents(spark, rows, f"{SOURCE_COLUMN_DDL}, note string")
    )
    corpora.assert_deduplicates_before_shuffle(stream, capsys)
    assert_same_rows(stream.select("doc_id", "text", "source", "note"), rows[-1:])


def test_corpus_without_words_produces_empty_mix(spark):
    blank_docs = corpora.documents(spark, [(1, None, None)], SOURCE_COLUMN_DDL)
    assert as_rows(plan_mix(blank_docs).usage) == [(1, 0, 0, 0.0, 0, None)]
    assert training_stream(blank_docs.limit(0)).collect() == []
