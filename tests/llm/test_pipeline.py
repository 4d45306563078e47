"""Test each corpus pipeline stage with synthetic documents designed to trigger it."""

import random

import pandas as pd
import pytest

import corpus_pipeline
from formbook.llm import queries
from formbook.session import create_small_df
from tests.llm import corpora

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def run_stages_individually(spark, docs, data_dir: str, staging_dir) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(staging_dir / name))
        docs = spark.read.parquet(str(staging_dir / name))
        results.append(docs)
    return results


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(8)
    passage = corpora.generate_text(rng, 60)
    question = corpora.generate_text(rng, 11)
    texts = {doc_id: corpora.generate_text(rng, 400) for doc_id in range(10)}
    unique_text = texts[2]
    texts |= {
        1: texts[1] + passage,
        2: passage + unique_text,
        3: texts[3] + question.upper().replace("É", "é"),
    }
    texts |= {
        10: None,
        11: "12 34",
        12: texts[0],
        13: texts[0] + "w1",
        14: passage,
        15: "",
    }
    texts[None] = corpora.generate_text(rng, 30_000)
    rows = [
        (i, text, "xx" if i else None, f"s{i % 2}" if i else None, None)
        for i, text in texts.items()
    ]
    docs = corpora.with_colliding_columns(
        corpora.documents(spark, rows + rows[:5], EXTRA_COLUMNS_DDL),
        "n_removed",
        "score",
    )
    benchmark_df = create_small_df(
        spark, [(1, question), (2, None)], "item_id long, text string"
    )
    *filter_outputs, stream = run_stages_individually(
        spark,
        docs,
        corpora.write_tables(tmp_path, benchmark=benchmark_df.toArrow()),
        tmp_path,
    )

    remaining_ids = set(texts)
    for result, removed_ids in zip(
        filter_outputs, [{10, 11, 15}, {12, 13}, {14}, {3}], strict=True
    ):
        remaining_ids -= removed_ids
        assert result.dtypes == docs.dtypes
        assert {row.doc_id for row in result.collect()} == remaining_ids
    retained_docs = {
        row.doc_id: (row.text, row.n_chars) for row in filter_outputs[-1].collect()
    }
    assert retained_docs == {
        i: (text, len(text))
        for i, text in (texts | {2: unique_text}).items()
        if i in remaining_ids
    }
    corpora.assert_colliding_columns_preserved(stream)
    n_words = sum(len(text.split()) for text, _ in retained_docs.values())
    n_stream_words = sum(len(row.text.split()) for row in stream.collect())
    assert n_stream_words == pytest.approx(1.5 * n_words, abs=2)


def test_empty_corpus_passes_through_all_stages(spark, sample_dir, tmp_path):
    results = run_stages_individually(
        spark, corpora.documents(spark, [], EXTRA_COLUMNS_DDL), sample_dir, tmp_path
    )
    assert [result.count() for result in results] == [0] * 5


def test_language_stage_drops_only_texts_without_letters_when_unlabelled(spark):
    docs = corpora.documents(spark, [(1, "é", None), (2, "12", None)], ", lang string")
    assert [
        row.doc_id
        for row in corpus_pipeline.identify_language(spark, docs, "").collect()
    ] == [1]


def test_end_to_end_run_removes_duplicate_documents(
    spark, sample_dir, output, monkeypatch
):
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", sample_dir, str(output)])
    corpus_pipeline.main()
    stream = pd.read_parquet(output / "training_stream")
    assert stream.slot.is_monotonic_increasing
    stream_ids = set(stream.doc_id)
    components = queries.near_duplicate_report(spark, sample_dir).collect()
    assert len(stream_ids) > 150 and stream_ids <= {
        row.component_id for row in components
    }
