"""Test ordinal regression on synthetic grades and toxicity scoring on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from formbook.llm import queries, toxicity
from formbook.llm.ordinal import SparseRows, fit_ordinal
from formbook.session import create_small_df
from tests.compare import as_rows, assert_same_rows
from tests.llm import corpora

# Synthetic insults, keyed by severity grade.
INSULTS = {0: "", 1: "blarg ", 3: "blarg ZÖRK "}
GRADES_SCHEMA = "doc_id long, grade int"


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(1)
    grades = rng.choices(list(INSULTS), k=600)
    rows = [
        (doc_id, corpora.generate_text(rng, 40) + INSULTS[grade] * 3, grade)
        for doc_id, grade in enumerate(grades)
    ]
    return corpora.documents(spark, rows, ", grade int")


@pytest.fixture(scope="module")
def model(graded):
    return toxicity.fit_on_grades(graded, graded.where("doc_id < 400"))


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    features = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_ordinal(
        SparseRows(*features.nonzero(), features.ravel(), features.shape),
        levels,
        np.full(3, 10.0),
    )
    assert np.allclose(np.concatenate(fitted), weights + thresholds, atol=0.08)


def test_predicts_held_out_grades(graded, model):
    held_out = graded.where("doc_id >= 400").withColumnRenamed("grade", "truth")
    scored = toxicity.with_toxicity(held_out, model).toPandas()
    assert (
        model.grades.tolist() == [0, 1, 3] and model.thresholds[0] < model.thresholds[1]
    )
    assert (scored.grade == scored.truth).mean() > 0.97
    assert (scored.expected_severity - scored.truth).abs().mean() < 0.1


def test_predicts_held_out_flags(spark, large_dir):
    docs, labels = (
        queries.load(spark, large_dir, table) for table in ("documents", "labels")
    )
    model = toxicity.fit_on_flags(docs, labels.where("doc_id % 4 > 0"))
    ground_truth = labels.where("doc_id % 4 = 0").select(
        "doc_id", (col("toxic") == 1).alias("truth")
    )
    scored = toxicity.with_toxicity(docs, model).join(ground_truth, "doc_id").toPandas()
    assert model.grades.tolist() == [0, 1, 2]
    assert (
        scored[scored.truth].toxic.mean() > 0.9
        and scored[~scored.truth].toxic.mean() < 0.01
    )


def test_report_scores_every_document(spark, sample_dir):
    report = queries.toxicity_report(spark, sample_dir).toPandas()
    assert sorted(report.doc_id) == sorted(
        doc_id for (doc_id,) in corpora.read_rows(sample_dir, "documents", "doc_id")
    )
    assert report.expected_severity.between(0, 2).all() and report.toxic.equals(
        report.p_toxic > 0.5
    )


def test_handles_edge_case_texts_and_does_not_truncate_long_texts(spark, model):
    long_text = corpora.generate_text(random.Random(2), 40_000) + INSULTS[3] * 2000
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "Blarg zörk"),
        (None, "Blarg zörk"),
        (5, long_text),
    ]
    scored = toxicity.with_toxicity(
        corpora.with_colliding_columns(corpora.documents(spark, rows), "toxic"), model
    )
    corpora.assert_colliding_columns_preserved(scored)
    assert_same_rows(
        scored.select("doc_id", "grade"),
        [(1, 0), (2, 0), (3, 0), (None, 3), (None, 3), (5, 3)],
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0),
        ([(None, 1), (1, None), (9999, 1), (2, 0)], 0),
        ([(1, 0), (1, 2), (1, 2)], 2),
    ],
)
def test_single_class_or_empty_labels_produce_constant_predictions(
    spark, graded, labels, expected
):
    model = toxicity.fit_on_grades(
        graded, create_small_df(spark, labels, GRADES_SCHEMA)
    )
    scores = (
        toxicity.with_toxicity(graded, model)
        .select("grade", "expected_severity")
        .distinct()
    )
    assert as_rows(scores) == [(expected, expected)]


def test_training_sample_is_bounded_and_independent_of_partitioning(graded):
    settings = toxicity.ToxicitySettings(
        max_examples=200, max_terms=20, max_entries=300
    )
    first_model, second_model = (
        toxicity.fit_on_grades(df, df, settings)
        for df in (graded, graded.repartition(7))
    )
    assert first_model.terms == second_model.terms and len(first_model.terms) == 20
    assert np.array_equal(first_model.weights, second_model.weights)


def test_empty_corpus_returns_no_rows(spark, graded):
    empty_df = graded.limit(0)
    model = toxicity.fit_on_flags(empty_df, graded.withColumnRenamed("grade", "toxic"))
    assert toxicity.with_toxicity(empty_df, model).collect() == []
