"""Test language identification on held-out documents and edge-case texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from formbook.errors import UnusableInputError
from formbook.llm import language, queries
from tests.compare import as_rows, assert_same_rows
from tests.llm import corpora

LANG_COLUMN_DDL = ", lang string"


def generate_random_words(alphabet: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randrange(2, 8))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, generate_random_words("abcd", 900), "aa"),
        (2, generate_random_words("éжz字", 600), "zz"),
        (3, "qqq", None),
    ]
    return language.fit_language_model(
        corpora.documents(
            spark, [*rows, (4, None, "no"), (5, "12", "no")], LANG_COLUMN_DDL
        )
    )


def test_identifies_language_of_held_out_documents(spark, training_dir):
    report = queries.language_report(spark, training_dir)
    predictions = report.join(
        queries.load(spark, training_dir, "documents"), "doc_id"
    ).toPandas()
    held_out = predictions[predictions.held_out]
    assert len(predictions) == 1000 and 250 < len(held_out) < 420
    assert (held_out.lang == held_out.lang_pred).mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = queries.load(spark, sample_dir, "documents")
    relabelled = docs.withColumn("lang", when(is_held_out, "xx").otherwise(col("lang")))
    folder = corpora.write_tables(tmp_path, documents=relabelled.toArrow())
    assert_same_rows(
        queries.language_report(spark, folder),
        queries.language_report(spark, sample_dir),
    )


def test_edge_case_texts_have_well_defined_predictions(spark, model):
    texts = [
        None,
        "",
        "12 ,; 😀 \u00a0",
        "ABBA",
        "ÉЖZ",
        "ωψω",
        "ωψω",
        "abc " + "жzé " * 50_000,
    ]
    predictions = language.with_language(
        corpora.documents(spark, list(enumerate(texts))), model
    )
    languages, scores = zip(
        *as_rows(predictions.orderBy("doc_id").select("lang_pred", "score"))
    )
    assert model.languages == ("aa", "zz")
    assert languages == ("und", "und", "und", "aa", "zz", "aa", "aa", "zz")
    assert [round(score) for score in scores] == [0, 0, 0, 1, 1, 0, 0, 1]


def test_scores_correct_for_bloom_filter_false_positives(spark):
    rows = [
        (1, generate_random_words("abcdefgh", 3000), "rich"),
        (2, generate_random_words("xy", 300), "poor"),
    ]
    undersized_model = language.fit_language_model(
        corpora.documents(spark, rows, LANG_COLUMN_DDL), slots=7000
    )
    assert undersized_model.false_positive_rates[0] > 0.5
    texts = [
        (1, generate_random_words("ijklmnopqrstuvw", 3000)),
        (
            2,
            generate_random_words("xy", 900)
            + " "
            + generate_random_words("ijklmnopq", 2100),
        ),
    ]
    unknown_lang, mixed_lang = (
        language.with_language(corpora.documents(spark, texts), undersized_model)
        .orderBy("doc_id")
        .collect()
    )
    assert unknown_lang.score < 0.25
    assert mixed_lang.lang_pred == "poor" and np.isclose(
        mixed_lang.score, 0.3, atol=0.05
    )


def test_supports_multibyte_masks_and_rejects_too_many_languages(spark):
    alphabets = [
        "".join(chr(0x4E00 + 3 * lang_id + offset) for offset in range(3))
        for lang_id in range(300)
    ]
    rows = [
        (lang_id, generate_random_words(alphabet, 30), f"l{lang_id}")
        for lang_id, alphabet in enumerate(alphabets)
    ]
    docs = corpora.documents(spark, rows[:70], LANG_COLUMN_DDL)
    predictions = language.with_language(
        docs, language.fit_language_model(docs, slots=1 << 16)
    )
    assert predictions.where("lang = lang_pred").count() == 70
    with pytest.raises(UnusableInputError):
        language.fit_language_model(corpora.documents(spark, rows, LANG_COLUMN_DDL))


def test_filter_keeps_known_languages_and_preserves_columns(spark, model):
    rows = [(1, "abc"), (1, "abc"), (None, "жzé"), (3, "ωψω"), (4, None)]
    docs = corpora.with_colliding_columns(corpora.documents(spark, rows), "score")
    filtered = language.filter_by_language(docs, model)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id", "score"), [(1, "mine"), (1, "mine"), (None, "mine")]
    )
    assert language.filter_by_language(docs, model, wanted=("zz",)).count() == 1
    corpora.assert_colliding_columns_preserved(language.with_language(docs, model))


def test_model_fitted_on_empty_table_predicts_undetermined(spark):
    empty_model = language.fit_language_model(
        corpora.documents(spark, [], LANG_COLUMN_DDL)
    )
    docs = corpora.documents(spark, [(1, "abc")])
    assert_same_rows(
        language.with_language(docs, empty_model), [(1, "abc", "und", 0.0)]
    )
    assert language.filter_by_language(docs.limit(0), empty_model).collect() == []
