"""Predict toxicity severity grades with ordinal regression on bag-of-words features.

All grades share one weight per term and differ only in their thresholds. Terms are words and their
prefix stems, which let the model generalize to other forms of a word. Each feature is the term count
divided by the square root of the text's word count, so an isolated word has little effect in a long
text while sustained abuse scores high at any length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    isnull,
    lit,
    log,
    size,
    sqrt,
    when,
    xxhash64,
)

from formbook.kernels.batches import flatten_lists, list_lengths, to_list_array
from formbook.llm.arrays import flag_changes
from formbook.llm.frames import (
    DOCUMENT_COLUMN_TYPES,
    select_and_cast,
    with_text_columns,
)
from formbook.llm.ordinal import SparseRows, exceedance_probability, fit_ordinal
from formbook.llm.tokens import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    iter_chunk_slices,
    vocabulary_array,
)
from formbook.session import materialize

HARMLESS, MILD, SEVERE = 0, 1, 2

_STEM_LETTERS = 4


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most `max_examples` labelled documents are sampled by id hash.

    The vocabulary is the `max_terms` most informative terms, and `spread` scales the prior on their
    weights. Whole examples are included in hash order, up to `max_entries` nonzero feature values.
    """

    max_examples: int = 50_000
    max_terms: int = 4096
    max_entries: int = 4_000_000
    spread: float = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: term weights, ascending grades and the thresholds between adjacent grades."""

    terms: tuple[str, ...]
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit_on_grades(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit on `labels` with `doc_id` and an integer `grade` (0 is harmless, higher is more severe).

    Labels with nulls or no matching document are ignored. Documents with several labels use the
    highest. With fewer than two distinct grades, the model always predicts the only grade, or 0.
    """
    terms, prior_scales, features, grades = _build_training_set(docs, labels, settings)
    return _fit_model(terms, prior_scales, features, grades)


def fit_on_flags(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit harmless, mild and severe grades from `labels` with a binary `toxic` column (0 or 1).

    An initial binary model scores the toxic examples; those above the median are relabelled severe.
    Null, unmatched and duplicate labels are handled as in `fit_on_grades`.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("grade")
    )
    terms, prior_scales, features, grades = _build_training_set(
        docs, binary_labels, settings
    )
    scores = features.times(_fit_model(terms, prior_scales, features, grades).weights)
    if (is_toxic := grades == MILD).any():
        grades = np.where(
            is_toxic & (scores > np.median(scores[is_toxic])), SEVERE, grades
        )
    return _fit_model(terms, prior_scales, features, grades)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `expected_severity`, the median `grade`, `toxic` (grade above 0) and `p_toxic`.

    Reads only `text`, without truncation. Columns with the output names are overwritten; others
    pass through. Text that is null or has no words is harmless. Identical texts get identical
    scores, and every row is returned.
    """

    def score_batch(texts: pa.Array) -> dict:
        words = Words(texts, PUNCTUATION_SPLIT_TABLE)
        scores = _build_features(words, model.terms).times(model.weights)
        exceedance_probs = np.column_stack(
            [
                np.ones(len(scores)),
                exceedance_probability(scores[:, None], model.thresholds),
            ]
        )
        exceedance_probs[words.counts == 0] = 0
        grade_increments = np.diff(model.grades, prepend=HARMLESS)
        median_grade = (exceedance_probs > 0.5) @ grade_increments
        return {
            "expected_severity": exceedance_probs @ grade_increments,
            "grade": median_grade,
            "toxic": median_grade > HARMLESS,
            "p_toxic": exceedance_probs[:, model.grades > HARMLESS].max(
                axis=1, initial=0
            ),
        }

    output_schema = "expected_severity double, grade int, toxic boolean, p_toxic double"
    return with_text_columns(docs, score_batch, output_schema)


def _fit_model(
    terms: tuple[str, ...],
    prior_scales: np.ndarray,
    features: SparseRows,
    grades: np.ndarray,
) -> ToxicityModel:
    unique_grades, grade_indices = np.unique(grades, return_inverse=True)
    if len(unique_grades) < 2:
        constant_grade = np.array([unique_grades.max(initial=HARMLESS)])
        return ToxicityModel(terms, np.zeros(len(terms)), np.empty(0), constant_grade)
    return ToxicityModel(
        terms, *fit_ordinal(features, grade_indices, prior_scales), unique_grades
    )


def _build_training_set(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[tuple[str, ...], np.ndarray, SparseRows, np.ndarray]:
    """Return the selected terms, their prior scales, and a bounded sample's features and grades."""
    hash_order = [xxhash64("doc_id"), "doc_id"]
    doc_grades = (
        select_and_cast(labels, doc_id="long", grade="int").dropna().groupBy("doc_id")
    )
    doc_grades = doc_grades.agg(greatest(F.max("grade"), lit(HARMLESS)).alias("grade"))
    matched_grades = doc_grades.join(
        select_and_cast(docs, doc_id="long"), "doc_id", "left_semi"
    )
    sample = materialize(
        matched_grades.orderBy(*hash_order).limit(settings.max_examples)
    )
    examples = select_and_cast(docs, **DOCUMENT_COLUMN_TYPES).join(
        broadcast(sample), "doc_id"
    )

    top_terms = _select_informative_terms(examples, settings.max_terms)
    terms = tuple(row.term for row in top_terms)
    prior_scales = settings.spread * np.array([row.strength for row in top_terms])

    def encode_batch(texts: pa.Array) -> dict:
        features = _build_features(Words(texts, PUNCTUATION_SPLIT_TABLE), terms)
        sizes = np.bincount(features.rows, minlength=len(texts))
        return {
            "columns": to_list_array(features.columns, sizes),
            "values": to_list_array(features.values, sizes),
        }

    encoded = with_text_columns(
        examples, encode_batch, "columns array<int>, values array<float>"
    )
    encoded = materialize(encoded.drop("text").distinct())
    sizes = (
        encoded.orderBy(*hash_order)
        .limit(settings.max_examples)
        .select(size("columns"))
    )
    row_limit = int(
        (sizes.toArrow()[0].to_numpy().cumsum() <= settings.max_entries).sum()
    )
    table = encoded.orderBy(*hash_order, "columns", "values").limit(row_limit).toArrow()
    rows = np.repeat(np.arange(len(table)), list_lengths(table["columns"]))
    features = SparseRows(
        rows,
        flatten_lists(table["columns"]),
        flatten_lists(table["values"]),
        (len(table), len(terms)),
    )
    return terms, prior_scales, features, table["grade"].to_numpy()


def _select_informative_terms(examples: DataFrame, max_terms: int) -> list:
    """Select the terms most associated with the label, by the square root of the G statistic."""
    partial_counts = examples.select("text", "grade").mapInArrow(
        _count_terms, "term string, n long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    counts = materialize(counts.filter((col("n") > 1) | (col("toxic") > 0)))
    totals = counts.filter(isnull("term")).first()
    if totals is None or totals.toxic in (0, totals.n):
        return []

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("n") * expected_rate))
        ).otherwise(0)

    toxic_rate = totals.toxic / totals.n
    log_likelihood_ratio = g_test_term(col("toxic"), toxic_rate) + g_test_term(
        col("n") - col("toxic"), 1 - toxic_rate
    )
    scored = counts.dropna().select(
        "term", sqrt(2 * greatest(log_likelihood_ratio, lit(0))).alias("strength")
    )
    return scored.orderBy(desc("strength"), "term").take(max_terms)


def _extract_terms(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return terms (not deduplicated) and the indices of each word's lowercase form and stem."""
    word_ids, vocabulary = words.encode()
    forms = vocabulary_array(vocabulary.decode(errors="replace").lower().encode()).view(
        pa.string()
    )
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(forms, 0, _STEM_LETTERS), "", "*"
    )
    return pa.concat_arrays([forms, stems]), np.stack([word_ids, word_ids + len(forms)])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's total and toxic document frequency. The null term counts all documents."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words = Words(batch["text"][chunk], PUNCTUATION_SPLIT_TABLE)
            is_toxic = batch["grade"][chunk].to_numpy() > HARMLESS
            terms, term_indices = _extract_terms(words)
            terms = terms.dictionary_encode()
            pairs = np.sort(
                words.text_numbers() << 32 | terms.indices.to_numpy()[term_indices],
                None,
            )
            text_indices, term_ids = np.divmod(pairs[flag_changes(pairs)], 1 << 32)
            count_by_term = partial(np.bincount, minlength=len(terms.dictionary))
            yield pa.record_batch(
                {
                    "term": pa.concat_arrays(
                        [terms.dictionary, pa.nulls(1, pa.string())]
                    ),
                    "n": np.append(count_by_term(term_ids), len(is_toxic)),
                    "toxic": np.append(
                        count_by_term(term_ids[is_toxic[text_indices]]), is_toxic.sum()
                    ),
                }
            )


def _build_features(words: Words, vocabulary: tuple[str, ...]) -> SparseRows:
    terms, term_indices = _extract_terms(words)
    columns = (
        pc.index_in(terms, pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()[term_indices]
    )
    entries = (words.text_numbers() << 32 | columns)[columns >= 0]
    pairs, counts = np.unique(entries, return_counts=True)
    rows, columns = np.divmod(pairs, 1 << 32)
    values = (counts / np.sqrt(words.counts[rows])).astype(np.float32)
    return SparseRows(
        rows, columns.astype(np.int32), values, (len(words.counts), len(vocabulary))
    )
