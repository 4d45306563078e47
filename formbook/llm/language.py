"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters are bit-sliced: each
slot holds one bit per language, so the AND of an n-gram's slots is a bitmask of matching languages.
The predicted language is the one with the most hits after correcting for false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from formbook.errors import UnusableInputError
from formbook.llm.arrays import segment_sums
from formbook.llm.frames import ColumnPassthrough, select_and_cast, with_text_columns
from formbook.llm.shards import apply_per_group
from formbook.llm.tokens import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    iter_chunk_slices,
    hash_ngrams,
    mix_bits,
)
from formbook.session import materialize, create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Lengths are in characters; a word boundary counts as one character.
_NGRAM_LENGTHS = (1, 3, 4)
_NUM_BLOOM_HASHES = 3
_WORD_BOUNDARY = ord(" ")
_VOCABULARY_BATCH_BYTES = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending training size, and their Bloom filters as one packed row per slot."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    min_share: float = 4e-6,
    min_ratio: float = 0.2,
    slots: int = 1 << 21,
) -> LanguageModel:
    """Fit a Bloom filter for each `lang` from the full text of every row with that label.

    An n-gram is added if its relative frequency in the language is at least `min_share`, and at
    least `min_ratio` times its highest relative frequency in any language. This caps a filter at
    1 / `min_share` entries for any corpus size, and keeps out quotations and mislabelled text.

    Rows with a null `lang` or no letters are ignored. Duplicate rows are counted each time.
    """
    texts = select_and_cast(labelled_df, lang="string", text="string").dropna()
    partial_counts = texts.mapInArrow(_count_ngrams, "lang string, gram long, n long")
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = totals.orderBy(desc("total"), "lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise UnusableInputError(f"lang has more than {MAX_LANGUAGES} different values")
    totals_df = broadcast(
        create_small_df(labelled_df.sparkSession, totals, "lang string, total long")
    )
    share = col("n") / col("total")
    selected_ngrams = (
        counts.join(totals_df, "lang")
        .filter(share >= min_share)
        .withColumn("top_share", F.max(share).over(Window.partitionBy("gram")))
        .filter(share >= min_ratio * col("top_share"))
        .select("lang", "gram")
    )
    filters_df = apply_per_group(
        selected_ngrams,
        "lang",
        partial(_build_bloom_filter, slots),
        "lang string, bits binary",
    )
    return _build_bit_sliced_model(
        tuple(row.lang for row in totals), dict(filters_df.collect()), slots
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the estimated fraction of the text's n-grams in that language.

    Reads only `text`, without truncation. Other columns pass through, except that these two are
    overwritten. Null texts and texts without letters get `und` and 0, as do all texts if the model
    is empty. Ties go to the language with more training data. No rows are dropped or deduplicated.
    """
    slices = docs.sparkSession.sparkContext.broadcast(model.slices)
    predict = partial(
        _predict_language, model.languages, slices, model.false_positive_rates
    )
    return with_text_columns(docs, predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: tuple[str, ...] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Return, unchanged, rows scoring at least `min_score` in a `wanted` language (default: any)."""
    passthrough = ColumnPassthrough(docs, text="string")
    is_wanted_language = col("lang_pred").isin(
        *(model.languages if wanted is None else wanted)
    )
    scored_df = with_language(passthrough.rows, model)
    return passthrough.restore(
        scored_df.filter(is_wanted_language & (col("score") >= min_score))
    )


def _extract_letter_ngrams(
    vocabulary: bytes,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of hashed lower-case letter n-grams, with the vocabulary index of each."""
    start = term_offset = 0
    while start < len(vocabulary):
        end = vocabulary.find(b" ", start + _VOCABULARY_BATCH_BYTES) + 1 or len(
            vocabulary
        )
        batch_text = " " + vocabulary[start:end].decode(errors="replace").lower()
        ngrams, term_ids = _hash_ngrams(
            np.frombuffer(batch_text.encode("utf-32-le"), "<u4")
        )
        yield ngrams, term_ids + term_offset
        start, term_offset = end, term_offset + vocabulary.count(b" ", start, end)


def _hash_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    term_ids = (code_points == _WORD_BOUNDARY).cumsum(dtype=np.int32) - 1
    is_letter = np.bincount(code_points) > 0
    is_letter[is_letter] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(is_letter)
    ]
    letter_mask = is_letter[code_points]
    code_points = np.where(letter_mask, code_points, _WORD_BOUNDARY)
    letters_before = np.append(0, letter_mask.cumsum())
    ngrams, ngram_term_ids = [], []
    for length in _NGRAM_LENGTHS:
        hashes = hash_ngrams(code_points, length)
        # Only the first and last character of a longer n-gram may be a word boundary.
        margin = int(length > 2)
        before_end = letters_before[length - margin :]
        before_start = letters_before[margin:]
        inner_letter_counts = before_end[: len(hashes)] - before_start[: len(hashes)]
        valid_starts = np.flatnonzero(inner_letter_counts == length - 2 * margin)
        ngrams.append(hashes[valid_starts])
        ngram_term_ids.append(term_ids[valid_starts])
    return np.concatenate(ngrams), np.concatenate(ngram_term_ids)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, extracting them only once per distinct word in a chunk."""
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in iter_chunk_slices(texts):
                yield from _sum_ngram_counts(
                    lang, Words(texts[chunk], PUNCTUATION_SPLIT_TABLE)
                ).to_batches()


def _sum_ngram_counts(lang: pa.StringScalar, words: Words) -> pa.Table:
    token_ids, vocabulary = words.encode()
    term_counts = np.bincount(token_ids)
    schema = pa.schema({"gram": pa.int64(), "n": pa.int64()})
    batches = (
        pa.record_batch([ngrams.view(np.int64), term_counts[term_ids]], schema=schema)
        for ngrams, term_ids in _extract_letter_ngrams(vocabulary)
    )
    by_ngram = pa.Table.from_batches(batches, schema).group_by(
        "gram", use_threads=False
    )
    ngram_counts = by_ngram.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
    return ngram_counts.add_column(0, "lang", pa.repeat(lang, len(ngram_counts)))


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    for _ in range(_NUM_BLOOM_HASHES):
        hashes = mix_bits(hashes)
        yield ((hashes >> 32) * np.uint64(n_slots) >> 32).view(np.int64)


def _build_bloom_filter(n_slots: int, language: pa.Table) -> dict:
    bits = np.zeros(n_slots, bool)
    for slots in _hash_to_slots(language["gram"].to_numpy().view(np.uint64), n_slots):
        bits[slots] = True
    return {"lang": language["lang"][:1], "bits": [np.packbits(bits).tobytes()]}


def _build_bit_sliced_model(
    languages: tuple[str, ...], filters: dict[str, bytes], n_slots: int
) -> LanguageModel:
    slices = np.zeros((n_slots, (len(languages) + 7) // 8), np.uint8)
    fill_ratios = []
    for lang_index, language in enumerate(languages):
        packed = np.frombuffer(filters.get(language, b"\0"), np.uint8)
        bits = np.unpackbits(packed, count=n_slots)
        slices[:, lang_index // 8] |= bits << lang_index % 8
        fill_ratios.append(bits.mean())
    return LanguageModel(languages, slices, np.array(fill_ratios) ** _NUM_BLOOM_HASHES)


def _predict_language(
    languages: tuple[str, ...],
    slices: Broadcast,
    false_positive_rates: np.ndarray,
    texts: pa.Array,
) -> dict:
    """Predict each text's language from its Bloom filter hit rate, corrected for false positives.

    If t of n n-grams are in a filter with false positive rate p, t + p(n - t) hits are expected.
    """
    words = Words(texts, PUNCTUATION_SPLIT_TABLE)
    token_ids, vocabulary = words.encode()
    filters = slices.value
    masks = [filters[:0]]
    term_ids = [np.empty(0, np.int32)]
    for ngrams, batch_term_ids in _extract_letter_ngrams(vocabulary):
        slot_masks = (
            filters.take(slots, axis=0)
            for slots in _hash_to_slots(ngrams, len(filters))
        )
        masks.append(reduce(np.bitwise_and, slot_masks))
        term_ids.append(batch_term_ids)
    masks = np.concatenate(masks)
    term_ids = np.concatenate(term_ids)
    n_terms = token_ids.max(initial=0) + 1

    def count_per_text(ngram_term_ids: np.ndarray) -> np.ndarray:
        return segment_sums(
            np.bincount(ngram_term_ids, minlength=n_terms)[token_ids], words.bounds
        )

    ngram_counts = count_per_text(term_ids)
    best_scores = np.full(len(texts), -np.inf)
    best_indices = np.full(len(texts), len(languages))
    for lang_index, fp_rate in enumerate(false_positive_rates):
        hits = count_per_text(
            term_ids[masks[:, lang_index // 8] & 1 << lang_index % 8 > 0]
        )
        scores = (hits / ngram_counts.clip(min=1) - fp_rate) / max(1 - fp_rate, 1e-9)
        is_better = (scores.clip(0, 1) > best_scores) & (ngram_counts > 0)
        best_scores[is_better], best_indices[is_better] = (
            scores.clip(0, 1)[is_better],
            lang_index,
        )
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_indices),
        "score": best_scores.clip(min=0),
    }
