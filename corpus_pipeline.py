"""Build a training stream from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is written to shared scratch storage and read back, so losing an executor only requires recomputing
the current stage. Empty tables and extra columns pass through. Each stage inherits its handling of
nulls, ties and duplicate rows from the operator it calls.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from formbook.llm import language
from formbook.llm.decontamination import drop_contaminated
from formbook.llm.frames import DOCUMENT_COLUMN_TYPES, ColumnPassthrough
from formbook.llm.mixing import training_stream
from formbook.llm.queries import MIX_SETTINGS, load
from formbook.llm.repeated_phrases import remove_repeated_phrases
from formbook.llm.simhash import drop_near_duplicates
from formbook.session import new_scratch_path, start_session
from formbook.sources.tables import OutputFolder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in `lang`.

    If `lang` has no labels to compare against, keep every document that contains a letter.
    """
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return language.filter_by_language(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked when their SimHashes of 3-word shingles differ by at most 3 bits.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_phrases(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove word 13-grams seen in an earlier document, and drop documents that lose every word."""
    passthrough = ColumnPassthrough(docs, **DOCUMENT_COLUMN_TYPES)
    deduped = remove_repeated_phrases(passthrough.rows, window=13)
    all_words_removed = (col("n_removed") == col("n_words")) & (col("n_words") > 0)
    return _update_char_count(passthrough.restore(deduped.filter(~all_words_removed)))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share 10 consecutive words with a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk the documents into a weighted source mix, to be read in `slot`, `position` order."""
    return _update_char_count(training_stream(docs, MIX_SETTINGS))


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_phrases),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the persisted training stream."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Write a data folder's `training_stream`, in training order across the numbered files."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_folder")
    args = parser.parse_args()
    stream = run(start_session(), args.data_dir).orderBy("slot", "position")
    OutputFolder(args.output_folder).parquet("training_stream", stream)


if __name__ == "__main__":
    main()
