"""Reports that run each corpus operator on a data directory with its standard settings.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic),
`benchmark` (item_id, text), `pages` (page_id, url) and `embeddings` (vec_id, embedding) as
`<name>.parquet`. Reports output digests instead of texts, so that two runs are cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from formbook.llm import language, simhash, toxicity
from formbook.llm.decontamination import measure_contamination
from formbook.llm.frames import WHITESPACE_PATTERN
from formbook.llm.mixing import MixSettings, plan_mix
from formbook.llm.neighbours import is_finite, find_nearest_neighbours
from formbook.llm.phrase_index import PhraseIndex
from formbook.llm.repeated_phrases import remove_repeated_phrases
from formbook.llm.suffix_dedup import remove_repeated_bytes
from formbook.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from formbook.queries import folder
from formbook.session import create_small_df
from formbook.sources import files

# Each rule is (action, host, path).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]
MIX_SETTINGS = MixSettings(weights=(3, 1, 2), budget=1.5, max_epochs=2)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    files.require_exists(spark, folder.path(data_dir, table), "input table")
    return spark.read.parquet(folder.path(data_dir, table))


def repeated_phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed per document as part of 13-grams found in an earlier document."""
    deduplicated = remove_repeated_phrases(
        load(spark, data_dir, "documents").select("doc_id", "text"), 13
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), f"{WHITESPACE_PATTERN}+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each crawled page."""
    rules = create_small_df(spark, URL_RULES, "action string, host string, path string")
    return apply_url_rules(
        load(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (distance <= 3)."""
    groups = simhash.group_near_duplicates(load(spark, data_dir, "documents"), 3, 3)
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix sized at 150% of the corpus."""
    return plan_mix(load(spark, data_dir, "documents"), MIX_SETTINGS).usage


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity, from 0 to 2, with a model fitted on the labels."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_on_flags(docs, load(spark, data_dir, "labels"))
    return toxicity.with_toxicity(docs, model).drop("text")


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed per document as part of duplicate 200-byte substrings."""
    deduplicated = remove_repeated_bytes(
        load(spark, data_dir, "documents").select("doc_id", "text"), 200
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark items."""
    index = PhraseIndex.build(load(spark, data_dir, "documents"))
    return measure_contamination(index, load(spark, data_dir, "benchmark"), 10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product neighbours of every 50th embedding, quantized to 1/256."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * 256))
    finite_embeddings = load(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    vectors = finite_embeddings.select("vec_id", quantized.alias("embedding"))
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are held out of training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = load(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    model = language.fit_language_model(docs.filter(~col("held_out")))
    return language.with_language(docs.drop("lang"), model).drop("text")
