"""Detect and drop training documents that overlap a benchmark, using a corpus `PhraseIndex`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    lit,
)

from formbook.llm.frames import DOCUMENT_COLUMN_TYPES, ColumnPassthrough, doc_key
from formbook.llm.phrase_index import PhraseIndex
from formbook.operators.skew import prepare_lookup_table
from formbook.session import materialize


def measure_contamination(
    index: PhraseIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with benchmark n-grams of `window` words.

    Returns one row per indexed row, with `doc_id`, `n_words`, `n_hit` (words covered by a match),
    `item_ids` (sorted as strings) and `contaminated`. Reads only `item_id` and `text` from the
    benchmark, and `doc_id` and `text` from the documents.

    Null and empty texts have zero words, and long texts are not truncated. Duplicate documents get
    identical results, and ids may be null. Items with a null id count towards `n_hit` but are
    omitted from `item_ids`. An empty benchmark flags nothing, and an empty corpus returns no rows.
    """
    spans = index.search(benchmark, window, slop).select(
        "doc_key", "item_id", "start", "end"
    )
    preceding_spans = (
        Window.partitionBy("doc_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = col("end") - greatest("start", F.max("end").over(preceding_spans))
    hits = (
        spans.distinct()
        .withColumn("n_hit", greatest(n_new_words, lit(0)))
        .groupBy("doc_key")
        .agg(
            F.sum("n_hit").alias("n_hit"),
            array_sort(collect_set("item_id")).alias("item_ids"),
        )
    )
    return (
        index.documents()
        .join(materialize(hits), "doc_key", "left")
        .select(
            "doc_key.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            isnotnull("n_hit").alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that `measure_contamination` would flag, leaving other rows unchanged."""
    passthrough = ColumnPassthrough(docs, **DOCUMENT_COLUMN_TYPES)
    matches = PhraseIndex.build(docs).search(benchmark, window, slop)
    contaminated_keys = prepare_lookup_table(matches.select("doc_key").distinct())
    keyed_docs = passthrough.rows.withColumn("doc_key", doc_key())
    return passthrough.restore(
        keyed_docs.join(contaminated_keys, "doc_key", "left_anti")
    )
