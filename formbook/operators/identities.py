"""Identity resolution for results that have a player name but no player id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    sort_array,
    when,
)

from formbook.domain import CIRCUIT_KEY, PLAYER_KEY
from formbook.operators.skew import prepare_lookup_table

_NAME_JOIN_KEY = [*CIRCUIT_KEY, "name_words"]


def name_words(name: Column) -> Column:
    """Lower-case a name and sort its words, so matching ignores case, commas and word order.

    Accents and other punctuation are preserved. Returns null if the name has no words.
    """
    words = regexp_extract_all(lower(name), lit(r"(?U)[^\s,]+"), 0)
    return nullif(array_join(sort_array(words), " "), lit(""))


def link_by_name(results: DataFrame) -> DataFrame:
    """Match results that lack a player id to players in the same circuit by normalized name.

    Adds `link_status` (no_name, unknown, linked or ambiguous), `n_candidates`, and
    `linked_player_id`, which is set only if there is exactly one candidate.
    """
    normalized_name = name_words(col("player_name")).alias("name_words")
    n_candidates = col("n_candidates")
    known_names = results.select(*PLAYER_KEY, "player_name").dropna().distinct()
    candidates = known_names.groupBy(*CIRCUIT_KEY, normalized_name).agg(
        count_distinct("player_id").alias("n_candidates"),
        F.min("player_id").alias("candidate"),
    )
    status = (
        when(isnull("name_words"), "no_name")
        .when(isnull("candidate"), "unknown")
        .when(n_candidates == 1, "linked")
        .otherwise("ambiguous")
    )
    unidentified = results.filter(isnull("player_id")).select("*", normalized_name)
    return unidentified.join(
        prepare_lookup_table(candidates), _NAME_JOIN_KEY, "left"
    ).select(
        *results.columns,
        status.alias("link_status"),
        coalesce(n_candidates, lit(0)).alias("n_candidates"),
        when(n_candidates == 1, col("candidate")).alias("linked_player_id"),
    )


def with_linked_ids(results: DataFrame, links: DataFrame) -> DataFrame:
    """Return all results with missing ids filled from `link_by_name`. Existing ids never change."""
    filled = links.withColumn("player_id", col("linked_player_id")).select(
        *results.columns
    )
    return results.filter(isnotnull("player_id")).unionByName(filled)
