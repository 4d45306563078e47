"""Validate and parse long-format CSV exports from other offices, with one result per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    when,
)

from formbook.functions import text
from formbook.functions.delimited import has_unclosed_quote, split_cells
from formbook.sources.schemas import RESULT_FIELDS

LOADED = "loaded"
SKIPPED = "skipped"
QUARANTINED = "quarantined"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each line into `fields` and assign an `outcome`, with a `reason` if not loaded.

    Empty lines and headers are skipped; malformed lines are quarantined.
    """
    line, fields = col("line_text"), col("fields")
    reason = (
        when(coalesce(line, lit("")) == "", "empty")
        .when(get(fields, 0) == RESULT_FIELDS[0], "header")
        .when(has_unclosed_quote(line), "unclosed_quote")
        .when(array_size(fields) < len(RESULT_FIELDS), "too_few_fields")
        .when(array_size(fields) > len(RESULT_FIELDS), "too_many_fields")
    )
    outcome = (
        when(col("reason").isNull(), LOADED)
        .when(col("reason").isin("empty", "header"), SKIPPED)
        .otherwise(QUARANTINED)
    )
    # The explode blocks predicate pushdown on `outcome`, which would duplicate the parsing work.
    return (
        lines.withColumn("fields", split_cells(line))
        .withColumn("reason", explode(array(reason)))
        .withColumn("outcome", outcome)
    )


def parse_results(classified_lines: DataFrame) -> DataFrame:
    """Parse loaded lines into cleaned, typed results. Non-numeric `points_earned` defaults to 0."""
    cleaned_cols = (
        text.clean_text(get("fields", position)).alias(name)
        for position, name in enumerate(RESULT_FIELDS)
    )
    return (
        classified_lines.filter(col("outcome") == LOADED)
        .select("line_id", "circuit_id", *cleaned_cols)
        .withColumns(
            {
                "season_year": text.to_integer(col("season_year")),
                "player_id": text.normalize_id(col("player_id")),
                "total_seasonal_points": text.parse_formatted_number(
                    col("total_seasonal_points")
                ),
                "final_rank_position": text.to_integer(col("final_rank_position")),
                "points_earned": coalesce(
                    text.to_number(col("points_earned")), lit(0.0)
                ),
            }
        )
    )


def get_quarantined_lines(classified_lines: DataFrame) -> DataFrame:
    """Return quarantined lines with their raw text so they can be fixed and resubmitted."""
    malformed = classified_lines.filter(col("outcome") == QUARANTINED)
    return malformed.select("line_id", "circuit_id", "reason", "line_text")
