"""Per-player tables updated incrementally from a stream of results.

The aggregations reuse the batch operators and keep one small state row per player. There is no
watermark, because results must be counted no matter how late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession

from formbook.domain import LATEST_SEASON, PLAYER_KEY, FormSettings
from formbook.operators.form import career_form
from formbook.operators.survival import career_spans
from formbook.sources.schemas import RESULTS
from formbook.streaming.runner import StreamSettings, maintain, watch_table


def follow_player_form(
    spark: SparkSession,
    results_inbox: str,
    output_folder: str,
    form: FormSettings = FormSettings(),
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain each player's momentum, volatility and pressure scores in `player_form`."""
    scores_df = career_form(watch_table(spark, results_inbox, RESULTS, stream), form)
    return maintain(
        scores_df.drop("is_active"), PLAYER_KEY, output_folder, "player_form", stream
    )


def follow_career_spans(
    spark: SparkSession,
    results_inbox: str,
    output_folder: str,
    season: int = LATEST_SEASON,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain `career_spans`, reopening an ended career when the player returns."""
    spans_df = career_spans(watch_table(spark, results_inbox, RESULTS, stream), season)
    return maintain(spans_df, PLAYER_KEY, output_folder, "career_spans", stream)
