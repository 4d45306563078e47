"""Streaming jobs for the referees' feed, which has late, duplicate and out-of-order messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formbook.domain import CIRCUIT_KEY, LATEST_SEASON, RESULT_KEY, FormSettings
from formbook.operators.revisions import daily_activity, latest_messages
from formbook.operators.skew import prepare_lookup_table
from formbook.operators.standings import compute_running_standings
from formbook.session import materialize
from formbook.sources.schemas import LIVE_STANDINGS, RESULT_FEED
from formbook.sources.tables import OutputFolder
from formbook.sources.upsert_table import UpsertTable
from formbook.streaming.runner import (
    StreamSettings,
    applying,
    maintain,
    run,
    watch_table,
)


def follow_standings(
    spark: SparkSession,
    feed_inbox: str,
    output_folder: str,
    form: FormSettings = FormSettings(season=LATEST_SEASON + 1),
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain `live_standings` for the current season, applying revisions and withdrawals.

    The state store holds the latest message per result. One changed result can affect every rank
    in its circuit, so each micro-batch replaces the standings of all affected circuits.
    """
    output = OutputFolder(output_folder)
    feed_df = watch_table(spark, feed_inbox, RESULT_FEED, stream)
    messages_df = latest_messages(feed_df.filter(col("season_year") == form.season))
    results_table = UpsertTable(spark, output.path("live_results"), RESULT_KEY)
    standings_table = UpsertTable(spark, output.path("live_standings"), CIRCUIT_KEY)
    standings_table.create(LIVE_STANDINGS)

    def upsert_batch(batch_df: DataFrame) -> None:
        changes_df = materialize(batch_df)
        results_table.upsert(changes_df)
        circuits_df = prepare_lookup_table(changes_df.select(*CIRCUIT_KEY).distinct())
        active_df = (
            results_table.read()
            .filter(~col("is_withdrawn"))
            .join(circuits_df, CIRCUIT_KEY, "left_semi")
        )
        standings_table.upsert(
            compute_running_standings(active_df, form.tier_weights), retract=circuits_df
        )

    run(spark, stream, applying(messages_df, upsert_batch, output, "live_standings"))
    return standings_table.read()


def follow_feed_activity(
    spark: SparkSession,
    feed_inbox: str,
    output_folder: str,
    stream: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the feed's `daily_activity`, updating past days when late messages arrive."""
    activity_df = daily_activity(watch_table(spark, feed_inbox, RESULT_FEED, stream))
    return maintain(
        activity_df,
        [*CIRCUIT_KEY, "issue_day"],
        output_folder,
        "daily_activity",
        stream,
    )
