"""Consensus forecasts and accuracy metrics for external scouts' season total estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count

from formbook.domain import LATEST_SEASON, PLAYER_KEY, PLAYER_SEASON_KEY
from formbook.functions.aggregates import first_non_null, root_mean_square
from formbook.functions.scoring import round_score
from formbook.operators.revisions import latest
from formbook.operators.standings import compute_season_totals


def get_latest_estimates(estimates: DataFrame) -> DataFrame:
    """Return each scout's latest valid estimate per player and season."""
    return latest(
        estimates.filter(
            col("player_id").isNotNull() & col("estimated_points").isNotNull()
        ),
        key=[*PLAYER_SEASON_KEY, "scout_code"],
        version=["issued_at", "estimate_id"],
        values=["estimated_points"],
    )


def compute_consensus_forecast(
    results: DataFrame,
    estimates: DataFrame,
    season: int = LATEST_SEASON,
    seasons_ahead: int = 2,
) -> DataFrame:
    """Average the scouts' estimates for a future season and join them to the totals for `season`."""
    consensus = (
        get_latest_estimates(
            estimates.filter(col("season_year") == season + seasons_ahead)
        )
        .groupBy(*PLAYER_KEY)
        .agg(
            round_score(avg("estimated_points")).alias("predicted_points"),
            count("*").alias("n_scouts"),
        )
    )
    player_name = first_non_null("player_name", "result_id").alias("player_name")
    actual_totals = (
        compute_season_totals(results.filter(col("season_year") == season), player_name)
        .filter(col("season_total").isNotNull())
        .select(
            *PLAYER_KEY,
            "player_name",
            col("season_total").alias("total_seasonal_points")
        )
    )
    return actual_totals.join(consensus, PLAYER_KEY)


def get_scouted_player_totals(
    results: DataFrame, estimates: DataFrame, season: int
) -> DataFrame:
    """Return the `season` totals of players with at least one estimate for any season."""
    totals = compute_season_totals(results.filter(col("season_year") == season))
    return totals.join(estimates.select(*PLAYER_KEY).distinct(), PLAYER_KEY)


def compute_scout_accuracy(
    results: DataFrame, estimates: DataFrame, latest_season: int = LATEST_SEASON
) -> DataFrame:
    """Compute error metrics per scout and finished season. A positive mean error is an overestimate."""
    is_finished = col("season_year") <= latest_season
    latest_estimates = get_latest_estimates(estimates.filter(is_finished))
    error = col("estimated_points") - col("season_total")
    # Broadcast the seasons with estimates (at most 100) to avoid aggregating the other seasons.
    seasons = estimates.filter(is_finished).select("season_year").distinct()
    actual_totals = compute_season_totals(
        results.join(broadcast(seasons), "season_year", "left_semi")
    )
    return (
        latest_estimates.join(actual_totals, PLAYER_SEASON_KEY, "left")
        .groupBy("scout_code", "season_year")
        .agg(
            count("*").alias("n_estimates"),
            count(error).alias("n_scored"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mae"),
            root_mean_square(error).alias("rmse"),
        )
    )
