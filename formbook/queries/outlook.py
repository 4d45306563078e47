"""Queries for forecasts, training data, forecast evaluation and the full scouting pipeline."""

from pyspark.sql import DataFrame, SparkSession

from formbook.operators import panel, scouts
from formbook.plans import features, forecasts, runs
from formbook.queries.folder import ESTIMATES, RESULTS, load, path
from formbook.session import new_scratch_path
from formbook.sources.tables import OutputFolder


def season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's total points and institution by season and name variant."""
    return panel.season_listings(load(spark, data_dir, RESULTS))


def supervised_lag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season total with three lag features, their trend and career volatility."""
    output_folder = new_scratch_path(spark, "lags")
    return features.build_lag_table(spark, path(data_dir, RESULTS), output_folder)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build player-season features from prior seasons only, to avoid leakage in backtests."""
    return panel.point_in_time_features(load(spark, data_dir, RESULTS))


def next_season_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature rows used to forecast the next season."""
    return panel.scoring_rows(load(spark, data_dir, RESULTS))


def ensemble_scouting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual points and ranks with predictions from the ten-model ensemble."""
    return forecasts.build_scouting_report(
        spark, *_prepare_lag_table_and_output(spark, data_dir)
    )


def ensemble_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous, current and ensemble-predicted rank of each established player."""
    return forecasts.build_ensemble_rank_history(
        spark, *_prepare_lag_table_and_output(spark, data_dir)
    )


def scouting_heatmap_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank change and volatility for each circuit's predicted top 20 players."""
    return forecasts.build_heatmap_data(
        spark, *_prepare_lag_table_and_output(spark, data_dir)
    )


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-player feature contributions and overall feature importance."""
    return forecasts.explain_forecast(
        spark, *_prepare_lag_table_and_output(spark, data_dir)
    )


def forecast_with_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's forecast with and without the institution feature."""
    return forecasts.compare_institution_model(
        spark, *_prepare_lag_table_and_output(spark, data_dir)
    )


def next_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then predict established players' points for the next two seasons."""
    results_path = path(data_dir, RESULTS)
    output = OutputFolder(new_scratch_path(spark, "outlook"))
    forecasts.train_forecast_model(spark, results_path, output.root)
    model_path = output.path("forecast_model")
    return forecasts.forecast_next_seasons(spark, results_path, model_path, output.root)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare out-of-sample error with two naive baselines for each of the last three seasons."""
    output_folder = new_scratch_path(spark, "backtest")
    return forecasts.backtest_forecast(spark, path(data_dir, RESULTS), output_folder)


def consensus_forecast_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mean scout estimate and latest actual total."""
    input_paths = (path(data_dir, RESULTS), path(data_dir, ESTIMATES))
    return forecasts.build_consensus(
        spark, *input_paths, new_scratch_path(spark, "consensus")
    )


def consensus_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ranks, rank changes and trend arrows from the scouts' consensus forecast."""
    input_paths = (path(data_dir, RESULTS), path(data_dir, ESTIMATES))
    return forecasts.build_consensus_movement(
        spark, *input_paths, new_scratch_path(spark, "movement")
    )


def forecast_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the previous, current and consensus rank of each player with a forecast."""
    input_paths = (path(data_dir, RESULTS), path(data_dir, ESTIMATES))
    return forecasts.build_rank_history(
        spark, *input_paths, new_scratch_path(spark, "ranks")
    )


def scout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each scout and completed season."""
    return scouts.compute_scout_accuracy(
        load(spark, data_dir, RESULTS), load(spark, data_dir, ESTIMATES)
    )


def full_scouting_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each top player: form, rating, longevity, archetype and forecast."""
    output_folder = new_scratch_path(spark, "scouting")
    return runs.run_scouting(spark, path(data_dir, RESULTS), output_folder)


def _prepare_lag_table_and_output(
    spark: SparkSession, data_dir: str
) -> tuple[str, str]:
    output = OutputFolder(new_scratch_path(spark, "forecast"))
    output.parquet("lag_table", panel.lag_table(load(spark, data_dir, RESULTS)))
    return output.path("lag_table"), output.root
