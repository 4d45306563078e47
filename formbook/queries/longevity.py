"""Survival analysis queries for career length and time in the top 50."""

from pyspark.sql import DataFrame, SparkSession

from formbook.domain import CIRCUIT_KEY
from formbook.operators import elite, survival
from formbook.operators.cox import fit_cox
from formbook.plans import careers
from formbook.queries.folder import RESULTS, load, path
from formbook.session import materialize, new_scratch_path


def career_longevity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each career span with its circuit's survival probability at that duration."""
    output_folder = new_scratch_path(spark, "longevity")
    return careers.build_longevity_report(spark, path(data_dir, RESULTS), output_folder)


def career_life_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve across all careers, with its 95% confidence band."""
    return survival.life_table(survival.career_spans(load(spark, data_dir, RESULTS)))


def circuit_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each circuit's survival curve, with its 95% confidence band."""
    return survival.life_table(
        survival.career_spans(load(spark, data_dir, RESULTS)), CIRCUIT_KEY
    )


def median_career_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each circuit's median career length and five-year survival probability."""
    curves = survival.kaplan_meier(
        survival.career_spans(load(spark, data_dir, RESULTS)), CIRCUIT_KEY
    )
    return survival.curve_summary(curves, CIRCUIT_KEY)


def survival_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each institution's survival curve and expected exits under the pooled hazard."""
    return survival.survival_by_institution(load(spark, data_dir, RESULTS))


def active_player_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active player's probability of reaching each of the next two seasons."""
    return survival.active_outlook(load(spark, data_dir, RESULTS))


def elite_career_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's span in their circuit's top 50."""
    return elite.elite_spans(load(spark, data_dir, RESULTS))


def elite_dropout_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how covariates measured at entry to the top 50 affect the dropout hazard."""
    output_folder = new_scratch_path(spark, "hazards")
    model_fit = careers.fit_dropout_hazards(
        spark, path(data_dir, RESULTS), output_folder
    )
    return model_fit.drop("converged", "steps")


def elite_dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each current top-50 player's dropout probability."""
    entrants = materialize(
        elite.elite_entrants(load(spark, data_dir, RESULTS)).drop("institution")
    )
    return elite.dropout_risk(entrants, fit_cox(entrants, elite.ENTRY_SIGNALS))


def dropout_warning_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a decline in points preceded dropout from the top 50."""
    return elite.warning_signals(load(spark, data_dir, RESULTS))


def tournament_drop_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare top-50 dropout rates with and without a sharp decline in points, per tournament."""
    return elite.tournament_signals(load(spark, data_dir, RESULTS))


def institution_dropout_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each institution's effect on its players' top-50 dropout hazard."""
    output_folder = new_scratch_path(spark, "hazards")
    model_fit = careers.fit_institution_hazards(
        spark, path(data_dir, RESULTS), output_folder
    )
    return model_fit.drop("converged", "steps")


def dropout_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predicted dropout risk against actual top-50 exits over three past seasons."""
    output_folder = new_scratch_path(spark, "risks")
    return careers.backtest_dropout_risk(spark, path(data_dir, RESULTS), output_folder)
