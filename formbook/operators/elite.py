"""Elite player retention per circuit, dropout risk and early warning signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    try_divide,
    when,
)

from formbook.domain import (
    CIRCUIT_KEY,
    CIRCUIT_SEASON_KEY,
    ELITE_RANK,
    EVENT_KEY,
    LATEST_SEASON,
    PLAYER_KEY,
    PLAYER_SEASON_KEY,
    RESULT_KEY,
    filter_valid_results,
)
from formbook.functions.aggregates import first_non_null
from formbook.operators.cox import CoxModel, with_exit_probability
from formbook.operators.ranking import Rank, with_ranks, with_preceding_sum
from formbook.operators.standings import value_at_season_offset, compute_season_totals
from formbook.operators.survival import spans, with_survival
from formbook.session import materialize

ENTRY_SIGNALS = ["entry_total", "entry_results", "entry_senior_points"]

# A total below this fraction of the previous season's total counts as a sharp drop.
SHARP_DROP_THRESHOLD = 0.75


def elite_spans(
    results: DataFrame, latest_season: int = LATEST_SEASON, elite_rank: int = ELITE_RANK
) -> DataFrame:
    """Return each player's first-to-last elite season span, with survival across all circuits."""
    return with_survival(
        spans(
            _rank_seasons(results, latest_season).filter(col("rank") <= elite_rank),
            latest_season,
            count("*").alias("n_elite_seasons"),
            F.min("rank").alias("best_rank"),
        )
    )


def elite_entrants(
    results: DataFrame, latest_season: int = LATEST_SEASON, elite_rank: int = ELITE_RANK
) -> DataFrame:
    """Return elite spans with the `institution` and `ENTRY_SIGNALS` of their first season.

    Points are expressed in hundreds.
    """
    senior_points = when(
        col("tournament_name").contains("Senior"), col("points_earned")
    )
    seasons = _rank_seasons(
        results,
        latest_season,
        (F.max("total_seasonal_points") / 100).alias("entry_total"),
        count("*").cast("double").alias("entry_results"),
        (F.sum(senior_points.otherwise(0.0)) / 100).alias("entry_senior_points"),
        first_non_null("state_institution", "result_id").alias("institution"),
    )
    return spans(
        seasons.filter(col("rank") <= elite_rank),
        latest_season,
        *(
            min_by(name, "season_year").alias(name)
            for name in (*ENTRY_SIGNALS, "institution")
        ),
    )


def dropout_risk(entrants: DataFrame, model: CoxModel) -> DataFrame:
    """Predict the probability that each current elite player is in their last elite season."""
    return (
        with_exit_probability(entrants, model)
        .filter(col("observed") == 0)
        .select(
            *PLAYER_KEY,
            "duration",
            "risk_score",
            col("exit_chance").alias("dropout_prob"),
        )
    )


def with_dropout_outcome(
    predictions: DataFrame,
    results: DataFrame,
    latest_season: int = LATEST_SEASON,
    elite_rank: int = ELITE_RANK,
) -> DataFrame:
    """Add `dropped_out`: 1 if the player had no elite season after the row's `cutoff_season`."""
    elite = _rank_seasons(results, latest_season).filter(col("rank") <= elite_rank)
    dropped_out = (
        (col("end_year") <= col("cutoff_season")).cast("int").alias("dropped_out")
    )
    return predictions.join(
        spans(elite, latest_season).select(*PLAYER_KEY, "end_year"), PLAYER_KEY
    ).select(*predictions.columns, dropped_out)


def evaluate_dropout_risk(outcomes: DataFrame) -> DataFrame:
    """Evaluate `dropout_prob` against `dropped_out` for each cutoff season.

    `concordance` is the probability that a dropout had a higher predicted risk than a retained
    player, with ties counting half. It uses a cumulative sum over distinct risk values to avoid
    pairwise comparisons.
    """
    prob = col("dropout_prob")
    n_dropouts = col("n_left")
    n_retained = col("n_stayed")
    counts_by_risk = outcomes.groupBy("cutoff_season", "dropout_prob").agg(
        F.sum("dropped_out").alias("n_left"),
        F.sum(1 - col("dropped_out")).alias("n_stayed"),
    )
    cumulative = with_preceding_sum(
        counts_by_risk, "n_safer", n_retained, ["dropout_prob"], ["cutoff_season"]
    )
    n_scored = F.sum(n_dropouts + n_retained)
    concordant = F.sum(n_dropouts * (col("n_safer") + n_retained / 2))
    return cumulative.groupBy("cutoff_season").agg(
        n_scored.alias("n_scored"),
        F.sum(n_dropouts).alias("n_dropouts"),
        (F.sum((n_dropouts + n_retained) * prob) / n_scored).alias("mean_predicted"),
        (F.sum(n_dropouts * (1 - prob) ** 2 + n_retained * prob**2) / n_scored).alias(
            "brier_score"
        ),
        try_divide(
            concordant, F.sum(n_dropouts).cast("double") * F.sum(n_retained)
        ).alias("concordance"),
    )


def warning_signals(
    results: DataFrame, latest_season: int = LATEST_SEASON, elite_rank: int = ELITE_RANK
) -> DataFrame:
    """Compute elite dropout rates by season and year-over-year trend in total points."""
    total = col("season_total")
    previous_total = col("previous_total")
    warning = (
        when(previous_total.isNull(), "no_previous")
        .when(total >= previous_total, "held_or_rose")
        .when(total < SHARP_DROP_THRESHOLD * previous_total, "sharp_drop")
        .otherwise("mild_drop")
    )
    return (
        _label_elite_seasons(results, latest_season, elite_rank)
        .groupBy("season_year", warning.alias("warning"))
        .agg(count("*").alias("n_cases"), count_if("drops_out").alias("n_dropouts"))
        .withColumn("dropout_rate", col("n_dropouts") / col("n_cases"))
    )


def tournament_signals(
    results: DataFrame, latest_season: int = LATEST_SEASON, elite_rank: int = ELITE_RANK
) -> DataFrame:
    """Compute elite dropout rates per tournament, with and without a sharp drop in points there.

    An elite season counts once for each of its tournaments in which the player scored the previous
    year. An absence counts as 0 points, and therefore as a sharp drop.
    """
    best_scores = materialize(
        filter_valid_results(results)
        .groupBy(*RESULT_KEY)
        .agg(F.max("points_earned").alias("points"))
    )
    previous_scores = best_scores.filter(col("points") > 0).withColumn(
        "season_year", col("season_year") + 1
    )
    is_sharp_drop = coalesce("points", lit(0.0)) < SHARP_DROP_THRESHOLD * col("before")
    drops_out = col("drops_out")
    return (
        _label_elite_seasons(results, latest_season, elite_rank)
        .join(previous_scores.withColumnRenamed("points", "before"), PLAYER_SEASON_KEY)
        .join(best_scores.select(*EVENT_KEY).distinct(), EVENT_KEY, "left_semi")
        .join(best_scores, RESULT_KEY, "left")
        .groupBy(*CIRCUIT_KEY, "tournament_name")
        .agg(
            count("*").alias("n_cases"),
            count_if(is_sharp_drop).alias("n_warned"),
            count_if(drops_out).alias("n_dropouts"),
            count_if(is_sharp_drop & drops_out).alias("n_warned_dropouts"),
            avg(when(is_sharp_drop, drops_out.cast("int"))).alias("warned_rate"),
            avg(when(~is_sharp_drop, drops_out.cast("int"))).alias("unwarned_rate"),
        )
    )


def _label_elite_seasons(
    results: DataFrame, latest_season: int, elite_rank: int
) -> DataFrame:
    """Return elite seasons before `latest_season`, with `previous_total` and `drops_out` added."""
    drops_out = coalesce(value_at_season_offset("rank", 1) > elite_rank, lit(True))
    return (
        _rank_seasons(results, latest_season)
        .withColumns(
            {
                "previous_total": value_at_season_offset("season_total", -1),
                "drops_out": drops_out,
            }
        )
        .filter((col("rank") <= elite_rank) & (col("season_year") < latest_season))
    )


def _rank_seasons(
    results: DataFrame, latest_season: int, *extra_aggs: Column
) -> DataFrame:
    totals = compute_season_totals(
        results.filter(col("season_year") <= latest_season), *extra_aggs
    )
    return with_ranks(totals, rank=Rank("season_total", CIRCUIT_SEASON_KEY, "int"))
