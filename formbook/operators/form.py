"""Player form metrics and reports on each circuit's top cohort.

Momentum is the sum of career points with exponential decay by season. Volatility is the sample
standard deviation of points per result. Pressure is the sum of the latest season's points,
weighted by tournament tier.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    desc,
    desc_nulls_last,
    inline,
    lit,
    min_by,
    stddev_samp,
    struct,
    when,
)

from formbook.domain import CIRCUIT_KEY, PLAYER_KEY, FormSettings, filter_valid_results
from formbook.functions.aggregates import first_non_null
from formbook.functions.scoring import round_score, tier_weight
from formbook.operators.ranking import Rank, top_n_per_group, with_ranks

FORM_FEATURES = ["momentum_score", "volatility_index", "pressure_score", "total_pts"]

# Maps each leaderboard to (feature column, whether higher is better).
LEADERBOARD_METRICS = {
    "momentum": ("momentum_score", True),
    "pressure": ("pressure_score", True),
    "total": ("total_pts", True),
    "consistency": ("volatility_index", False),
}


def form_aggregates(settings: FormSettings = FormSettings()) -> list[Column]:
    """Build aggregates over a player's valid results for unrounded form metrics and `is_active`."""
    points = col("points_earned")
    age = settings.season - col("season_year")
    weighted_points = points * tier_weight(
        col("tournament_name"), settings.tier_weights
    )
    return [
        count("*").alias("n_results"),
        F.sum(points * F.pow(lit(settings.decay), age)).alias("momentum_score"),
        stddev_samp(points).alias("volatility_index"),
        F.sum(when(age == 0, weighted_points).otherwise(0.0)).alias("pressure_score"),
        F.max(when(age == 0, col("total_seasonal_points"))).alias("total_pts"),
        bool_or(age == 0).alias("is_active"),
    ]


def career_form(
    results: DataFrame, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Compute `form_aggregates` for each player. Also supports streaming DataFrames."""
    return (
        filter_valid_results(results)
        .groupBy(*PLAYER_KEY)
        .agg(*form_aggregates(settings))
    )


def active_form(
    results: DataFrame, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Return form metrics for players active in the latest season, with momentum rounded."""
    return (
        career_form(results, settings)
        .filter("is_active")
        .drop("is_active")
        .withColumn("momentum_score", round_score(col("momentum_score")))
    )


def ranked_form(
    results: DataFrame, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Return `active_form` with each player's momentum rank across all circuits."""
    return with_ranks(
        active_form(results, settings), momentum_rank=Rank("momentum_score")
    )


def top_cohort(
    results: DataFrame, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Return each circuit's top players by latest season total, breaking ties by lowest id."""
    active_players = (
        filter_valid_results(results)
        .filter(col("season_year") == settings.season)
        .groupBy(*PLAYER_KEY)
        .agg(
            first_non_null("player_name", "result_id").alias("player_name"),
            min_by("state_institution", "result_id").alias("institution"),
            F.max("total_seasonal_points").alias("total_pts"),
        )
    )
    return _select_top_players(active_players, settings)


def feature_matrix(
    results: DataFrame,
    settings: FormSettings = FormSettings(),
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return name, institution and form for each circuit's top cohort, from `profiles` if given."""
    if profiles is None:
        form = career_form(results, settings).drop("total_pts")
        cohort = top_cohort(results, settings).join(form, PLAYER_KEY)
    else:
        active_players = profiles.filter("is_active").withColumn(
            "player_name", col("listed_name")
        )
        cohort = _select_top_players(active_players, settings)
    rounded = {
        name: round_score(col(name)) for name in ("momentum_score", "volatility_index")
    }
    return cohort.withColumns(rounded).select(
        *PLAYER_KEY, "player_name", "institution", *FORM_FEATURES
    )


def cohort_history(
    results: DataFrame, settings: FormSettings = FormSettings()
) -> DataFrame:
    """Return every result of top cohort members, with values unchanged and `cohort_place` added."""
    members = top_cohort(results, settings).select(*PLAYER_KEY, "cohort_place")
    return results.join(members, PLAYER_KEY).select(
        "result_id",
        *PLAYER_KEY,
        "cohort_place",
        "season_year",
        "tournament_name",
        "points_earned"
    )


def leaderboards(features: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each circuit's leaders on all `LEADERBOARD_METRICS` in one pass over a feature matrix."""
    metric_structs = [
        struct(
            lit(leaderboard).alias("board"),
            col(feature).alias("score"),
            (-col(feature) if higher_is_better else col(feature)).alias("sort_key"),
        )
        for leaderboard, (feature, higher_is_better) in LEADERBOARD_METRICS.items()
    ]
    candidates = features.select("*", inline(array(*metric_structs))).dropna(
        subset="score"
    )
    ranked = top_n_per_group(
        candidates, [*CIRCUIT_KEY, "board"], ["sort_key", "player_id"], top_n
    )
    return ranked.select(
        "circuit_id", "board", "place", "player_id", "player_name", "score"
    )


def institution_share(features: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each circuit's top institutions by number of cohort members.

    `share_pct` is relative to the returned institutions only.
    """
    counts = (
        features.dropna(subset="institution")
        .groupBy(*CIRCUIT_KEY, "institution")
        .agg(count("*").alias("n_players"))
    )
    top_n_total = F.sum("n_players").over(Window.partitionBy(*CIRCUIT_KEY))
    return top_n_per_group(
        counts, CIRCUIT_KEY, [desc("n_players"), "institution"], top_n
    ).select(
        "circuit_id",
        "institution",
        "place",
        "n_players",
        (100 * col("n_players") / top_n_total).alias("share_pct"),
    )


def _select_top_players(players: DataFrame, settings: FormSettings) -> DataFrame:
    order_by = [desc_nulls_last("total_pts"), "player_id"]
    return top_n_per_group(
        players, CIRCUIT_KEY, order_by, settings.cohort_size, "cohort_place"
    )
