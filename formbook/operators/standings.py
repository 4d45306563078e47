"""Season totals and derived metrics: standings, growth, trajectories and turnover.

Windows in this module are partitioned by player, so each covers at most 100 seasons.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    when,
)

from formbook.domain import (
    CIRCUIT_KEY,
    CIRCUIT_SEASON_KEY,
    FIRST_SEASON,
    LATEST_SEASON,
    PLAYER_KEY,
    PLAYER_SEASON_KEY,
    filter_valid_results,
)
from formbook.functions.aggregates import first_non_null
from formbook.functions.scoring import tier_weight
from formbook.operators.ranking import Rank, top_n_per_group, with_lagged, with_ranks


def player_season_window() -> WindowSpec:
    """Return a per-player window ordered by season, for tables with one row per player and season."""
    return Window.partitionBy(*PLAYER_KEY).orderBy("season_year")


def value_at_season_offset(column: str, offset: int) -> Column:
    """Return `column` exactly `offset` seasons later (earlier if negative), or null for a missed season."""
    return F.max(column).over(player_season_window().rangeBetween(offset, offset))


def compute_season_totals(results: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each player's maximum published total per season, along with any `extra_aggs`."""
    total = F.max("total_seasonal_points").alias("season_total")
    return (
        filter_valid_results(results)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(total, *extra_aggs)
    )


def compute_season_standings(results: DataFrame) -> DataFrame:
    """Rank season totals within each circuit and overall, and compare with the published rank."""
    totals = compute_season_totals(
        results, F.min("final_rank_position").alias("published_rank")
    )
    return with_ranks(
        totals.filter(col("season_total").isNotNull()),
        circuit_rank=Rank("season_total", CIRCUIT_SEASON_KEY),
        overall_rank=Rank("season_total", ["season_year"]),
    ).select(
        *PLAYER_SEASON_KEY,
        "season_total",
        "circuit_rank",
        "overall_rank",
        "published_rank",
        (col("published_rank") - col("circuit_rank")).alias("rank_gap"),
    )


def compute_running_standings(
    results: DataFrame, tier_weights: Mapping[str, float]
) -> DataFrame:
    """Compute standings for a season in progress from results to date, before totals are published."""
    weighted_points = col("points_earned") * tier_weight(
        col("tournament_name"), tier_weights
    )
    totals = (
        filter_valid_results(results)
        .groupBy(*PLAYER_KEY)
        .agg(
            count("*").alias("n_events"),
            # Round so that equal sums tie despite floating-point error from the summation order.
            F.round(F.sum("points_earned"), 9).alias("points"),
            F.sum(weighted_points).alias("pressure_score"),
        )
    )
    return with_ranks(totals, live_rank=Rank("points", CIRCUIT_KEY))


def compute_trajectories(results: DataFrame) -> DataFrame:
    """Return season totals with the change from each player's previous season and a running maximum."""
    total = col("season_total")
    return (
        compute_season_totals(results)
        .fillna(0.0, ["season_total"])
        .withColumns(
            {
                "previous_season": lag("season_year").over(player_season_window()),
                "points_change": total - lag(total).over(player_season_window()),
                "best_so_far": F.max(total).over(player_season_window()),
            }
        )
    )


def compute_turnover(
    results: DataFrame, latest_season: int = LATEST_SEASON
) -> DataFrame:
    """Count retained, new, returning and leaving players. `n_leaving` is null from `latest_season` on."""
    season = col("season_year")
    player_seasons = filter_valid_results(results).select(*PLAYER_SEASON_KEY).distinct()
    season_gaps = player_seasons.select(
        *CIRCUIT_SEASON_KEY,
        (season - lag(season).over(player_season_window())).alias("since"),
        (lead(season).over(player_season_window()) - season).alias("until"),
    )
    n_leaving = count_if(~col("until").eqNullSafe(1))
    return season_gaps.groupBy(*CIRCUIT_SEASON_KEY).agg(
        count("*").alias("n_players"),
        count_if(col("since") == 1).alias("n_retained"),
        count_if(col("since").isNull()).alias("n_new"),
        count_if(col("since") > 1).alias("n_returning"),
        when(season < latest_season, n_leaving).alias("n_leaving"),
    )


def compute_endpoint_growth(
    results: DataFrame,
    first_season: int = FIRST_SEASON,
    last_season: int = LATEST_SEASON,
) -> DataFrame:
    """Rank players present in both seasons by the growth in their season total."""
    listings = (
        filter_valid_results(results)
        .filter(col("season_year").between(first_season, last_season))
        .withColumn("points", coalesce("total_seasonal_points", lit(0.0)))
    )
    return with_ranks(
        _compute_growth(
            listings, first_season, last_season, ["season_year", "result_id"]
        ),
        circuit_rank=Rank("growth", CIRCUIT_KEY),
        overall_rank=Rank("growth"),
    )


def compute_listed_growth(
    totals: DataFrame, first_season: int, last_season: int
) -> DataFrame:
    """Compute `growth` in the maximum `sheets.extract_listed_totals` total for players in both seasons."""
    return _compute_growth(totals, first_season, last_season, ["season_year"]).select(
        *PLAYER_KEY, "growth"
    )


def get_most_improved_history(
    totals: DataFrame,
    first_season: int = FIRST_SEASON,
    last_season: int = LATEST_SEASON,
) -> DataFrame:
    """Return all listings of each circuit's most improved player, with the change from the previous one.

    `totals` is the output of `sheets.extract_listed_totals`, and is read twice.
    """
    order_by = ["season_year", "sheet_id", "row_no"]
    growth = _compute_growth(totals, first_season, last_season, order_by)
    most_improved = top_n_per_group(
        growth, CIRCUIT_KEY, [desc("growth"), "player_id"], 1
    )
    listings = totals.drop("player_name").join(most_improved, PLAYER_KEY)
    return with_lagged(listings, PLAYER_KEY, order_by, previous=("points", 1)).select(
        "sheet_id",
        "row_no",
        *PLAYER_KEY,
        "player_name",
        "growth",
        "season_year",
        "points",
        (col("points") - col("previous")).alias("points_change"),
    )


def _compute_growth(
    listings: DataFrame, first_season: int, last_season: int, order_by: list[str]
) -> DataFrame:
    def get_max_points(season: int) -> Column:
        return F.max(when(col("season_year") == season, col("points")))

    return (
        listings.groupBy(*PLAYER_KEY)
        .agg(
            first_non_null("player_name", *order_by).alias("player_name"),
            get_max_points(first_season).alias("start_points"),
            get_max_points(last_season).alias("end_points"),
        )
        .withColumn("growth", col("end_points") - col("start_points"))
        .filter(col("growth").isNotNull())
    )
