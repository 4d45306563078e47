"""Points by tournament tier and feature encoding for institutions (the teams players represent)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    try_divide,
)

from formbook.domain import (
    LATEST_SEASON,
    PLAYER_KEY,
    PLAYER_SEASON_KEY,
    FormSettings,
    filter_valid_results,
)
from formbook.functions.aggregates import first_non_null
from formbook.functions.scoring import first_match
from formbook.operators.ranking import with_row_index
from formbook.operators.skew import prepare_lookup_table
from formbook.session import materialize

# Maps a case-sensitive substring of the tournament name to its tier, most prestigious first.
TIERS = {"Senior": "senior", "Ranking": "ranking", "Institutional": "institutional"}


def summarize_tiers(
    results: DataFrame, tier_weights: Mapping[str, float] = FormSettings().tier_weights
) -> DataFrame:
    """Aggregate results, players, points and share of points by institution, season and tier."""
    name = col("tournament_name")
    tier = col("tier")
    tournament_tier = first_match(
        ((name.contains(keyword), TIERS[keyword]) for keyword in TIERS), "other"
    )
    weight = first_match(
        ((tier == TIERS[kw], tier_weights.get(kw, 1.0)) for kw in TIERS), 1.0
    )
    summary = materialize(
        filter_valid_results(results)
        .filter(col("state_institution").isNotNull())
        .groupBy("state_institution", "season_year", tournament_tier.alias("tier"))
        .agg(
            count("*").alias("n_results"),
            count_distinct(*PLAYER_KEY).alias("n_players"),
            F.sum("points_earned").alias("points"),
        )
    )
    # Small enough to broadcast: at most 100 seasons x 4 tiers.
    tier_points = summary.groupBy("season_year", "tier").agg(
        F.sum("points").alias("tier_points")
    )
    return summary.join(broadcast(tier_points), ["season_year", "tier"]).select(
        *summary.columns,
        (col("points") * weight).alias("weighted_points"),
        try_divide("points", "tier_points").alias("tier_share"),
    )


def encode_institutions(
    results: DataFrame, latest_season: int = LATEST_SEASON
) -> DataFrame:
    """Encode each player-season's institution as an index into a one-hot vector.

    The vocabulary is fitted on seasons before `latest_season` and ordered by descending frequency.
    It stays in a DataFrame, so it can be any size. Null and unseen institutions share the last
    index.
    """
    player_seasons = materialize(
        filter_valid_results(results)
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            first_non_null("state_institution", "result_id").alias("state_institution")
        )
    )
    frequencies = (
        player_seasons.filter(col("season_year") < latest_season)
        .dropna(subset="state_institution")
        .groupBy("state_institution")
        .count()
    )
    order_by = [desc("count"), "state_institution"]
    vocabulary = prepare_lookup_table(with_row_index(frequencies, "position", order_by))
    vocab_size = vocabulary.count()
    return player_seasons.join(vocabulary, "state_institution", "left").select(
        *player_seasons.columns,
        coalesce("position", lit(vocab_size)).cast("int").alias("institution_index"),
        lit(vocab_size + 1).cast("int").alias("vector_size"),
    )
