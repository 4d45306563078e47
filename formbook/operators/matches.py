"""Virtual matches derived from event standings: each entrant beats every lower-placed entrant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
)

from formbook.domain import CIRCUIT_SEASON_KEY, EVENT_KEY, PLAYER_SEASON_KEY
from formbook.operators import heats
from formbook.operators.heats import TaskLimits
from formbook.operators.shares import SHARD_KEY, split_into_shards
from formbook.operators.skew import split_skewed_groups
from formbook.session import materialize, spread

# Small enough for a task to aggregate in memory.
_PAIRS_PER_TASK = 500_000


def count_wins_and_losses(
    results: DataFrame, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Count each player's wins and losses per season, and how many of them were tied on points.

    Counts are derived directly from the standings, without generating player pairs.
    """

    def count_tied_opponents(points: Column) -> Column:
        return col("field_size") - 1 - size(array_remove("points_earned", points))

    unskewed, skewed = split_skewed_groups(
        heats.select_scores(results), EVENT_KEY, limits.block_size
    )
    tie_counts = transform("points_earned", count_tied_opponents)
    event_heats = heats.build_single_block_heats(unskewed).withColumn(
        "n_level", tie_counts
    )
    entrants = heats.explode_heats(event_heats).drop(
        "upper_block", "lower_block", "n_upper"
    )
    if skewed is not None:
        ranked = heats.rank_large_events(skewed)
        ties = ranked.groupBy(*EVENT_KEY, "points_earned").agg(
            (count("*") - 1).alias("n_level")
        )
        entrants = entrants.unionByName(
            ranked.join(ties, [*EVENT_KEY, "points_earned"])
        )
    return (
        entrants.groupBy(*PLAYER_SEASON_KEY)
        .agg(
            count("*").alias("n_events"),
            F.sum(col("field_size") - col("place")).alias("wins"),
            F.sum(col("place") - 1).alias("losses"),
            F.sum("n_level").alias("n_level"),
        )
        .withColumn("win_rate", try_divide("wins", col("wins") + col("losses")))
    )


def head_to_head(results: DataFrame, limits: TaskLimits = TaskLimits()) -> DataFrame:
    """Compute the head-to-head record of every pair of players who met, with the lower id first.

    The output is the full match graph, so it grows quadratically with field size; nothing else in
    the library depends on it. Heats are replicated to their players' shards, and each task
    generates and aggregates the pairs whose lower id it owns, so pairs are never shuffled.
    """
    entrant_cols = ["player_id", "place", "points_earned"]
    n_entrants = size("player_id")
    id_sorted_heats = materialize(
        heats.build_event_heats(heats.select_scores(results), limits)
        .withColumn("seats", sort_array(arrays_zip(*entrant_cols)))
        .select(
            *CIRCUIT_SEASON_KEY, "n_upper", *(f"seats.{name}" for name in entrant_cols)
        )
    )
    sharded, n_tasks = split_into_shards(
        id_sorted_heats.filter(n_entrants > 1), n_entrants**2 / 2, _PAIRS_PER_TASK
    )
    # Drop entrants before the first one the shard owns, since it never pairs them.
    offset = get("own_seats", 0)
    sharded = sharded.withColumns(
        {name: F.slice(name, offset + 1, n_entrants) for name in entrant_cols}
    )

    a, b = col("a"), col("b")
    place_a = get("place", a)
    place_b = get("place", b)
    block_a, block_b = (
        floor((place - 1) / limits.block_size) for place in (place_a, place_b)
    )
    return (
        spread(sharded, *SHARD_KEY, tasks=n_tasks)
        # Output clustered by shard compresses much better on disk.
        .sortWithinPartitions(*SHARD_KEY)
        .withColumn("own_seat", explode("own_seats"))
        .withColumn("a", col("own_seat") - offset)
        .filter(a < n_entrants - 1)
        .withColumn("b", explode(sequence(a + 1, n_entrants - 1)))
        .filter((col("n_upper") == 0) | (block_a != block_b))
        .groupBy(
            *SHARD_KEY,
            get("player_id", a).alias("player_a_id"),
            get("player_id", b).alias("player_b_id"),
        )
        .agg(
            count("*").alias("n_matches"),
            count_if(place_a < place_b).alias("a_wins"),
            count_if(place_a > place_b).alias("b_wins"),
            count_if(get("points_earned", a) == get("points_earned", b)).alias(
                "n_level"
            ),
            F.min("season_year").alias("first_season"),
            F.max("season_year").alias("last_season"),
        )
        .drop("share")
    )
