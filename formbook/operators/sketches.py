"""Approximate distinct counts and quantiles using fixed-size sketches that merge across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    length,
    lit,
    percentile_approx,
    pmod,
    size,
    transform,
    when,
    xxhash64,
)

from formbook.domain import (
    CIRCUIT_KEY,
    EVENT_KEY,
    PLAYER_SEASON_KEY,
    RESULT_KEY,
    filter_valid_results,
)
from formbook.operators.heats import TaskLimits
from formbook.operators.shares import SHARD_KEY, split_into_shards
from formbook.operators.skew import split_skewed_groups
from formbook.operators.standings import compute_season_totals
from formbook.session import materialize, spread

# HyperLogLog sizes as powers of two: standard errors of 0.8% and 1.6%.
PLAYER_SKETCH_LG_K = 14
OPPONENT_SKETCH_LG_K = 12

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the season's player count.
QUANTILE_ACCURACY = 5000

PERCENTILE_LEVELS = (25, 50, 75, 90, 99)

# Percentiles are looked up in a grid of 2^9 quantile cutoffs per season.
_QUANTILE_GRID_BITS = 9

# A task sorts one copy of an event's sketch per entrant; this many bytes of them fit in memory.
_SKETCH_BYTES_PER_TASK = 1 << 26
_ROW_BYTES = 64


def build_player_sketches(results: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of player IDs per institution and season."""
    return (
        filter_valid_results(results)
        .filter(col("state_institution").isNotNull())
        .groupBy("state_institution", "season_year")
        .agg(
            count("*").alias("n_results"),
            hll_sketch_agg("player_id", PLAYER_SKETCH_LG_K).alias("players"),
        )
    )


def estimate_active_players(sketches: DataFrame) -> DataFrame:
    """Estimate seasonal and cumulative distinct players per institution from `build_player_sketches`."""
    cumulative_window = Window.partitionBy("state_institution").orderBy("season_year")
    return sketches.select(
        "state_institution",
        "season_year",
        "n_results",
        hll_sketch_estimate("players").alias("season_players"),
        hll_sketch_estimate(hll_union_agg("players").over(cumulative_window)).alias(
            "players_to_date"
        ),
    )


def estimate_distinct_opponents(
    results: DataFrame, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Return each player's exact match count and approximate distinct opponent count.

    Merging the sketches of a player's events avoids generating player pairs. Sketches are exploded
    by entrant only after the shuffle, and the merged sketches are never shuffled.
    """
    event_sketches = materialize(
        _build_event_sketches(filter_valid_results(results).select(*RESULT_KEY), limits)
    )
    exploded_bytes = size("player_id").cast("long") * (length("field") + _ROW_BYTES)
    sharded, n_tasks = split_into_shards(
        event_sketches, exploded_bytes, _SKETCH_BYTES_PER_TASK
    )
    entrants = transform("own_seats", lambda index: get("player_id", index)).alias(
        "entrants"
    )
    n_matches = F.sum("others")
    n_distinct_players = hll_sketch_estimate(hll_union_agg("field"))
    # Clamp the estimate: the true count lies between the max and the sum of per-event opponent counts.
    n_opponents = least(greatest(n_distinct_players - 1, F.max("others")), n_matches)
    return (
        spread(
            sharded.select(*SHARD_KEY, "others", "field", entrants),
            *SHARD_KEY,
            tasks=n_tasks,
        )
        .withColumn("player_id", explode("entrants"))
        .groupBy(*SHARD_KEY, "player_id")
        .agg(n_matches.alias("n_matches"), n_opponents.alias("n_opponents"))
        .drop("share")
    )


def estimate_total_quantiles(
    results: DataFrame, levels: Sequence[int] = PERCENTILE_LEVELS
) -> DataFrame:
    """Estimate the season total at each percentile level, across all circuits."""
    cutoffs = _compute_quantile_cutoffs(
        _get_non_null_totals(results), [level / 100 for level in levels]
    )
    return (
        cutoffs.withColumn("pct", lit(list(levels)))
        .select("season_year", "n_players", inline(arrays_zip("pct", "cutoff_points")))
        .select("season_year", "pct", "n_players", "cutoff_points")
    )


def estimate_overall_percentiles(results: DataFrame) -> DataFrame:
    """Estimate the fraction of a season's players at or below each total, within 0.003, without a sort."""
    grid_size = 2**_QUANTILE_GRID_BITS
    totals = materialize(_get_non_null_totals(results))
    quantile_grids = _compute_quantile_cutoffs(
        totals, [index / (grid_size - 1) for index in range(grid_size)]
    )
    # Broadcast the grids (one per season, at most 100), then binary search for each total's index.
    indexed = totals.join(broadcast(quantile_grids), "season_year").withColumn(
        "rung", lit(0)
    )
    for bit in reversed(range(_QUANTILE_GRID_BITS)):
        candidate_index = col("rung") + 2**bit
        meets_cutoff = get("cutoff_points", candidate_index) <= col("season_total")
        indexed = indexed.withColumn(
            "rung", when(meets_cutoff, candidate_index).otherwise(col("rung"))
        )
    percentile = col("rung") / (grid_size - 1)
    return indexed.select(
        *PLAYER_SEASON_KEY, "season_total", percentile.alias("standing")
    )


def _build_event_sketches(entries: DataFrame, limits: TaskLimits) -> DataFrame:
    """Build each event's sketch and entrant list. Oversized events get one row per block of entrants."""
    sketch = hll_sketch_agg("player_id", OPPONENT_SKETCH_LG_K).alias("field")
    entrants = collect_set("player_id").alias("player_id")
    columns = [*CIRCUIT_KEY, "player_id", "others", "field"]
    unskewed, skewed = split_skewed_groups(entries, EVENT_KEY, limits.block_size)
    event_sketches = (
        unskewed.repartition(*EVENT_KEY)
        .groupBy(xxhash64(*EVENT_KEY), *EVENT_KEY)
        .agg(sketch, entrants)
    )
    event_sketches = event_sketches.withColumn(
        "others", size("player_id").cast("long") - 1
    ).select(*columns)
    if skewed is None:
        return event_sketches
    skewed = materialize(skewed.distinct())
    skewed_sketches = materialize(
        skewed.groupBy(*EVENT_KEY).agg((count("*") - 1).alias("others"), sketch)
    )
    block_id = pmod(xxhash64("player_id"), floor(col("others") / limits.block_size) + 1)
    blocks = (
        skewed.join(skewed_sketches.drop("field"), EVENT_KEY)
        .groupBy(*EVENT_KEY, block_id)
        .agg(entrants)
    )
    return event_sketches.unionByName(
        blocks.join(skewed_sketches, EVENT_KEY).select(*columns)
    )


def _get_non_null_totals(results: DataFrame) -> DataFrame:
    return compute_season_totals(
        results.filter(col("total_seasonal_points").isNotNull())
    )


def _compute_quantile_cutoffs(
    totals: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    probability_array = expr(f"array({', '.join(f'{p!r}D' for p in probabilities)})")
    return totals.groupBy("season_year").agg(
        count("*").alias("n_players"),
        percentile_approx("season_total", probability_array, QUANTILE_ACCURACY).alias(
            "cutoff_points"
        ),
    )
