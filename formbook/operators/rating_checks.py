"""Evaluate how well ratings predict standings: season calibration and upsets per event."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    desc,
    floor,
    lit,
    min_by,
    struct,
    xxhash64,
)

from formbook.domain import EVENT_KEY, LATEST_SEASON, PLAYER_KEY, RESULT_KEY
from formbook.kernels.batches import flatten_lists, list_lengths
from formbook.kernels.dominance import count_concordant_pairs
from formbook.kernels.elo import EloRule, expected_score
from formbook.kernels.heats import Matches
from formbook.operators.heats import (
    TaskLimits,
    build_event_heats,
    reduce_matches,
    select_scores,
)
from formbook.operators.ranking import with_row_index
from formbook.operators.ratings import final_ratings, settled
from formbook.operators.replay import replay
from formbook.session import materialize

N_BANDS = 20


def calibration(
    results: DataFrame,
    test_season: int = LATEST_SEASON,
    rule: EloRule = EloRule(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Compare favourites' predicted and actual win rates in `test_season`, binned by probability.

    Ratings use earlier seasons only. Unrated players and tied matches are excluded.
    """
    prior_results = results.filter(col("season_year") < test_season)
    prior_ratings = final_ratings(
        replay(prior_results, rule, limits=limits), rule
    ).select(*PLAYER_KEY, "elo_rating")
    entries = (
        select_scores(results)
        .filter(col("season_year") == test_season)
        .join(prior_ratings, PLAYER_KEY)
    )
    partial_sums = reduce_matches(
        build_event_heats(materialize(entries), limits),
        _sum_by_band,
        "band int, n_matches long, predicted double, won double, squared_error double",
    )
    n_matches = F.sum("n_matches")
    return partial_sums.groupBy("band").agg(
        n_matches.alias("n_matches"),
        (F.sum("predicted") / n_matches).alias("mean_predicted"),
        (F.sum("won") / n_matches).alias("win_rate"),
        (F.sum("squared_error") / n_matches).alias("brier_score"),
    )


def field_strength(
    history: DataFrame, rule: EloRule = EloRule(), limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Return each event's mean rating, favourite, winner and upset count from `replay` output.

    An upset is a pair in which the lower rated entrant scored strictly more points.
    """
    rating = settled(col("rating_before"), rule).alias("rating")
    entrants = materialize(
        history.select(*RESULT_KEY, "place", "field_size", "points_earned", rating)
    )
    event_stats = entrants.groupBy(*EVENT_KEY, "field_size").agg(
        avg("rating").alias("mean_rating"),
        min_by("player_id", struct(-col("rating"), "player_id")).alias("favourite_id"),
        min_by("player_id", "place").alias("winner_id"),
    )
    return event_stats.join(_count_upsets(entrants, limits.block_size**2), EVENT_KEY)


def _count_upsets(entrants: DataFrame, task_size: int) -> DataFrame:
    """Count each event's upsets by sorting, with at most `task_size` entrants per task.

    Larger events are bucketed by points and by rating to form a grid. Pairs in the same grid row or
    column are counted directly. All other pairs are counted from the number of entrants per cell.
    """
    points = entrants.withColumns(
        {"x": -col("points_earned"), "y": col("rating"), "n": lit(1)}
    )
    fits_in_task = col("field_size") <= task_size
    partial_counts = [_count_concordant_pairs(points.filter(fits_in_task))]
    if not points.filter(~fits_in_task).isEmpty():
        # Break ties in opposite directions on the two axes so tied pairs are not counted as upsets.
        indexed = with_row_index(
            points.filter(~fits_in_task),
            "along_x",
            ["x", desc("y"), "player_id"],
            EVENT_KEY,
        )
        indexed = with_row_index(indexed, "along_y", ["y", desc("along_x")], EVENT_KEY)
        indexed = materialize(
            indexed.select(*EVENT_KEY, "along_x", "along_y", "n").toDF(
                *EVENT_KEY, *"xyn"
            )
        )
        x_bucket, y_bucket = (floor(col(axis) / task_size) for axis in "xy")
        cell_counts = (
            indexed.groupBy(*EVENT_KEY, x_bucket, y_bucket)
            .count()
            .toDF(*EVENT_KEY, *"xyn")
        )
        overlap_correction = _count_concordant_pairs(
            indexed, x_bucket, y_bucket
        ).withColumn("n", -col("n"))
        partial_counts += [
            _count_concordant_pairs(indexed, x_bucket),
            _count_concordant_pairs(indexed, y_bucket),
            _count_concordant_pairs(cell_counts),
            overlap_correction,
        ]
    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy(*EVENT_KEY)
        .agg(F.sum("n").alias("n_upsets"))
    )


def _count_concordant_pairs(points: DataFrame, *buckets: Column) -> DataFrame:
    """Return the number `n` of pairs per event and bucket where one point is lower in both x and y."""

    @arrow_udf("long")
    def count_pairs(x: pa.Array, y: pa.Array, n: pa.Array) -> pa.Array:
        return pa.array(
            count_concordant_pairs(
                list_lengths(x),
                flatten_lists(x),
                flatten_lists(y),
                flatten_lists(n).astype(np.int64),
            )
        )

    grouped = points.groupBy(xxhash64(*EVENT_KEY), *EVENT_KEY, *buckets).agg(
        collect_list(struct("x", "y", "n")).alias("points")
    )
    return grouped.select(
        *EVENT_KEY, count_pairs("points.x", "points.y", "points.n").alias("n")
    )


def _sum_by_band(heats: pa.Table, played: Iterator[Matches]) -> pa.Table:
    player_ids, points, ratings = (
        flatten_lists(heats[c]) for c in ("player_id", "points_earned", "elo_rating")
    )
    n_matches = np.zeros(N_BANDS, dtype=np.int64)
    sums = np.zeros((3, N_BANDS))
    for winner_idx, loser_idx, _ in played:
        is_decided = points[winner_idx] > points[loser_idx]
        winner_idx = winner_idx[is_decided]
        loser_idx = loser_idx[is_decided]
        rating_diff = ratings[winner_idx] - ratings[loser_idx]
        favourite_won = np.where(
            rating_diff == 0,
            player_ids[winner_idx] < player_ids[loser_idx],
            rating_diff > 0,
        )
        predicted = expected_score(np.abs(rating_diff))
        band = np.minimum(predicted * N_BANDS, N_BANDS - 1).astype(np.int64)
        n_matches += np.bincount(band, minlength=N_BANDS)
        sums += [
            np.bincount(band, v, N_BANDS)
            for v in (predicted, favourite_won, (predicted - favourite_won) ** 2)
        ]
    columns = [np.arange(N_BANDS, dtype=np.int32), n_matches, *sums]
    table = pa.table(
        columns, ["band", "n_matches", "predicted", "won", "squared_error"]
    )
    return table.filter(n_matches > 0)
