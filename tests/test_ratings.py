"""Test ratings, odds and pools against sequential, match-by-match reference calculations."""

import random

import pandas as pd
import pytest
from formbook.operators import matches, pools, rating_checks
from formbook.operators.heats import TaskLimits
from formbook.queries import folder
from tests import brute_force
from tests.brute_force import win_probability
from tests.compare import assert_same_rows, read_rows
from tests.made_up import make_df, make_results

TINY_TASK_LIMITS = TaskLimits(block_size=4, circuit_seats=12, slices_per_wave=3)


@pytest.fixture(scope="module")
def results(data_dir):
    return read_rows(data_dir)


@pytest.fixture(scope="module")
def history(results):
    return brute_force.replay_matches(results)


def get_results_before_season(results, season):
    return [
        row
        for row in brute_force.filter_valid_results(results)
        if row["season_year"] < season
    ]


@pytest.mark.parametrize("block_size", [2048, 100])
def test_counts_upsets_in_large_event_without_overflow(spark, block_size):
    entrants_df = spark.range(100_000).selectExpr(
        *(
            "1 AS circuit_id",
            "2024 AS season_year",
            "'Open' AS tournament_name",
            "id AS player_id",
        ),
        *(
            "id + 1 AS place",
            "100000 AS field_size",
            "double(-id div 250) AS points_earned",
        ),
        "1500 + pmod(hash(id), 900) / 4 AS rating_before",
    )
    entrants_pdf = entrants_df.toPandas()
    counts = pd.crosstab(
        -entrants_pdf.points_earned, entrants_pdf.rating_before
    ).to_numpy()
    n_lower_rated_ahead = counts.cumsum(axis=0).cumsum(axis=1)[:-1, :-1]
    event_stats = rating_checks.field_strength(
        entrants_df, limits=TaskLimits(block_size)
    ).first()
    assert event_stats.n_upsets == (n_lower_rated_ahead * counts[1:, 1:]).sum() > 2**31


def test_long_player_chain_forms_single_pool(spark):
    player_ids = random.Random(5).sample(range(10, 10_000), 400)
    rows = [
        (p, 2024, f"Duel {i}", 1.0) for i in range(399) for p in player_ids[i : i + 2]
    ]
    pools_df = pools.assign_rating_pools(make_df(spark, make_results(*rows))).drop(
        "circuit_id"
    )
    assert_same_rows(
        pools_df, [(player, min(player_ids), 400, True) for player in player_ids]
    )
