"""Test that event sketches are replicated per entrant only in the task that merges them by player."""

import pytest

from formbook.operators import sketches
from formbook.operators.heats import TaskLimits
from tests.compare import assert_same_rows
from tests.made_up import make_df, make_results
from tests.query_plans import get_final_stage_plan


@pytest.mark.parametrize("block_size", [2048, 8])
def test_sketches_are_not_shuffled_per_entrant(spark, monkeypatch, block_size):
    monkeypatch.setattr(sketches, "_SKETCH_BYTES_PER_TASK", 2000)
    events = {"Huge": range(30), "Cup": range(28, 32), "Alone": range(40, 41)}
    rows = [
        (player, 2024, name, 1.0)
        for name, entrants in events.items()
        for player in entrants
    ]
    results_df = make_df(spark, make_results(*rows, *rows))
    estimates_df = sketches.estimate_distinct_opponents(
        results_df, TaskLimits(block_size)
    )
    expected = []
    for player in set().union(*events.values()):
        opponents = [
            p
            for entrants in events.values()
            if player in entrants
            for p in entrants
            if p != player
        ]
        expected.append((1, player, len(opponents), len(set(opponents))))
    assert "explode(entrants" in get_final_stage_plan(estimates_df)
    assert_same_rows(estimates_df, expected)
