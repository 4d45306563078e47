"""Test that match graph pairs are aggregated in the stage that generates them."""

import pytest

from formbook.operators import matches
from formbook.operators.heats import TaskLimits
from formbook.queries import folder, strength_sql
from tests.compare import assert_matches_sql
from tests.query_plans import get_final_stage_plan


@pytest.mark.parametrize("block_size", [2048, 4])
def test_split_circuits_do_not_shuffle_pairs(
    spark, awkward_dir, monkeypatch, block_size
):
    monkeypatch.setattr(matches, "_PAIRS_PER_TASK", 400)
    results_df = folder.load(spark, awkward_dir, folder.RESULTS)
    head_to_head_df = matches.head_to_head(results_df, TaskLimits(block_size))
    assert "explode(sequence(" in get_final_stage_plan(head_to_head_df)
    assert_matches_sql(head_to_head_df, awkward_dir, strength_sql.HEAD_TO_HEAD_RECORDS)
