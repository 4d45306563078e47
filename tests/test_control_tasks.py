"""Test that the partition count for counting players scales with the size of the master table."""

import re

import pytest

from formbook import session
from formbook.operators import quality
from tests.compare import assert_same_rows


def get_last_player_shuffle_partitions(spark) -> int:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    shuffle_pattern = re.compile(r"hashpartitioning\(origin.*player_id#\w+, (\d+)\)")
    return int(next(filter(None, map(shuffle_pattern.search, plans)))[1])


@pytest.mark.parametrize("n_rows, n_tasks", [(1000, 11), (4000, 41)])
def test_shuffle_partitions_scale_with_row_count(spark, monkeypatch, n_rows, n_tasks):
    monkeypatch.setattr(session, "_ROWS_PER_TASK", 100, raising=False)
    master_df = spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, 'archive', 'sheet') AS origin",
        "id % 2 AS circuit_id",
        "if(id % 2 = 0, string(id div 4), NULL) AS player_id",
        "if(id % 2 = 0, 2024, NULL) AS season_year",
        "2D AS points_earned",
    )
    original_conf = spark.conf.getAll
    rows_per_origin = n_rows // 2
    assert_same_rows(
        quality.control_totals(master_df),
        [
            (
                "archive",
                0,
                rows_per_origin,
                0,
                rows_per_origin // 2,
                2024,
                2024,
                2.0 * rows_per_origin,
            ),
            (
                "sheet",
                1,
                rows_per_origin,
                rows_per_origin,
                0,
                None,
                None,
                2.0 * rows_per_origin,
            ),
        ],
    )
    assert get_last_player_shuffle_partitions(spark) == n_tasks
    assert spark.conf.getAll == original_conf
