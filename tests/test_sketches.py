"""Test that sketch estimates stay within their stated error bounds."""

from statistics import fmean

import pytest

from formbook.operators import sketches
from formbook.queries.common_sql import SEASON_TOTALS
from tests.compare import run_sql


@pytest.fixture(scope="module")
def totals(data_dir):
    return run_sql(data_dir, f"FROM {SEASON_TOTALS} WHERE season_total IS NOT NULL")


def fraction_within_tolerance(pairs, rel_tol: float, abs_tol: int) -> float:
    return fmean(
        abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
        for estimate, exact in pairs
    )


def test_estimates_distinct_opponents_in_large_overlapping_events(spark):
    entries_df = spark.range(20_000).selectExpr(
        "1L AS circuit_id",
        "2024 AS season_year",
        "if(id < 10000, 'East', 'West') AS tournament_name",
        "if(id < 10000, id, id - 5000) AS player_id",
        "0D AS points_earned",
    )
    estimates_df = (
        sketches.estimate_distinct_opponents(entries_df)
        .select("n_matches", "n_opponents")
        .distinct()
    )
    assert dict(estimates_df.collect()) == {
        9999: 9999,
        19_998: pytest.approx(14_999, rel=0.05),
    }
