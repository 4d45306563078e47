"""Test that banded ranks and running totals match the equivalent window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, rank

from formbook.operators import ranking
from formbook.operators.ranking import (
    Rank,
    top_n_per_group,
    with_row_index,
    with_lagged,
    with_running_max,
    with_ranks,
    with_preceding_sum,
)
from formbook.session import materialize
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where half of the rows share a group and a third share a score."""
    return materialize(
        spark.range(0, 6000, numPartitions=4).selectExpr(
            "id",
            "if(id % 2 = 0, 0, id % 50) AS team",
            "if(id % 3 = 0, 10D, round(randn(1) * pow(10, id % 7 - 3), 4)) AS score",
        )
    )


@pytest.fixture(autouse=True)
def small_windows_and_many_partitions(monkeypatch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 1000)


def test_ranks_match_window_rank(skewed):
    by_score = Window.orderBy(desc("score"))
    expected_ranks = [
        rank().over(window) for window in (by_score.partitionBy("team"), by_score)
    ]
    ranked_df = with_ranks(skewed, own=Rank("score", ["team"]), overall=Rank("score"))
    assert_same_rows(ranked_df, skewed.select("*", *expected_ranks))


def test_ranks_handle_extreme_and_null_scores(spark):
    scores = [1.7e308, 5e-324, 0.0, -0.0, -5e-324, -1.7e308, None]
    scores_df = spark.createDataFrame(enumerate(scores), ["id", "score"])
    ranked_df = with_ranks(scores_df, rank=Rank("score"))
    assert [row.rank for row in sorted(ranked_df.collect())] == [1, 2, 3, 3, 5, 6, None]


def test_running_totals_continue_across_partitions(skewed):
    order_by = [desc("score"), "id"]
    team_window = Window.partitionBy("team").orderBy(*order_by)
    assert_same_rows(
        with_preceding_sum(skewed, "before", col("id"), order_by, ["team"]),
        skewed.select("*", F.sum("id").over(team_window) - col("id")),
    )
    assert_same_rows(
        with_row_index(skewed, "index", order_by),
        skewed.select("*", F.row_number().over(Window.orderBy(*order_by)) - 1),
    )


def test_lags_continue_across_partitions(skewed):
    team_window = Window.partitionBy("team").orderBy("id")
    assert_same_rows(
        with_lagged(skewed, ["team"], ["id"], before=("score", 2), after=("id", -1)),
        skewed.select(
            "*", lag("score", 2).over(team_window), lead("id").over(team_window)
        ),
    )


def test_running_max_continues_across_partitions(skewed):
    running_max = F.max("score").over(Window.partitionBy("team").orderBy("id"))
    assert_same_rows(
        with_running_max(skewed, "peak", "score", ["id"], ["team"]),
        skewed.select("*", running_max),
    )


def test_top_n_uses_bands_above_window_group_limit_threshold(skewed, capsys):
    row_number = F.row_number().over(Window.partitionBy("team").orderBy("score", "id"))
    top_n_df = top_n_per_group(skewed, ["team"], ["score", "id"], 1001)
    assert_same_rows(
        top_n_df, skewed.withColumn("place", row_number).filter("place <= 1001")
    )
    top_n_df.explain()
    assert "_band" in capsys.readouterr().out


def test_top_n_applies_limit_before_shuffle(skewed, capsys):
    top_n_per_group(skewed, ["team"], ["score", "id"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out
