"""Tests for cluster scalability: shared scratch storage, bounded task sizes and efficient plans."""

from itertools import combinations, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from formbook.errors import ConfigurationError
from formbook.kernels import heats as heat_kernel
from formbook.kernels.batches import rebatch_by_group
from formbook.operators import form, heats, skew
from formbook.operators.heats import TaskLimits
from formbook.queries import folder
from formbook.session import get_checkpoint_root, new_scratch_path
from tests.made_up import make_df, make_results


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_scratch_paths_use_shared_checkpoint_dir(spark):
    root = get_checkpoint_root(spark)
    assert spark.conf.get("spark.checkpoint.dir") in root
    assert new_scratch_path(spark, "example").startswith(root)
    session = mock_cluster_session("hdfs:///shared")
    get_checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_cluster_session(None))


@pytest.mark.parametrize("n_rows, is_broadcast", [(10, True), (11, False)])
def test_broadcasts_only_small_lookup_tables(
    spark, configure, monkeypatch, capsys, n_rows, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    spark.range(1000).join(
        skew.prepare_lookup_table(spark.range(n_rows)), "id"
    ).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_hot_key_triggers_skew_join_with_large_lookup_table(
    spark, configure, monkeypatch, capsys
):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{name}": "1k" for name in size_settings})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    skewed_df = spark.range(20_000).selectExpr("if(id % 4 = 0, id, 0) AS key", "id")
    joined_df = skewed_df.join(
        skew.prepare_lookup_table(skewed_df.groupBy("key").count()), "key"
    )
    assert len(joined_df.collect()) == 20_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_feature_matrix_pushes_down_filters_and_prunes_columns(
    spark, sample_dir, capsys
):
    form.feature_matrix(folder.load(spark, sample_dir, folder.RESULTS)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(season_year,2024)" in plan and "WindowGroupLimit" in plan
    assert "event_location" not in plan and "Python" not in plan


def test_large_event_is_split_into_bounded_heats(spark):
    results_df = make_df(
        spark, make_results(*((player, 2024, "Open", 1.0) for player in range(95)))
    )
    heats_df = heats.build_event_heats(
        heats.select_scores(results_df), TaskLimits(block_size=10)
    )
    assert heats_df.select(count("*"), F.max(size("player_id"))).first() == (55, 20)


def test_match_batches_are_bounded_and_preserve_per_player_order(monkeypatch):
    monkeypatch.setattr(heat_kernel, "_MATCHES_AT_ONCE", 40)
    actual = []
    for ahead, behind, step_ends in heat_kernel.matches(
        np.array([9, 1, 7]), np.array([0, 0, 4])
    ):
        assert len(ahead) <= 40
        for step in np.split(np.column_stack([ahead, behind]), step_ends):
            assert len(np.unique(step)) == step.size
        actual += zip(ahead, behind)
    expected = [*combinations(range(9), 2), *product(range(10, 14), range(14, 17))]
    for player in range(17):
        assert [m for m in actual if player in m] == [
            m for m in expected if player in m
        ]


@pytest.mark.parametrize("batch_size", [1, 2, 3, 50])
def test_rebatching_does_not_split_groups(batch_size):
    table = pa.table({"key": [1, 1, 1, 1, 2, 3, 3, 4, 4, 4, 5]})
    batches = list(
        rebatch_by_group(table.to_batches(batch_size), ["key"], min_bytes=16)
    )
    assert pa.concat_tables(batches) == table
    assert sum(len(batch["key"].unique()) for batch in batches) == 5
    assert (len(batches) > 1) == (batch_size < len(table))
