"""Test that rating pool partition sizes stay bounded regardless of the shuffle partition setting."""

from pyspark.sql.functions import spark_partition_id

from formbook.operators import pools
from formbook.session import materialize
from tests.compare import assert_same_rows
from tests.made_up import make_df, make_results


def test_partition_count_scales_with_entry_count(spark, configure, monkeypatch):
    def materialize_and_record_sizes(df):
        materialized_df = materialize(df)
        partition_sizes.extend(
            row[1]
            for row in materialized_df.groupBy(spark_partition_id()).count().collect()
        )
        return materialized_df

    configure({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(pools, "_ENTRIES_PER_TASK", 80)
    monkeypatch.setattr(pools, "materialize", materialize_and_record_sizes)
    two_player_rows = [
        (player, 2024, f"Duel {player // 2}", 1.0) for player in range(100, 700)
    ]
    large_event_rows = [(player, 2024, "Huge", 1.0) for player in range(20)]
    hot_key_rows = [
        (p, 2024, f"Cup {opponent}", 1.0)
        for opponent in range(19, 39)
        for p in (39, opponent)
    ]
    partition_sizes = []
    pools_df = pools.assign_rating_pools(
        make_df(
            spark,
            make_results(
                *two_player_rows, *large_event_rows, *large_event_rows, *hot_key_rows
            ),
        )
    )
    expected = [(1, player, player // 2 * 2, 2, False) for player in range(100, 700)]
    assert_same_rows(
        pools_df, expected + [(1, player, 0, 40, True) for player in range(40)]
    )
    assert max(partition_sizes) < 160
