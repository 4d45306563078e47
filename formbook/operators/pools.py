"""Rating pools: connected components of players linked by shared events.

Ratings are only comparable within a pool.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from formbook.domain import (
    CIRCUIT_KEY,
    EVENT_KEY,
    PLAYER_KEY,
    RESULT_KEY,
    filter_valid_results,
)
from formbook.operators.components import find_component_roots
from formbook.operators.skew import prepare_lookup_table, split_skewed_groups
from formbook.session import materialize, spread

# Small enough for a task to sort and aggregate in memory.
_ENTRIES_PER_TASK = 500_000


def assign_rating_pools(results: DataFrame) -> DataFrame:
    """Assign players to pools, identified by lowest player id, and flag each circuit's largest.

    Each event is represented by its lowest player id (`anchor`), and each player by their lowest
    anchor (`home`). The connected components iteration only uses edges between anchors, which are
    far fewer than the results.
    """
    entries = filter_valid_results(results).select(*RESULT_KEY)
    n_tasks = entries.count() // _ENTRIES_PER_TASK
    anchored = _with_group_min(entries, "anchor", "player_id", EVENT_KEY, n_tasks)
    player_anchors = spread(
        anchored.select(*PLAYER_KEY, "anchor"), *PLAYER_KEY, "anchor", tasks=n_tasks
    )
    with_min_anchor = _with_group_min(
        materialize(player_anchors.distinct()), "home", "anchor", PLAYER_KEY, n_tasks
    )
    with_min_anchor = materialize(with_min_anchor)
    min_anchors = with_min_anchor.filter(col("anchor") == col("home")).drop("anchor")
    edges = with_min_anchor.select(*CIRCUIT_KEY, "anchor", "home")
    roots = find_component_roots(edges, CIRCUIT_KEY).toDF(*CIRCUIT_KEY, "home", "root")
    members = min_anchors.join(roots, [*CIRCUIT_KEY, "home"], "left").select(
        *PLAYER_KEY, coalesce("root", "home").alias("pool_id")
    )
    pools = members.groupBy(*CIRCUIT_KEY, "pool_id").agg(count("*").alias("pool_size"))
    main_pools = pools.groupBy(*CIRCUIT_KEY).agg(
        min_by("pool_id", struct(-col("pool_size"), "pool_id")).alias("main_pool")
    )
    in_main_pool = (col("pool_id") == col("main_pool")).alias("in_main_pool")
    return members.join(
        prepare_lookup_table(pools.join(main_pools, CIRCUIT_KEY)),
        [*CIRCUIT_KEY, "pool_id"],
    ).select(*PLAYER_KEY, "pool_id", "pool_size", in_main_pool)


def _with_group_min(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_cols: Sequence[str],
    n_tasks: int,
) -> DataFrame:
    """Add each group's minimum `value_col` via a window, or an aggregate join for skewed groups."""
    unskewed, skewed = split_skewed_groups(df, group_cols, _ENTRIES_PER_TASK // 8)
    group_min = F.min(value_col).over(Window.partitionBy(*group_cols))
    unskewed_with_min = spread(unskewed, *group_cols, tasks=n_tasks).withColumn(
        output_col, group_min
    )
    if skewed is None:
        return unskewed_with_min
    skewed_mins = prepare_lookup_table(
        skewed.groupBy(*group_cols).agg(F.min(value_col).alias(output_col))
    )
    return unskewed_with_min.unionByName(skewed.join(skewed_mins, list(group_cols)))
