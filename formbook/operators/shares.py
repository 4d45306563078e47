"""Shard event entrant lists by player for computations over each player's opponents.

Each circuit's players are hashed into as many shards as its load requires, usually one. An event is
shuffled once to every shard that contains one of its entrants, and exploded by entrant only after
the shuffle. An aggregation whose grouping key includes `SHARD_KEY` then needs no further shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from formbook.domain import CIRCUIT_KEY
from formbook.operators.skew import prepare_lookup_table

SHARD_KEY = [*CIRCUIT_KEY, "share"]

# Multiple shards per task reduce skew from uneven hash partitioning.
_SHARDS_PER_TASK = 2


def split_into_shards(
    events: DataFrame, load: Column, load_per_task: int
) -> tuple[DataFrame, int]:
    """Return one row per event and shard, and the task count for about `load_per_task` each.

    `events` is read repeatedly and must have a `player_id` array. Adds the shard ID as `share`, and
    the ascending zero-based array indices of that shard's players as `own_seats`.
    """
    n_shards = ceil(F.sum(load) * _SHARDS_PER_TASK / load_per_task).alias("n_shares")
    shard_counts = prepare_lookup_table(
        events.groupBy(*CIRCUIT_KEY).agg(n_shards).filter(col("n_shares") > 1)
    )
    n_tasks = int((events.agg(F.sum(load)).first()[0] or 0) / load_per_task)

    def get_shard_id(player_id: Column) -> Column:
        return pmod(xxhash64(player_id), coalesce("n_shares", lit(1)))

    player_indices = sequence(lit(0), size("player_id") - 1)
    indices_in_shard = F.filter(
        player_indices, lambda index: get("shares", index) == col("share")
    )
    sharded = (
        events.join(shard_counts, CIRCUIT_KEY, "left")
        .withColumn("shares", transform("player_id", get_shard_id))
        .withColumn("share", explode(array_distinct("shares")))
        .select(*events.columns, "share", indices_in_shard.alias("own_seats"))
    )
    return sharded, n_tasks
