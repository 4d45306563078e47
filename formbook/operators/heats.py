"""Split events into heats: bounded-size units of work for computing pairwise matches.

Each entrant of an event beats every lower-placed entrant. An event's standings are split into
blocks, and each pair of blocks is one heat. A typical event is a single heat, while a very large
one becomes many heats distributed across the cluster. A heat is stored as one row, with an array
column per entrant attribute. A seat is one entrant in one heat.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from formbook.domain import EVENT_KEY, RESULT_KEY, filter_valid_results
from formbook.kernels.batches import list_lengths
from formbook.kernels.heats import Matches, matches
from formbook.operators.ranking import with_row_index
from formbook.operators.skew import split_skewed_groups
from formbook.session import materialize

HEAT_KEY = [*EVENT_KEY, "upper_block", "lower_block", "n_upper", "field_size"]


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much of one event or circuit a task processes. They never affect results.

    Attributes:
        block_size: Maximum entrants per block; a heat contains at most two blocks.
        circuit_seats: Maximum seats of one circuit per task, or the equivalent in matches.
        slices_per_wave: Lookahead per wave for larger circuits, in multiples of `circuit_seats`.
    """

    block_size: int = 2048
    circuit_seats: int = 4_000_000
    slices_per_wave: int = 4


def select_scores(results: DataFrame) -> DataFrame:
    """Select the key and points of valid results, the only columns needed to compute matches."""
    return filter_valid_results(results).select(*RESULT_KEY, "points_earned")


def build_event_heats(
    scores: DataFrame, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Build heats from `select_scores` output, deduplicated to each player's best score per event.

    Entrants are ranked by points descending, with ties broken by lowest player id. Extra columns
    are passed through and must be constant for each player and event.
    """
    unskewed, skewed = split_skewed_groups(scores, EVENT_KEY, limits.block_size)
    heats = build_single_block_heats(unskewed)
    if skewed is None:
        return heats
    return heats.unionByName(split_into_heats(rank_large_events(skewed), limits))


def build_single_block_heats(scores: DataFrame) -> DataFrame:
    """Build one heat per event. Each event must fit in a single block."""
    entrant_cols = [name for name in scores.columns if name not in EVENT_KEY]
    sorted_entries = sort_array(
        collect_list(struct(-col("points_earned"), *entrant_cols))
    )
    deduplicated_entries = transform(
        array_distinct("ids"),
        lambda player_id: get(
            "listed", array_position("ids", player_id).cast("int") - 1
        ),
    )
    return (
        # The hash gives the aggregation's sort a leading key that distinguishes events.
        scores.groupBy(xxhash64(*EVENT_KEY), *EVENT_KEY)
        .agg(sorted_entries.alias("listed"))
        .withColumn("ids", transform("listed", lambda entry: entry["player_id"]))
        .withColumn("seats", deduplicated_entries)
        .select(
            *EVENT_KEY,
            *(lit(0).alias(name) for name in ("upper_block", "lower_block", "n_upper")),
            size("seats").alias("field_size"),
            sequence(lit(1), size("seats")).alias("place"),
            *(f"seats.{name}" for name in entrant_cols),
        )
    )


def rank_large_events(scores: DataFrame) -> DataFrame:
    """Return one row per entrant with `place` and `field_size`. Scales to events of any size."""
    entry_key = [name for name in scores.columns if name != "points_earned"]
    entries = materialize(
        scores.groupBy(*entry_key).agg(F.max("points_earned").alias("points_earned"))
    )
    field_sizes = entries.groupBy(*EVENT_KEY).agg(
        count("*").cast("int").alias("field_size")
    )
    return (
        with_row_index(
            entries, "place", [desc("points_earned"), "player_id"], EVENT_KEY
        )
        .withColumn("place", (col("place") + 1).cast("int"))
        .join(field_sizes, EVENT_KEY)
    )


def split_into_heats(standings: DataFrame, limits: TaskLimits) -> DataFrame:
    """Replicate each ranked entrant into one heat per block of their event."""
    block, last_block = (
        floor((col(name) - 1) / limits.block_size).cast("int")
        for name in ("place", "field_size")
    )
    other_block = col("other_block")
    entrants = standings.withColumn(
        "other_block", explode(sequence(lit(0), last_block))
    ).select(
        *standings.columns,
        least(block, other_block).alias("upper_block"),
        greatest(block, other_block).alias("lower_block"),
        when(block == other_block, 0).otherwise(limits.block_size).alias("n_upper"),
    )
    return collect_heats(entrants, HEAT_KEY)


def collect_heats(entrants: DataFrame, heat_key: Sequence[str]) -> DataFrame:
    """Group by `heat_key` and collect each remaining column into an array ordered by `place`."""
    entrant_cols = [
        "place",
        *(name for name in entrants.columns if name not in ("place", *heat_key)),
    ]
    return (
        entrants.groupBy(xxhash64(*heat_key), *heat_key)
        .agg(sort_array(collect_list(struct(*entrant_cols))).alias("seats"))
        .select(*heat_key, *(f"seats.{name}" for name in entrant_cols))
    )


def explode_heats(heats: DataFrame) -> DataFrame:
    """Explode each heat into one row per entrant. The inverse of `collect_heats`."""
    array_cols = [
        name for name, data_type in heats.dtypes if data_type.startswith("array")
    ]
    scalar_cols = [name for name in heats.columns if name not in array_cols]
    return heats.select(*scalar_cols, inline(arrays_zip(*array_cols)))


def reduce_matches(
    heats: DataFrame,
    reducer: Callable[[pa.Table, Iterator[Matches]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `reducer` to batches of heats and their matches without creating a row per match."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            table = pa.Table.from_batches([batch])
            batch_matches = matches(
                list_lengths(table["player_id"]), table["n_upper"].to_numpy()
            )
            yield from reducer(table, batch_matches).to_batches()

    return heats.mapInArrow(reduce_partition, schema)
