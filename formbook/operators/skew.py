"""Size-based helpers for splitting skewed groups and choosing join strategies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from formbook.session import materialize

MAX_BROADCAST_ROWS = 100_000


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialise a narrow lookup table and broadcast it if it has at most `MAX_BROADCAST_ROWS` rows.

    Broadcasting avoids shuffling the other, possibly skewed, side of the join. Otherwise both sides
    are shuffled, and adaptive execution can split hot keys, which it cannot do next to an aggregate.
    """
    table = materialize(df)
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def hint_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for `df`, for joins where both sides grow with the number of players.

    Spark estimates the size of a projection as a fraction of the table's compressed files, so it
    could otherwise collect and broadcast tables that are much larger than estimated.
    """
    return df.hint("merge")


def split_skewed_groups(
    df: DataFrame, key: Sequence[str], limit: int, weight: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups within `limit`, and the rows of larger groups (None if there are none).

    Group size is the row count, or the sum of `weight` if given. Keys must be non-null.
    """
    group_size = count("*") if weight is None else F.sum(weight)
    hot_keys = (
        df.groupBy(*key)
        .agg(group_size.alias("_load"))
        .filter(col("_load") > limit)
        .select(*key)
    )
    if hot_keys.isEmpty():
        return df, None
    hot_keys = prepare_lookup_table(hot_keys)
    unskewed, skewed = (
        df.join(hot_keys, list(key), how) for how in ("left_anti", "left_semi")
    )
    return unskewed.select(*df.columns), skewed.select(*df.columns)
