"""Ranks, running totals, lags and top-N queries that stay parallel on skewed data.

A window sorts each group in a single task, so large groups are split into ordered ranges (bands).
Each band is aggregated independently, and only the band totals are combined to compute offsets.
"""

from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    floor,
    greatest,
    lit,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from formbook.operators.skew import split_skewed_groups
from formbook.session import materialize

MAX_WINDOW_ROWS = 100_000

# Score bands are 0.2% wide: a few thousand cover realistic scores, under a million cover all doubles.
_BANDS_PER_E_FOLD = 512

SortOrder = Sequence[Column | str]


class Rank(NamedTuple):
    """A descending rank by the `score` column, partitioned by the non-null `within` keys."""

    score: str
    within: Sequence[str] = ()
    data_type: str = "long"


def with_ranks(df: DataFrame, **ranks: Rank) -> DataFrame:
    """Add one column per named rank. Ties share the lowest rank and leave gaps: 17, 17, 19.

    Groups are counted first, and only those with at most `MAX_WINDOW_ROWS` rows use a plain window.
    Null scores get a null rank and do not affect other ranks.
    """
    ranked = df
    for within, rank_specs in groupby(ranks.items(), key=lambda item: item[1].within):
        ranked = _rank_within_groups(materialize(ranked), within, dict(rank_specs))
    return ranked.select(*df.columns, *ranks)


def with_preceding_sum(
    df: DataFrame,
    name: str,
    weight: Column,
    order_by: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `weight` over the group's preceding rows. `order_by` must break all ties."""
    banded = _partition_into_bands(df.withColumn("_weight", weight), within, order_by)
    totals = _with_banded_preceding_sum(banded, within, order_by, "_weight")
    return totals.select(*df.columns, col("_before").alias(name))


def with_running_max(
    df: DataFrame, name: str, column: str, order_by: SortOrder, within: Sequence[str]
) -> DataFrame:
    """Add the inclusive running maximum of `column` per group. `order_by` must break all ties."""
    unskewed, skewed = split_skewed_groups(materialize(df), within, MAX_WINDOW_ROWS)
    windowed = unskewed.withColumn(
        name, greatest(column, _over_preceding_rows(F.max(column), within, order_by))
    )
    if skewed is None:
        return windowed
    partial_maxima = _with_preceding_aggregate(
        _partition_into_bands(skewed, within, order_by), within, order_by, column, F.max
    )
    running_max = greatest(column, "_in_band", "_before_band").alias(name)
    return windowed.unionByName(partial_maxima.select(*df.columns, running_max))


def with_row_index(
    df: DataFrame, name: str, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based row index within each group. `order_by` must break all ties."""
    return with_preceding_sum(df, name, lit(1), order_by, within)


def with_lagged(
    df: DataFrame, within: Sequence[str], order_by: SortOrder, **lags: tuple[str, int]
) -> DataFrame:
    """Add, for each `name=(column, n)`, that column's value n rows earlier in the group.

    A negative n acts as a lead. Groups too large for a window use a self-join on the row index.
    """
    unskewed, skewed = split_skewed_groups(materialize(df), within, MAX_WINDOW_ROWS)
    window = Window.partitionBy(*within).orderBy(*order_by)
    lagged = unskewed.withColumns(
        {name: F.lag(*lag).over(window) for name, lag in lags.items()}
    )
    if skewed is None:
        return lagged
    joined = indexed = materialize(with_row_index(skewed, "_row", order_by, within))
    for name, (column, offset) in lags.items():
        shifted = indexed.select(*within, col("_row") + offset, column).toDF(
            *within, "_row", name
        )
        joined = joined.join(shifted, [*within, "_row"], "left")
    return lagged.unionByName(joined.drop("_row"))


def top_n_per_group(
    df: DataFrame,
    within: Sequence[str],
    order_by: SortOrder,
    size: int,
    name: str = "place",
) -> DataFrame:
    """Return the first `size` rows of each group with a one-based row number.

    Up to a threshold, 1000 by default, Spark also applies the limit before the shuffle, so a task
    writes at most `size` rows per group. Larger limits fall back to a banded row index.
    """
    if size > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_rows = with_row_index(df, name, order_by, within).filter(col(name) < size)
        return top_rows.withColumn(name, (col(name) + 1).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= size)


def _rank_within_groups(
    df: DataFrame, within: Sequence[str], ranks: dict[str, Rank]
) -> DataFrame:
    if not within:
        return _rank_in_bands(df, ranks)
    unskewed, skewed = split_skewed_groups(df, within, MAX_WINDOW_ROWS)
    ranked = _rank_in_windows(unskewed, ranks)
    return (
        ranked if skewed is None else ranked.unionByName(_rank_in_bands(skewed, ranks))
    )


def _rank_in_windows(df: DataFrame, ranks: dict[str, Rank]) -> DataFrame:
    for name, (score, within, data_type) in ranks.items():
        rank = F.rank().over(
            Window.partitionBy(*within).orderBy(desc_nulls_last(score))
        )
        df = df.withColumn(name, when(col(score).isNotNull(), rank.cast(data_type)))
    return df


def _rank_in_bands(df: DataFrame, ranks: dict[str, Rank]) -> DataFrame:
    """Rank the distinct scores and join them back, so heavily tied scores add no sorting cost."""
    ranked = df
    for name, (score, within, data_type) in ranks.items():
        band = signum(score) * floor(log1p(F.abs(score)) * _BANDS_PER_E_FOLD)
        score_counts = df.filter(col(score).isNotNull()).groupBy(*within, score).count()
        preceding_counts = _with_banded_preceding_sum(
            score_counts.withColumn("_band", -band), within, [desc(score)], "count"
        )
        lookup = preceding_counts.select(
            *within, score, (col("_before") + 1).cast(data_type).alias(name)
        )
        ranked = ranked.join(lookup, [*within, score], "left")
    return ranked


def _partition_into_bands(
    df: DataFrame, within: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition into bands, then checkpoint because the partition boundaries are sampled."""
    partitioned = df.repartitionByRange(*within, *order_by)
    return materialize(partitioned.withColumn("_band", spark_partition_id()))


def _over_preceding_rows(
    aggregate: Column, partition_by: Sequence[str], order_by: SortOrder
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))


def _with_preceding_aggregate(
    banded: DataFrame,
    within: Sequence[str],
    order_by: SortOrder,
    column: str,
    agg_func: Callable,
) -> DataFrame:
    """Aggregate the band's preceding rows (`_in_band`) and the group's preceding bands (`_before_band`)."""
    band_key = [*within, "_band"]
    offsets = (
        banded.groupBy(*band_key)
        .agg(agg_func(column).alias(column))
        .select(
            *band_key,
            _over_preceding_rows(agg_func(column), within, ["_band"]).alias(
                "_before_band"
            ),
        )
    )
    return banded.withColumn(
        "_in_band", _over_preceding_rows(agg_func(column), band_key, order_by)
    ).join(offsets, band_key)


def _with_banded_preceding_sum(
    banded: DataFrame, within: Sequence[str], order_by: SortOrder, weight: str
) -> DataFrame:
    total = coalesce("_in_band", lit(0)) + coalesce("_before_band", lit(0))
    return _with_preceding_aggregate(
        banded, within, order_by, weight, F.sum
    ).withColumn("_before", total)
