"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of steps is
logarithmic in component size. Each step is an aggregation and a join, so no component has to fit
in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from formbook.operators.skew import prepare_lookup_table
from formbook.session import materialize


def find_component_roots(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Map each non-root `node` in `edges` to its `root`, the minimum node in its component.

    `edges` has the `group_cols`, which identify independent graphs, followed by two node columns.
    """
    endpoints = edges.toDF(*group_cols, "a", "b")
    edges = _normalize_edges(
        endpoints.select(*group_cols, greatest("a", "b"), least("a", "b")), group_cols
    )
    while not _is_star_forest(edges, group_cols):
        edges = _small_star(_large_star(edges, group_cols), group_cols)
    return edges.toDF(*group_cols, "node", "root")


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = prepare_lookup_table(
        _find_min_neighbours(edges, group_cols).withColumnRenamed("high", "low")
    )
    joined = edges.join(min_neighbours, [*group_cols, "low"], "left")
    return _normalize_edges(
        joined.select(*group_cols, "high", coalesce("lowest", "low")), group_cols
    )


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, group_cols), [*group_cols, "high"])
    endpoint = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return _normalize_edges(joined.select(*group_cols, endpoint, "lowest"), group_cols)


def _find_min_neighbours(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_cols, "high").agg(F.min("low").alias("lowest"))


def _normalize_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    renamed = edges.toDF(*group_cols, "high", "low")
    return materialize(renamed.filter(col("high") != col("low")).distinct())


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges.unpivot(list(group_cols), ["high", "low"], "end", "node")
        .groupBy(*group_cols, "node")
        .agg(
            bool_or(col("end") == "high").alias("links_down"),
            count("*").alias("degree"),
        )
        .filter(col("links_down") & (col("degree") > 1))
        .isEmpty()
    )
