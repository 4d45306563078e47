"""Aggregates that support map-side combining, so no single task gets all rows of a hot key."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, max_by, min_by, sqrt, struct, when


def first_non_null(column: str, *order_by: str) -> Column:
    """Return the first non-null value of `column`, ordered by `order_by` with nulls first."""
    return min_by(column, _order_if_not_null(column, order_by))


def last_non_null(column: str, *order_by: str) -> Column:
    """Return the last non-null value of `column`, ordered by `order_by` with nulls first."""
    return max_by(column, _order_if_not_null(column, order_by))


def root_mean_square(error: Column) -> Column:
    """Compute the root mean squared error (RMSE), ignoring nulls."""
    return sqrt(avg(error * error))


def _order_if_not_null(column: str, order_by: tuple[str, ...]) -> Column:
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    return when(col(column).isNotNull(), sort_key)
