"""Column expressions for scores, labels and win probabilities."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, format_string, lit, when


def round_score(value: Column) -> Column:
    """Round half-even to two decimals, independent of summation order.

    Rounding to nine decimals first removes floating-point noise, so ties round consistently.
    """
    return bround(bround(value, 9), 2)


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the value of the first case whose condition is true, falling back to `otherwise`."""
    case_expr = lit(otherwise)
    for condition, value in reversed(list(cases)):
        case_expr = when(condition, lit(value)).otherwise(case_expr)
    return case_expr


def tier_weight(tournament_name: Column, weights: Mapping[str, float]) -> Column:
    """Return the weight of the first keyword that matches the tournament name, defaulting to 1."""
    cases = (
        (tournament_name.contains(word), float(weight))
        for word, weight in weights.items()
    )
    return first_match(cases, otherwise=1.0)


def trend_label(rank_change: Column) -> Column:
    """Format a rank change as an arrow with the places gained or lost, e.g. `↑ (+3)`."""
    return (
        when(rank_change > 0, format_string("↑ (+%d)", rank_change))
        .when(rank_change < 0, format_string("↓ (%d)", rank_change))
        .when(rank_change == 0, "↔ (Stable)")
    )


def win_probability(rating: Column, opponent_rating: Column) -> Column:
    """Compute the Elo win probability, where a 400-point lead gives odds of ten to one."""
    return 1 / (1 + F.pow(lit(10.0), (opponent_rating - rating) / 400))
