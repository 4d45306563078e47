"""SQL fragments shared by the DuckDB reference queries."""

VALID_RESULTS = """(
    SELECT * REPLACE (coalesce(points_earned, 0) AS points_earned)
    FROM tournament_results
    WHERE player_id IS NOT NULL AND season_year IS NOT NULL
)"""

SEASON_TOTALS = f"""(
    SELECT circuit_id, player_id, season_year, max(total_seasonal_points) AS season_total
    FROM {VALID_RESULTS}
    GROUP BY ALL
)"""


def round_half_even(expr: str) -> str:
    """Build SQL to round half-even to two decimals, tolerating floating-point error at ties."""
    return f"round_even(round(({expr}) * 100, 7), 0) / 100"
