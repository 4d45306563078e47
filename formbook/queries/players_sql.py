"""DuckDB SQL equivalents of the exact-result queries in `players`."""

from formbook.queries.common_sql import VALID_RESULTS, round_half_even


def build_career_form_sql(results_sql: str = VALID_RESULTS) -> str:
    """Build SQL for each player's unrounded form metrics, with latest name and institution."""
    return f"""(
    SELECT circuit_id, player_id, count(*) AS n_results,
        sum(points_earned * pow(0.8, 2024 - season_year)) AS momentum_score,
        stddev_samp(points_earned) AS volatility_index,
        sum(if(season_year = 2024, points_earned, 0) * if(tournament_name LIKE '%Senior%', 2, 1))
            AS pressure_score,
        max(total_seasonal_points) FILTER (season_year = 2024) AS total_pts,
        any_value(player_name ORDER BY result_id) FILTER (season_year = 2024) AS player_name,
        first(state_institution ORDER BY result_id) FILTER (season_year = 2024) AS institution,
        bool_or(season_year = 2024) AS is_active
    FROM {results_sql} GROUP BY ALL
    )"""


def build_feature_matrix_sql(results_sql: str = VALID_RESULTS) -> str:
    """Build SQL for the form metrics of each circuit's top 50 players in `results_sql`."""
    return f"""
    SELECT circuit_id, player_id, player_name, institution,
        {round_half_even("momentum_score")} AS momentum_score,
        {round_half_even("volatility_index")} AS volatility_index, pressure_score, total_pts
    FROM {build_career_form_sql(results_sql)} WHERE is_active
    QUALIFY row_number() OVER (
        PARTITION BY circuit_id ORDER BY total_pts DESC NULLS LAST, player_id
    ) <= 50
    """


FEATURE_MATRIX = build_feature_matrix_sql()

COHORT_RESULT_HISTORY = f"""
SELECT result_id, circuit_id, player_id, cohort_place, season_year, tournament_name, points_earned
FROM tournament_results JOIN (
    SELECT circuit_id, player_id, row_number() OVER (
        PARTITION BY circuit_id ORDER BY total_pts DESC NULLS LAST, player_id
    )::INTEGER AS cohort_place
    FROM ({FEATURE_MATRIX})
) USING (circuit_id, player_id)
"""

COHORT_LEADERBOARDS = f"""
SELECT circuit_id, board, row_number() OVER (
        PARTITION BY circuit_id, board ORDER BY if(board = 'consistency', score, -score), player_id
    )::INTEGER AS place, player_id, player_name, score
FROM (
    SELECT *, unnest(['momentum', 'pressure', 'total', 'consistency']) AS board,
        unnest([momentum_score, pressure_score, total_pts, volatility_index]) AS score
    FROM ({FEATURE_MATRIX})
)
WHERE score IS NOT NULL QUALIFY place <= 10
"""

INSTITUTION_SHARE = f"""
SELECT *, 100 * n_players / sum(n_players) OVER (PARTITION BY circuit_id) AS share_pct
FROM (
    SELECT circuit_id, institution, row_number() OVER (
            PARTITION BY circuit_id ORDER BY count(*) DESC, institution
        )::INTEGER AS place, count(*) AS n_players
    FROM ({FEATURE_MATRIX}) WHERE institution IS NOT NULL
    GROUP BY circuit_id, institution QUALIFY place <= 5
)
"""

ALL_PLAYER_FORM = f"""
SELECT *, rank() OVER (ORDER BY momentum_score DESC) AS momentum_rank
FROM (
    SELECT circuit_id, player_id, n_results, {round_half_even("momentum_score")} AS momentum_score,
        volatility_index, pressure_score, total_pts
    FROM {build_career_form_sql()} WHERE is_active
)
"""

STANDARDIZED_FORM = f"""
WITH cells AS (
    SELECT circuit_id, player_id, unnest([1, 2, 3, 4]) AS feature,
        unnest([momentum_score, volatility_index, pressure_score, total_pts]) AS raw
    FROM ({ALL_PLAYER_FORM})
), centred AS (
    SELECT *, coalesce(raw - avg(raw) OVER (PARTITION BY feature), 0) AS gap FROM cells
), scaled AS (
    SELECT *, stddev_pop(gap) OVER (PARTITION BY feature) AS scale,
        if(scale > 1e-12, gap / scale, 0) AS z
    FROM centred
)
SELECT circuit_id, player_id,
    max(z) FILTER (feature = 1) AS z_momentum, max(z) FILTER (feature = 2) AS z_volatility,
    max(z) FILTER (feature = 3) AS z_pressure, max(z) FILTER (feature = 4) AS z_total,
    (4 - count(raw))::INTEGER AS n_filled
FROM scaled GROUP BY ALL
"""
