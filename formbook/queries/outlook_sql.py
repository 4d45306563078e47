"""DuckDB SQL reference implementations of the `outlook` queries that have exact results."""

from formbook.queries.common_sql import VALID_RESULTS, SEASON_TOTALS, round_half_even


def _build_listings_sql(last_season: int) -> str:
    return f"""(
    SELECT circuit_id, player_id, player_name, season_year,
        max(total_seasonal_points) AS total_seasonal_points,
        any_value(state_institution ORDER BY result_id) AS state_institution,
        any_value(volatility) AS career_volatility
    FROM (
        SELECT *, stddev_samp(points_earned) OVER (PARTITION BY circuit_id, player_id) AS volatility
        FROM {VALID_RESULTS} WHERE season_year <= {last_season}
    )
    WHERE player_name IS NOT NULL GROUP BY ALL
    )"""


SEASON_SUMMARY = (
    f"SELECT * EXCLUDE (career_volatility) FROM {_build_listings_sql(9999)}"
)

LAG_TABLE = f"""
SELECT *, lag(total_seasonal_points, 1) OVER career AS pts_lag_1,
    lag(total_seasonal_points, 2) OVER career AS pts_lag_2,
    lag(total_seasonal_points, 3) OVER career AS pts_lag_3, pts_lag_1 - pts_lag_2 AS momentum_yoy
FROM {_build_listings_sql(9999)}
WINDOW career AS (PARTITION BY circuit_id, player_id ORDER BY season_year, player_name)
QUALIFY pts_lag_3 IS NOT NULL
"""

NEXT_SEASON_SCORING_ROWS = f"""
SELECT circuit_id, player_id, player_name, 2025 AS target_season,
    total_seasonal_points AS pts_lag_1, lead(total_seasonal_points, 1) OVER back AS pts_lag_2,
    lead(total_seasonal_points, 2) OVER back AS pts_lag_3, pts_lag_1 - pts_lag_2 AS momentum_yoy,
    career_volatility
FROM {_build_listings_sql(2024)}
WINDOW back AS (PARTITION BY circuit_id, player_id ORDER BY season_year DESC, player_name DESC)
QUALIFY row_number() OVER back = 1 AND season_year = 2024 AND pts_lag_3 IS NOT NULL
"""

POINT_IN_TIME_FEATURES = f"""
SELECT t.*,
    max(r.total_seasonal_points) FILTER (r.season_year = t.season_year - 1) AS total_back_1,
    max(r.total_seasonal_points) FILTER (r.season_year = t.season_year - 2) AS total_back_2,
    max(r.total_seasonal_points) FILTER (r.season_year = t.season_year - 3) AS total_back_3,
    count(r.result_id) AS prior_results,
    coalesce(sum(r.points_earned * pow(0.8, t.season_year - 1 - r.season_year)), 0)
        AS prior_momentum,
    stddev_samp(r.points_earned) AS prior_volatility,
    CASE sign(t.season_year - 2024) WHEN -1 THEN 'train' WHEN 0 THEN 'validation'
        ELSE 'future' END AS data_split
FROM {SEASON_TOTALS} t LEFT JOIN {VALID_RESULTS} r
    ON r.circuit_id = t.circuit_id AND r.player_id = t.player_id AND r.season_year < t.season_year
GROUP BY ALL
"""

_FINAL_ESTIMATES = """(
    FROM scout_estimates WHERE player_id IS NOT NULL AND estimated_points IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY circuit_id, player_id, season_year, scout_code
        ORDER BY issued_at DESC, estimate_id DESC
    ) = 1
)"""

CONSENSUS_FORECAST = f"""
FROM (
    SELECT circuit_id, player_id, any_value(player_name ORDER BY result_id) AS player_name,
        max(total_seasonal_points) AS total_seasonal_points
    FROM tournament_results WHERE season_year = 2024 GROUP BY ALL
) JOIN (
    SELECT circuit_id, player_id, {round_half_even("avg(estimated_points)")} AS predicted_points,
        count(*) AS n_scouts
    FROM {_FINAL_ESTIMATES} WHERE season_year = 2026 GROUP BY circuit_id, player_id
) USING (circuit_id, player_id)
WHERE total_seasonal_points IS NOT NULL
"""

CONSENSUS_RANK_MOVEMENT = f"""
SELECT *, actual_rank - predicted_rank AS rank_jump,
    CASE sign(rank_jump) WHEN 1 THEN '↑ (+' || rank_jump || ')'
        WHEN -1 THEN '↓ (' || rank_jump || ')' ELSE '↔ (Stable)' END AS scouting_trend
FROM (
    SELECT * EXCLUDE (n_scouts),
        rank() OVER (circuit ORDER BY total_seasonal_points DESC)::INTEGER AS actual_rank,
        rank() OVER (circuit ORDER BY predicted_points DESC)::INTEGER AS predicted_rank
    FROM ({CONSENSUS_FORECAST}) WINDOW circuit AS (PARTITION BY circuit_id)
)
"""

RANK_HISTORY = f"""
SELECT circuit_id, player_id, player_name, rank_2023, actual_rank AS rank_2024, predicted_rank,
    rank_2023 - actual_rank AS past_rank_change,
    actual_rank - predicted_rank AS predicted_rank_change
FROM ({CONSENSUS_RANK_MOVEMENT}) LEFT JOIN (
    SELECT circuit_id, player_id,
        rank() OVER (PARTITION BY circuit_id ORDER BY season_total DESC)::INTEGER AS rank_2023
    FROM {SEASON_TOTALS} SEMI JOIN scout_estimates USING (circuit_id, player_id)
    WHERE season_year = 2023 AND season_total IS NOT NULL
) USING (circuit_id, player_id)
"""

SCOUT_ACCURACY = f"""
SELECT scout_code, season_year, count(*) AS n_estimates, count(season_total) AS n_scored,
    avg(estimated_points - season_total) AS mean_error,
    avg(abs(estimated_points - season_total)) AS mae,
    sqrt(avg(pow(estimated_points - season_total, 2))) AS rmse
FROM {_FINAL_ESTIMATES} LEFT JOIN {SEASON_TOTALS} USING (circuit_id, player_id, season_year)
WHERE season_year <= 2024 GROUP BY ALL
"""
