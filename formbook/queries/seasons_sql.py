"""DuckDB SQL equivalents of the exact-result queries in `seasons`."""

from formbook.queries.common_sql import VALID_RESULTS, SEASON_TOTALS

SEASON_STANDINGS = f"""
SELECT circuit_id, player_id, season_year, max(total_seasonal_points) AS season_total,
    rank() OVER (PARTITION BY circuit_id, season_year ORDER BY season_total DESC) AS circuit_rank,
    rank() OVER (PARTITION BY season_year ORDER BY season_total DESC) AS overall_rank,
    min(final_rank_position) AS published_rank, published_rank - circuit_rank AS rank_gap
FROM {VALID_RESULTS} GROUP BY circuit_id, player_id, season_year HAVING season_total IS NOT NULL
"""

ENDPOINT_GROWTH = f"""
SELECT circuit_id, player_id,
    any_value(player_name ORDER BY season_year, result_id) AS player_name,
    max(coalesce(total_seasonal_points, 0)) FILTER (season_year = 2020) AS start_points,
    max(coalesce(total_seasonal_points, 0)) FILTER (season_year = 2024) AS end_points,
    end_points - start_points AS growth,
    rank() OVER (PARTITION BY circuit_id ORDER BY growth DESC) AS circuit_rank,
    rank() OVER (ORDER BY growth DESC) AS overall_rank
FROM {VALID_RESULTS} WHERE season_year BETWEEN 2020 AND 2024
GROUP BY circuit_id, player_id HAVING growth IS NOT NULL
"""

PLAYER_TRAJECTORIES = f"""
SELECT *, lag(season_year) OVER career AS previous_season,
    season_total - lag(season_total) OVER career AS points_change,
    max(season_total) OVER career AS best_so_far
FROM (SELECT * REPLACE (coalesce(season_total, 0) AS season_total) FROM {SEASON_TOTALS})
WINDOW career AS (PARTITION BY circuit_id, player_id ORDER BY season_year)
"""

SEASON_TURNOVER = f"""
SELECT circuit_id, season_year, count(*) AS n_players,
    count(*) FILTER (list_contains(played, season_year - 1)) AS n_retained,
    count(*) FILTER (list_min(played) = season_year) AS n_new,
    n_players - n_retained - n_new AS n_returning,
    CASE WHEN season_year < 2024
        THEN count(*) FILTER (NOT list_contains(played, season_year + 1)) END AS n_leaving
FROM (
    SELECT *, list(season_year) OVER (PARTITION BY circuit_id, player_id) AS played
    FROM {SEASON_TOTALS}
)
GROUP BY circuit_id, season_year
"""

INSTITUTION_TIER_SUMMARY = f"""
SELECT *, points / nullif(sum(points) OVER (PARTITION BY season_year, tier), 0) AS tier_share
FROM (
    SELECT state_institution, season_year, tier, count(*) AS n_results,
        count(DISTINCT (circuit_id, player_id)) AS n_players, sum(points_earned) AS points,
        points * if(tier = 'senior', 2, 1) AS weighted_points
    FROM (
        SELECT *, CASE WHEN tournament_name LIKE '%Senior%' THEN 'senior'
            WHEN tournament_name LIKE '%Ranking%' THEN 'ranking'
            WHEN tournament_name LIKE '%Institutional%' THEN 'institutional'
            ELSE 'other' END AS tier
        FROM {VALID_RESULTS} WHERE state_institution IS NOT NULL
    )
    GROUP BY state_institution, season_year, tier
)
"""

INSTITUTION_ENCODING = f"""
WITH listings AS (
    SELECT circuit_id, player_id, season_year,
        any_value(state_institution ORDER BY result_id) AS state_institution
    FROM {VALID_RESULTS} GROUP BY ALL
), vocabulary AS (
    SELECT state_institution, row_number() OVER (ORDER BY count(*) DESC, state_institution) AS n
    FROM listings WHERE season_year < 2024 AND state_institution IS NOT NULL
    GROUP BY state_institution
)
SELECT listings.*,
    coalesce(n - 1, (SELECT count(*) FROM vocabulary))::INTEGER AS institution_index,
    (SELECT count(*) + 1 FROM vocabulary)::INTEGER AS vector_size
FROM listings LEFT JOIN vocabulary USING (state_institution)
"""
