"""DuckDB SQL equivalents of the `strength` queries that do not require a match replay."""

from formbook.queries.common_sql import VALID_RESULTS

_ENTRIES = f"""(
    SELECT circuit_id, season_year, tournament_name, player_id, max(points_earned) AS points
    FROM {VALID_RESULTS} GROUP BY ALL
)"""

HEAD_TO_HEAD_RECORDS = f"""
SELECT circuit_id, a.player_id AS player_a_id, b.player_id AS player_b_id, count(*) AS n_matches,
    count(*) FILTER (a.points >= b.points) AS a_wins,
    count(*) FILTER (a.points < b.points) AS b_wins,
    count(*) FILTER (a.points = b.points) AS n_level,
    min(season_year) AS first_season, max(season_year) AS last_season
FROM {_ENTRIES} a JOIN {_ENTRIES} b USING (circuit_id, season_year, tournament_name)
WHERE a.player_id < b.player_id GROUP BY ALL
"""

MATCH_TALLIES = f"""
SELECT circuit_id, player_id, season_year, count(*) AS n_events, sum(behind)::BIGINT AS wins,
    sum(ahead)::BIGINT AS losses, sum(level_with)::BIGINT AS n_level,
    wins / nullif(wins + losses, 0) AS win_rate
FROM (
    SELECT *, rank() OVER (field ORDER BY points DESC, player_id) - 1 AS ahead,
        rank() OVER (field ORDER BY points, player_id DESC) - 1 AS behind,
        count(*) OVER (PARTITION BY circuit_id, season_year, tournament_name, points) - 1
            AS level_with
    FROM {_ENTRIES} WINDOW field AS (PARTITION BY circuit_id, season_year, tournament_name)
)
GROUP BY circuit_id, player_id, season_year
"""
