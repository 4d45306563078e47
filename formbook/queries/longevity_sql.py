"""DuckDB SQL reference implementations of the `longevity` queries that need no model fitting."""

from formbook.queries.common_sql import VALID_RESULTS, SEASON_TOTALS

CAREER_SPANS = f"""
SELECT circuit_id, player_id, any_value(player_name ORDER BY result_id) AS player_name,
    min(season_year) AS start_year, max(season_year) AS end_year,
    count(DISTINCT season_year) AS n_seasons, count(*) AS n_results,
    end_year - start_year + 1 AS duration, (end_year < 2024)::INTEGER AS observed,
    any_value(state_institution ORDER BY season_year, result_id) AS institution
FROM {VALID_RESULTS} GROUP BY circuit_id, player_id
"""

_RANKED_SEASONS = f"""(
    SELECT *, rank() OVER (PARTITION BY circuit_id, season_year ORDER BY season_total DESC) AS place
    FROM {SEASON_TOTALS} WHERE season_total IS NOT NULL
)"""


def _build_survival_curves_sql(spans_sql: str, stratum: str = "'all'") -> str:
    return f"""(
    SELECT *, product(1 - n_exits / at_risk) OVER (PARTITION BY stratum ORDER BY duration)
        AS survival
    FROM (
        SELECT stratum, duration,
            sum(count(*)) OVER (PARTITION BY stratum ORDER BY duration DESC)::BIGINT AS at_risk,
            sum(observed)::BIGINT AS n_exits, sum(1 - observed)::BIGINT AS n_censored
        FROM (SELECT *, {stratum} AS stratum FROM ({spans_sql})) GROUP BY stratum, duration
    ))"""


def _build_life_tables_sql(stratum: str = "'all'") -> str:
    return f"""(
    WITH curve AS (
        SELECT *, sum(n_exits / nullif(at_risk * (at_risk - n_exits), 0))
                OVER (PARTITION BY stratum ORDER BY duration) AS v,
            if(survival IN (0, 1), 0, 1.959964 * sqrt(v) / ln(nullif(survival, 0))) AS c
        FROM {_build_survival_curves_sql(CAREER_SPANS, stratum)}
    )
    SELECT stratum, duration, at_risk, n_exits, n_censored, survival,
        pow(survival, exp(-c)) AS lower_bound, pow(survival, exp(c)) AS upper_bound
    FROM curve
    UNION ALL SELECT stratum, 0, max(at_risk), 0, 0, 1, 1, 1 FROM curve GROUP BY stratum
    )"""


LONGEVITY_REPORT = f"""
SELECT s.* EXCLUDE (n_seasons, institution), survival AS survival_prob
FROM ({CAREER_SPANS}) s JOIN {_build_survival_curves_sql(CAREER_SPANS, "circuit_id")} c
    ON stratum = circuit_id AND s.duration = c.duration
"""

LIFE_TABLE = f"SELECT * EXCLUDE (stratum) FROM {_build_life_tables_sql()}"

CIRCUIT_SURVIVAL_CURVES = f"""
SELECT stratum AS circuit_id, * EXCLUDE (stratum) FROM {_build_life_tables_sql("circuit_id")}
"""

MEDIAN_CAREER_LENGTH = f"""
SELECT stratum AS circuit_id, sum(n_exits + n_censored)::BIGINT AS n_players,
    sum(n_exits)::BIGINT AS n_exits,
    min(duration) FILTER (survival <= 0.5 + 1e-12) AS median_duration,
    coalesce(arg_max(survival, duration) FILTER (duration <= 5), 1) AS five_year_survival
FROM {_build_survival_curves_sql(CAREER_SPANS, "circuit_id")} GROUP BY stratum
"""

_AFFILIATED_CAREER_SPANS = f"FROM ({CAREER_SPANS}) WHERE institution IS NOT NULL"

SURVIVAL_BY_INSTITUTION = f"""
SELECT own.stratum AS institution, own.* EXCLUDE (stratum),
    own.at_risk * pooled.n_exits / pooled.at_risk AS expected_exits
FROM {_build_survival_curves_sql(_AFFILIATED_CAREER_SPANS, "institution")} own JOIN {_build_survival_curves_sql(_AFFILIATED_CAREER_SPANS)} pooled USING (duration)
"""

ACTIVE_PLAYER_OUTLOOK = f"""
WITH curve AS MATERIALIZED ({LIFE_TABLE}), chances AS (
    SELECT circuit_id, player_id, duration,
        (SELECT min(survival) FROM curve WHERE curve.duration <= s.duration - 1) AS so_far,
        (SELECT min(survival) FROM curve WHERE curve.duration <= s.duration) AS one_more,
        (SELECT min(survival) FROM curve WHERE curve.duration <= s.duration + 1) AS two_more
    FROM ({CAREER_SPANS}) s WHERE end_year = 2024
)
SELECT circuit_id, player_id, duration, one_more / so_far AS prob_reach_2025,
    two_more / so_far AS prob_reach_2026
FROM chances
"""

ELITE_CAREER_SPANS = f"""
WITH stays AS (
    SELECT circuit_id, player_id, min(season_year) AS start_year, max(season_year) AS end_year,
        count(*) AS n_elite_seasons, min(place)::INTEGER AS best_rank,
        end_year - start_year + 1 AS duration, (end_year < 2024)::INTEGER AS observed
    FROM {_RANKED_SEASONS} WHERE place <= 50 AND season_year <= 2024 GROUP BY circuit_id, player_id
)
SELECT stays.*, survival AS survival_prob FROM stays JOIN {_build_survival_curves_sql("FROM stays")} USING (duration)
"""

DROPOUT_WARNING_SIGNALS = f"""
WITH ranked AS {_RANKED_SEASONS}
SELECT this.season_year,
    CASE WHEN earlier.season_total IS NULL THEN 'no_previous'
        WHEN this.season_total >= earlier.season_total THEN 'held_or_rose'
        WHEN this.season_total < 0.75 * earlier.season_total THEN 'sharp_drop'
        ELSE 'mild_drop' END AS warning,
    count(*) AS n_cases, count(*) FILTER (coalesce(later.place > 50, true)) AS n_dropouts,
    n_dropouts / n_cases AS dropout_rate
FROM ranked this
LEFT JOIN ranked earlier ON earlier.circuit_id = this.circuit_id
    AND earlier.player_id = this.player_id AND earlier.season_year = this.season_year - 1
LEFT JOIN ranked later ON later.circuit_id = this.circuit_id
    AND later.player_id = this.player_id AND later.season_year = this.season_year + 1
WHERE this.place <= 50 AND this.season_year < 2024 GROUP BY 1, 2
"""

TOURNAMENT_DROP_SIGNALS = f"""
WITH ranked AS {_RANKED_SEASONS}, best AS (
    SELECT circuit_id, season_year, tournament_name, player_id, max(points_earned) AS points
    FROM {VALID_RESULTS} GROUP BY ALL
), cases AS (
    SELECT this.circuit_id, this.player_id, this.season_year,
        coalesce(later.place > 50, true) AS drops_out
    FROM ranked this LEFT JOIN ranked later ON later.circuit_id = this.circuit_id
        AND later.player_id = this.player_id AND later.season_year = this.season_year + 1
    WHERE this.place <= 50 AND this.season_year < 2024
), counted AS (
    SELECT circuit_id, tournament_name, drops_out, coalesce(points, 0) < 0.75 * earlier AS warned
    FROM cases
    JOIN (
        SELECT circuit_id, season_year + 1 AS season_year, tournament_name, player_id,
            points AS earlier
        FROM best WHERE points > 0
    ) USING (circuit_id, player_id, season_year)
    JOIN (SELECT DISTINCT circuit_id, season_year, tournament_name FROM best)
        USING (circuit_id, season_year, tournament_name)
    LEFT JOIN best USING (circuit_id, season_year, tournament_name, player_id)
)
SELECT circuit_id, tournament_name, count(*) AS n_cases, count(*) FILTER (warned) AS n_warned,
    count(*) FILTER (drops_out) AS n_dropouts,
    count(*) FILTER (warned AND drops_out) AS n_warned_dropouts,
    n_warned_dropouts / nullif(n_warned, 0) AS warned_rate,
    (n_dropouts - n_warned_dropouts) / nullif(n_cases - n_warned, 0) AS unwarned_rate
FROM counted GROUP BY circuit_id, tournament_name
"""
