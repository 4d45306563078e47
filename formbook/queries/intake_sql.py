"""DuckDB SQL reference implementations of the `intake` queries."""

from formbook.queries.common_sql import VALID_RESULTS

_SPACE = r"[\s\v\x{85}\p{Z}]"


def _nullify_missing(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN ('', 'NA', 'N/A', 'nan') THEN {cell} END"


def _clean(cell: str) -> str:
    return f"nullif(trim(regexp_replace({_nullify_missing(cell)}, '{_SPACE}+', ' ', 'g'), ' '), '')"


def _unquote(cell: str) -> str:
    return f"""if(starts_with({cell}, '"'), replace({cell}[2:-2], '""', '"'), {cell})"""


def _normalize_id(text: str) -> str:
    return f"if(ends_with({text}, '.0'), left({text}, -2), {text})"


def _parse_number(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DOUBLE)"


def _parse_total(text: str) -> str:
    return _parse_number(f"replace({text}, ',', '')")


def _parse_integer(text: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^([0-9]{{1,9}})(\.0)?$', 1) AS INTEGER)"


# A token is a cell plus its trailing delimiter (comma or line ending).
_RAW_CELLS = rf"""(
    WITH tokens AS (
        SELECT sheet_id, unnest(list) AS token, generate_subscripts(list, 1) AS n
        FROM (
            SELECT sheet_id, regexp_extract_all(
                csv_text || chr(13) || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)'
            ) AS list
            FROM ranking_sheets WHERE ends_with(file_name, '.csv')
        )
    ), lines AS (
        SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS cell,
            count(*) FILTER (NOT ends_with(token, ',')) OVER (
                PARTITION BY sheet_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS line
        FROM tokens
    ), records AS (
        FROM lines QUALIFY cell <> '' OR count(*) OVER (PARTITION BY sheet_id, line) > 1
    )
    SELECT sheet_id,
        (dense_rank() OVER (PARTITION BY sheet_id ORDER BY line) - 1)::INTEGER AS row_no,
        (row_number() OVER (PARTITION BY sheet_id, line ORDER BY n) - 1)::INTEGER AS col_no,
        {_nullify_missing(_unquote("cell"))} AS raw,
        {_clean(_unquote("cell"))} AS text
    FROM records
)"""

_SHEETS = """(
    SELECT * EXCLUDE (csv_text),
        try_cast(regexp_extract(file_name, '20[0-9][0-9]') AS INTEGER) AS season_year
    FROM ranking_sheets
)"""

SHEET_CELLS = f"""
SELECT sheet_id, row_no, col_no, season_year, text AS cell_text
FROM {_RAW_CELLS} JOIN {_SHEETS} USING (sheet_id)
WHERE text IS NOT NULL
"""


def _build_role_ctes(ranking_role: str) -> str:
    """Build the WITH clause that defines the `cells`, `roles`, `layouts` and `entries` CTEs."""
    return f"""
    WITH cells AS MATERIALIZED {_RAW_CELLS}, headers AS (
        SELECT sheet_id, col_no,
            max(text) FILTER (row_no = 2) AS header_text,
            max(text) FILTER (row_no = 0) AS event_location,
            max(text) FILTER (row_no = 1) AS event_date
        FROM cells GROUP BY ALL HAVING header_text IS NOT NULL
    ), classified AS (
        SELECT * EXCLUDE (h), CASE
            WHEN col_no < 4 THEN CASE
                WHEN h LIKE '%id%' THEN 'id'
                WHEN h LIKE '%name%' THEN 'name'
                WHEN h LIKE '%state%' OR h = 'inst.' THEN 'institution'
                ELSE 'none' END
            WHEN h LIKE '%points%' AND h NOT LIKE '%best%' THEN 'total'
            WHEN h LIKE '%ranking%' THEN '{ranking_role}'
            WHEN regexp_matches(h, 'position|rank') THEN 'rank'
            WHEN regexp_matches(h, 'institutional|national|championship') THEN 'event'
            ELSE 'none' END AS column_role
        FROM (SELECT *, lower(header_text) AS h FROM headers)
    ), roles AS (
        SELECT *, column_role = 'event' OR (
            column_role <> 'none' AND col_no = max(col_no) OVER (PARTITION BY sheet_id, column_role)
        ) AS is_used
        FROM classified
    ), layouts AS (
        SELECT sheet_id, list(column_role) AS found, list_filter(
            ['id', 'name', 'institution', 'total', 'rank'], lambda r: NOT list_contains(found, r)
        ) AS lacking
        FROM ranking_sheets LEFT JOIN roles USING (sheet_id) GROUP BY sheet_id
    ), players AS (
        SELECT sheet_id, row_no,
            max(text) FILTER (column_role = 'id') AS id_text,
            max(text) FILTER (column_role = 'name') AS player_name,
            max(text) FILTER (column_role = 'institution') AS state_institution,
            max(text) FILTER (column_role = 'total') AS total_text,
            max(text) FILTER (column_role = 'rank') AS rank_text
        FROM cells JOIN roles USING (sheet_id, col_no) JOIN layouts USING (sheet_id)
        WHERE is_used AND row_no >= 3 AND len(lacking) = 0
        GROUP BY ALL HAVING count(raw) FILTER (column_role = 'name') > 0
    ), entries AS (
        SELECT sheet_id, row_no, col_no, circuit_id, season_year,
            {_normalize_id("id_text")} AS player_id, player_name, state_institution,
            {_parse_total("total_text")} AS total_seasonal_points,
            {_parse_integer("rank_text")} AS final_rank_position,
            header_text AS tournament_name, event_location, event_date,
            {_parse_number("text")} AS points_earned
        FROM players JOIN cells USING (sheet_id, row_no) JOIN roles USING (sheet_id, col_no)
            JOIN {_SHEETS} USING (sheet_id)
        WHERE column_role = 'event' AND text IS NOT NULL
    )"""


SHEET_COLUMN_ROLES = f"{_build_role_ctes('rank')} FROM roles"

SHEET_RESULTS = f"""{_build_role_ctes("rank")}
SELECT * REPLACE (coalesce(points_earned, 0) AS points_earned) FROM entries
"""

RESULTS_WITH_RANKING_EVENTS = f"""{_build_role_ctes("event")}
SELECT * REPLACE (coalesce(points_earned, 0) AS points_earned),
    tournament_name ILIKE '%ranking%' AS is_ranking_event
FROM entries
"""

SHEET_VALIDATION_REPORT = f"""{_build_role_ctes("rank")}, sizes AS (
    SELECT sheet_id, count(DISTINCT row_no) AS n
    FROM ranking_sheets LEFT JOIN cells USING (sheet_id) GROUP BY ALL
), yields AS (
    SELECT sheet_id, count(row_no) AS n_results,
        count(row_no) - count(points_earned) AS n_bad_points,
        count(row_no) - count(player_id) AS n_without_id
    FROM ranking_sheets LEFT JOIN entries USING (sheet_id) GROUP BY ALL
)
SELECT sheet_id, circuit_id, file_name,
    CASE WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
        WHEN n < 3 THEN 'too_short'
        WHEN len(lacking) > 0 THEN 'missing_role'
        WHEN NOT list_contains(found, 'event') THEN 'no_events'
        WHEN season_year IS NULL THEN 'no_season'
        ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'missing_role' THEN array_to_string(lacking, ',') END AS missing_roles,
    CASE WHEN verdict <> 'not_csv' THEN n END AS n_records,
    n_results, n_bad_points, n_without_id
FROM {_SHEETS} JOIN sizes USING (sheet_id) JOIN layouts USING (sheet_id)
    JOIN yields USING (sheet_id)
"""

SHEET_SEASON_TOTALS = f"""
WITH cells AS MATERIALIZED (
    SELECT *, regexp_replace(raw, '^{_SPACE}+|{_SPACE}+$', '', 'g') AS trimmed FROM {_RAW_CELLS}
), roles AS (
    SELECT sheet_id, max(col_no) AS col_no, CASE
        WHEN upper(raw) LIKE '%PLAYER ID%' THEN 'id'
        WHEN upper(raw) LIKE '%NAME%' THEN 'name'
        WHEN upper(raw) LIKE '%POINTS%' AND upper(raw) NOT LIKE '%BEST%' THEN 'total' END AS kind
    FROM cells WHERE row_no = 2 AND kind IS NOT NULL GROUP BY sheet_id, kind
    QUALIFY count(*) OVER (PARTITION BY sheet_id) = 3
), listings AS (
    SELECT sheet_id, row_no,
        max(trimmed) FILTER (kind = 'id') AS id_text,
        max(trimmed) FILTER (kind = 'name') AS player_name,
        coalesce(max(trimmed) FILTER (kind = 'total'), '') AS total_text
    FROM cells JOIN roles USING (sheet_id, col_no) WHERE row_no >= 3 GROUP BY ALL
)
SELECT sheet_id, row_no, circuit_id, season_year, {_normalize_id("id_text")} AS player_id, player_name,
    if(replace(total_text, ',', '') = '', 0, {_parse_total("total_text")}) AS points
FROM listings JOIN {_SHEETS} USING (sheet_id)
WHERE season_year BETWEEN 2020 AND 2024 AND id_text <> '' AND player_name IS NOT NULL
    AND points IS NOT NULL
"""

LINE_RESULTS = f"""
WITH split AS (
    SELECT line_id, circuit_id, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: {_unquote("cell")}
    ) AS raw
    FROM result_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,){{10}}')
)
SELECT line_id, circuit_id, {_parse_integer("f[1]")} AS season_year, {_normalize_id("f[2]")} AS player_id,
    f[3] AS player_name, f[4] AS state_institution, {_parse_total("f[5]")} AS total_seasonal_points,
    {_parse_integer("f[6]")} AS final_rank_position, f[7] AS tournament_name, f[8] AS event_location,
    f[9] AS event_date, coalesce({_parse_number("f[10]")}, 0) AS points_earned
FROM (SELECT *, list_transform(raw, lambda cell: {_clean("cell")}) AS f FROM split)
WHERE raw[1] <> 'season_year'
"""

EXPORTED_RESULTS = """
SELECT * REPLACE (
    nullif(player_name, '') AS player_name, nullif(state_institution, '') AS state_institution,
    nullif(tournament_name, '') AS tournament_name, nullif(event_location, '') AS event_location,
    nullif(event_date, '') AS event_date
) FROM tournament_results
"""

CORRECTED_RESULTS = """
WITH base AS (
    FROM tournament_results QUALIFY row_number() OVER (
        PARTITION BY circuit_id, season_year, tournament_name, player_id ORDER BY result_id DESC
    ) = 1
), news AS (
    FROM result_feed QUALIFY row_number() OVER (
        PARTITION BY circuit_id, season_year, tournament_name, player_id
        ORDER BY issued_at DESC, message_id DESC
    ) = 1
)
SELECT circuit_id, season_year, tournament_name, player_id,
    if(message_id IS NULL, base.points_earned, news.points_earned) AS points_earned,
    CASE WHEN message_id IS NULL THEN 'kept' WHEN result_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS merge_state,
    message_id AS last_message_id
FROM base FULL JOIN news USING (circuit_id, season_year, tournament_name, player_id)
WHERE season_year IS NOT NULL AND player_id IS NOT NULL AND change_kind IS DISTINCT FROM 'delete'
"""

CONTROL_TOTALS = f"""
SELECT origin, circuit_id, count(*) AS n_rows, count(*) - count(season_year) AS n_without_season,
    count(DISTINCT player_id) AS n_players, min(season_year) AS first_season,
    max(season_year) AS last_season, sum(coalesce(points_earned, 0)) AS points
FROM (
    SELECT 'archive' AS origin, * REPLACE (player_id::VARCHAR AS player_id) FROM tournament_results
    UNION ALL BY NAME SELECT 'sheet' AS origin, * FROM ({SHEET_RESULTS})
    UNION ALL BY NAME SELECT 'export' AS origin, * FROM ({LINE_RESULTS})
)
GROUP BY ALL
"""

QUALITY_AUDIT = """
WITH keyed AS (
    FROM tournament_results WHERE player_id IS NOT NULL AND season_year IS NOT NULL
), per_result AS (
    SELECT circuit_id, count(*) AS n, count(DISTINCT points_earned) AS n_points
    FROM keyed GROUP BY circuit_id, player_id, season_year, tournament_name
), per_listing AS (
    SELECT circuit_id, count(DISTINCT player_name) AS n_names,
        count(DISTINCT total_seasonal_points) AS n_totals
    FROM keyed GROUP BY circuit_id, player_id, season_year
)
SELECT circuit_id, count(*) AS n_rows, count(*) - count(player_id) AS n_no_player,
    count(*) - count(season_year) AS n_no_season, count(*) - count(points_earned) AS n_no_points,
    (SELECT coalesce(sum(n - 1), 0)::BIGINT FROM per_result WHERE circuit_id = r.circuit_id)
        AS n_extra_rows,
    (SELECT count(*) FROM per_result WHERE circuit_id = r.circuit_id AND n_points > 1)
        AS n_points_conflicts,
    (SELECT count(*) FROM per_listing WHERE circuit_id = r.circuit_id AND n_names > 1)
        AS n_name_conflicts,
    (SELECT count(*) FROM per_listing WHERE circuit_id = r.circuit_id AND n_totals > 1)
        AS n_total_conflicts
FROM tournament_results r GROUP BY circuit_id
"""

TOTAL_RECONCILIATION = f"""
SELECT circuit_id, player_id, season_year, count(*) AS n_results,
    sum(points_earned) AS event_points, max(total_seasonal_points) AS published_total,
    published_total - event_points AS unexplained_points,
    CASE WHEN published_total IS NULL THEN 'no_total'
        WHEN unexplained_points > 0.001 THEN 'total_higher'
        WHEN unexplained_points < -0.001 THEN 'total_lower'
        ELSE 'equal' END AS verdict
FROM {VALID_RESULTS} GROUP BY circuit_id, player_id, season_year
"""

PLAYER_DIRECTORY = """
SELECT circuit_id, player_id,
    first(player_name ORDER BY season_year NULLS FIRST, result_id)
        FILTER (player_name IS NOT NULL) AS first_seen_name,
    last(player_name ORDER BY season_year NULLS FIRST, result_id)
        FILTER (player_name IS NOT NULL) AS latest_name,
    last(state_institution ORDER BY season_year NULLS FIRST, result_id)
        FILTER (state_institution IS NOT NULL) AS latest_institution,
    list_sort(list_distinct(list(player_name))) AS spellings,
    count(*) OVER (PARTITION BY player_id) AS n_circuits
FROM tournament_results WHERE player_id IS NOT NULL GROUP BY circuit_id, player_id
"""

RESULT_LINKS = r"""
WITH named AS (
    SELECT *, list_sort(
        regexp_extract_all(lower(player_name), '[^,\pZ\x09-\x0D\x{85}]+')
    ) AS words FROM tournament_results
)
SELECT lost.result_id, lost.circuit_id, lost.player_name,
    CASE WHEN coalesce(len(lost.words), 0) = 0 THEN 'no_name'
        WHEN count(known.player_id) = 0 THEN 'unknown'
        WHEN count(DISTINCT known.player_id) = 1 THEN 'linked' ELSE 'ambiguous' END AS link_status,
    count(DISTINCT known.player_id) AS n_candidates,
    if(n_candidates = 1, min(known.player_id), NULL) AS linked_player_id
FROM named lost
LEFT JOIN (FROM named WHERE len(words) > 0) known USING (circuit_id, words)
WHERE lost.player_id IS NULL GROUP BY lost.result_id, lost.circuit_id, lost.player_name, lost.words
"""
