-- How the features of matches up to 2026-01-10 differ from those known before kickoff that day.
WITH known_matches AS (
    SELECT * REPLACE (if(match_date < DATE '2026-01-10', home_score, NULL) AS home_score,
                      if(match_date < DATE '2026-01-10', away_score, NULL) AS away_score)
    FROM stored_matches
), known_elo AS (FROM elo_history WHERE valid_from <= DATE '2026-01-10'),
known_squads AS (FROM squad_ratings WHERE try_strptime(trim(updated_on), '%b %d, %Y') <= DATE '2026-01-10'),
versions AS (
    SELECT true AS whole, * FROM {{feature_table}}
    UNION ALL
    SELECT false, * FROM (
        WITH stored_matches AS (FROM known_matches), elo_history AS (FROM known_elo), squad_ratings AS (FROM known_squads)
        FROM {{feature_table}}
    )
), numbers AS (
    SELECT whole, game_id, season, COLUMNS('elo|squad|form|rest')::DOUBLE FROM versions WHERE match_date <= DATE '2026-01-10'
), compared AS (
    SELECT season, feature_name, max(value) FILTER (whole) AS later, max(value) FILTER (NOT whole) AS earlier
    FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (whole, game_id, season))))
    GROUP BY game_id, season, feature_name
)
SELECT season, feature_name, count(*) AS match_count,
       count(*) FILTER (abs(later - earlier) > 1e-6 OR (later IS NULL) <> (earlier IS NULL)) AS changed_count,
       coalesce(max(abs(later - earlier)), 0) AS max_change
FROM compared
GROUP BY season, feature_name
