-- Both sides' days since their previous match.
WITH rest AS (
    SELECT game_id, side, (match_date - lag(match_date) OVER (PARTITION BY team ORDER BY match_number))::INT AS days
    FROM {{team_entries}}
)
SELECT m.game_id, coalesce(h.days, 7) - coalesce(a.days, 7) AS rest_days_diff,
       coalesce(h.days, 7) AS home_team_rest_days, coalesce(a.days, 7) AS away_team_rest_days
FROM stored_matches m
LEFT JOIN (FROM rest WHERE side = 'home') h ON h.game_id = m.game_id
LEFT JOIN (FROM rest WHERE side = 'away') a ON a.game_id = m.game_id
