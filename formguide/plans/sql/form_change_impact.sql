-- The games whose form or rest differs between the stored and the merged matches.
WITH merged AS {{match_store_merge}},
compared AS (
    SELECT game_id,
           greatest(abs(o.home_form_pts - n.home_form_pts), abs(o.away_form_pts - n.away_form_pts),
                    abs(o.home_form_gd - n.home_form_gd), abs(o.away_form_gd - n.away_form_gd)) > 1e-9 AS form_changed,
           o.home_team_rest_days <> n.home_team_rest_days
               OR o.away_team_rest_days <> n.away_team_rest_days AS rest_changed,
           game_id IN (SELECT game_id FROM {{newest_lines}}) AS rescraped
    FROM (FROM {{rolling_form}} JOIN {{rest_days}} USING (game_id)) o
    JOIN (WITH stored_matches AS (FROM merged) FROM {{rolling_form}} JOIN {{rest_days}} USING (game_id)) n
        USING (game_id)
)
FROM compared WHERE form_changed OR rest_changed
