-- The 24 features of every match of the valid seasons.
WITH valid AS (FROM stored_matches WHERE season IN ('2122', '2223', '2324', '2425', '2526', '2627'))
FROM (
    WITH stored_matches AS (FROM valid)
    SELECT m.*, elo_diff, home_elo, away_elo, squad_rating_diff, home_squad_rating, away_squad_rating,
           squad_delta_diff, home_squad_delta, away_squad_delta, f.* EXCLUDE (game_id), r.* EXCLUDE (game_id),
           COLUMNS('_missing'), result, if(result IS NULL, 'to_predict', 'training') AS dataset
    FROM stored_matches m
    JOIN {{rating_imputation}} USING (game_id)
    JOIN {{rolling_form}} f USING (game_id)
    JOIN {{rest_days}} r USING (game_id)
    LEFT JOIN (SELECT game_id, result FROM {{played_matches}}) USING (game_id)
)
