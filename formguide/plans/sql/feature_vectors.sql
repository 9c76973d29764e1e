-- The model input of each match of the time split.
SELECT game_id, split_name, list_position(['A', 'D', 'H'], s.result) - 1 AS label,
       [coalesce(value, 0) FOR value IN [
           elo_diff, home_elo, away_elo, squad_rating_diff, home_squad_rating, away_squad_rating,
           squad_delta_diff, home_squad_delta, away_squad_delta, form_pts_diff, home_form_pts, away_form_pts,
           form_gd_diff, home_form_gd, away_form_gd, rest_days_diff, home_team_rest_days, away_team_rest_days,
           home_elo_missing::INT, away_elo_missing::INT, home_squad_rating_missing::INT,
           away_squad_rating_missing::INT, home_squad_delta_missing::INT, away_squad_delta_missing::INT
       ]] AS features,
       weight
FROM {{split_matches}} s JOIN {{feature_table}} USING (game_id)
