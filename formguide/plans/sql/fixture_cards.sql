-- The display text of every published forecast.
WITH labelled AS (
    SELECT *, [CASE WHEN p BETWEEN 0 AND 1 THEN printf('%.0f%%', abs(p * 100)) END
               FOR p IN [prob_h, prob_d, prob_a]] AS labels
    FROM {{called_forecasts}}
)
SELECT game_id, home_team || ' vs ' || away_team AS title, league, strftime(match_date, '%b %d, %Y') AS date_label,
       labels[1] AS home_pct, labels[2] AS draw_pct, labels[3] AS away_pct, limited_data
FROM labelled
