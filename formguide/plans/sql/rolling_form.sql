-- Both sides' form over their previous five matches.
WITH form AS (
    SELECT game_id, side, avg(points) OVER run AS pts, avg(goals_for) OVER run - avg(goals_against) OVER run AS gd
    FROM {{team_entries}}
    WINDOW run AS (PARTITION BY team ORDER BY match_number ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
FROM {{form_by_match}}
