-- The teams listed more than once on a day.
SELECT team, match_date, count(*) AS appearances, count(DISTINCT opponent) AS opponents,
       min(game_id) AS first_game_id, max(game_id) AS last_game_id
FROM {{team_entries}}
GROUP BY team, match_date
HAVING count(*) > 1
