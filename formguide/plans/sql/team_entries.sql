-- The named and dated sides, numbered within their team.
SELECT *, row_number() OVER (PARTITION BY team ORDER BY match_date, game_id, side DESC) AS match_number
FROM {{match_sides}}
WHERE team IS NOT NULL AND match_date IS NOT NULL
