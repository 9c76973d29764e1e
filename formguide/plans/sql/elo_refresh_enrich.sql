-- Every match with its Elo from the cache, topped up with the teams that it lacked.
WITH topped_up AS (
    SELECT * FROM elo_history
    UNION ALL
    SELECT * FROM {{dated_feed}} WHERE team IN (SELECT team FROM {{uncached_teams}})
)
SELECT m.*, home_elo, away_elo, elo_diff, home_score IS NOT NULL AND away_score IS NOT NULL AS played
FROM stored_matches m
JOIN (WITH elo_history AS (FROM topped_up) FROM {{elo_asof_enrich}}) USING (game_id)
