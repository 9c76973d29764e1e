-- The match store after the newest scrapes.
WITH newest AS {{newest_lines}}
SELECT * FROM stored_matches WHERE game_id NOT IN (SELECT game_id FROM newest)
UNION ALL
SELECT game_id, league, season, match_date, home_team, away_team, home_score, away_score, home_xg, away_xg
FROM newest
WHERE outcome IN ('played', 'unplayed')
