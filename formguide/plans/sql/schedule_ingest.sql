-- The schedule lines that are kept.
SELECT source, outcome AS status, game_id, league, season, match_date, home_team, away_team,
       home_score, away_score, home_xg, away_xg
FROM {{schedule_lines}}
WHERE outcome IN ('played', 'unplayed')
