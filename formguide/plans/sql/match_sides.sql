-- Two rows per match, one from each team's view.
SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points,
       goals_for IS NOT NULL AND goals_against IS NOT NULL AS played
FROM (
    SELECT game_id, league, season, match_date, 'home' AS side, home_team AS team, away_team AS opponent,
           home_score AS goals_for, away_score AS goals_against
    FROM stored_matches
    UNION ALL
    SELECT game_id, league, season, match_date, 'away', away_team, home_team, away_score, home_score
    FROM stored_matches
)
