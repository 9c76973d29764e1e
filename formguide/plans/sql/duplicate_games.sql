-- The games that repeat the league, day and sides of one with a lower id.
SELECT game_id, first(game_id) OVER fixture AS original_game_id, league, match_date, home_team, away_team,
       home_score IS NOT DISTINCT FROM first(home_score) OVER fixture
           AND away_score IS NOT DISTINCT FROM first(away_score) OVER fixture AS same_score
FROM stored_matches
WHERE league IS NOT NULL AND match_date IS NOT NULL AND home_team <> 'TBD' AND away_team <> 'TBD'
WINDOW fixture AS (PARTITION BY league, match_date, home_team, away_team ORDER BY game_id)
QUALIFY row_number() OVER fixture > 1
