-- Every side of every match, with its place in its team's history.
SELECT game_id, side, s.team, s.opponent, s.match_date, s.goals_for, s.goals_against, s.points, match_number
FROM {{match_sides}} s LEFT JOIN {{team_entries}} USING (game_id, side)
