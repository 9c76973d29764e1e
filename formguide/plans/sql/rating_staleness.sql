-- The cached teams that have played since their last rating.
SELECT team, last_rated, max(match_date) AS last_played, (max(match_date) - last_rated)::INT AS days_behind,
       count(DISTINCT game_id) AS matches_since
FROM {{match_sides}}
JOIN (SELECT team, max(valid_from) AS last_rated FROM elo_history GROUP BY team) USING (team)
WHERE played AND match_date > last_rated
GROUP BY team, last_rated
