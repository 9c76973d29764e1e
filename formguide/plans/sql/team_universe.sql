-- Every team with its counts and date range.
SELECT team, count(*) FILTER (side = 'home') AS home_matches, count(*) FILTER (side = 'away') AS away_matches,
       count(DISTINCT league) AS league_count, count(DISTINCT season) AS season_count,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM {{match_sides}}
WHERE team IS NOT NULL
GROUP BY team
