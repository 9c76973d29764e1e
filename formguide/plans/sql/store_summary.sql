-- The size, leagues, seasons and dates of the played matches and of the fixtures.
SELECT if(home_score IS NULL OR away_score IS NULL, 'unplayed', 'played') AS dataset, count(*) AS match_count,
       count(DISTINCT league) AS league_count, string_agg(DISTINCT season, ',' ORDER BY season) AS seasons,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM stored_matches
GROUP BY dataset
