-- The published forecasts per league.
SELECT league, count(*) AS fixture_count, count(*) FILTER (limited_data) AS limited_count,
       min(match_date) AS first_date, max(match_date) AS last_date,
       string_agg(DISTINCT season, ',' ORDER BY season) AS seasons
FROM {{called_forecasts}}
GROUP BY league
