SELECT f.game_id, coalesce(m.league, f.league) AS league,
       f.match_date AS forecast_date, m.match_date AS stored_date,
       CASE WHEN m.game_id IS NULL THEN 'withdrawn'
            WHEN m.home_score IS NOT NULL AND m.away_score IS NOT NULL THEN 'played'
            WHEN f.home_team IS DISTINCT FROM m.home_team
              OR f.away_team IS DISTINCT FROM m.away_team THEN 'redrawn'
            WHEN f.match_date IS DISTINCT FROM m.match_date THEN 'moved' END AS problem
FROM published_forecasts f LEFT JOIN stored_matches m ON f.game_id = m.game_id
WHERE problem IS NOT NULL
UNION ALL
SELECT game_id, league, NULL, match_date, 'no_forecast'
FROM stored_matches ANTI JOIN published_forecasts USING (game_id)
WHERE (home_score IS NULL OR away_score IS NULL)
  AND season IN ('2122', '2223', '2324', '2425', '2526', '2627')
